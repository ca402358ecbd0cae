"""Profiling queries: summary statistics, null profiles, counts, shares,
distributions and correlations of the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.parsing import parse_money
from staylytics.operators import profiling as prof
from staylytics.operators.calendar import store_rollup
from staylytics.operators.correlation import correlation_matrix
from staylytics.operators.distributions import density_curve, histogram
from staylytics.operators.listings import clean_listings
from staylytics.operators.ranking import long_value_counts, top_k
from staylytics.plans import inputs
from staylytics.plans.cleaning import CLEAN_CTE, CURRENT_LISTINGS_CTE, NIGHTS_CTE, _money_sql
from staylytics.schemas import CLEAN_COLUMNS, CLEAN_NUMERIC, MODEL_FEATURES

CALENDAR_NUMERIC = ["available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
LABEL_COLUMNS = ["host_response_time", "host_response_rate", "host_acceptance_rate",
                 "host_is_superhost", "host_identity_verified", "host_verifications",
                 "room_type", "property_type", "bathrooms_text"]
SHARE_COLUMNS = ["host_is_superhost", "host_verifications", "host_identity_verified", "room_type"]
# How many most frequent values to report per column.
TOP_VALUE_KS = {"host_location": 5, "host_response_rate": 5, "host_acceptance_rate": 5,
                "host_neighbourhood": 5, "property_type": 10}
# Histogram bins per series.
HISTOGRAM_BINS = {"price": 500, "review_scores_rating": 30, "host_response_rate": 10}
DENSITY_POINTS = 200
REVIEW_COLUMNS_PATTERN = "^review"


def _nights_filled(spark: SparkSession, root: str) -> DataFrame:
    """Parsed nights with a missing availability flag taken as closed (0)."""
    return inputs.nights(spark, root).withColumn(
        "available", F.coalesce(F.col("available"), F.lit(0)))


def describe_listings(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per city of all 32 numeric cleaned columns."""
    return prof.describe(inputs.clean(spark, root), CLEAN_NUMERIC)


def feature_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per city of the eight model features."""
    return prof.describe(inputs.clean(spark, root), MODEL_FEATURES)


def scenario_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Low, default and high value of each model feature for the what-if form, as whole numbers.

    Prices start at 10; the high end lies one and a half quartile ranges above the mean.
    """
    stats = feature_statistics(spark, root).withColumnRenamed("column_name", "feature")
    return stats.selectExpr(
        "city", "feature", "bround(if(feature = 'price' AND min IS NOT NULL, 10D, min), 0) AS low",
        "bround(p50, 0) AS default", "bround(mean + 1.5D * (p75 - p25), 0) AS high")


def calendar_describe(spark: SparkSession, root: str) -> DataFrame:
    return prof.describe(_nights_filled(spark, root), CALENDAR_NUMERIC)


def approx_calendar_describe(spark: SparkSession, root: str) -> DataFrame:
    """As calendar_describe, with sketch quartiles whose memory does not grow with rows."""
    return prof.describe(_nights_filled(spark, root), CALENDAR_NUMERIC, approximate=True)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city and raw listing column: stored type, null and non-null counts."""
    return prof.null_profile(inputs.current(spark, root))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings per value of the main label columns; null counted as its own value."""
    return long_value_counts(inputs.current(spark, root), ["city"], LABEL_COLUMNS, keep_null=True)


def host_profile_shares(spark: SparkSession, root: str) -> DataFrame:
    return prof.value_shares(inputs.current(spark, root), SHARE_COLUMNS)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return prof.top_values(inputs.current(spark, root), TOP_VALUE_KS)


def busiest_locations_price(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k host locations with the most priced listings, and their mean asking price."""
    cur = inputs.current(spark, root).where(F.col("host_location").isNotNull())
    price = parse_money("price")
    groups = cur.groupBy("city", "host_location").agg(
        F.count(price).alias("n"), F.avg(price).alias("avg_price"))
    ranked = top_k(groups, ["city"], [F.col("n").desc(), F.col("host_location").asc()], k)
    return ranked.select("city", "rank", "host_location", "n", "avg_price")


def beds_vs_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    cur = inputs.current(spark, root)
    return (cur.where(F.col("beds").isNotNull() & F.col("bedrooms").isNotNull())
            .groupBy("city", "beds", "bedrooms").agg(F.count(F.lit(1)).alias("n")))


def price_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent nightly price per city (ties to the smallest) and its night count."""
    return prof.mode_with_count(inputs.nights(spark, root), "price", count_name="nights")


def price_median(spark: SparkSession, root: str) -> DataFrame:
    return prof.median_with_count(inputs.nights(spark, root), "price")


def calendar_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(_nights_filled(spark, root), CALENDAR_NUMERIC)


def review_columns(columns: list[str]) -> list[str]:
    """Columns whose name starts with 'review' (number_of_reviews does not)."""
    import re
    return [c for c in columns if re.match(REVIEW_COLUMNS_PATTERN, c)]


def review_correlations(spark: SparkSession, root: str) -> DataFrame:
    cur = inputs.current(spark, root)
    cols = review_columns(cur.columns)
    cur = cur.select("city", *cols, parse_money("price").alias("price"))
    return correlation_matrix(cur, cols + ["price"])


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(inputs.clean(spark, root), CLEAN_NUMERIC)


def head_tail_listings(spark: SparkSession, root: str, n: int = 5, end: str = "head") -> DataFrame:
    """The n smallest (head) or largest (tail) ids of each city's cleaned listings."""
    order = F.col("id").asc() if end == "head" else F.col("id").desc()
    ranked = top_k(inputs.clean(spark, root), ["city"], [order], n)
    return ranked.select(*CLEAN_COLUMNS, "rank")


def distribution_series(spark: SparkSession, root: str) -> DataFrame:
    """Long (city, series, v): nightly price, listing rating and imputed response rate."""
    price = inputs.nights(spark, root).select("city", F.lit("price").alias("series"),
                                              F.col("price").alias("v"))
    rating = inputs.current(spark, root).select("city", F.lit("review_scores_rating").alias("series"),
                                                F.col("review_scores_rating").alias("v"))
    # Response rates do not depend on the calendar, so no nights are rolled up for them.
    cleaned = clean_listings(inputs.raw(spark, root, "listings"), inputs.rollup(spark, root).where(F.lit(False)))
    rate = cleaned.select("city", F.lit("host_response_rate").alias("series"), F.col("host_response_rate").alias("v"))
    return price.unionByName(rating).unionByName(rate)


def listing_histograms(spark: SparkSession, root: str) -> DataFrame:
    return histogram(distribution_series(spark, root), HISTOGRAM_BINS)


def density_curves(spark: SparkSession, root: str) -> DataFrame:
    return density_curve(distribution_series(spark, root), DENSITY_POINTS)


def response_rate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram and density of the imputed host response rate, in one table."""
    rate = inputs.clean(spark, root).select("city", F.lit("host_response_rate").alias("series"),
                                            F.col("host_response_rate").alias("v"))
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    bins = histogram(rate, {"host_response_rate": HISTOGRAM_BINS["host_response_rate"]}).select(
        "city", F.lit("bin").alias("kind"), F.col("bin").alias("idx"), "lower", "upper", "n",
        null_d.alias("x"), null_d.alias("density"))
    curve = density_curve(rate, DENSITY_POINTS).select(
        "city", F.lit("point").alias("kind"), F.col("point").alias("idx"), null_d.alias("lower"),
        null_d.alias("upper"), null_l.alias("n"), "x", "density")
    return bins.unionByName(curve)


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Markets side by side: size, nights, mean price, revenue, booking rate, superhost share."""
    # One pass over the calendar serves both the cleaned listings and the count of nights.
    rollup = store_rollup(inputs.raw(spark, root, "calendar"))
    clean = clean_listings(inputs.raw(spark, root, "listings"), rollup)
    per_city = clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("mean_price"), F.avg("revenue").alias("mean_revenue"),
        F.avg("booking_rate").alias("mean_booking_rate"),
        F.median("booking_rate").alias("median_booking_rate"),
        (F.avg(F.when(F.col("host_is_superhost").isNotNull(),
                      (F.col("host_is_superhost") == "t").cast("double"))) * 100).alias("superhost_share"))
    nights = rollup.groupBy("city").agg(F.sum("nights").alias("nights"))
    out = per_city.join(nights, "city", "left")
    return out.select("city", "listings", F.coalesce(F.col("nights"), F.lit(0)).alias("nights"),
                      "mean_price", "mean_revenue", "mean_booking_rate", "median_booking_rate",
                      "superhost_share")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _describe_sql(source_cte: str, table: str, columns: list[str]) -> str:
    pairs = ", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in columns)
    return f"""WITH {source_cte},
long AS (SELECT t.city, u.column_name, u.value
         FROM {table} t, (VALUES {pairs.replace("CAST(", "CAST(t.")}) AS u(column_name, value))
SELECT city, column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY city, column_name"""


_NIGHTS_FILLED_CTE = NIGHTS_CTE.strip() + """,
nights_filled AS (SELECT * REPLACE (coalesce(available, 0) AS available) FROM nights)"""

DESCRIBE_LISTINGS_SQL = _describe_sql(CLEAN_CTE.strip(), "clean", CLEAN_NUMERIC)
FEATURE_STATISTICS_SQL = _describe_sql(CLEAN_CTE.strip(), "clean", MODEL_FEATURES)
CALENDAR_DESCRIBE_SQL = _describe_sql(_NIGHTS_FILLED_CTE, "nights_filled", CALENDAR_NUMERIC)


def _long_counts_sql(columns: list[str], keep_null: bool) -> str:
    pairs = ", ".join(f"('{c}', CAST(t.{c} AS VARCHAR))" for c in columns)
    where = "" if keep_null else "WHERE value IS NOT NULL"
    return f"""WITH {CURRENT_LISTINGS_CTE.strip()},
long AS (SELECT t.city, u.column_name, u.value
         FROM current_listings t, (VALUES {pairs}) AS u(column_name, value)),
counts AS (SELECT city, column_name, value, CAST(count(*) AS BIGINT) AS n FROM long {where}
           GROUP BY city, column_name, value)"""


LABEL_COUNTS_SQL = _long_counts_sql(LABEL_COLUMNS, True) + "\nSELECT * FROM counts"
HOST_PROFILE_SHARES_SQL = (_long_counts_sql(SHARE_COLUMNS, False)
                           + "\nSELECT *, n * 100.0 / sum(n) OVER (PARTITION BY city, column_name) AS share FROM counts")
TOP_VALUES_SQL = (_long_counts_sql(list(TOP_VALUE_KS), False) + """
SELECT city, column_name, rank, value, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city, column_name ORDER BY n DESC, value) AS INTEGER) AS rank
  FROM counts)
WHERE rank <= CASE column_name """ + " ".join(f"WHEN '{c}' THEN {k}" for c, k in TOP_VALUE_KS.items())
                  + " END")
BUSIEST_LOCATIONS_PRICE_SQL = f"""WITH {CURRENT_LISTINGS_CTE.strip()},
g AS (SELECT city, host_location, CAST(count({_money_sql('price')}) AS BIGINT) AS n,
             avg({_money_sql('price')}) AS avg_price
      FROM current_listings WHERE host_location IS NOT NULL GROUP BY city, host_location),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, host_location) AS INTEGER) AS rank FROM g)
SELECT city, rank, host_location, n, avg_price FROM r WHERE rank <= 5"""
BEDS_VS_BEDROOMS_SQL = f"""WITH {CURRENT_LISTINGS_CTE.strip()}
SELECT city, beds, bedrooms, CAST(count(*) AS BIGINT) AS n FROM current_listings
WHERE beds IS NOT NULL AND bedrooms IS NOT NULL GROUP BY ALL"""
PRICE_MODE_SQL = f"""WITH {NIGHTS_CTE.strip()},
g AS (SELECT city, price, CAST(count(*) AS BIGINT) AS nights FROM nights WHERE price IS NOT NULL GROUP BY ALL)
SELECT city, price, nights FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY nights DESC, price) AS rn FROM g) WHERE rn = 1"""
PRICE_MEDIAN_SQL = f"""WITH {NIGHTS_CTE.strip()}
SELECT city, quantile_cont(price, 0.5) AS median, CAST(count(price) AS BIGINT) AS n
FROM nights WHERE price IS NOT NULL GROUP BY city"""


def _corr_sql(source_cte: str, table: str, columns: list[str], select_extra: str = "") -> str:
    pairs = ", ".join(f"('{a}', '{b}', CAST(t.{a} AS DOUBLE), CAST(t.{b} AS DOUBLE))"
                      for a in columns for b in columns)
    return f"""WITH {source_cte},
src AS (SELECT * {select_extra} FROM {table}),
long AS (SELECT t.city, u.a, u.b, u.x, u.y FROM src t, (VALUES {pairs}) AS u(a, b, x, y)),
m AS (SELECT city, a, b, CAST(regr_count(y, x) AS BIGINT) AS n, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM long GROUP BY city, a, b)
SELECT city, a AS column_a, b AS column_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
            CASE WHEN a = b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r, n
FROM m"""


CALENDAR_CORRELATIONS_SQL = _corr_sql(_NIGHTS_FILLED_CTE, "nights_filled", CALENDAR_NUMERIC)
FEATURE_CORRELATIONS_SQL = _corr_sql(CLEAN_CTE.strip(), "clean", CLEAN_NUMERIC)
_REVIEW_COLS = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                "review_scores_checkin", "review_scores_communication", "review_scores_location",
                "review_scores_value", "reviews_per_month"]
REVIEW_CORRELATIONS_SQL = _corr_sql(CURRENT_LISTINGS_CTE.strip(), "current_listings",
                                    _REVIEW_COLS + ["parsed_price"],
                                    f", {_money_sql('price')} AS parsed_price").replace(
    "'parsed_price'", "'price'")
HEAD_TAIL_LISTINGS_SQL = f"""WITH {CLEAN_CTE.strip()}
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY id) AS INTEGER) AS rank FROM clean)
WHERE rank <= 5"""
MARKET_SUMMARY_SQL = f"""WITH {CLEAN_CTE.strip()},
c AS (SELECT city, CAST(count(*) AS BIGINT) AS listings, avg(price) AS mean_price, avg(revenue) AS mean_revenue,
             avg(booking_rate) AS mean_booking_rate, quantile_cont(booking_rate, 0.5) AS median_booking_rate,
             avg(CASE WHEN host_is_superhost IS NOT NULL THEN CAST(host_is_superhost = 't' AS DOUBLE) END) * 100
               AS superhost_share
      FROM clean GROUP BY city),
n AS (SELECT city, CAST(count(*) AS BIGINT) AS nights FROM nights GROUP BY city)
SELECT c.city, c.listings, coalesce(n.nights, 0) AS nights, mean_price, mean_revenue, mean_booking_rate,
       median_booking_rate, superhost_share
FROM c LEFT JOIN n ON c.city = n.city"""

_SERIES_CTE = f"""{CLEAN_CTE.strip()},
series AS (
  SELECT city, 'price' AS series, price AS v FROM nights
  UNION ALL SELECT city, 'review_scores_rating', review_scores_rating FROM current_listings
  UNION ALL SELECT city, 'host_response_rate', host_response_rate FROM clean),
vals AS (SELECT * FROM series WHERE v IS NOT NULL),
b AS (SELECT city, series, min(v) AS mn, max(v) AS mx, count(v) AS n, stddev_samp(v) AS sd,
             CASE WHEN min(v) = max(v) THEN 1 ELSE CASE series WHEN 'price' THEN 500
                  WHEN 'review_scores_rating' THEN 30 ELSE 10 END END AS bins
      FROM vals GROUP BY city, series)"""
LISTING_HISTOGRAMS_SQL = f"""WITH {_SERIES_CTE},
bw AS (SELECT *, (mx - mn) / bins AS w FROM b),
counted AS (
  SELECT v.city, v.series,
         CASE WHEN bw.mx = bw.mn THEN 1 ELSE CAST(len([i FOR i IN range(0, bw.bins) IF bw.mn + i * bw.w <= v.v]) AS INTEGER) END AS bin,
         count(*) AS n
  FROM vals v JOIN bw ON v.city = bw.city AND v.series = bw.series GROUP BY ALL),
grid AS (SELECT bw.*, CAST(g.bin AS INTEGER) AS bin FROM bw, LATERAL range(1, bw.bins + 1) AS g(bin))
SELECT grid.city, grid.series, grid.bin,
       CASE WHEN mx = mn THEN mn ELSE mn + (grid.bin - 1) * w END AS lower,
       CASE WHEN mx = mn THEN mn ELSE mn + grid.bin * w END AS upper,
       CAST(coalesce(counted.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counted ON grid.city = counted.city AND grid.series = counted.series AND grid.bin = counted.bin"""
DENSITY_CURVES_SQL = f"""WITH {_SERIES_CTE},
k AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, (mx - mn) / {DENSITY_POINTS - 1} AS step
      FROM b WHERE n >= 2 AND sd > 0),
grid AS (SELECT k.*, CAST(g.point AS INTEGER) AS point, k.mn + (g.point - 1) * k.step AS x
         FROM k, LATERAL range(1, {DENSITY_POINTS + 1}) AS g(point))
SELECT grid.city, grid.series, grid.point, grid.x,
       sum(exp(-((grid.x - vals.v) / grid.h) * ((grid.x - vals.v) / grid.h) / 2))
         / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN vals ON grid.city = vals.city AND grid.series = vals.series
GROUP BY grid.city, grid.series, grid.point, grid.x, grid.n, grid.h"""
