"""Listing operators: current scrape per listing and the cleaned 44-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.parsing import percent_sql
from staylytics.functions.sqltext import ident
from staylytics.operators.imputation import fill_by_group
from staylytics.schemas import CLEAN_COLUMNS, CLEAN_NUMERIC, LISTINGS_COLUMNS

# Text that replaces a missing label in the cleaned table.
LABEL_SENTINELS = {
    "host_location": "host location not available",
    "host_response_time": "response not available",
    "host_neighbourhood": "host neighbourhood not available",
    "neighbourhood": "neighbourhood not available",
}
# Labels whose missing values take the city's most frequent value.
MODE_FILLED = ["host_is_superhost", "bathrooms_text"]

ROLLUP_MEASURES = ["price", "price_avg", "price_std", "revenue", "booking_rate"]


def current_listings(listings: DataFrame, key: tuple[str, ...] = ("city", "id"),
                     ts: str = "scraped_at") -> DataFrame:
    """One row per (city, id): the scrape with the greatest ``scraped_at``.

    Rows sharing an id and scrape time are copies, so ``max_by`` over the whole
    row is exact.  It is an ordinary aggregate: partial aggregation runs
    before the shuffle, and no group is ever held as a list.
    """
    cols = [c for c in listings.columns if c not in key]
    row = "max_by(struct(" + ", ".join(ident(c) for c in cols) + f"), {ident(ts)})"
    return (listings.groupBy(*key).agg(F.expr(row).alias("_row"))
            .select(*key, "_row.*")
            .select(*listings.columns))


def _ratio_sql(num: str, den: str) -> str:
    """num / den, null when the divisor is null or zero."""
    return f"try_divide({num}, nullif({den}, 0D))"


# Calendar measures come from the rollup (prefixed _r_); the listing's own
# asking price is not used.  Ratios are formed from unimputed values.
_DERIVED = {
    "price": "_r_price",
    "price_avg": "_r_price_avg",
    "price_std": "_r_price_std",
    "revenue": "_r_revenue",
    "booking_rate": "_r_booking_rate",
    "host_response_rate": percent_sql("host_response_rate"),
    "host_acceptance_rate": percent_sql("host_acceptance_rate"),
    "price_per_person": _ratio_sql("_r_price", "CAST(accommodates AS DOUBLE)"),
    "accom_per_bed": _ratio_sql("CAST(accommodates AS DOUBLE)", "beds"),
    "price_surge_percent": f"({_ratio_sql('_r_price_avg', '_r_price')} - 1) * 100",
    "price_std_percent": f"{_ratio_sql('_r_price_std', '_r_price')} * 100",
}


def shape_listings(current: DataFrame, rollup: DataFrame) -> DataFrame:
    """Join calendar measures onto current listings and form the 44 columns (before fills)."""
    roll = rollup.selectExpr("city", "listing_id AS id",
                             *[f"{c} AS _r_{c}" for c in ROLLUP_MEASURES])
    joined = current.join(roll, ["city", "id"], "left")
    exprs = ["city", "id"]
    for c in CLEAN_COLUMNS[2:]:
        src = _DERIVED.get(c, ident(c))
        exprs.append(f"CAST({src} AS DOUBLE) AS {ident(c)}" if c in CLEAN_NUMERIC
                     else f"{src} AS {ident(c)}")
    return joined.selectExpr(*exprs)


def fill_cleaned(shaped: DataFrame, group_by: str = "city") -> DataFrame:
    """Per-city fills: numeric means, label modes (ties to the smallest), fixed sentinels."""
    return fill_by_group(shaped, [group_by], means=CLEAN_NUMERIC, modes=MODE_FILLED,
                         constants=LABEL_SENTINELS)


def clean_listings(listings: DataFrame, rollup: DataFrame) -> DataFrame:
    """The cleaned table: current listing rows, calendar measures, ratios, then per-city fills.

    ``rollup`` is :func:`staylytics.operators.calendar.rollup_nights` output.
    Order matters: ratios are formed before imputation, so an imputed ratio is
    the city's mean ratio, not the ratio of imputed inputs.
    """
    needed = ["city", "id", "scraped_at"] + [
        c for c in CLEAN_COLUMNS[2:] if c in LISTINGS_COLUMNS and c != "price"]
    current = current_listings(listings.select(*needed))
    return fill_cleaned(shape_listings(current, rollup))
