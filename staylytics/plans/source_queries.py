"""Queries over the source catalog, the metrics log and raw-row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import validation as val
from staylytics.plans import inputs, jobs
from staylytics.sources import catalog
from staylytics.sources.metrics_log import latest_metrics


def extract_source_links(spark: SparkSession, root: str, pattern: str = "csv") -> DataFrame:
    """File links on the stored catalog pages, in page order, whose address contains ``pattern``."""
    return catalog.extract_links(inputs.raw(spark, root, "source_pages"), pattern)


def parse_source_urls(spark: SparkSession, root: str) -> DataFrame:
    return catalog.parse_urls(extract_source_links(spark, root))


def resolve_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per city: the listings file and calendar file to load, first in page order."""
    return catalog.resolve_sources(parse_source_urls(spark, root))


def pending_markets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog markets that can be built but have no listings loaded yet."""
    return catalog.pending_markets(resolve_sources(spark, root), inputs.raw(spark, root, "listings"))


def latest_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return latest_metrics(inputs.raw(spark, root, "model_metrics"))


def validate_raw_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows that break a rule, as stored in quarantine; their counts per city and reason are stored beside them."""
    calendar = inputs.raw(spark, root, "calendar")
    rejected = jobs.quarantine(val.validate_calendar(calendar, inputs.raw(spark, root, "listings")), calendar,
                               jobs.store_path(spark, root, jobs.QUARANTINE_CAL))
    jobs.count_rejects(rejected).write.mode("overwrite").parquet(jobs.store_path(spark, root, jobs.REJECT_COUNTS))
    return rejected


def validate_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with each rule that they break, as stored in quarantine."""
    listings = inputs.raw(spark, root, "listings")
    return jobs.quarantine(val.validate_listings(listings), listings, jobs.store_path(spark, root, jobs.QUARANTINE_LST))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_LINKS_CTE = r"""
visible AS (
  SELECT page_id,
         regexp_extract_all(
           regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', ' ', 'g'),
           '(?is)<a\b[^>]*>', 0) AS tags
  FROM source_pages),
anchors AS (
  SELECT page_id, list_filter(tags, lambda t: regexp_matches(t, '(?is)\shref\s*=')) AS a FROM visible),
numbered AS (
  SELECT page_id, CAST(i AS INTEGER) AS position, a[i] AS tag
  FROM anchors, LATERAL (SELECT generate_series AS i FROM generate_series(1, len(a))) g),
links AS (
  SELECT page_id, position,
         CASE WHEN regexp_matches(tag, '(?is)\shref\s*=\s*"([^"]*)"')
              THEN regexp_extract(tag, '(?is)\shref\s*=\s*"([^"]*)"', 1)
              ELSE regexp_extract(tag, '(?is)\shref\s*=\s*''([^'']*)''', 1) END AS href
  FROM numbered),
csv_links AS (SELECT * FROM links WHERE contains(href, 'csv')),
parsed AS (
  SELECT page_id, position, href AS link,
         nullif(string_split(href, '/')[4], '') AS country,
         nullif(string_split(href, '/')[5], '') AS state,
         nullif(string_split(href, '/')[6], '') AS city,
         nullif(regexp_extract(href, '(\w*)\.csv', 1), '') AS type
  FROM csv_links),
resolved AS (
  SELECT city,
         min(CASE WHEN type = 'listings' THEN struct_pack(p := page_id, q := position, l := link) END).l AS listings_url,
         min(CASE WHEN type = 'calendar' THEN struct_pack(p := page_id, q := position, l := link) END).l AS calendar_url
  FROM parsed WHERE city IS NOT NULL AND type IN ('listings', 'calendar') GROUP BY city)"""

EXTRACT_SOURCE_LINKS_SQL = f"WITH {_LINKS_CTE.strip()} SELECT * FROM csv_links"
PARSE_SOURCE_URLS_SQL = f"WITH {_LINKS_CTE.strip()} SELECT * FROM parsed"
RESOLVE_SOURCES_SQL = f"WITH {_LINKS_CTE.strip()} SELECT * FROM resolved"
PENDING_MARKETS_SQL = f"""WITH {_LINKS_CTE.strip()}
SELECT city FROM resolved WHERE listings_url IS NOT NULL AND calendar_url IS NOT NULL
  AND city NOT IN (SELECT city FROM listings WHERE city IS NOT NULL)"""
LATEST_MODEL_METRICS_SQL = r"""
WITH t AS (SELECT * REPLACE (replace(lower(trim(target, ' ' || chr(9) || chr(13) || chr(10))), ' ', '_') AS target)
           FROM model_metrics),
r AS (SELECT *, row_number() OVER (PARTITION BY city, target ORDER BY logged_at DESC, run_id DESC) AS rn,
             CAST(count(DISTINCT run_id) OVER (PARTITION BY city, target) AS BIGINT) AS runs FROM t)
SELECT city, target, run_id, mae, rmse, r2, logged_at, runs FROM r WHERE rn = 1"""

_MONEY_OK = "regexp_full_match(trim(CASE WHEN starts_with({c}, '$') THEN substr({c}, 2) ELSE {c} END, ' ' || chr(9) || chr(13) || chr(10)), '[0-9,]*[0-9][0-9,]*([.][0-9]+)?')"


def _bad_money(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_MONEY_OK.format(c=c)})"


VALIDATE_RAW_CALENDAR_SQL = f"""
WITH keys AS (SELECT DISTINCT city, id FROM listings)
SELECT c.*,
  CASE WHEN NOT coalesce(regexp_full_match(c.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(c.date AS DATE) IS NOT NULL, FALSE) THEN 'bad_date'
       WHEN c.available IS NOT NULL AND c.available NOT IN ('t', 'f') THEN 'bad_available'
       WHEN {_bad_money('c.price')} THEN 'bad_price'
       WHEN {_bad_money('c.adjusted_price')} THEN 'bad_adjusted_price'
       WHEN k.id IS NULL THEN 'no_listing' END AS reason
FROM calendar c LEFT JOIN keys k ON c.city = k.city AND c.listing_id = k.id
WHERE reason IS NOT NULL"""


def _bad_rate(c: str) -> str:
    return (f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '[0-9]{{1,3}}%') "
            f"AND TRY_CAST(regexp_extract({c}, '^([0-9]+)%$', 1) AS INTEGER) <= 100, FALSE))")


_FLAGS_BAD = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ('t', 'f'))" for c in val.FLAGS)
_RANGE_BAD = " OR ".join(
    [f"coalesce({c} < 0, FALSE)" for c in ["accommodates", *val.AVAILABILITY_WINDOWS, *val.REVIEW_COUNTS]]
    + [f"coalesce({c} > {n}, FALSE)" for c, n in val.AVAILABILITY_WINDOWS.items()]
    + [f"coalesce({c} < 0 OR {c} > 5, FALSE)" for c in val.REVIEW_SCORES]
    + ["coalesce(number_of_reviews_ltm > number_of_reviews, FALSE)"])
VALIDATE_RAW_LISTINGS_SQL = f"""
SELECT city, id, scraped_at, reason FROM (
  SELECT city, id, scraped_at, unnest([
    CASE WHEN {_bad_money('price')} THEN 'bad_price' END,
    CASE WHEN {_bad_rate('host_response_rate')} OR {_bad_rate('host_acceptance_rate')} THEN 'bad_rate' END,
    CASE WHEN {_FLAGS_BAD} THEN 'bad_flag' END,
    CASE WHEN {_RANGE_BAD} THEN 'bad_range' END]) AS reason
  FROM listings)
WHERE reason IS NOT NULL"""
