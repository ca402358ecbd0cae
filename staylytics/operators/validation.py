"""Row-level validation of raw scrapes; bad rows are reported with a reason.

Checks are column expressions evaluated in the scan stage.  The only join is
of calendar rows with the keys of listings that have no row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.parsing import is_flag, is_money, is_rate_percent, parse_iso_date
from staylytics.session import materialise

REVIEW_SCORES = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                 "review_scores_checkin", "review_scores_communication", "review_scores_location",
                 "review_scores_value"]
REVIEW_COUNTS = ["number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d"]
AVAILABILITY_WINDOWS = {"availability_30": 30, "availability_60": 60, "availability_90": 90,
                        "availability_365": 365}
FLAGS = ["host_is_superhost", "host_identity_verified", "has_availability", "instant_bookable"]


def _bad_text(c: str, valid) -> F.Column:
    return F.col(c).isNotNull() & ~valid(c)


def validate_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Each calendar row breaking a rule, with the first rule it breaks as ``reason``."""
    key = ["city", "listing_id"]
    # Few listings are unknown.  Once they are stored, Spark knows how few, and need not shuffle the calendar to find their nights.
    unknown = materialise(calendar.select(*key).dropna().distinct().join(
        listings.select("city", F.col("id").alias("listing_id")), key, "left_anti"), "unknown-listings")
    tagged = calendar.join(unknown.withColumn("_unknown", F.lit(True)), key, "left")
    reason = (F.when(parse_iso_date("date").isNull(), F.lit("bad_date"))
              .when(_bad_text("available", is_flag), F.lit("bad_available"))
              .when(_bad_text("price", is_money), F.lit("bad_price"))
              .when(_bad_text("adjusted_price", is_money), F.lit("bad_adjusted_price"))
              .when(F.expr("_unknown OR city IS NULL OR listing_id IS NULL"), F.lit("no_listing")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*calendar.columns, "reason"))


def listing_reasons(listings: DataFrame) -> F.Column:
    """Array of every rule a raw listing row breaks (empty when valid)."""
    negative = F.lit(False)
    for c in ["accommodates", *AVAILABILITY_WINDOWS, *REVIEW_COUNTS]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    over = F.lit(False)
    for c, n in AVAILABILITY_WINDOWS.items():
        over = over | F.coalesce(F.col(c) > n, F.lit(False))
    score = F.lit(False)
    for c in REVIEW_SCORES:
        score = score | F.coalesce((F.col(c) < 0) | (F.col(c) > 5), F.lit(False))
    ltm = F.coalesce(F.col("number_of_reviews_ltm") > F.col("number_of_reviews"), F.lit(False))
    flag = F.lit(False)
    for c in FLAGS:
        flag = flag | _bad_text(c, is_flag)
    rate = _bad_text("host_response_rate", is_rate_percent) | _bad_text("host_acceptance_rate", is_rate_percent)
    checks = [
        (_bad_text("price", is_money), "bad_price"),
        (F.coalesce(rate, F.lit(False)), "bad_rate"),
        (F.coalesce(flag, F.lit(False)), "bad_flag"),
        (negative | over | score | ltm, "bad_range"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
                    lambda x: x.isNotNull())


def validate_listings(listings: DataFrame) -> DataFrame:
    """One row per (raw listing row, broken rule): city, id, scraped_at, reason."""
    return listings.select("city", "id", "scraped_at",
                           F.explode(listing_reasons(listings)).alias("reason"))


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per city and reason."""
    return rejected.groupBy("city", "reason").agg(F.count(F.lit(1)).alias("rows"))
