"""Market insights over the cleaned listing table, for every city at once.

Each function returns the table behind one chart: group means, top-k
rankings, counts, or the point cloud of a scatter plot.  All group on
``city`` first, so adding a market never changes another market's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators.ranking import group_means, top_groups_by_mean

VERIFIED_MORE = "Verifying your identity might not increase revenue."
VERIFIED_LESS_OR_EQUAL = "Verifying your identity might increase revenue."


def top_property_types_revenue(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_groups_by_mean(clean, "property_type", "revenue", k)


def top_property_types_booking(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_groups_by_mean(clean, "property_type", "booking_rate", k)


def top_neighbourhoods_revenue(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_groups_by_mean(clean, "neighbourhood", "revenue", k)


def top_neighbourhoods_booking(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_groups_by_mean(clean, "neighbourhood", "booking_rate", k)


def top_host_locations_price(clean: DataFrame, k: int = 5) -> DataFrame:
    """Host locations with the highest mean of the average non-zero nightly price."""
    return top_groups_by_mean(clean, "host_location", "price_avg", k)


def verification_revenue(clean: DataFrame) -> DataFrame:
    """Mean revenue by identity-verification flag, with a verdict per city.

    The verdict compares the 'f' and 't' means of the same city through a
    window over the (at most a few) flag groups of that city; it is null when
    either group is missing.
    """
    means = group_means(clean, ["city", "host_identity_verified"], {"mean_revenue": "revenue"})
    from pyspark.sql import Window
    w = Window.partitionBy("city")
    flag = F.col("host_identity_verified")
    mean_f = F.max(F.when(flag == "f", F.col("mean_revenue"))).over(w)
    has_f = F.max(F.when(flag == "f", F.lit(1))).over(w)
    mean_t = F.max(F.when(flag == "t", F.col("mean_revenue"))).over(w)
    has_t = F.max(F.when(flag == "t", F.lit(1))).over(w)
    verdict = (F.when(has_f.isNull() | has_t.isNull(), F.lit(None).cast("string"))
               .when(mean_f > mean_t, F.lit(VERIFIED_MORE))
               .otherwise(F.lit(VERIFIED_LESS_OR_EQUAL)))
    return means.select("city", "host_identity_verified", "mean_revenue", "n",
                        verdict.alias("verdict"))


def verification_booking(clean: DataFrame) -> DataFrame:
    return group_means(clean, ["city", "host_identity_verified"],
                       {"mean_booking_rate": "booking_rate"}).select(
        "city", "host_identity_verified", "mean_booking_rate", "n")


def superhost_booking(clean: DataFrame) -> DataFrame:
    return group_means(clean, ["city", "host_is_superhost"],
                       {"mean_booking_rate": "booking_rate"}).select(
        "city", "host_is_superhost", "mean_booking_rate", "n")


def capacity_effect(clean: DataFrame) -> DataFrame:
    return group_means(clean, ["city", "accommodates"],
                       {"mean_booking_rate": "booking_rate", "mean_revenue": "revenue"})


def room_type_effect(clean: DataFrame) -> DataFrame:
    return group_means(clean, ["city", "room_type"],
                       {"mean_booking_rate": "booking_rate", "mean_revenue": "revenue"})


def response_time_counts(clean: DataFrame) -> DataFrame:
    """Listings per host response time label (the fill label included)."""
    return (clean.where(F.col("host_response_time").isNotNull())
            .groupBy("city", "host_response_time").agg(F.count(F.lit(1)).alias("n")))


def rating_vs_revenue(clean: DataFrame) -> DataFrame:
    return clean.select("city", "id", "review_scores_rating", "revenue")


def rating_vs_booking(clean: DataFrame) -> DataFrame:
    return clean.select("city", "id", "review_scores_rating", "booking_rate")
