"""Every version of a listing, from its repeated scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.sqltext import ident, text


def listing_versions(listings: DataFrame) -> DataFrame:
    """One row per version of a (city, id), with the period in which it held.

    A version starts where any column but ``scraped_at`` differs from the
    scrape before; ``changed`` names those columns and ``scrapes`` counts the
    scrapes that found the version.  Repeated rows count once.
    """
    key = ["city", "id"]
    columns = [c for c in listings.columns if c not in (*key, "scraped_at")]
    in_time = Window.partitionBy(*key).orderBy("scraped_at")
    scrapes = listings.dropDuplicates([*key, "scraped_at"]).withColumn(
        "_before", F.lag(F.struct(*columns)).over(in_time))
    differs = ", ".join(f"if({ident(c)} <=> _before.{ident(c)}, NULL, {text(c)})" for c in sorted(columns))
    compared = scrapes.withColumn("_changed", F.expr(
        f"if(_before IS NULL, NULL, concat_ws(',', {differs}))")).drop("_before")
    starts = F.col("_changed").isNull() | (F.col("_changed") != "")
    numbered = compared.withColumn("version", F.sum(starts.cast("int")).over(in_time).cast("int"))
    counted = numbered.withColumn("scrapes", F.count("*").over(Window.partitionBy(*key, "version")))
    ends = F.lead("scraped_at").over(in_time)
    return (counted.where(starts).withColumn("valid_to", ends).select(
        *key, "version", F.col("scraped_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "scrapes", F.col("_changed").alias("changed"), *columns))
