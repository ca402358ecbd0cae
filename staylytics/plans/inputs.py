"""Shared inputs of the query plans, built lazily from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators.calendar import latest_nights, rollup_nights, store_rollup
from staylytics.operators.features import model_rows, with_split
from staylytics.operators.listings import clean_listings, current_listings
from staylytics.session import ensure_checkpoint_dir
from staylytics.sources.tables import read_table


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def nights(spark: SparkSession, root: str) -> DataFrame:
    """Parsed calendar nights, latest scrape of each night."""
    return latest_nights(raw(spark, root, "calendar"))


def rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup_nights(nights(spark, root))


def current(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings reduced to the latest scrape per (city, id)."""
    return current_listings(raw(spark, root, "listings"))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, imputed per-listing table.

    The rollup is stored first: both the fill values and the rows that they
    fill are made from it, and would each sort the whole calendar again.
    """
    return clean_listings(raw(spark, root, "listings"), store_rollup(raw(spark, root, "calendar")))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with their split, stored once for all steps that fit on them or score them."""
    ensure_checkpoint_dir(spark)
    return with_split(model_rows(clean(spark, root))).checkpoint()
