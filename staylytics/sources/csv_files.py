"""Read raw scrapes delivered as CSV files, plain or gzipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from staylytics.schemas import CALENDAR_SCHEMA, LISTINGS_SCHEMA

# Spellings of a missing value in delivered files.
MISSING = ["", "N/A", "NA", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>"]


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, multiline: bool) -> DataFrame:
    """Read the files at ``path`` by the names in their common header line.

    Columns may stand in any order; extra ones are ignored and absent ones are
    null, as is every field that spells a missing value or doesn't fit its
    type.  ``multiline`` allows line breaks inside quoted fields; each file is
    then read by one task.  Files whose header lines differ are refused: read
    them one by one and unite the results.
    """
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=multiline, inferSchema=False, enforceSchema=False)
    present = set(raw.columns)

    def field(f: T.StructField):
        if f.name not in present:
            return F.lit(None).cast(f.dataType).alias(f.name)
        text = F.when(~F.col(f"`{f.name}`").isin(MISSING), F.col(f"`{f.name}`"))
        return text.try_cast(f.dataType).alias(f.name)
    return raw.select([field(f) for f in schema.fields])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw listings; descriptions may hold line breaks."""
    return read_csv_by_name(spark, path, LISTINGS_SCHEMA, multiline=True)


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw calendar nights, one per line."""
    return read_csv_by_name(spark, path, CALENDAR_SCHEMA, multiline=False)


def ingest_csv(rows: DataFrame, table: str) -> DataFrame:
    """Write rows read from CSV as a new columnar ``table`` once, for all later reads, and return it."""
    rows.write.parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)
