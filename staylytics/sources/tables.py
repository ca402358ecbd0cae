"""Read the raw Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` and conform it to its fixed schema.

    Columns are selected by name and cast to the declared types, so extra or
    reordered columns in the files do not matter; the Parquet scan still
    prunes to the columns a query uses.
    """
    schema = TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(root, name))
    if schema is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
