"""The append-only log of model test metrics: append runs, read the latest per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.schemas import MODEL_METRICS_SCHEMA


def normalise_target(c) -> F.Column:
    """'Revenue' -> 'revenue', ' booking rate' -> 'booking_rate'."""
    return F.replace(F.lower(F.btrim(c, F.lit(" \t\r\n"))), F.lit(" "), F.lit("_"))


def latest_metrics(log: DataFrame) -> DataFrame:
    """Per (city, normalised target): the newest line (ties to the larger run_id) and run count.

    Repeated lines carry the same run_id, so they count once.
    """
    t = log.withColumn("target", normalise_target(F.col("target")))
    order = F.struct("logged_at", "run_id")
    best = t.groupBy("city", "target").agg(
        F.max_by(F.struct("run_id", "mae", "rmse", "r2", "logged_at"), order).alias("_b"),
        F.count_distinct("run_id").alias("runs"))
    return best.select("city", "target", "_b.run_id", "_b.mae", "_b.rmse", "_b.r2", "_b.logged_at",
                       "runs")


def append_metrics(metrics: DataFrame, path: str) -> None:
    """Append metric lines (the log schema's columns) to the log at ``path``."""
    cols = [f.name for f in MODEL_METRICS_SCHEMA.fields]
    metrics.select(*[F.col(c).cast(MODEL_METRICS_SCHEMA[c].dataType) for c in cols]) \
        .write.mode("append").parquet(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_METRICS_SCHEMA).parquet(path)
