"""Spark session and shared storage locations."""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes, which is also where small
# per-city tables get broadcast (only when they are measured to be small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Skip recording the Python call site of every Column call (error context
    # only); it makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "staylytics",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is read from the session.  Only when nothing is configured (a
    local test session) is a fresh scratch folder created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="staylytics-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextlib.contextmanager
def read_in_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Split the files that jobs inside the block read into at least ``parts`` tasks, where their size allows it."""
    name = "spark.sql.files.minPartitionNum"
    usual = spark.conf.get(name, None)
    spark.conf.set(name, str(max(parts, int(usual or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, usual)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the table instead of repeating the work behind it,
    and a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def workspace_dir(spark: SparkSession, data_root: str) -> str:
    """Folder for the tables and models that jobs over ``data_root`` write.

    Defaults to a subfolder of the shared checkpoint folder, keyed by the input
    folder so that stores built from different inputs never mix.  Set
    ``staylytics.store.dir`` to choose another shared location.
    """
    base = spark.conf.get("staylytics.store.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(data_root.rstrip('/').encode("utf-8")).hexdigest()[:12]
    return base.rstrip("/") + "/staylytics-store/" + tag
