"""End-to-end market jobs: building the cleaned table, and insights over it.

All outputs live under one store folder (see
:func:`staylytics.session.workspace_dir`), partitioned by city and written
with dynamic partition overwrite, so a run for some cities replaces exactly
their partitions and a rerun after a failure converges to the same tables.
Intermediate tables read by several consumers are checkpointed to the shared
checkpoint folder, which also cuts lineage for recovery after lost executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.functions.sqltext import ident
from staylytics.operators import insights as ins
from staylytics.operators import validation as val
from staylytics.operators.calendar import store_rollup
from staylytics.operators.listings import clean_listings as clean_operator
from staylytics.plans import inputs
from staylytics.schemas import CLEAN_SCHEMA
from staylytics.session import ensure_checkpoint_dir, workspace_dir
from staylytics.sources import catalog

# Store folders, relative to the store root.
CLEANED, QUARANTINE_CAL, QUARANTINE_LST = "cleaned", "quarantine_calendar", "quarantine_listings"
REJECT_COUNTS = "quarantine_counts"
INSIGHTS, STATISTICS = "insights", "statistics"


def store_path(spark: SparkSession, root: str, name: str) -> str:
    return f"{workspace_dir(spark, root)}/{name}"


def stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there.

    Tables whose partitions are replaced one by one have no ``_SUCCESS`` file,
    so any partition or data file counts; those appear only once they are complete.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/[!._]*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def write_by_city(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite only the city partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("city").format(fmt).save(path))


def save_state(state: DataFrame, path: str) -> DataFrame:
    """Store what was fitted per city, in place of that of earlier runs, and read it back.

    Later runs can apply the stored state to new rows without fitting again.
    """
    write_by_city(state, path)
    return state.sparkSession.read.schema(state.schema).parquet(path).select(state.columns)


def quarantine(rejected: DataFrame, markets: DataFrame, path: str) -> DataFrame:
    """Store the rejected rows, each with its ``reason``, in place of all earlier ones of ``markets``; returns the stored table.

    Every market gets a row without a reason, so that one whose rows are all
    sound by now loses its old rejects too.
    """
    write_by_city(rejected.unionByName(markets.select("city").distinct(), allowMissingColumns=True), path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path).where("reason IS NOT NULL").select(rejected.columns)


def count_rejects(rejected: DataFrame) -> DataFrame:
    """Rejected rows per city and reason."""
    return rejected.groupBy("city", "reason").agg(F.count("*").alias("rejected"))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# ---------------------------------------------------------------------------
# ETL


def etl_markets(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose catalog lists both a listings and a calendar file and that have listings rows."""
    pages = inputs.raw(spark, root, "source_pages")
    resolved = catalog.buildable_markets(catalog.resolve_sources(catalog.parse_urls(catalog.extract_links(pages))))
    have_rows = inputs.raw(spark, root, "listings").select("city").distinct()
    return resolved.select("city").join(have_rows, "city", "left_semi")


def run_market_etl(spark: SparkSession, root: str, cities: list[str] | None = None,
                   fmt: str = "parquet", clean: DataFrame | None = None) -> str:
    """Resolve, read, validate, clean and write each market; returns the cleaned table's path.

    ``clean`` is the cleaned table of all markets, where the caller has it already.
    """
    markets = etl_markets(spark, root)
    if cities is not None:
        markets = markets.where(F.col("city").isin(cities))
    # A join would shuffle the whole calendar by city.
    names = [row.city for row in markets.distinct().collect()]
    listings, calendar = (inputs.raw(spark, root, name).where(F.col("city").isin(names)) for name in ("listings", "calendar"))
    quarantine(val.validate_calendar(calendar, listings), markets, store_path(spark, root, QUARANTINE_CAL))
    quarantine(val.validate_listings(listings), markets, store_path(spark, root, QUARANTINE_LST))
    if clean is None:
        cleaned = clean_operator(listings, store_rollup(calendar))
    else:
        cleaned = clean.where(F.col("city").isin(names))
    path = store_path(spark, root, CLEANED)
    write_by_city(cleaned, path, fmt)
    return path


def load_market(spark: SparkSession, root: str, city: str | None = None, fmt: str = "parquet",
                reader: Callable[[str | None], DataFrame] | None = None) -> DataFrame:
    """A market's stored cleaned table (all markets when ``city`` is None).

    A caller-supplied ``reader`` replaces the storage read; its rows are
    returned as they are.  An unknown or unbuilt city gives no rows.
    """
    if reader is not None:
        return reader(city)
    path = store_path(spark, root, CLEANED)
    if not stored(spark, path):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    df = spark.read.format(fmt).load(path)
    if city is not None:
        df = df.where(F.col("city") == city)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields])


def market_etl(spark: SparkSession, root: str) -> DataFrame:
    """Build every market's cleaned listings and return the written table."""
    run_market_etl(spark, root)
    return load_market(spark, root).join(etl_markets(spark, root), "city", "left_semi")


def load_market_default(spark: SparkSession, root: str) -> DataFrame:
    """The largest stored market's cleaned rows (building the store first if needed)."""
    if not stored(spark, store_path(spark, root, CLEANED)):
        run_market_etl(spark, root)
    markets = load_market(spark, root)
    top = markets.groupBy("city").count().orderBy(F.col("count").desc(), F.col("city")).limit(1)
    return markets.join(top.select("city"), "city", "left_semi")


# ---------------------------------------------------------------------------
# Insights


INSIGHT_KEYS: dict[str, list[str]] = {
    "top_property_types_revenue": ["rank"],
    "verification_revenue": ["host_identity_verified"],
    "top_neighbourhoods_revenue": ["rank"],
    "top_neighbourhoods_booking": ["rank"],
    "capacity_effect": ["accommodates"],
    "top_property_types_booking": ["rank"],
    "superhost_booking": ["host_is_superhost"],
    "top_host_locations_price": ["rank"],
    "room_type_effect": ["room_type"],
    "rating_vs_revenue": ["id"],
    "response_time_counts": ["host_response_time"],
    "response_rate_distribution": ["kind", "idx"],
    "describe_listings": ["column_name"],
}


def to_long_insight(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """(city, insight, label, measure, value, note): one row per output cell."""
    label = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    cells = []
    for field in df.schema.fields:
        if field.name in keys or field.name == "city":
            continue
        numeric = isinstance(field.dataType, T.NumericType)
        cells.append(f"struct('{field.name}' AS measure, "
                     f"{'CAST(' + ident(field.name) + ' AS DOUBLE)' if numeric else 'CAST(NULL AS DOUBLE)'} AS value, "
                     f"{'CAST(NULL AS STRING)' if numeric else 'CAST(' + ident(field.name) + ' AS STRING)'} AS note)")
    return df.select("city", F.lit(name).alias("insight"), label.alias("label"),
                     F.expr(f"inline(array({', '.join(cells)}))"))


def insight_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The twelve insights plus the summary statistics, all from one cleaned table."""
    from staylytics.operators.distributions import density_curve, histogram
    from staylytics.operators.profiling import describe
    from staylytics.schemas import CLEAN_NUMERIC
    rate = clean.select("city", F.lit("host_response_rate").alias("series"),
                        F.col("host_response_rate").alias("v"))
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    distribution = histogram(rate, {"host_response_rate": 10}).select(
        "city", F.lit("bin").alias("kind"), F.col("bin").alias("idx"), "lower", "upper", "n",
        null_d.alias("x"), null_d.alias("density")).unionByName(
        density_curve(rate, 200).select(
            "city", F.lit("point").alias("kind"), F.col("point").alias("idx"), null_d.alias("lower"),
            null_d.alias("upper"), null_l.alias("n"), "x", "density"))
    return {
        "top_property_types_revenue": ins.top_property_types_revenue(clean),
        "verification_revenue": ins.verification_revenue(clean),
        "top_neighbourhoods_revenue": ins.top_neighbourhoods_revenue(clean),
        "top_neighbourhoods_booking": ins.top_neighbourhoods_booking(clean),
        "capacity_effect": ins.capacity_effect(clean),
        "top_property_types_booking": ins.top_property_types_booking(clean),
        "superhost_booking": ins.superhost_booking(clean),
        "top_host_locations_price": ins.top_host_locations_price(clean),
        "room_type_effect": ins.room_type_effect(clean),
        "rating_vs_revenue": ins.rating_vs_revenue(clean),
        "response_time_counts": ins.response_time_counts(clean),
        "response_rate_distribution": distribution,
        "describe_listings": describe(clean, CLEAN_NUMERIC),
    }


def run_market_insights(spark: SparkSession, root: str, cities: list[str] | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Compute and store insight rows and statistics of the given cities (all by default); returns their insights.

    ``clean`` is the cleaned table of all markets, where the caller has it already.
    """
    clean = inputs.clean(spark, root) if clean is None else clean
    clean = _checkpoint(clean if cities is None else clean.where(F.col("city").isin(cities)))
    tables = insight_tables(clean)
    # The quartiles are the dear part: store them first and reuse what was stored.
    done = clean.select("city").distinct()
    statistics = store_path(spark, root, STATISTICS)
    write_by_city(tables["describe_listings"], statistics)
    saved = spark.read.schema(tables["describe_listings"].schema).parquet(statistics)
    tables["describe_listings"] = saved.join(done, "city", "left_semi").select(tables["describe_listings"].columns)
    long = None
    for name, df in tables.items():
        part = to_long_insight(name, df, INSIGHT_KEYS[name])
        long = part if long is None else long.unionByName(part)
    path = store_path(spark, root, INSIGHTS)
    write_by_city(long, path)
    return spark.read.schema(long.schema).parquet(path).join(done, "city", "left_semi")


def load_insights(spark: SparkSession, root: str) -> DataFrame:
    """The stored insights of all markets; they are computed first where none were stored yet."""
    path = store_path(spark, root, INSIGHTS)
    return spark.read.parquet(path) if stored(spark, path) else run_market_insights(spark, root)


def market_insights(spark: SparkSession, root: str) -> DataFrame:
    """Insights and summary statistics of every city, in one long table."""
    return run_market_insights(spark, root).select("city", "insight", "label", "measure", "value", "note")
