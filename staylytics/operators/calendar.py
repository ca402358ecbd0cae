"""Calendar operators: latest scrape per night, per-listing rollup, nightly revenue.

The calendar is the large fact table (hundreds of nights per listing), so the
plans here are shaped for it: parsing is narrow, the only shuffle is one hash
exchange on (city, listing_id), and the dedupe window and the rollup
aggregate both reuse that partitioning.  (city, listing_id) is fine grained,
so a market holding a third of all rows still spreads over every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.calendar_labels import month_label, month_start, weekday_name, weekday_order
from staylytics.functions.parsing import parse_flag, parse_iso_date, parse_money
from staylytics.functions.sqltext import ident
from staylytics.session import ensure_checkpoint_dir, read_in_parts

NIGHT_COLUMNS = ["city", "listing_id", "date", "available", "price", "adjusted_price",
                 "minimum_nights", "maximum_nights", "scraped_at"]

#: Calendar rows that one task sorts at most, about.
TASK_ROWS = 1_000_000
#: Calendar rows that one task reads and deals out to those, about.
READ_ROWS = 4_000_000


def parse_nights(raw: DataFrame) -> DataFrame:
    """Parse raw calendar rows; rows whose date is not a real YYYY-MM-DD date are dropped.

    The text is the dear part, so none is read twice: dates that pass the
    filter only need a cast, and an adjusted price written like the price is the same amount.
    """
    adjusted = F.when(F.col("adjusted_price") == F.col("_written"), F.col("price")).otherwise(parse_money("adjusted_price"))
    return (raw
            .where(parse_iso_date("date").isNotNull())
            .select(
                F.col("city"), F.col("listing_id"),
                F.col("date").try_cast("date").alias("date"),
                parse_flag("available").alias("available"),
                parse_money("price").alias("price"), F.col("price").alias("_written"),
                F.col("adjusted_price"),
                F.col("minimum_nights"), F.col("maximum_nights"), F.col("scraped_at"))
            .withColumn("adjusted_price", adjusted)
            .drop("_written"))


def tasks_for(rows: DataFrame) -> list[int]:
    """How many tasks ``rows`` should be dealt out to, if one task would be too large; else empty.

    The memory of a task then stays the same however long the calendar gets.
    Without a stated number, Spark would join partitions by their compressed
    size, and nights compress to a tenth of what it takes to sort them.
    """
    tasks = math.ceil(rows.count() / TASK_ROWS)
    return [max(tasks, rows.sparkSession.sparkContext.defaultParallelism)] if tasks > 1 else []


def keep_latest_versions(parsed: DataFrame, key: list[str], ts: str = "scraped_at",
                         cluster_by: list[str] | None = None, tasks: Sequence[int] = ()) -> DataFrame:
    """Rows carrying the greatest ``ts`` of their ``key``; exact repeats count once.

    Distinct rows that share the greatest ``ts`` all remain.  ``cluster_by``
    (part of ``key``) picks the shuffle key so later operators grouped on
    it need no second exchange.  One sort serves everything: it puts the latest
    rows of a key first and exact repeats next to each other.  It is fastest if
    ``key`` begins with a number that tells most keys apart.
    """
    others = [c for c in parsed.columns if c not in (*key, ts)]
    order = Window.partitionBy(*key).orderBy(F.col(ts).desc(), *others)
    before = {c: f"_before_{i}" for i, c in enumerate([ts, *others])}
    repeated = " AND ".join(f"{ident(c)} <=> {b}" for c, b in before.items())
    return (parsed
            .repartition(*tasks, *(cluster_by or key))
            .select("*", F.first(ts).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_latest"),
                    *[F.lag(c).over(order).alias(b) for c, b in before.items()])
            .where(f"{ident(ts)} = _latest AND NOT ({repeated})")
            .select(parsed.columns))


def newest_nights(parsed: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Parsed rows from the latest scrape of each listing night; ``tasks`` as from :func:`tasks_for`."""
    nights = keep_latest_versions(parsed, ["listing_id", "date", "city"], cluster_by=["city", "listing_id"], tasks=tasks)
    return nights.select(*NIGHT_COLUMNS)


def latest_nights(raw_calendar: DataFrame) -> DataFrame:
    """One parsed row per listing night, from the latest scrape of that night."""
    return newest_nights(parse_nights(raw_calendar), tasks_for(raw_calendar))


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("double"))


def rollup_nights(nights: DataFrame) -> DataFrame:
    """Per (city, listing_id): nights, mean price, revenue, booking rate, non-zero price mean and spread.

    A missing price or availability counts as 0.  'Booking' counts open
    nights ('t'), as the source data defines availability.  Both price
    aggregates share one pass: ``nullif(price, 0)`` drops zero and missing
    prices for the non-zero statistics.
    """
    p = _zero_if_null("price")
    a = F.coalesce(F.col("available"), F.lit(0)).cast("double")
    nonzero = F.nullif(p, F.lit(0.0))
    return (nights
            .groupBy("city", "listing_id")
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.avg(p).alias("price"),
                 F.avg(p * a).alias("revenue"),
                 (F.avg(a) * 100).alias("booking_rate"),
                 F.avg(nonzero).alias("price_avg"),
                 F.stddev_samp(nonzero).alias("price_std")))


def calendar_rollup(raw_calendar: DataFrame) -> DataFrame:
    return rollup_nights(latest_nights(raw_calendar))


def store_rollup(raw_calendar: DataFrame) -> DataFrame:
    """:func:`calendar_rollup`, stored for all steps that read it.

    A task holds the rows that it deals out to many others.  The calendar is
    packed so tightly that a part of the usual file size would have too many
    rows for its memory, and all of them would go to disk once more.
    """
    ensure_checkpoint_dir(raw_calendar.sparkSession)
    tasks = tasks_for(raw_calendar)
    with read_in_parts(raw_calendar.sparkSession, math.ceil(sum(tasks) * TASK_ROWS / READ_ROWS)):
        return rollup_nights(newest_nights(parse_nights(raw_calendar), tasks)).checkpoint()


def nightly_revenue(nights: DataFrame) -> DataFrame:
    """Per night: revenue (price * available, nulls as 0) and its weekday and month labels."""
    d = F.col("date")
    return nights.select(
        "city", "listing_id", "date",
        (_zero_if_null("price") * F.coalesce(F.col("available"), F.lit(0)).cast("double")).alias("revenue"),
        weekday_name(d).alias("weekday"), weekday_order(d).alias("weekday_order"),
        month_label(d).alias("month_label"), month_start(d).alias("month_start"))
