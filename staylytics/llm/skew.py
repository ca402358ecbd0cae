"""Joins on keys of which a few may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with over this share of the joined rows is dealt out to ``PARTS`` tasks.
HOT_SHARE, PARTS = 0.001, 64


def join_counted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to the stored table ``keys``, which has each ``key`` once and in ``n`` how many rows it has.

    Fewer than ``1 / HOT_SHARE`` keys can hold more than that share of the
    rows, so the list of these is small whatever the data, and every task gets
    it.  Their rows are dealt out by a hash of all columns, and the keys repeated for each part.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = keys.where(F.col("n") > HOT_SHARE * total).select(key, F.lit(True).alias("hot"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "part", F.when(F.col("hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")).otherwise(0)).drop("hot")
    last = F.when(F.col("n") > HOT_SHARE * total, PARTS - 1).otherwise(0)
    spread = keys.withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    return dealt.join(spread, [key, "part"]).drop("part", "n")
