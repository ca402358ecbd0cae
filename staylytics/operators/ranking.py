"""Group means, value counts and per-group top-k.

Top-k keeps the first ``k`` rows of each group by a total order (measure
descending, then label ascending), so results never depend on how ties
happen to be scanned.  The rank window runs over already-aggregated rows
(one per label), and Spark applies the ``rank <= k`` limit inside each
partition before the window's shuffle, so only k rows per group move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.sqltext import ident, inline_structs, text


def top_k(df: DataFrame, group_by: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows per group under ``order``; number them 1..k."""
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def group_means(df: DataFrame, group_by: list[str], measures: dict[str, str],
                drop_null_keys: bool = True) -> DataFrame:
    """Mean of each measure per group plus the row count ``n``.

    ``measures`` maps output name to input column.  Rows with a null key are
    dropped first, as a labelled chart would drop them.
    """
    if drop_null_keys:
        for key in group_by:
            df = df.where(F.col(key).isNotNull())
    return df.groupBy(*group_by).agg(
        *[F.avg(src).alias(out) for out, src in measures.items()],
        F.count(F.lit(1)).alias("n"))


def top_groups_by_mean(df: DataFrame, label: str, measure: str, k: int = 5,
                       partition_by: tuple[str, ...] = ("city",)) -> DataFrame:
    """The ``k`` labels with the highest mean ``measure`` per partition, ties by label."""
    means = group_means(df, [*partition_by, label], {"mean": measure})
    ranked = top_k(means, list(partition_by), [F.col("mean").desc(), F.col(label).asc()], k)
    return ranked.select(*partition_by, "rank", label, "mean", "n")


def value_counts(df: DataFrame, group_by: list[str], column: str,
                 keep_null: bool = False) -> DataFrame:
    """Rows per value of ``column`` within each group; null is a value only if asked."""
    if not keep_null:
        df = df.where(F.col(column).isNotNull())
    return df.groupBy(*group_by, column).agg(F.count(F.lit(1)).alias("n"))


def long_value_counts(df: DataFrame, group_by: list[str], columns: list[str],
                      keep_null: bool = False) -> DataFrame:
    """Value counts of several text columns in one pass, as (column_name, value, n).

    Each row is unpivoted into one (column_name, value) pair per column and
    counted by a single aggregate, so the table is scanned once whatever the
    number of columns.
    """
    pairs = inline_structs([[(text(c), "column_name"), (f"CAST({ident(c)} AS STRING)", "value")]
                            for c in columns])
    long = df.select(*group_by, F.expr(pairs))
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*group_by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
