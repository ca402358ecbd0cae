"""Fill missing values per group: group means, group modes and fixed labels.

Fill values are one aggregate with one row per group (partial aggregation
first, so a hot group costs no more than any other), joined back on the
group key.  Adaptive execution broadcasts that small side once its measured
size is under the broadcast threshold and keeps a shuffle join otherwise,
so no unchecked broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.sqltext import ident, text


def fill_by_group(df: DataFrame, group_by: list[str], means: list[str] = (),
                  modes: list[str] = (), constants: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls: ``means`` by the group mean, ``modes`` by the group's most
    frequent value (ties to the smallest), ``constants`` by fixed text.

    A column that is null on every row of a group stays null there.
    """
    means, modes, constants = list(means), list(modes), dict(constants or {})
    if means or modes:
        stats = df.groupBy(*group_by).agg(
            *[F.expr(f"avg({ident(c)})").alias(f"_mean_{i}") for i, c in enumerate(means)],
            *[F.expr(f"mode({ident(c)}, true)").alias(f"_mode_{i}") for i, c in enumerate(modes)])
        source = df.join(stats, group_by, "left")
    else:
        source = df
    exprs = []
    for c in df.columns:
        if c in means:
            exprs.append(f"coalesce({ident(c)}, _mean_{means.index(c)}) AS {ident(c)}")
        elif c in modes:
            exprs.append(f"coalesce({ident(c)}, _mode_{modes.index(c)}) AS {ident(c)}")
        elif c in constants:
            exprs.append(f"coalesce({ident(c)}, {text(constants[c])}) AS {ident(c)}")
        else:
            exprs.append(ident(c))
    return source.selectExpr(*exprs)


def fill_means(df: DataFrame, columns: list[str], group_by: list[str]) -> DataFrame:
    return fill_by_group(df, group_by, means=columns)


def fill_modes(df: DataFrame, columns: list[str], group_by: list[str]) -> DataFrame:
    return fill_by_group(df, group_by, modes=columns)


def fill_constants(df: DataFrame, values: dict[str, str]) -> DataFrame:
    return fill_by_group(df, [], constants=values)
