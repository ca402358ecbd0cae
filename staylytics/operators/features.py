"""Feature engineering for the per-city regression models.

Everything here is column expressions plus small per-city statistics joined
back on ``city`` (one row per city, so adaptive execution broadcasts it once
measured small).  Splits and folds come from a hash of the key, so they do
not depend on partitioning, order or how many executors ran the job.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.sqltext import ident, inline_structs, text
from staylytics.operators.ranking import long_value_counts, top_k
from staylytics.schemas import MODEL_FEATURES, TARGETS

SPLIT_SEED = "2022"
TRAIN_SHARE = 0.7
# Vocabulary sizes of the top-N indicator encodings.
TOP_N_VOCABULARY = {"host_location": 5, "host_neighbourhood": 10, "property_type": 5,
                    "bathrooms_text": 7, "neighbourhood": 5}
# Label columns one-hot encoded with the first sorted level dropped.
DUMMY_COLUMNS = ["host_response_time", "host_is_superhost", "host_verifications",
                 "host_identity_verified", "room_type", "has_availability", "instant_bookable"]


def model_rows(clean: DataFrame, features: list[str] = MODEL_FEATURES,
               targets: list[str] = TARGETS) -> DataFrame:
    """(city, id, features..., targets...) for rows where all of them are present."""
    cols = [*features, *targets]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return clean.where(cond).select("city", "id", *cols)


def key_hash(salt: str, key: Column) -> Column:
    """First 8 hex digits of md5(salt + key) as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8), 16, 10).cast("long")


def with_split(rows: DataFrame, seed: str = SPLIT_SEED) -> DataFrame:
    """Rows with in_train (about 70%), and for training rows fold (0-4) and fold3 (0-2).

    A narrow projection: the split is a function of (city, id) alone.
    """
    key = F.concat(F.col("city"), F.lit(":"), F.col("id").cast("string"))
    in_train = key_hash(f"{seed}:split:", key) < F.lit(TRAIN_SHARE * 2 ** 32)
    h = key_hash(f"{seed}:fold:", key)
    return rows.select("*", in_train.alias("in_train"),
                       F.when(in_train, (h % 5).cast("int")).alias("fold"),
                       F.when(in_train, (h % 3).cast("int")).alias("fold3"))


def split_folds(rows: DataFrame, seed: str = SPLIT_SEED) -> DataFrame:
    """(city, id, in_train, fold, fold3) per model row."""
    return with_split(rows, seed).select("city", "id", "in_train", "fold", "fold3")


def fit_scaler(rows: DataFrame, features: list[str] = MODEL_FEATURES,
               group_by: tuple[str, ...] = ("city",)) -> DataFrame:
    """Per group: mean and population deviation of each feature (1 for a constant feature)."""
    return rows.groupBy(*group_by).agg(
        *[F.avg(c).alias(f"{c}__mean") for c in features],
        *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(1.0).alias(f"{c}__sd")
          for c in features])


def apply_scaler(rows: DataFrame, scaler: DataFrame, features: list[str] = MODEL_FEATURES,
                 group_by: tuple[str, ...] = ("city",)) -> DataFrame:
    """Replace each feature by (x - mean) / sd using the group's fitted statistics."""
    joined = rows.join(scaler, list(group_by), "left")
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, *[((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd")).alias(c)
                                  for c in features])


def standard_scale(split_rows: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Scale all rows with statistics of the city's training rows."""
    scaler = fit_scaler(split_rows.where(F.col("in_train")), features)
    return apply_scaler(split_rows, scaler, features)


def monomials(features: list[str], degree: int) -> list[tuple[str, tuple[int, ...]]]:
    """(name, feature indices) of every monomial of total degree 1..degree.

    Names list factors in feature order joined by '*', a repeated factor as
    name^k, e.g. 'price^2*beds'.
    """
    out = []
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(features)), d):
            parts = []
            for i in sorted(set(combo)):
                k = combo.count(i)
                parts.append(features[i] if k == 1 else f"{features[i]}^{k}")
            out.append(("*".join(parts), combo))
    return out


def monomial_sql(features: list[str], degree: int) -> list[tuple[str, str]]:
    """(name, SQL product) per monomial."""
    return [(name, " * ".join(ident(features[i]) for i in combo))
            for name, combo in monomials(features, degree)]


def polynomial_features(scaled: DataFrame, degree: int = 2,
                        features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Long (city, id, term, value) for every monomial up to ``degree``."""
    terms = inline_structs([[(text(name), "term"), (expr, "value")]
                            for name, expr in monomial_sql(features, degree)])
    return scaled.select("city", "id", F.expr(terms))


def fit_top_n_vocabulary(clean: DataFrame, sizes: dict[str, int] = TOP_N_VOCABULARY) -> DataFrame:
    """Per city and column: the most frequent labels, (city, column_name, rank, label)."""
    counts = long_value_counts(clean, ["city"], list(sizes), keep_null=False)
    k_of = F.create_map(*[x for c, k in sizes.items() for x in (F.lit(c), F.lit(k))])
    ranked = top_k(counts, ["city", "column_name"], [F.col("n").desc(), F.col("value").asc()],
                   max(sizes.values()))
    return (ranked.where(F.col("rank") <= k_of[F.col("column_name")])
            .select("city", "column_name", "rank", F.col("value").alias("label")))


def top_n_indicator_names(sizes: dict[str, int] = TOP_N_VOCABULARY) -> list[str]:
    return [f"{c}_top{r}" for c, k in sizes.items() for r in range(1, k + 1)]


def apply_top_n_indicators(clean: DataFrame, vocabulary: DataFrame,
                           sizes: dict[str, int] = TOP_N_VOCABULARY) -> DataFrame:
    """0/1 column {column}_top{r}: the listing's value equals the city's r-th label."""
    slots = [(c, r) for c, k in sizes.items() for r in range(1, k + 1)]
    wide = vocabulary.groupBy("city").agg(*[
        F.expr(f"max(CASE WHEN column_name = {text(c)} AND rank = {r} THEN label END)").alias(f"_lab_{j}")
        for j, (c, r) in enumerate(slots)])
    joined = clean.join(wide, "city", "left")
    return joined.selectExpr(
        "city", "id",
        *[f"coalesce(CAST({ident(c)} = _lab_{j} AS INT), 0) AS {ident(f'{c}_top{r}')}"
          for j, (c, r) in enumerate(slots)])


def fit_dummy_levels(clean: DataFrame, columns: list[str] = DUMMY_COLUMNS) -> DataFrame:
    """Per city and column: distinct non-null values sorted by code point, first dropped."""
    values = long_value_counts(clean, ["city"], columns, keep_null=False)
    dropped = values.groupBy("city", "column_name").agg(F.min("value").alias("_first"))
    return (values.join(dropped, ["city", "column_name"]).where(F.col("value") > F.col("_first"))
            .select("city", "column_name", F.col("value").alias("level")))


def apply_dummies(clean: DataFrame, levels: DataFrame, columns: list[str] = DUMMY_COLUMNS) -> DataFrame:
    """Long one-hot rows (city, id, column_name, level, value)."""
    pairs = inline_structs([[(text(c), "column_name"), (ident(c), "v")] for c in columns])
    long = clean.select("city", "id", F.expr(pairs))
    joined = long.join(levels, ["city", "column_name"])
    return joined.select("city", "id", "column_name", "level",
                         F.coalesce((F.col("v") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def encode_levels(clean: DataFrame, levels: DataFrame, columns: list[str] = DUMMY_COLUMNS) -> DataFrame:
    """One row per listing with its city's levels in ``names`` and their 0/1 values in ``marks``, in the same order."""
    known = levels.groupBy("city").agg(F.sort_array(F.collect_set(F.struct("column_name", "level"))).alias("_levels"))
    own = "map(" + ", ".join(f"{text(c)}, {ident(c)}" for c in columns) + ")"
    return clean.join(known, "city", "left").selectExpr(
        "city", "id", "transform(coalesce(_levels, array()), l -> concat(l.column_name, '_', l.level)) AS names",
        f"transform(coalesce(_levels, array()), l -> if({own}[l.column_name] <=> l.level, 1, 0)) AS marks")
