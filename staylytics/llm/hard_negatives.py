"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's own positives.

The vectors are dealt into blocks of bounded size, each with a cover tree of
its own.  Every anchor asks every tree, and the first answers of all blocks
make the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from staylytics.llm import cover_tree
from staylytics.llm.storage import materialise

#: Vectors of one tree, and anchors that one task looks up in it.
BLOCK_ROWS, CHUNK_ANCHORS = 4_096, 1_024


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    tree = cover_tree.to_row(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()))
    return tree.assign(block=rows["block"].iloc[0])


def _look_up(search, columns: list[str]):
    """Run ``search`` for every anchor of a chunk in the tree of a block."""
    def run(trees: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(trees) and len(anchors):
            tree = cover_tree.from_row(trees.iloc[0])
            queries = np.stack(anchors["vector"].to_numpy())
            for anchor, query, lower, upper in zip(anchors.itertuples(), queries, *tree.bounds(queries)):
                found += search(tree, anchor, query, lower, upper)
        return pd.DataFrame(found, columns=columns)
    return run


def _positives(most: int):
    def search(tree, anchor, query, lower, upper) -> list[tuple]:
        """The best vectors of the anchor's own label."""
        wanted = (tree.labels == anchor.label) & (tree.ids != anchor.anchor_id)
        (ids, scores), = tree.best(query, wanted, np.array([-np.inf]), np.array([np.inf]), most, lower, upper)
        return [(anchor.anchor_id, i, s) for i, s in zip(ids, scores.astype(np.int64))]
    return search


def _negatives(most: int, percent: int):
    def search(tree, anchor, query, lower, upper) -> list[tuple]:
        """The best vectors of other labels that score from ``percent`` to 100 % of each positive."""
        high = np.array([p["score"] for p in anchor.positives], np.int64)
        low = -(-percent * high // 100)
        found = tree.best(query, tree.labels != anchor.label, low, high, most, lower, upper)
        return [(anchor.anchor_id, p["id"], p["score"], i, s)
                for p, (ids, scores) in zip(anchor.positives, found) for i, s in zip(ids, scores.astype(np.int64))]
    return search


def _first(df: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchors: Column, vector: str = "embedding", scale: int = 256, positives: int = 5,
                        negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives for each positive of each anchor.

    ``rows`` has ``vec_id`` (unique), an integer ``label`` and the ``vector``
    column; the condition ``anchors`` says which rows are anchors.  Each
    component x counts as ``floor(scale * x)``, so scores are whole inner
    products; they must stay below 2**53 / 100.  Higher scores come first, ties
    go to the smaller ``vec_id``.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each, the first
    ``negatives`` rows of other labels that score from ``percent`` to 100 % of
    it are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  A positive with a negative score
    has none.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part.  Shorter vectors are filled up with zeros.
    """
    usable = materialise(rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchors.alias("is_anchor"),
        F.col(vector).cast("array<double>").alias("vector")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"), "vectors")
    n, n_anchors, width = usable.agg(F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_blocks, n_chunks = -(-n // BLOCK_ROWS) or 1, -(-n_anchors // CHUNK_ANCHORS) or 1
    whole = usable.withColumn("vector", F.expr(
        f"concat(transform(vector, x -> cast(floor({scale} * x) AS double)), array_repeat(0D, {width} - size(vector)))"))
    trees = materialise(
        whole.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).groupBy("block").applyInPandas(
            _plant, f"block long, {cover_tree.TREE_SCHEMA}"), "trees").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))))
    asked = whole.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def ask(of: DataFrame, search, schema: str) -> DataFrame:
        spread = of.withColumn("chunk", F.pmod(F.xxhash64("anchor_id"), F.lit(n_chunks)).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
        names = [c.split()[0] for c in schema.split(", ")]
        return trees.groupBy("block", "chunk").cogroup(spread.groupBy("block", "chunk")).applyInPandas(_look_up(search, names), schema)

    own = _first(ask(asked, _positives(positives), "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    own = materialise(own.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    found = ask(asked.join(own, "anchor_id"), _negatives(negatives, percent),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
