"""Hard negatives against scores of all pairs, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylytics.llm import cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


def _rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(6, size=700)] + 0.3 * rng.normal(size=(700, 12))) * rng.uniform(0.2, 2, size=(700, 1))
    vectors[100:260] = vectors[100]  # many copies, so ties
    rows = [(i, [float(np.float32(x)) for x in v], i % 3, "clash") for i, v in enumerate(vectors)]
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] * 12]
    return rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(1010, rows[0][1], None, None), (1011, [1.0, 2.0], 2, None), (1012, [], 2, None)]


@pytest.mark.parametrize("block_rows, chunk", [(4096, 1024), (150, 9)])
def test_negatives_match_scores_of_all_pairs(spark, monkeypatch, block_rows, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", chunk)
    rows = _rows()
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    used = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in used]), np.array([r[2] for r in used])
    whole = np.array([[math.floor(256 * x) for x in r[1]] + [0] * (12 - len(r[1])) for r in used])
    want = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:5], 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_balls_cover_their_vectors_and_bound_their_products():
    rng = np.random.default_rng(1)
    vectors = np.floor(100 * rng.normal(size=(5, 8))[rng.integers(5, size=900)] + 9 * rng.normal(size=(900, 8)))
    order, nodes = cover_tree.build(vectors)
    tree = cover_tree.CoverTree(vectors[order], order, order, nodes)
    queries = vectors[:20]
    lower, upper = tree.bounds(queries)
    assert sorted(order) == list(range(900)) and len(nodes["start"]) > 5
    for node, (start, stop) in enumerate(zip(nodes["start"], nodes["stop"])):
        products = queries @ tree.vectors[start:stop].T
        assert (products >= lower[:, node, None]).all() and (products <= upper[:, node, None]).all()


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
