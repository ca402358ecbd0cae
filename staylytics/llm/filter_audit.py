"""What each filter adds when several run one after another, for every order they could run in.

Documents are counted once, in a table of which filters they fail.  Every
figure of every order is then a sum over part of that table: along each
filter's axis it takes the documents that pass, those that fail, or both.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staylytics.llm.storage import materialise

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't begin a character
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge each text by itself, and describe it by a digest that only equal texts share."""
    for batch in batches:
        found = []
        for cell in batch.column("text").cast(pa.binary()):
            text = cell.as_py() or b""
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            found.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                          100 * capitals > 10 * len(text.translate(None, _CONTINUATION)),
                          len(text.translate(None, _SYMBOLS)) < len(text), hashlib.sha256(text).digest()))
        short, repetitive, loud, symbols, digest = zip(*found) if found else ([],) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), *(pa.array(v, pa.bool_()) for v in (short, repetitive, loud, symbols)),
             pa.array(digest, pa.binary())], ["doc_id", "part", "A", "B", "C", "D", "digest"])


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails: (doc_id, part, A, B, C, D, E, good, toxic).

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals
    A-Z; D: any of ``#$%&*|``; E: the text of a document with a smaller
    ``doc_id``.  ``part`` is the document's ``lang``, with null as the empty
    text; null texts are empty.  ``good`` and ``toxic`` say what ``labels``
    (doc_id, quality, toxic) holds, false where it has no row.  Of repeated
    labels one is enough.  Documents without an id never count as copies.
    """
    kind = dict(docs.dtypes)["doc_id"]
    judged = materialise(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        _measure, f"doc_id {kind}, part string, A boolean, B boolean, C boolean, D boolean, digest binary"), "judged")
    # Joined on the id of each text's first document: many copies of a text never meet in one task.
    firsts = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(firsts, ["doc_id", "digest"], "left").join(marked, "doc_id", "left").select(
        "doc_id", "part", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _contraction(names: list[str]):
    """Work out all orders of one part from its table of counts."""
    axes = range(len(names))
    steps = [(order, i) for order in itertools.permutations(axes) for i in axes]

    def choose(before, current, after) -> np.ndarray:
        """For each step and axis, what is taken along the axis: (steps, axes, 2)."""
        return np.array([[before if a in order[:i] else current if a == order[i] else after for a in axes] for order, i in steps])

    chosen = {"kept": choose(_PASS, _PASS, _ALL), "removed": choose(_PASS, _FAIL, _ALL),
              "failing": choose(_ALL, _FAIL, _ALL), "unique_fails": choose(_PASS, _FAIL, _PASS)}
    current = np.array([order[i] for order, i in steps])
    labels = {"filter_order": ["".join(names[a] for a in order) for order, _ in steps], "step": [i + 1 for _, i in steps]}
    row, measure = len(names), len(names) + 1

    def work_out(cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, *(2,) * len(names)), np.int64)
        counts[(slice(None), *cells[names].to_numpy(int).T)] = cells[["n", "n_good", "n_toxic"]].to_numpy(np.int64).T
        sums = {name: np.einsum(counts, [measure, *axes], *itertools.chain(*((take[:, a], [row, a]) for a in axes)), [measure, row])
                for name, take in chosen.items()}
        removed, good, toxic = sums["removed"]
        total = np.zeros(len(names), np.int64)
        np.add.at(total, current, removed)
        return pd.DataFrame({"part": cells["part"].iloc[0], **labels, "kept": sums["kept"][0], "removed": removed,
                             "redundant": sums["failing"][0] - removed, "unique_fails": sums["unique_fails"][0],
                             "good_lost": good, "toxic_lost": toxic, "shapley": total[current]})
    return work_out


def audit_filters(judged: DataFrame, names: list[str]) -> DataFrame:
    """Figures for each step of every order of the filters ``names``, per part.

    ``judged`` has ``part``, a boolean column per filter that is true where a
    document fails it, and ``good`` and ``toxic``.  Returns ``part``,
    ``filter_order`` (the names in turn), ``step`` (from 1), and counts for the
    filter of that step: ``kept`` after it, ``removed`` by it, ``redundant``
    (fails it, but was removed before), ``unique_fails`` (fails it alone),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, its
    removals summed over all orders.  No documents give no rows.  The number of
    orders is the factorial of the number of filters, so keep those few.
    """
    cells = judged.groupBy("part", *names).agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("n_good"),
                                               F.sum(F.col("toxic").cast("long")).alias("n_toxic"))
    counts = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return cells.groupBy("part").applyInPandas(_contraction(names), f"part string, filter_order string, step int, {counts}")
