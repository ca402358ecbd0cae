"""Remove long passages that stand anywhere else in the corpus, byte for byte.

Prefix-free parsing, spread over a cluster.  A rolling hash puts triggers into
the text; where they fall depends on nearby bytes only, so equal passages are
cut into equal phrases wherever they stand.  A place in the text is then a
place in a phrase plus the text that follows, and places whose following
``length`` bytes are equal would be neighbours in the suffix array of the
corpus.  Only that neighbourhood matters here, so instead of sorting all
suffixes the phrases are grouped in steps, each on what the last left open:

1. phrases whose core, the bytes that all their places share, is unique in the
   corpus hold no repeat;
2. phrases that occur again with everything around them are repeats throughout;
3. only for the rest, at the edges of repeats, is each place looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staylytics.llm import blocks
from staylytics.llm.skew import join_counted
from staylytics.llm.storage import materialise

#: Bytes that a trigger hash covers, and the longest way from a place to its trigger.
TRIGGER, REACH = 16, 128
# A block of over 1 MB is a single text, and Spark's texts are shorter than 2**31 bytes.
_PLACE_BITS = np.uint64(31)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width``, from running minima to both sides of fixed cuts."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut a block into runs of places that share a trigger.

    Returns for each run its row, first and last place, and two hashes: of its
    core, and of all bytes that its places reach.
    """
    none = np.zeros(0, np.int64)
    reach = min(REACH, length - TRIGGER)
    if len(data) < length:
        return none, none, none, none, none
    hashes = blocks.PrefixHash(data)
    at = np.arange(len(data) - TRIGGER + 1)
    keys = (hashes.slices(at, at + TRIGGER) >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    trigger = (_window_minimum(keys, reach) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(trigger)]
    places = np.flatnonzero(np.arange(len(trigger)) + length <= offsets[row + 1])
    if not len(places):
        return none, none, none, none, none
    found = trigger[places]
    cut = np.flatnonzero((np.diff(found) != 0) | (np.diff(places) != 1)) + 1
    first, last = places[np.concatenate([[0], cut])], places[np.concatenate([cut - 1, [len(places) - 1]])]
    found = trigger[first]
    core = hashes.slices(found, found + length - reach + 1)
    around = blocks.mix(hashes.slices(first, last + length) + ((found - first) * 1024 + last - first).astype(np.uint64))
    return row[first], first, last, core.view(np.int64), around.view(np.int64)


def _parse(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for start, data, offsets in blocks.text_blocks(batch.column("text")):
                row, first, last, core, around = phrases(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + start)), pa.array((first - offsets[row]).astype(np.int32)), pa.array((last - first).astype(np.int32)),
                     pa.array(core), pa.array(around)], ["doc_id", "first", "more", "core", "around"])
    return parse


def _places(length: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for every place of the runs asked for."""
        for batch in batches:
            runs = batch.column("runs").to_pylist()
            for start, data, offsets in blocks.text_blocks(batch.column("text")):
                asked = [(start + i, offsets[i], r) for i in range(len(offsets) - 1) for r in runs[start + i]]
                if not asked:
                    continue
                hashes = blocks.PrefixHash(data)
                sizes = np.array([r["more"] + 1 for _, _, r in asked])
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat([r["first"] for _, _, r in asked], sizes)
                byte = place + np.repeat([o for _, o, _ in asked], sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.repeat([i for i, _, _ in asked], sizes))), pa.array(place.astype(np.int32)),
                     pa.array(np.repeat(np.array([r["core"] for _, _, r in asked], np.int64), sizes)),
                     pa.array(hashes.slices(byte, byte + length).view(np.int64)), pa.array(np.repeat([r["open"] for _, _, r in asked], sizes))],
                    ["doc_id", "place", "core", "suffix", "open"])
    return look_up


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeated spans from each text and describe what is left."""
    for batch in batches:
        removed, spans, digests, kept = [], [], [], []
        for cell, found in zip(batch.column("text"), batch.column("repeats")):
            text = (cell.as_py() or "").encode("utf-8", "replace")
            pieces, merged, end = [], [], 0
            for start, stop in sorted((r["start"], r["stop"]) for r in found.as_py() or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(stop, merged[-1][1])
                else:
                    merged.append([start, stop])
            for start, stop in merged:
                pieces.append(text[end:start])
                end = stop
            rest = b"".join(pieces) + text[end:]
            removed.append(len(text) - len(rest))
            spans.append(len(merged))
            digests.append(hashlib.sha256(rest).hexdigest())
            kept.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) covered by ``length``-byte strings that stand elsewhere too.

    Returns (doc_id, start, stop) in bytes of the UTF-8 text; spans may overlap.
    """
    kind = dict(docs.dtypes)["doc_id"]
    runs = docs.mapInArrow(_parse(length), f"doc_id {kind}, first int, more int, core long, around long")
    cores = materialise(runs.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("lo"), F.max("around").alias("hi"))
                        .where("n > 1").selectExpr("core", "n", "lo < hi AS mixed"), "cores")
    shared = materialise(join_counted(runs, cores, "core"), "phrases")
    whole = shared.where("NOT mixed")
    # Where a core stands in different surroundings, one run speaks for each kind of them.
    kinds = materialise(shared.where("mixed").groupBy("core", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "more")).alias("run")), "surroundings")
    again = shared.where("mixed").join(kinds.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")
    asked = kinds.selectExpr("run.doc_id AS doc_id", "struct(run.first AS first, run.more AS more, core, n = 1 AS open) AS run") \
        .groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    places = materialise(docs.join(asked, "doc_id").mapInArrow(
        _places(length), f"doc_id {kind}, place int, core long, suffix long, open boolean"), "places")
    twice = places.groupBy("core", "suffix").agg(F.count("*").alias("n")).where("n > 1").select("core", "suffix")
    edges = places.where("open").join(twice, ["core", "suffix"], "left_semi").selectExpr("doc_id", "place AS start", f"place + {length} AS stop")
    return whole.unionByName(again).selectExpr("doc_id", "first AS start", f"first + more + {length} AS stop").unionByName(edges)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from every text the bytes covered by a ``length``-byte string that starts anywhere else as well.

    Overlaps count, strings never cross documents, and all are judged on the
    texts as given.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed stretches) and ``kept_sha256`` of the
    remaining bytes.  Null texts are empty.  ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
