"""Remove long runs of words that stand anywhere else in the corpus, found by doubling the length of windows.

A run of words can only repeat if every shorter run within it repeats.  So
windows of a short length are compared first, windows twice as long only where
the shorter ones were found again, and so on up to the length that matters, or
until nothing is left to compare.  Of all short windows inside a long one, the
one with the smallest hash stands for it: equal long windows choose alike, and
one short window speaks for many long ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staylytics.llm import blocks
from staylytics.llm.storage import materialise

_BASE = np.uint64(0xD1342543DE82EF95)
_NONE = np.zeros(0, np.uint64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block as it stands, and each row's first word."""
    inside = np.concatenate([[False], ~blocks.WHITESPACE[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return blocks.PrefixHash(data).slices(starts, ends), np.searchsorted(starts, offsets)


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on, joined from windows of half the width."""
    if width == 1:
        return words
    half = _window_hashes(words, width // 2)
    n = max(len(words) - width + 1, 0)
    joined = half[:n] * _BASE + half[width // 2:][:n]
    return blocks.mix(joined * _BASE + words[width - 1:][:n]) if width % 2 else blocks.mix(joined)


def _extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest value (``pick``) of every ``width`` neighbours, by windows that double."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


class _Block:
    """The windows of ``length`` words in a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int) -> None:
        self.words, self.first = _words(data, offsets)
        self.length = length
        n = max(len(self.words) - length + 1, 0)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))[:n]
        self.whole = np.arange(n) + length <= self.first[1:][self.row]

    def chosen(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, and for each long window that of the one standing for it."""
        hashes = _window_hashes(self.words, size)
        return hashes, _extremes(hashes, self.length - size + 1, np.minimum) if len(self.row) else _NONE

    def among(self, values: np.ndarray, known: list[np.ndarray]) -> np.ndarray:
        """Which long windows have a value known for their own row."""
        rows = np.repeat(np.arange(len(known)), [len(k) for k in known])
        asked = np.concatenate([_NONE, *known])
        return np.isin(_in_row(values, self.row), _in_row(asked, rows))


def _in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return blocks.mix(values + rows.astype(np.uint64) * _BASE)


def _known(batch: pa.RecordBatch, start: int, rows: int) -> list[np.ndarray]:
    """The hashes that came with each row of a block."""
    cells = batch.column("known").slice(start, rows)
    return [_NONE if c.values is None else c.values.to_numpy(zero_copy_only=False).view(np.uint64) for c in cells]


def _compare(length: int, size: int, before: int | None):
    """Windows of ``size`` words that stand for long windows whose ``before``-word windows were found again."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in blocks.text_blocks(batch.column("text")):
                block = _Block(data, offsets, length)
                if not len(block.row):
                    continue
                open_ = block.whole
                if before:
                    open_ = open_ & block.among(block.chosen(before)[1], _known(batch, start, len(offsets) - 1))
                hashes, least = block.chosen(size)
                # A short window stands for a long one around it if it is as small as the largest least value there.
                reach = length - size
                padded = np.concatenate([np.zeros(reach, np.uint64), np.where(open_, least, 0), np.zeros(reach, np.uint64)])
                places = np.flatnonzero((_extremes(padded, reach + 1, np.maximum) == hashes) & (hashes > 0))
                rows = np.searchsorted(block.first, places, "right") - 1
                _, at, n = np.unique(_in_row(hashes[places], rows), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[at] + start)), pa.array(hashes[places[at]].view(np.int64)), pa.array(n > 1)],
                    ["doc_id", "hash", "again"])
    return windows


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the words under repeated windows and describe what is left."""
        for batch in batches:
            n_words, n_removed, digests = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for start, data, offsets in blocks.text_blocks(batch.column("text")):
                block = _Block(data, offsets, length)
                found = np.flatnonzero(block.whole & block.among(block.chosen(length)[1], _known(batch, start, len(offsets) - 1)))
                edges = np.zeros(len(block.words) + 1, np.int64)
                np.add.at(edges, found, 1)
                np.add.at(edges, found + length, -1)
                kept = np.cumsum(edges)[:-1] == 0
                for i in range(len(offsets) - 1):
                    here = kept[block.first[i]:block.first[i + 1]]
                    words = (texts[start + i].as_py() or b"").split()
                    left = words if here.all() else [words[j] for j in np.flatnonzero(here)]
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(left))
                    digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])
    return cut


def repeated_windows(docs: DataFrame, length: int = 35, shortest: int = 18) -> DataFrame:
    """Hashes of the ``length``-word windows of each text that stand at more than one place: (doc_id, known).

    ``docs`` has unique ``doc_id`` and ``text``.  Windows are first compared at
    ``shortest`` words.
    """
    kind = dict(docs.dtypes)["doc_id"]
    texts, size, before = docs, min(shortest, length), None
    while True:
        windows = materialise(texts.mapInArrow(_compare(length, size, before), f"doc_id {kind}, hash long, again boolean"), "windows")
        repeated = windows.groupBy("hash").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 OR again").select("hash")
        found = windows.join(repeated, "hash", "left_semi").groupBy("doc_id").agg(F.collect_list("hash").alias("known"))
        if size == length:
            return found
        found = materialise(found, "repeated")
        texts, size, before = docs.join(found, "doc_id"), min(2 * size, length), size


def remove_repeated_words(docs: DataFrame, length: int = 35, shortest: int = 18) -> DataFrame:
    """Remove from every text the words under a window of ``length`` words that starts anywhere else as well.

    Words are what ASCII white space separates, unchanged.  Windows lie within
    one text, may overlap, and are judged on the texts as given.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the remaining
    words joined by single spaces.  Null texts have no words.  Rows without a
    ``doc_id`` are compared with the others but keep all their words.
    """
    docs = docs.select("doc_id", "text")
    found = repeated_windows(docs, length, shortest)
    return docs.join(found, "doc_id", "left").mapInArrow(
        _cut(length), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_sha256 string")
