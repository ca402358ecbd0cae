"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
words peculiar to toxic text.  Every word of a document is a window, or
several if it is long: each is compressed once with each dictionary, and the
lengths say which kind of text it resembles.  How much they speak for toxic
text is calibrated on labelled documents that the dictionaries have not seen.

Text is widened to two bytes a character before compression, so that a short
matching word saves more than the bytes that describe the match.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

# Everything in ASCII but letters and digits separates words, and so do the spaces and punctuation of other scripts.
_SEPARATORS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_WIDE_SEPARATORS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "ZP" or c in (0x85, 0x200B)]
# Characters beyond the first plane slow a pattern down for all others, so they have their own.
_WIDE_SEPARATOR = re.compile(f"[{''.join(c for c in _WIDE_SEPARATORS if c <= '\uffff')}]")
_RARE_SEPARATOR = re.compile(f"[{''.join(c for c in _WIDE_SEPARATORS if c > '\uffff')}]")
_RARE = re.compile("[\U00010000-\U0010ffff]")
_WINDOW = 64
_GRAM = 5
_CACHE_WORDS = 1 << 20
# A wide word start makes it dear to match the middle of another word.
_START = b"    "


def _windows(word: bytes) -> Iterator[bytes]:
    """Pieces of a long word, cut between characters; each overlaps the one before it by half."""
    start = 0
    while True:
        end = min(start + _WINDOW, len(word))
        while end < len(word) and word[end] & 0xC0 == 0x80:
            end -= 1
        yield word[start:end]
        if end == len(word):
            return
        start = end - _WINDOW // 2
        while word[start] & 0xC0 == 0x80:
            start -= 1


def _words(text: str | None) -> list[bytes]:
    """Words of the text; those of more than ``_WINDOW`` bytes, as in scripts without spaces, as overlapping pieces."""
    text = text or ""
    if not text.isascii():
        text = _WIDE_SEPARATOR.sub(" ", text)
        if _RARE.search(text):
            text = _RARE_SEPARATOR.sub(" ", text)
    words = text.encode("utf-8", "replace").lower().translate(_SEPARATORS).split()
    if max(map(len, words), default=0) <= _WINDOW:
        return words
    return [piece for word in words for piece in _windows(word)]


def _widen(piece: bytes) -> bytes:
    return piece.decode("utf-8", "ignore").encode("utf-16-le")


def _grams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(0, len(codes) - _GRAM + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(_GRAM):
        grams = (grams << np.uint64(8)) | codes[i:i + n]
    return grams


def _document_counts(texts: list[Counter]) -> tuple[np.ndarray, np.ndarray]:
    """Letter groups of the words, and how many texts hold each."""
    return np.unique(np.concatenate([np.unique(_grams(b"\0".join(b" " + w + b" " for w in t))) for t in texts]), return_counts=True)


def _all_uses(texts: list[Counter]) -> Counter:
    uses = Counter()
    for text in texts:
        uses.update(text)
    return uses


def _peculiar_words(toxic: list[Counter], ordinary: list[Counter], lift: float) -> Counter:
    """Uses of each word that holds letters found ``lift`` times as often in toxic documents as in ordinary ones."""
    known, known_n = _document_counts(ordinary)
    grams, n = _document_counts(toxic)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    elsewhere = np.where(known[at] == grams, known_n[at], 0) if len(known) else 0
    ratio = (n / len(toxic)) / ((elsewhere + 0.5) / len(ordinary))
    peculiar = set(grams[(ratio >= lift) & (n >= max(2, len(toxic) // 100))].tolist())
    return Counter({w: k for w, k in _all_uses(toxic).items() if not peculiar.isdisjoint(_grams(b" " + w + b" ").tolist())})


def _dictionary(uses: Counter, size: int) -> bytes:
    """A content dictionary of the most used words, the commonest last, where matching them is cheapest."""
    words, room = [], size
    for word, _ in sorted(uses.items(), key=lambda item: (-item[1], item[0])):
        entry = _widen(_START + word + b" ")
        room -= len(entry)
        if room < 0:
            break
        words.append(entry)
    return b"".join(reversed(words))


@dataclass
class CompressionModel:
    """Dictionaries and calibration; plain bytes and numbers, so it travels to the tasks."""

    toxic: bytes
    ordinary: bytes
    frame: bytes
    evidence: dict[tuple[int, ...], float] = field(default_factory=dict)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self._compress = None
        self._lengths: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compress": None, "_lengths": {}}

    def _compressor(self, content: bytes):
        def parameters():
            return zstandard.ZstdCompressionParameters(
                window_log=17, chain_log=14, hash_log=14, search_log=4, min_match=4, target_length=32,
                strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0)
        data = zstandard.ZstdCompressionDict(content + self.frame, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=parameters())
        return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters()).compress

    def lengths(self, word: bytes) -> tuple[int, ...]:
        """Length of a word's window, plain and compressed with the ordinary and the toxic dictionary.

        The frame text stands before the word in the window and in both
        dictionaries; it keeps zstandard from storing short windows unpacked.
        """
        found = self._lengths.get(word)
        if found is None:
            if self._compress is None:
                self._compress = self._compressor(self.ordinary), self._compressor(self.toxic)
            if len(self._lengths) >= _CACHE_WORDS:
                self._lengths.clear()
            window = self.frame + _widen(_START + word + b" ")
            found = len(window), len(self._compress[0](window)), len(self._compress[1](window))
            self._lengths[word] = found
        return found

    def features(self, words: Counter) -> tuple[float, float, float]:
        """Summed, mean and strongest evidence over all words of a text."""
        if not words:
            return 0.0, 0.0, 0.0
        evidence, lengths = self.evidence, self.lengths
        values = [(evidence.get(lengths(w), 0.0), n) for w, n in words.items()]
        total = math.fsum(v * n for v, n in values)
        return (math.copysign(math.log1p(abs(total)), total), 10.0 * total / words.total(), max(values)[0])

    def score(self, text: str | None) -> float:
        a, b, c, bias = self.weights
        x, y, z = self.features(Counter(_words(text)))
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, a * x + b * y + c * z + bias))))


def fit(toxic: list[Counter], ordinary: list[Counter], lift: float = 12.0, size: int = 8_000) -> CompressionModel:
    """Train both dictionaries on two thirds of the texts and calibrate on the rest.

    Each text is given by the uses of its words.  Without texts of both kinds
    every document scores 0.
    """
    toxic, ordinary = [t for t in toxic if t], [t for t in ordinary if t]
    if not toxic or not ordinary:
        return CompressionModel(b"", b"", b"", {}, (0.0, 0.0, 0.0, -30.0))
    train = [[t for i, t in enumerate(group) if i % 3 or len(group) < 3] for group in (toxic, ordinary)]
    check = [[t for i, t in enumerate(group) if i % 3 == 0 or len(group) < 3] for group in (toxic, ordinary)]
    uses = _all_uses(train[1])
    frame = _widen((b" " + b" ".join(sorted(train[1][0])) + b" " * 40)[:40])
    model = CompressionModel(_dictionary(_peculiar_words(*train, lift), size), _dictionary(uses, 2 * size), frame)
    counts = [Counter() for _ in check]
    for group, seen in zip(check, counts):
        for text in group:
            for word, n in text.items():
                seen[model.lengths(word)] += n
    totals = [sum(c.values()) + 1.0 for c in counts]
    # Lengths seen only a few times say little either way.
    for lengths in counts[0].keys() | counts[1].keys():
        prior = (counts[0][lengths] + counts[1][lengths]) / (totals[0] + totals[1])
        rate = [(c[lengths] + 4.0 * prior) / (t + 4.0) for c, t in zip(counts, totals)]
        support = counts[0][lengths] + counts[1][lengths]
        model.evidence[lengths] = math.log(rate[0] / rate[1]) * support / (support + 20.0)
    x = np.array([(*model.features(t), 1.0) for group in check for t in group])
    y = np.repeat([1.0, 0.0], [len(check[0]), len(check[1])])
    model.weights = tuple(_logistic(x, y))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    weight = np.where(y > 0, 0.5 / max(1.0, y.sum()), 0.5 / max(1.0, (1 - y).sum())) * len(y)
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + penalty @ w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(w)), gradient)
        w -= step / max(1.0, np.abs(step).max() / 5.0)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(_words(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([list(c) for c in counts], pa.list_(pa.binary())),
             pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["doc_id", "words", "uses"])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1_500) -> tuple[list[Counter], list[Counter]]:
    """Uses of each word in toxic and in ordinary documents to fit on.

    At most ``rows_per_class`` toxic and twice as many ordinary documents are
    taken, chosen by a hash of their id.  Their whole texts are counted in
    tasks; only each document's different words reach the Spark driver.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    kind = dict(docs.dtypes)["doc_id"]
    groups = []
    for toxic, most in ((1, rows_per_class), (0, 2 * rows_per_class)):
        chosen = marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").where("text is not null").join(chosen.select("doc_id"), "doc_id").mapInArrow(
            _count_words, f"doc_id {kind}, words array<binary>, uses array<long>").collect()
        groups.append([Counter(dict(zip(map(bytes, r.words), r.uses))) for r in sorted(rows, key=lambda r: (r.doc_id, r.words))])
    return groups[0], groups[1]


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document; null and empty texts are scored as texts without words.

    All columns of ``docs`` are kept; an existing ``toxicity`` column is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            texts = batch.column("text")
            scores = pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, toxicity double")


def learnable(doc_id: str = "doc_id"):
    """Documents that labels may be learned from; the rest measure the result."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    return fit(*labelled_sample(docs.where(learnable()), labels))
