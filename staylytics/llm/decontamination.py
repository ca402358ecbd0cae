"""Benchmark contamination: test items found word for word in documents.

Every run of 13 consecutive words of a benchmark item becomes a pattern of one
Aho-Corasick automaton, which finds all of them in a single pass over a
document.  Benchmarks larger than one automaton may hold are spread over
several, and the text passes through each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WIDTH = 13
#: Characters of patterns in one automaton: about 60 bytes of memory each.
AUTOMATON_CHARS = 4_000_000
# The same words in the original text, before letters are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# ASCII letters, lower-cased, and digits; everything else in ASCII separates words.
_NORMAL = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_built: dict[int, list] = {}


def normalise(text: str | None) -> list[str]:
    """Lower-cased words of a text."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).decode("utf-8").split(" ")


def _join(text: str | None) -> str:
    return " " + " ".join(w for w in normalise(text) if w) + " "


def patterns(items: list[tuple[object, str | None]]) -> dict[str, tuple[int, frozenset]]:
    """Windows of all items with their number of words and the items that hold them."""
    found: dict[str, set] = {}
    for item_id, text in items:
        words = [w for w in normalise(text) if w]
        for i in range(max(1, len(words) - WIDTH + 1) if words else 0):
            found.setdefault(" " + " ".join(words[i:i + WIDTH]) + " ", set()).add(item_id)
    return {window: (window.count(" ") - 1, frozenset(ids)) for window, ids in found.items()}


def _automata(key: int, windows: dict) -> list:
    """Automata over the windows, built once in each worker process."""
    if key not in _built:
        _built.clear()
        automata, size = [], AUTOMATON_CHARS
        for window in sorted(windows):
            if size + len(window) > AUTOMATON_CHARS:
                automata.append(ahocorasick.Automaton())
                size = 0
            automata[-1].add_word(window, windows[window])
            size += len(window)
        for automaton in automata:
            automaton.make_automaton()
        _built[key] = automata
    return _built[key]


def scan(text: str | None, automata: list) -> tuple[int, np.ndarray, set]:
    """Number of words, the numbers of the words hit, and the items found in a text."""
    joined = _join(text)
    n_words = joined.count(" ") - 1 if joined != "  " else 0
    hits = [(end, value) for automaton in automata for end, value in automaton.iter(joined)]
    if not hits:
        return n_words, np.zeros(0, np.int64), set()
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
    change = np.zeros(n_words + 1, np.int64)
    last = np.searchsorted(spaces, [end for end, _ in hits])
    length = np.array([value[0] for _, value in hits])
    np.add.at(change, last - length, 1)
    np.add.at(change, last, -1)
    return n_words, np.flatnonzero(np.cumsum(change)[:-1] > 0), set().union(*(value[1] for _, value in hits))


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Stretches of hit words as character offsets of the original text."""
    if not len(hit):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": places[run[0]][0], "end": places[run[-1]][1]} for run in runs]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Look for ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    Returns per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (as sorted strings), ``spans``
    (start and end in the original text) and ``contaminated``: at least one
    word in twenty is hit.  Null and empty texts have no words and are clean;
    items without words match nothing; rows that repeat an item count once.
    A test set is small by nature; its patterns are sent to every task.
    """
    items = [(r.item_id, r.text) for r in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast(patterns(items))
    key = hash(tuple(sorted(map(str, items))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _automata(key, shared.value)
        for batch in batches:
            n_words, n_hit, found, spans = [], [], [], []
            for cell in batch.column("text"):
                text = cell.as_py()
                n, hit, ids = scan(text, automata)
                n_words.append(n)
                n_hit.append(len(hit))
                found.append(sorted(i for i in ids if i is not None))
                spans.append(_spans(text or "", hit))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text")
            .mapInArrow(search, f"doc_id {kind}, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>")
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))
