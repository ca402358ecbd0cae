"""Repeated runs of words against a count of all windows, on texts made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from staylytics.llm import repeated_words

SCHEMA = "doc_id long, text string, known string"


def _texts():
    rng = random.Random(5)
    words = [f"Wort{i}é" if i % 5 == 0 else f"word{i}" for i in range(300)]
    passage = [rng.choice(words) for _ in range(90)]
    texts = [None, "", " \n\t", "one", "la " * 900, "da di " * 60, "\x1c" + " ".join(passage[:40])]
    for size in (0, 3, 40):
        for cut in (34, 35, 36, 90):
            own = [rng.choice(words) for _ in range(size)]
            texts.append(" ".join(own + passage[90 - cut:]) + "\v" + "\n".join(own[::-1]))
    texts += [texts[-1], " ".join(passage).upper(), " ".join(passage * 2)]
    return texts


@pytest.mark.parametrize("length, shortest", [(35, 18), (35, 4), (7, 7), (1, 1)])
def test_removed_words_match_a_count_of_all_windows(spark, length, shortest):
    rows = [(i, t, "clash") for i, t in enumerate(_texts())]
    got = {r.doc_id: tuple(r)[1:] for r in repeated_words.remove_repeated_words(
        spark.createDataFrame(rows, SCHEMA).repartition(3), length, shortest).collect()}
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    seen = Counter(tuple(w[p:p + length]) for w in words.values() for p in range(len(w) - length + 1))
    for i, w in words.items():
        gone = {q for p in range(len(w) - length + 1) if seen[tuple(w[p:p + length])] > 1 for q in range(p, p + length)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone)
        assert got[i] == (len(w), len(gone), hashlib.sha256(kept).hexdigest()), i


def test_no_documents_give_no_rows(spark):
    assert repeated_words.remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
