"""Filter figures against running the filters one after another, on documents made up for the test."""

import itertools

import pytest

from staylytics.llm import filter_audit

NAMES = ["A", "B", "C", "D", "E"]
LONG = " ".join(f"w{i}" for i in range(120))
TEXTS = [LONG, LONG, LONG + " #", "la " * 150, "LOUD TEXT", "LOUD TEXT", "", None, "ÄÖ é" * 3, LONG.upper(), LONG + " #", "x" * 40_000]


@pytest.fixture(scope="module")
def docs():
    # Ids in falling order, so that later rows are the originals; `good` clashes with a result column.
    return [(20 - i, t, (None, "en", "de", "")[i % 4], "x") for i, t in enumerate(TEXTS)] + [(None, LONG, "en", "x")]


def _fails(docs, row):
    text = row[1] or ""
    words = text.split()
    copy = row[0] is not None and any(d[0] is not None and d[0] < row[0] and (d[1] or "") == text for d in docs)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 10 * sum("A" <= c <= "Z" for c in text) > len(text),
            "D": any(c in "#$%&*|" for c in text), "E": copy}


def test_every_step_of_every_order(spark, docs):
    labels = [(20, 1, 0), (20, 0, 0), (19, None, 1), (18, 1, 1), (16, 0, 1), (99, 1, 1)]
    schema = "doc_id long, text string, lang string, good string"
    judged = filter_audit.judge_documents(spark.createDataFrame(docs, schema).repartition(3),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(judged, NAMES).collect()}
    good, toxic = {20, 18}, {19, 18, 16}
    want, removals = {}, {}
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], _fails(docs, d)) for d in docs if (d[2] or "") == part]
        for order in itertools.permutations(NAMES):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                want[part, "".join(order), step] = (
                    len(left), len(removed), sum(r[1][name] for r in gone), sum(r[1][name] and sum(r[1].values()) == 1 for r in rows),
                    sum(r[0] in good for r in removed), sum(r[0] in toxic for r in removed))
                removals[part, name] = removals.get((part, name), 0) + len(removed)
                gone = gone + removed
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.judge_documents(docs, labels), NAMES).count() == 0
