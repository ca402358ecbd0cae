"""The corpus pipeline and the queries over a folder of tables made up for the test."""

import hashlib
import random

import pytest

import corpus_pipeline
from staylytics.llm import queries

RNG = random.Random(11)
PLAIN = ["".join(RNG.choice("bdfglmnr") + RNG.choice("aeiou") for _ in range(RNG.randint(1, 4))) for _ in range(2000)]
SLURS = ["zwakker", "vrotkop", "quixxel", "hazzpok"]  # made up for the test
COPIED, COPY, LEAKED, PRIVATE = 500, 501, 502, 503


def _text(toxic=False):
    return " ".join(RNG.choice(SLURS if toxic and RNG.random() < 0.1 else PLAIN) for _ in range(120))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(PLAIN[:60])
    docs = [(i, _text(i % 4 == 0), ("en", "de", "fr", "es")[i % 3]) for i in range(400)]
    docs += [(COPIED, docs[1][1], "en"), (LEAKED, item, "en"), (PRIVATE, _text() + " mail ann@mail.example now", "en"), (504, None, None), (505, "", "de")]
    docs.append((COPY, docs[1][1].rsplit(" ", 1)[0], "en"))
    tables = {"documents": (docs, "doc_id long, text string, lang string"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int"),
              "benchmark": ([("q1", item)], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path, {d[0]: d[1] for d in docs}


def test_pipeline_drops_and_masks_what_its_stages_name(spark, folder):
    path, texts = folder
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, path).collect()}
    assert len([i for i in range(0, 400, 4) if i in kept]) <= 5  # toxic
    assert COPIED not in kept and COPY not in kept and LEAKED not in kept
    if PRIVATE in kept:
        assert "ann@mail.example" not in kept[PRIVATE] and "[EMAIL]" in kept[PRIVATE]
    assert all(text == texts[i] for i, text in kept.items() if i != PRIVATE)


def test_queries_return_one_row_for_each_document(spark, folder):
    path, texts = folder
    results = {f.__name__: {r.doc_id: r for r in f(spark, path).collect()} for f in (
        queries.near_duplicate_groups, queries.contaminated_documents, queries.personal_data_spans, queries.repeated_passages,
        queries.repeated_word_runs, queries.toxicity_scores)}
    assert all(rows.keys() == texts.keys() for rows in results.values())
    groups = {i for i, r in results["near_duplicate_groups"].items() if r.component_id != i}
    assert groups == {COPIED, COPY}
    assert {i for i, r in results["contaminated_documents"].items() if r.contaminated} == {LEAKED}
    spans = results["personal_data_spans"]
    start = texts[PRIVATE].index("ann@")
    assert {i for i, r in spans.items() if r.n_email} == {PRIVATE}
    assert spans[PRIVATE].base_sha256 == hashlib.sha256(f"email:{start}:{start + 16}".encode()).hexdigest()
    assert {i for i, r in results["repeated_passages"].items() if r.n_removed} == {1, COPIED, COPY}
    assert {i for i, r in results["repeated_word_runs"].items() if r.n_removed} == {1, COPIED, COPY}
    assert results["repeated_word_runs"][COPY].kept_sha256 == hashlib.sha256(b"").hexdigest()
