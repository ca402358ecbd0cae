"""Each operator applied to the corpus tables of a folder: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from staylytics.llm import (chat, decontamination, filter_audit, licences, mixing, near_duplicates, personal_data, quality,
                            repeated_text, repeated_words, toxicity, url_rules)

#: Shares of the training tokens that each language should get.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with whether its label was kept out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (~toxicity.learnable()).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    names = "array('email', 'ip', 'card', 'phone', 'identifier')"
    order = "(a, b) -> if(a.start <> b.start, a.start - b.start, a.kind - b.kind)"
    joined = f"array_join(transform(%s, s -> concat({names}[s.kind], ':', s.start, ':', s.end)), ',')"
    counts = [f"cast(size(filter(base, s -> s.kind = {i})) AS long) AS n_{kind}" for i, kind in enumerate(personal_data.KINDS[:4])]
    return found.selectExpr("doc_id", *counts, f"sha2({joined % 'base'}, 256) AS base_sha256",
                            f"{joined % f'array_sort(concat(base, learned), {order})'} AS spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(item_ids) AS long) AS n_items",
                            "sha2(array_join(item_ids, ','), 256) AS items_sha256", "contaminated")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rates that bring the languages to ``LANGUAGE_TARGETS``, learned from the labelled documents."""
    docs = _table(spark, folder, "documents")
    labelled = docs.join(_table(spark, folder, "labels").select("doc_id").distinct(), "doc_id").selectExpr("doc_id", "lang AS domain")
    return mixing.mix_to_targets(docs, labelled, LANGUAGE_TARGETS)


#: Sites and paths judged by hand, ahead of mined rules.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "fail_rate")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its training examples."""
    back = chat.read_back(chat.training_examples(conversations))
    return back.selectExpr(
        "conv_id", "cast(size(turns) AS long) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "cast(length(trained) AS long) AS loss_chars", "sha2(trained, 256) AS loss_sha256", "formatted_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by its URL; pages labelled toxic or of low quality are the unwanted ones."""
    labelled = _table(spark, folder, "labels").selectExpr("doc_id AS page_id", "toxic = 1 OR quality = 0 AS blocked")
    return url_rules.judge_urls(_table(spark, folder, "pages"), labelled, URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that stand elsewhere too."""
    return repeated_words.remove_repeated_words(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, for every order they could run in."""
    judged = filter_audit.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(judged, ["A", "B", "C", "D", "E"])
