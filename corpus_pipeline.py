"""Turn raw documents into a weighted training corpus, stage by stage.

Each stage takes the documents that the one before it kept and writes its own
result, so a run can be inspected and resumed after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from staylytics.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from staylytics.llm.queries import LANGUAGE_TARGETS
from staylytics.llm.storage import materialise


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rejected documents.

    Their ids are written first: Spark then knows how large they are, and sends
    them to the documents only if they are few.
    """
    return docs.join(materialise(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier calls toxic."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < 0.7).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, benchmark).where("contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else masked


def weigh_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that languages get their target shares."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id").selectExpr("doc_id", "lang AS domain")
    return mixing.take_copies(docs, mixing.mix_to_targets(docs, labelled, LANGUAGE_TARGETS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", weigh_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
