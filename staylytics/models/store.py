"""Trained models of every market as table rows: saved by city, read back, and applied to listings.

A stored model holds the scaler it was fitted with and its trees, so a reader
needs nothing else to predict.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from staylytics.models import ensembles, trees as tr
from staylytics.models.tree_search import deal_out, model_from_row
from staylytics.schemas import MODEL_FEATURES, TARGETS

STORE_SCHEMA = ("city string, target string, run_id long, trained_at timestamp_ntz, max_depth int, n_rounds int, learning_rate double, "
                f"mean array<double>, deviation array<double>, block int, edges array<double>, {tr.NODE_SCHEMA}")


def chosen_models(models: DataFrame, chosen: DataFrame, scaler: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows of ``STORE_SCHEMA``: of all boosted ``models`` the one fitted on all training rows with the parameters ``chosen`` per city and target.

    ``chosen`` has city, target, run_id, trained_at and the three parameters; ``scaler`` the statistics of each city's training rows.
    """
    target = F.array_position(F.array(*map(F.lit, TARGETS)), F.col("target")) - 1
    depth = F.array_position(F.array(*map(F.lit, ensembles.BOOST_DEPTHS)), F.col("max_depth")) - 1
    keyed = chosen.withColumn("block", (target * len(ensembles.BOOST_DEPTHS) + depth).cast("int")).join(scaler.select(
        "city", F.array(*[f"{c}__mean" for c in features]).alias("mean"), F.array(*[f"{c}__sd" for c in features]).alias("deviation")), "city")

    def pick(batches):
        for batch in batches:
            rows = []
            for _, row in batch.iterrows():
                model = model_from_row(row)
                places = ensembles.boosted_trees(model, 0, ensembles.BOOST_RATES.index(row["learning_rate"]), row["n_rounds"])
                rows.append(row.to_dict() | model.trees.take(places).columns())
            yield pd.DataFrame(rows, columns=batch.columns)

    names = [c.split()[0] for c in STORE_SCHEMA.split(", ")]
    return models.join(keyed, ["city", "block"]).select(*names).mapInPandas(pick, STORE_SCHEMA)


def save_models(models: DataFrame, path: str) -> None:
    """Replace the stored models of the cities in ``models``; those of other cities stay."""
    models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("city").parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def predict(rows: DataFrame, models: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Predict both targets for ``rows`` (city, id and the features) with their city's stored models: (city, id, revenue, booking_rate).

    Rows with a missing feature and cities without models are left out; a
    target without a model is null.
    """
    def run(chunk: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = chunk[["city", "id"]].assign(**{t: np.nan for t in TARGETS})
        for _, row in stored.iterrows():
            model = model_from_row(row)
            scaled = (chunk[features].to_numpy(float) - np.asarray(row["mean"])) / np.asarray(row["deviation"])
            found[row["target"]] = model.trees.voice @ model.trees.predict(model.codes(scaled))
        return found if len(stored) else found.iloc[:0]

    complete = rows.select("city", "id", *features).dropna()
    chunks, stored = deal_out(complete, models)
    schema = f"city string, id long, {', '.join(f'{t} double' for t in TARGETS)}"
    said = chunks.groupBy("city", "chunk").cogroup(stored.groupBy("city", "chunk")).applyInPandas(run, schema)
    return said.select("city", "id", *[F.nanvl(t, F.lit(None).cast("double")).alias(t) for t in TARGETS])
