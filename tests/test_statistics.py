"""Statistics on small rows with values worked out by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from staylytics.operators.features import fit_dummy_levels
from staylytics.plans import profile_queries
from staylytics.sources.csv_files import read_listings_csv


@pytest.fixture(scope="module")
def constant(spark):
    """A value that binary fractions can't hold, on every row, next to one that varies."""
    return spark.range(500, numPartitions=7).select(
        F.lit("a").alias("city"), F.lit(1150 / 3).alias("x"), (F.col("id") % 13).cast("double").alias("y"), F.lit(True).alias("in_train"))


def test_first_level_is_dropped_and_all_others_kept(spark):
    rows = [("a", v) for v in ("c", "b", "b", None, "d")] + [("b", "z")]
    levels = fit_dummy_levels(spark.createDataFrame(rows, "city string, label string"), ["label"]).collect()
    assert sorted((r.city, r.level) for r in levels) == [("a", "c"), ("a", "d")]


def test_listings_csv_is_read_by_name(spark, tmp_path):
    # A file made up for the test: turned columns, an unknown one, quotes and line breaks.
    (tmp_path / "a.csv").write_text('other,price,description,id\nq,"$1,250.00","Two ""rooms""\nand a café",7\nq,N/A,,8\n', encoding="utf-8")
    rows = {r.id: r for r in read_listings_csv(spark, str(tmp_path)).collect()}
    assert rows[7].price == "$1,250.00" and rows[7].description == 'Two "rooms"\nand a café'
    assert rows[8].price is None and rows[8].description is None and rows[8].city is None


def test_scenario_bounds_follow_the_statistics(spark, data_root):
    stats = {(r.city, r.column_name): r for r in profile_queries.feature_statistics(spark, data_root).collect()}
    bounds = profile_queries.scenario_bounds(spark, data_root).collect()
    assert len(bounds) == len(stats)
    for b in bounds:
        s = stats[b.city, b.feature]
        if s.mean is not None:
            assert b.low == (10 if b.feature == "price" else round(s.min)) and b.default == round(s.p50)
            assert b.high == round(s.mean + 1.5 * (s.p75 - s.p25))
