"""What the market jobs keep between runs: models, quarantines, encoder state and the manifest."""

import pytest
from staylytics.plans import jobs

CITIES = ["marenport", "tarrow-bay"]


def test_a_market_that_became_sound_loses_its_rejects(spark, tmp_path):
    markets = spark.createDataFrame([("a",), ("b",), ("a",)], "city string")
    rejected = spark.createDataFrame([("a", 1, "bad_price"), ("b", 2, "bad_date")], "city string, id long, reason string")
    path = str(tmp_path / "rejects")
    assert jobs.quarantine(rejected, markets, path).count() == 2
    left = jobs.quarantine(rejected.where("city = 'c'"), markets.where("city = 'a'"), path)
    assert [tuple(r) for r in left.collect()] == [("b", 2, "bad_date")]
