"""Large tables are read, sorted and shuffled no more often than a result needs."""

import contextlib
import datetime as dt
import io
from staylytics.operators import calendar
from staylytics.operators.calendar import newest_nights
from staylytics.operators.validation import validate_calendar
from staylytics.plans import inputs
from staylytics.session import read_in_parts

NIGHT = ("city string, listing_id long, date date, available int, price double, adjusted_price double, minimum_nights long, "
         "maximum_nights long, scraped_at timestamp_ntz")


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_one_sort_finds_the_latest_scrapes(spark):
    day, early, late = dt.date(2026, 7, 1), dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 3)
    rows = [("a", 1, day, 1, 9.0, None, 1, 5, early), ("a", 1, day, 0, 8.0, None, 1, 5, late), ("a", 1, day, 0, 8.0, None, 1, 5, late),
            ("a", 1, day, 0, 8.0, 7.0, 1, 5, late), ("b", 1, day, None, None, None, None, None, early), (None, 2, day, 1, 1.0, 1.0, 1, 1, early),
            ("a", 3, day, 1, 1.0, 1.0, 1, 1, None)]
    found = newest_nights(spark.createDataFrame(rows, NIGHT))
    plan = _plan(found)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame([rows[i] for i in (1, 3, 4, 5)], NIGHT).collect())


def test_long_calendars_are_dealt_out_to_more_tasks(spark, data_root, monkeypatch):
    raw = inputs.raw(spark, data_root, "calendar")
    usual = calendar.latest_nights(raw)
    monkeypatch.setattr(calendar, "TASK_ROWS", 1_000)
    tasks = -(-raw.count() // 1_000)
    more = calendar.latest_nights(raw)
    assert f", {tasks}), REPARTITION_BY_NUM" in _plan(more)
    assert more.count() == usual.count() and more.exceptAll(usual).isEmpty()


def test_tasks_stay_small_where_the_session_has_many_partitions(spark, data_root, monkeypatch):
    raw = inputs.raw(spark, data_root, "calendar")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    assert calendar.tasks_for(raw) == []
    monkeypatch.setattr(calendar, "TASK_ROWS", 100)
    spark.conf.set("spark.sql.shuffle.partitions", "100000")
    try:
        assert calendar.tasks_for(raw) == [-(-raw.count() // 100)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_dates_of_nights_are_read_without_a_date_format(spark):
    # Dates and amounts made up for the test, some of them no dates or amounts.
    rows = [("2026-07-01", "$1,250.50"), ("2026-02-30", "$ 7 "), ("2026-07-01\n", "1"), ("2026-7-01", "1"), (" 2026-07-1", "1"), ("2026-07-02", "1.250,00"),
            ("2026-07-03", "$$5"), ("2026-07-04", "1e5"), ("2026-07-05", "$ 7\n"), ("2026-07-06", ",5"), ("2026-07-07", "5."), ("2026-07-08", "-5")]
    raw = spark.createDataFrame(rows, "date string, price string").selectExpr(
        "'a' AS city", "1L AS listing_id", "*", "price AS adjusted_price", "'t' AS available", "1L AS minimum_nights", "9L AS maximum_nights",
        "TIMESTAMP_NTZ '2026-06-01 00:00:00' AS scraped_at")
    found = calendar.parse_nights(raw)
    assert "gettimestamp" not in _plan(found)
    assert {(r.date.day, r.price) for r in found.collect()} == {(1, 1250.5), (2, None), (3, None), (4, None), (5, 7.0), (6, 5.0), (7, None), (8, None)}


def test_an_adjusted_price_written_like_the_price_is_read_once(spark):
    # Amounts made up for the test.
    rows = [("$5.00", "$5.00"), ("$5.00", "$7"), ("$5.00", None), (None, "$7"), ("x", "x"), ("x", "$7")]
    raw = spark.createDataFrame(rows, "price string, adjusted_price string").selectExpr(
        "'a' AS city", "1L AS listing_id", "'2026-07-01' AS date", "*", "'t' AS available", "1L AS minimum_nights", "9L AS maximum_nights",
        "TIMESTAMP_NTZ '2026-06-01 00:00:00' AS scraped_at")
    found = calendar.parse_nights(raw)
    assert [(r.price, r.adjusted_price) for r in found.collect()] == [(5, 5), (5, 7), (5, None), (None, 7), (None, None), (None, 7)]
    assert "_written" in _plan(found) and found.columns == calendar.NIGHT_COLUMNS


def test_long_calendars_are_read_in_parts_that_fit_in_memory(spark, data_root, monkeypatch):
    name, seen, usual = "spark.sql.files.minPartitionNum", [], calendar.rollup_nights
    monkeypatch.setattr(calendar, "rollup_nights", lambda nights: (seen.append(spark.conf.get(name, None)), usual(nights))[1])
    raw = inputs.raw(spark, data_root, "calendar")
    whole = calendar.store_rollup(raw)
    monkeypatch.setattr(calendar, "TASK_ROWS", 100)
    monkeypatch.setattr(calendar, "READ_ROWS", 200)
    parts = calendar.store_rollup(raw)
    assert int(seen[1]) == -(-calendar.tasks_for(raw)[0] // 2) > int(seen[0]) and spark.conf.get(name, None) is None
    assert parts.select("city", "listing_id", "nights").exceptAll(whole.select("city", "listing_id", "nights")).isEmpty()


def test_files_are_split_into_the_parts_asked_for(spark, tmp_path):
    spark.range(1_000_000).coalesce(1).write.parquet(str(tmp_path / "one"))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        with read_in_parts(spark, 500):
            assert spark.read.parquet(str(tmp_path / "one")).rdd.getNumPartitions() >= 500
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_cleaning_sorts_the_calendar_once(spark, data_root):
    assert "calendar.parquet" not in _plan(inputs.clean(spark, data_root))


def test_unknown_listings_are_found_without_shuffling_the_calendar(spark, data_root):
    raw = inputs.raw(spark, data_root, "calendar")
    found = validate_calendar(raw, inputs.raw(spark, data_root, "listings"))
    assert found.where("reason = 'no_listing'").count() > 0
    assert "Exchange hashpartitioning" not in _plan(found)
