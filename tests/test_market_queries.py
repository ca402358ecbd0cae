"""Bookings, hosts, amenities and followed tables, on small rows worked out by hand."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from staylytics.operators import stays
from staylytics.operators.calendar import latest_nights
from staylytics.operators.history import listing_versions
from staylytics.plans import jobs

NIGHT = "city string, listing_id long, date date, available int, price double, minimum_nights long, scraped_at timestamp_ntz"


def _night(day, available, price=100.0, stay=1, scraped=1, listing=1):
    return ("a", listing, dt.date(2026, 7, day), available, price, stay, dt.datetime(2026, 6, scraped))


def test_bookings_are_nights_that_went_from_open_to_taken(spark):
    rows = [_night(1, 1, 80.0, scraped=1), _night(1, 0, scraped=3), _night(1, 0, scraped=3),  # booked
            _night(1, None, scraped=2),  # says nothing
            _night(2, 0, scraped=1), _night(2, 1, scraped=2),  # released
            _night(3, 1, scraped=1), _night(3, 1, None, scraped=2), _night(3, 0, scraped=3),  # booked, without a price
            _night(4, 1, scraped=1), _night(4, 1, scraped=2), _night(4, 0, scraped=2)]  # contradicts itself
    row = stays.monthly_bookings(spark.createDataFrame(rows, NIGHT)).collect()
    assert [tuple(r) for r in row] == [("a", dt.date(2026, 7, 1), 4, 2, 1, 100 * 2 / 3, 80.0)]


def test_nights_before_the_first_possible_stay_are_lost(spark):
    rows = [_night(1, 1, 10.0, 3), _night(2, 1, 20.0, 3), _night(3, 0),  # two nights, three wanted
            _night(4, 1, 5.0, 9), _night(5, 1, 6.0, 2), _night(6, 1, 7.0, 9),  # bookable from the 5th
            _night(9, 1, 8.0, None), _night(1, 0, listing=2)]
    found = {r.listing_id: tuple(r)[2:] for r in stays.unbookable_nights(spark.createDataFrame(rows, NIGHT)).collect()}
    assert found == {1: (6, 3, 3, 3, 35.0), 2: (0, 0, 0, 0, 0.0)}


def test_versions_of_a_listing(spark):
    day = [dt.datetime(2026, 6, d) for d in range(1, 6)]
    rows = [("a", 1, day[3], "x", 2), ("a", 1, day[0], None, 1), ("a", 1, day[1], None, 1), ("a", 1, day[1], None, 1), ("a", 1, day[2], "x", 2)]
    found = listing_versions(spark.createDataFrame(rows, "city string, id long, scraped_at timestamp_ntz, name string, beds int"))
    assert [tuple(r) for r in found.orderBy("version").collect()] == [
        ("a", 1, 1, day[0], day[2], False, 2, None, None, 1), ("a", 1, 2, day[2], None, True, 2, "beds,name", "x", 2)]


def _same(a, b):
    b = b.select(a.columns)
    assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])


def _arrive(parts, folder, n):
    """Copy the first ``n`` files into the followed folder, as if they had arrived."""
    folder.mkdir(exist_ok=True)
    for path in parts[:n]:
        if not (folder / path.name).exists():
            shutil.copy(path, folder / path.name)


def test_insights_are_stored_by_city(spark, data_root):
    everything = jobs.market_insights(spark, data_root)
    city = everything.first().city
    n = everything.where(F.col("city") == city).count()
    again = jobs.run_market_insights(spark, data_root, [city])
    assert again.count() == n and [r.city for r in again.select("city").distinct().collect()] == [city]
