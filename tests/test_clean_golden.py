"""Cleaning on a small hand-built market: rollup, ratios, then per-city mean fills."""

import datetime

import pytest

from staylytics.operators.calendar import latest_nights, rollup_nights
from staylytics.operators.listings import clean_listings
from staylytics.schemas import CALENDAR_SCHEMA, LISTINGS_COLUMNS, LISTINGS_SCHEMA

TS = datetime.datetime(2026, 6, 1, 12, 0, 0)


def _calendar(spark):
    # Made-up nights: listing 9 has no listings row; one night has no price.
    rows = [(1, "t", "$100.00"), (1, "f", "$200.00"), (1, "t", None), (1, "t", "$300.00"),
            (2, "t", "$1,000.00"), (3, "f", "$0.00"), (9, "t", "$50.00")]
    data = [(lid, "north", f"2026-06-{i + 1:02d}", a, p, None, 1, 30, TS)
            for i, (lid, a, p) in enumerate(rows)]
    return spark.createDataFrame(data, CALENDAR_SCHEMA)


def _listings(spark):
    base = {c: None for c in LISTINGS_COLUMNS}
    out = []
    for lid, acc, beds in [(1, 2, 1.0), (2, 4, None), (3, 3, 0.0), (4, 2, 2.0)]:
        row = dict(base, id=lid, city="north", scraped_at=TS, accommodates=acc, beds=beds,
                   host_id=1, minimum_nights=1, maximum_nights=30, availability_30=1,
                   availability_60=1, availability_90=1, availability_365=1, number_of_reviews=0,
                   number_of_reviews_ltm=0, number_of_reviews_l30d=0, room_type="Entire home/apt")
        out.append(tuple(row[c] for c in LISTINGS_COLUMNS))
    return spark.createDataFrame(out, LISTINGS_SCHEMA)


def test_golden_market(spark):
    roll = rollup_nights(latest_nights(_calendar(spark)))
    got = {r["id"]: r for r in clean_listings(_listings(spark), roll).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    expected = {
        1: dict(price=150, revenue=100, booking_rate=75, price_avg=200, price_std=100, beds=1,
                price_per_person=75, accom_per_bed=2, price_surge_percent=100 / 3, price_std_percent=200 / 3),
        2: dict(price=1000, revenue=1000, booking_rate=100, price_avg=1000, price_std=100, beds=1,
                price_per_person=250, accom_per_bed=1.5, price_surge_percent=0, price_std_percent=200 / 3),
        3: dict(price=0, revenue=0, booking_rate=0, price_avg=600, price_std=100, beds=0,
                price_per_person=0, accom_per_bed=1.5, price_surge_percent=50 / 3, price_std_percent=200 / 3),
        4: dict(price=1150 / 3, revenue=1100 / 3, booking_rate=175 / 3, price_avg=600, price_std=100, beds=2,
                price_per_person=325 / 3, accom_per_bed=1, price_surge_percent=50 / 3,
                price_std_percent=200 / 3),
    }
    for lid, cols in expected.items():
        for col, want in cols.items():
            assert got[lid][col] == pytest.approx(want, rel=1e-9, abs=1e-9), (lid, col)
    assert got[1]["host_location"] == "host location not available"
