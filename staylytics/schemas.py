"""Fixed schemas of the raw and cleaned tables.

Every reader applies these explicitly, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw listing scrape: one row per scrape of a listing (47 columns).
LISTINGS_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _L), ("city", _S), ("scraped_at", _TS), ("name", _S), ("description", _S),
    ("host_id", _L), ("host_name", _S), ("host_since", _S), ("host_location", _S),
    ("host_response_time", _S), ("host_response_rate", _S), ("host_acceptance_rate", _S),
    ("host_is_superhost", _S), ("host_neighbourhood", _S), ("host_total_listings_count", _D),
    ("host_verifications", _S), ("host_identity_verified", _S), ("neighbourhood", _S),
    ("property_type", _S), ("room_type", _S), ("accommodates", _L), ("bathrooms", _D),
    ("bathrooms_text", _S), ("bedrooms", _D), ("beds", _D), ("amenities", _S), ("price", _S),
    ("minimum_nights", _L), ("maximum_nights", _L), ("has_availability", _S),
    ("availability_30", _L), ("availability_60", _L), ("availability_90", _L),
    ("availability_365", _L), ("calendar_updated", _S), ("number_of_reviews", _L),
    ("number_of_reviews_ltm", _L), ("number_of_reviews_l30d", _L),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("instant_bookable", _S), ("reviews_per_month", _D),
]
LISTINGS_SCHEMA = _struct(LISTINGS_FIELDS)
LISTINGS_COLUMNS = [name for name, _ in LISTINGS_FIELDS]

# Raw calendar: one row per listing night and scrape.
CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("listing_id", _L), ("city", _S), ("date", _S), ("available", _S), ("price", _S),
    ("adjusted_price", _S), ("minimum_nights", _L), ("maximum_nights", _L), ("scraped_at", _TS),
]
CALENDAR_SCHEMA = _struct(CALENDAR_FIELDS)
CALENDAR_COLUMNS = [name for name, _ in CALENDAR_FIELDS]

SOURCE_PAGES_SCHEMA = _struct([("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)])

SCENARIO_FEATURES = [
    "price", "availability_365", "beds", "accommodates", "availability_60",
    "review_scores_rating", "reviews_per_month", "availability_30",
]
SCENARIOS_SCHEMA = _struct([("scenario_id", _L), ("city", _S), ("created_at", _TS)]
                           + [(f, _D) for f in SCENARIO_FEATURES])

MODEL_METRICS_SCHEMA = _struct([
    ("run_id", _L), ("city", _S), ("target", _S), ("mae", _D), ("rmse", _D), ("r2", _D),
    ("logged_at", _TS),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS_SCHEMA,
    "calendar": CALENDAR_SCHEMA,
    "source_pages": SOURCE_PAGES_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "model_metrics": MODEL_METRICS_SCHEMA,
}

# Parsed calendar night (one row per listing night after keeping the latest scrape).
NIGHTS_SCHEMA = _struct([
    ("city", _S), ("listing_id", _L), ("date", T.DateType()), ("available", T.IntegerType()),
    ("price", _D), ("adjusted_price", _D), ("minimum_nights", _L), ("maximum_nights", _L),
    ("scraped_at", _TS),
])

ROLLUP_SCHEMA = _struct([
    ("city", _S), ("listing_id", _L), ("nights", _L), ("price", _D), ("revenue", _D),
    ("booking_rate", _D), ("price_avg", _D), ("price_std", _D),
])

# The cleaned listing table: city and id, then the 44 columns the models and
# insights read, in this order.  Kind is "s" for text, "d" for numeric.
CLEAN_FIELDS: list[tuple[str, str]] = [
    ("host_location", "s"), ("host_response_time", "s"), ("host_response_rate", "d"),
    ("host_acceptance_rate", "d"), ("host_is_superhost", "s"), ("host_neighbourhood", "s"),
    ("host_total_listings_count", "d"), ("host_verifications", "s"),
    ("host_identity_verified", "s"), ("neighbourhood", "s"), ("property_type", "s"),
    ("room_type", "s"), ("bedrooms", "d"), ("minimum_nights", "d"), ("maximum_nights", "d"),
    ("has_availability", "s"), ("availability_30", "d"), ("number_of_reviews", "d"),
    ("number_of_reviews_ltm", "d"), ("number_of_reviews_l30d", "d"),
    ("review_scores_rating", "d"), ("review_scores_accuracy", "d"),
    ("review_scores_cleanliness", "d"), ("review_scores_checkin", "d"),
    ("review_scores_communication", "d"), ("review_scores_location", "d"),
    ("review_scores_value", "d"), ("instant_bookable", "s"), ("price", "d"),
    ("price_avg", "d"), ("price_std", "d"), ("beds", "d"), ("accommodates", "d"),
    ("reviews_per_month", "d"), ("availability_60", "d"), ("availability_90", "d"),
    ("availability_365", "d"), ("revenue", "d"), ("booking_rate", "d"),
    ("bathrooms_text", "s"), ("price_per_person", "d"), ("accom_per_bed", "d"),
    ("price_surge_percent", "d"), ("price_std_percent", "d"),
]
CLEAN_COLUMNS = ["city", "id"] + [name for name, _ in CLEAN_FIELDS]
CLEAN_NUMERIC = [name for name, kind in CLEAN_FIELDS if kind == "d"]
CLEAN_TEXT = [name for name, kind in CLEAN_FIELDS if kind == "s"]
CLEAN_SCHEMA = _struct([("city", _S), ("id", _L)]
                       + [(name, _D if kind == "d" else _S) for name, kind in CLEAN_FIELDS])

# Model inputs: eight features in this fixed order, and the two targets.
MODEL_FEATURES = list(SCENARIO_FEATURES)
TARGETS = ["revenue", "booking_rate"]
