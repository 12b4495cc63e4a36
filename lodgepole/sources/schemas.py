"""Declared schemas of the four source tables and the column orders of every layer table.

The refresh reads each source with these schemas, so a renamed or missing column fails
before anything is written and extra source columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("check_in", T.DateType()),
        T.StructField("check_out", T.DateType()),
        T.StructField("guests_count", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("destination_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("max_guests", T.IntegerType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("bathrooms", T.IntegerType()),
        T.StructField("property_latitude", T.DoubleType()),
        T.StructField("property_longitude", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("comment", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DESTINATIONS = T.StructType(
    [
        T.StructField("destination_id", T.LongType()),
        T.StructField("destination", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state_or_province", T.StringType()),
        T.StructField("state_or_province_code", T.StringType()),
    ]
)

# Source table name -> declared schema.  "listings" is the property table.
SOURCES: dict[str, T.StructType] = {
    "bookings": BOOKINGS,
    "listings": LISTINGS,
    "reviews": REVIEWS,
    "destinations": DESTINATIONS,
}

BOOKING_COLUMNS = BOOKINGS.fieldNames()
LISTING_COLUMNS = LISTINGS.fieldNames()
REVIEW_COLUMNS = REVIEWS.fieldNames()
DESTINATION_COLUMNS = DESTINATIONS.fieldNames()

INGESTED_AT = "_ingested_at"
COMPUTED_AT = "_computed_at"

SILVER_BOOKING_COLUMNS = [
    "booking_id",
    "user_id",
    "property_id",
    "check_in",
    "check_out",
    "nights_stayed",
    "guests_count",
    "total_amount",
    "status",
    "created_at",
    "updated_at",
    "property_type",
    "destination_id",
    "base_price",
    INGESTED_AT,
]

SILVER_PROPERTY_COLUMNS = LISTING_COLUMNS + [
    "destination",
    "country",
    "state_or_province",
    "state_or_province_code",
    INGESTED_AT,
]

# The ten columns that define one row of the performance table.
PERFORMANCE_KEYS = [
    "property_id",
    "title",
    "property_type",
    "destination",
    "country",
    "state_or_province",
    "bedrooms",
    "bathrooms",
    "max_guests",
    "avg_base_price",
]

PERFORMANCE_COLUMNS = PERFORMANCE_KEYS + [
    "booking_count",
    "total_revenue",
    "avg_review_rating",
    "review_count",
]

PREDICTION_COLUMNS = [
    "property_id",
    "title",
    "property_type",
    "destination",
    "country",
    "state_or_province",
    "bedrooms",
    "bathrooms",
    "max_guests",
    "actual_price",
    "booking_count",
    "avg_review_rating",
    "review_count",
    "benchmark_avg_price",
    "benchmark_p25_price",
    "benchmark_p75_price",
    "properties_in_segment",
    "demand_index",
    "rating_premium_factor",
    "predicted_optimal_price",
    "pricing_recommendation",
    COMPUTED_AT,
]

SEGMENT_KEYS = ["property_type", "destination_id"]


def type_name(data_type: T.DataType) -> str:
    """Short SQL notation of a type: bigint, int, double, string, date, timestamp, boolean."""
    if isinstance(data_type, T.TimestampNTZType):
        return "timestamp_ntz"
    return data_type.simpleString()
