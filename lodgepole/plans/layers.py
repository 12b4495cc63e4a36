"""Bronze and silver layer tables.

Bronze keeps every raw row with its declared columns and stamps one ingest time per run.
Silver enriches bookings with their listing and listings with their destination, and
enforces the valid_checkout rule on bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.values import nights, valid_checkout
from lodgepole.operators.quality import Expectation, expect_or_drop
from lodgepole.sources import schemas
from lodgepole.sources.tables import conform
from lodgepole.plans.sqltext import SILVER_BOOKINGS_CTE, SILVER_PROPERTIES_CTE

VALID_CHECKOUT = "valid_checkout"
VALID_CHECKOUT_RULE = "check_out > check_in; failing rows are dropped"


def _stamp(df: DataFrame, name: str, ingested_at: Column | None) -> DataFrame:
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    conformed = conform(df, name)
    return conformed.select(*conformed.columns, stamp.cast("timestamp").alias(schemas.INGESTED_AT))


def bronze_bookings(bookings: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Every bookings row with its ten declared columns and the run's ingest time."""
    return _stamp(bookings, "bookings", ingested_at)


def bronze_properties(listings: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Every listings row with its thirteen declared columns and the run's ingest time."""
    return _stamp(listings, "listings", ingested_at)


def bronze_reviews(reviews: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Every reviews row, soft-deleted ones included, with the run's ingest time."""
    return _stamp(reviews, "reviews", ingested_at)


def valid_checkout_expectation() -> Expectation:
    """The silver bookings rule: check-out strictly after check-in, else the row is dropped."""
    return Expectation(VALID_CHECKOUT, valid_checkout(), VALID_CHECKOUT_RULE)


def enriched_bookings(bookings: DataFrame, properties: DataFrame) -> DataFrame:
    """Bookings paired with every listing row of the same non-NULL property_id.

    Only the three listing attributes that silver needs cross the join.  Bookings without
    a matching listing vanish; repeated listing rows repeat the booking.
    """
    listing_side = properties.select(
        "property_id", "property_type", "destination_id", "base_price"
    ).where(F.col("property_id").isNotNull())
    return bookings.join(listing_side, "property_id", "inner")


def silver_bookings(
    bronze_bookings_df: DataFrame,
    bronze_properties_df: DataFrame,
    expectation: Expectation | None = None,
) -> DataFrame:
    """Bookings enriched with listing type, destination and price, keeping valid stays.

    The valid_checkout expectation is applied to the joined rows, so orphans are not
    violations.  Pass an Expectation to read its passed and failed counts after the
    result has been written.
    """
    expectation = expectation or valid_checkout_expectation()
    joined = enriched_bookings(bronze_bookings_df, bronze_properties_df)
    kept = expect_or_drop(joined, expectation)
    has_audit = schemas.INGESTED_AT in bronze_bookings_df.columns
    cols = [c for c in schemas.SILVER_BOOKING_COLUMNS if has_audit or c != schemas.INGESTED_AT]
    return kept.withColumn("nights_stayed", nights()).select(*cols)


def listing_rows(properties: DataFrame) -> DataFrame:
    """Listing rows per non-NULL property_id: how often the silver join repeats a booking."""
    return (
        properties.where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )


def silver_properties(bronze_properties_df: DataFrame, destinations: DataFrame) -> DataFrame:
    """Listings with destination name, country, state and state code; unknown places dropped.

    The destination dimension is small, so Spark's size estimate broadcasts it and the
    listings are never shuffled for this join.
    """
    places = conform(destinations, "destinations")
    joined = bronze_properties_df.join(places, "destination_id", "inner")
    has_audit = schemas.INGESTED_AT in bronze_properties_df.columns
    cols = [c for c in schemas.SILVER_PROPERTY_COLUMNS if has_audit or c != schemas.INGESTED_AT]
    return joined.select(*cols)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the layer tables, without their run-time column.

BRONZE_BOOKINGS_SQL = (
    "SELECT booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status, "
    "created_at, updated_at FROM bookings"
)
BRONZE_PROPERTIES_SQL = (
    "SELECT property_id, host_id, destination_id, title, description, base_price, property_type, max_guests, "
    "bedrooms, bathrooms, property_latitude, property_longitude, created_at FROM listings"
)
BRONZE_REVIEWS_SQL = (
    "SELECT review_id, booking_id, property_id, user_id, rating, comment, is_deleted, created_at, updated_at "
    "FROM reviews"
)
SILVER_BOOKINGS_SQL = "WITH " + SILVER_BOOKINGS_CTE + "\nSELECT * FROM silver_bookings"
SILVER_PROPERTIES_SQL = "WITH " + SILVER_PROPERTIES_CTE + "\nSELECT * FROM silver_properties"
