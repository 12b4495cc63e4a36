"""Data-quality reports over the raw tables: what the refresh loses, repeats or misreads.

These run next to the refresh so dropped rows can be inspected instead of vanishing:
orphans, quarantined bookings, listings with unknown places, repeated keys, NULL counts,
reviews attributed to a different property than their booking, and status spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.functions.values import is_live, normalized_status, ratio, valid_checkout
from lodgepole.sources import schemas
from lodgepole.sources.tables import stored_source
from lodgepole.plans.sqltext import SILVER_BOOKINGS_CTE, LIVE_REVIEWS_CTE


def listing_ids(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL property ids of the listings table."""
    return listings.select("property_id").where(F.col("property_id").isNotNull()).distinct()


def orphan_bookings(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Bookings whose non-NULL property_id matches no listing; repeated rows each time."""
    kept = bookings.where(F.col("property_id").isNotNull()).join(listing_ids(listings), "property_id", "left_anti")
    return kept.select(*bookings.columns)


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews whose non-NULL property_id matches no listing, deleted or not."""
    kept = reviews.where(F.col("property_id").isNotNull()).join(listing_ids(listings), "property_id", "left_anti")
    return kept.select(*reviews.columns)


def booking_quarantine(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Every bookings row that yields no silver row, with the first reason that applies."""
    known = listing_ids(listings).withColumn("_listed", F.lit(True))
    tagged = bookings.join(known, "property_id", "left")
    reason = (
        F.when(F.col("property_id").isNull(), F.lit("null_property"))
        .when(F.col("_listed").isNull(), F.lit("orphan_property"))
        .when(F.col("check_in").isNull() | F.col("check_out").isNull(), F.lit("missing_date"))
        .when(~valid_checkout(), F.lit("invalid_stay"))
    )
    return (
        tagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*schemas.BOOKING_COLUMNS, "reason")
    )


def unknown_destination_properties(listings: DataFrame, destinations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Listings with a NULL or unknown destination and their valid booking rows."""
    places = destinations.select("destination_id").where(F.col("destination_id").isNotNull()).distinct()
    dropped = listings.join(places, "destination_id", "left_anti")
    valid = (
        bookings.where(valid_checkout() & F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return dropped.join(valid, "property_id", "left").select(
        "property_id",
        "destination_id",
        "property_type",
        "base_price",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("booking_rows"),
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values seen in more than one row, with their row count and distinct full rows.

    Repeated keys are found first from the key column alone; only the rows of those keys
    (a small share of a table) are then shuffled whole and counted per distinct full row,
    NULL fields comparing equal as grouping does.  Every step combines map-side.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = (
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    )
    candidates = keyed.join(repeated.select(key), key, "left_semi")
    per_row = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    versions = per_row.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(versions, key, "inner").select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def duplicate_keys_report(bookings: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Repeated booking, listing and review keys, exact repeats told from conflicting versions."""
    return (
        duplicate_keys(bookings, "bookings", "booking_id")
        .unionByName(duplicate_keys(listings, "listings", "property_id"))
        .unionByName(duplicate_keys(reviews, "reviews", "review_id"))
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's NULL count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)
    ]
    stacked = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(df.columns))
    return df.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(df.columns)}, {stacked}) AS (column_name, null_count)", "_rows"
    ).select(
        "table_name",
        "column_name",
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def null_profile(bookings: DataFrame, listings: DataFrame, reviews: DataFrame, destinations: DataFrame) -> DataFrame:
    """NULL counts for every declared column of the four source tables."""
    parts = [
        null_counts(bookings, "bookings"),
        null_counts(listings, "listings"),
        null_counts(reviews, "reviews"),
        null_counts(destinations, "destinations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_booking_mismatch(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reviews whose property differs from that of the booking they cite (NULL-safe)."""
    cited = reviews.where(F.col("booking_id").isNotNull()).select(
        "review_id", "booking_id", F.col("property_id").alias("review_property_id")
    )
    booked = bookings.where(F.col("booking_id").isNotNull()).select(
        "booking_id", F.col("property_id").alias("booking_property_id")
    ).distinct()
    return (
        cited.join(booked, "booking_id", "inner")
        .where(~F.col("review_property_id").eqNullSafe(F.col("booking_property_id")))
        .select("review_id", "booking_id", "review_property_id", "booking_property_id")
        .distinct()
    )


def status_breakdown(bookings: DataFrame) -> DataFrame:
    """Rows, distinct bookings and amount per status exactly as stored (NULL a group)."""
    per_booking = bookings.groupBy("status", "booking_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_amount")
    )
    return per_booking.groupBy("status").agg(
        F.sum("_rows").cast("bigint").alias("booking_rows"),
        F.count("booking_id").alias("booking_count"),
        F.sum("_amount").alias("amount_sum"),
    )


def cancellation_rate_by_type(silver_bookings_df: DataFrame) -> DataFrame:
    """Share of silver bookings per property type whose normalised status is 'cancelled'."""
    cancelled = F.coalesce(normalized_status() == F.lit("cancelled"), F.lit(False))
    return (
        silver_bookings_df.groupBy("property_type")
        .agg(F.count(F.lit(1)).alias("booking_rows"), F.count_if(cancelled).alias("cancelled_rows"))
        .withColumn("cancelled_share", ratio(F.col("cancelled_rows"), F.col("booking_rows")))
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Live review rows per distinct rating value (NULL a group) and their share of all.

    The share needs the grand total; it is taken over the small grouped result, one row
    per distinct rating, never over the reviews themselves.
    """
    counts = reviews.where(is_live()).groupBy("rating").agg(F.count(F.lit(1)).alias("review_rows"))
    total = F.sum("review_rows").over(Window.partitionBy())
    return counts.select("rating", "review_rows", (F.col("review_rows") / total).alias("share"))


def _type_text(data_type: T.DataType) -> str:
    return schemas.type_name(data_type)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per column the refresh reads: expected type, found type and status.

    Only the stored schemas are read (Parquet footers), never the rows.
    """
    rows = []
    for table, declared in schemas.SOURCES.items():
        found_schema = stored_source(spark, source_dir, table).schema
        found = {f.name.lower(): f.dataType for f in found_schema.fields}
        for field in declared.fields:
            expected = _type_text(field.dataType)
            got = found.get(field.name.lower())
            found_type = _type_text(got) if got is not None else None
            status = "missing" if got is None else ("ok" if found_type == expected else "type_mismatch")
            rows.append((table, field.name, expected, found_type, status))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def require_source_columns(check: DataFrame) -> None:
    """Raise if the schema check found a missing column; run before any table is replaced."""
    missing = check.where(F.col("status") == "missing").select("table_name", "column_name").collect()
    if missing:
        names = ", ".join(f"{r.table_name}.{r.column_name}" for r in missing)
        raise ValueError(f"source columns missing: {names}")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

ORPHAN_BOOKINGS_SQL = """
SELECT * FROM bookings b
WHERE b.property_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = b.property_id)"""

ORPHAN_REVIEWS_SQL = """
SELECT * FROM reviews r
WHERE r.property_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = r.property_id)"""

BOOKING_QUARANTINE_SQL = """
SELECT b.*,
       CASE WHEN b.property_id IS NULL THEN 'null_property'
            WHEN NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = b.property_id) THEN 'orphan_property'
            WHEN b.check_in IS NULL OR b.check_out IS NULL THEN 'missing_date'
            ELSE 'invalid_stay' END AS reason
FROM bookings b
WHERE b.property_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM listings l WHERE l.property_id = b.property_id)
   OR b.check_in IS NULL OR b.check_out IS NULL OR NOT (b.check_out > b.check_in)"""

UNKNOWN_DESTINATION_PROPERTIES_SQL = """
SELECT l.property_id, l.destination_id, l.property_type, l.base_price,
       (SELECT COUNT(*) FROM bookings b
        WHERE b.property_id = l.property_id AND b.check_out > b.check_in) AS booking_rows
FROM listings l
WHERE l.destination_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM destinations d WHERE d.destination_id = l.destination_id)"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'bookings' AS table_name, booking_id AS key_value, COUNT(*) AS occurrences,
       COUNT(DISTINCT (booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount,
                       status, created_at, updated_at)) AS distinct_rows
FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'listings', property_id, COUNT(*),
       COUNT(DISTINCT (property_id, host_id, destination_id, title, description, base_price, property_type,
                       max_guests, bedrooms, bathrooms, property_latitude, property_longitude, created_at))
FROM listings WHERE property_id IS NOT NULL GROUP BY property_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'reviews', review_id, COUNT(*),
       COUNT(DISTINCT (review_id, booking_id, property_id, user_id, rating, comment, is_deleted,
                       created_at, updated_at))
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1"""


def _null_profile_sql() -> str:
    parts = []
    for table, declared in schemas.SOURCES.items():
        for field in declared.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS row_count, "
                f"COUNT(*) - COUNT({field.name}) AS null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

REVIEW_BOOKING_MISMATCH_SQL = """
SELECT DISTINCT r.review_id, r.booking_id, r.property_id AS review_property_id,
       b.property_id AS booking_property_id
FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id
WHERE r.property_id IS DISTINCT FROM b.property_id"""

STATUS_BREAKDOWN_SQL = """
SELECT status, COUNT(*) AS booking_rows, COUNT(DISTINCT booking_id) AS booking_count,
       SUM(total_amount) AS amount_sum
FROM bookings GROUP BY status"""

CANCELLATION_RATE_BY_TYPE_SQL = (
    "WITH "
    + SILVER_BOOKINGS_CTE
    + """
SELECT property_type, COUNT(*) AS booking_rows,
       COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled') AS cancelled_rows,
       (COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled'))::DOUBLE / COUNT(*) AS cancelled_share
FROM silver_bookings GROUP BY property_type"""
)

RATING_DISTRIBUTION_SQL = (
    "WITH "
    + LIVE_REVIEWS_CTE
    + """
SELECT rating, COUNT(*) AS review_rows,
       COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM live_reviews) AS share
FROM live_reviews GROUP BY rating"""
)

EXPECTATION_COUNTS_SQL = """
SELECT 'valid_checkout' AS expectation,
       COUNT(*) FILTER (WHERE b.check_out > b.check_in) AS passed_rows,
       COUNT(*) FILTER (WHERE NOT COALESCE(b.check_out > b.check_in, false)) AS failed_rows
FROM bookings b JOIN listings l ON b.property_id = l.property_id"""

LIVE_REVIEWS_SQL = "SELECT * FROM reviews WHERE is_deleted = false"


def listing_version_conflicts(listings: DataFrame) -> DataFrame:
    """Property ids whose listing rows disagree, and on which attributes.

    Repeated listing rows multiply a property's stored revenue and put it in more than one
    group; this lists every non-NULL property_id with more than one distinct row, with its
    row count, distinct full rows, and distinct type, destination and price values (NULL
    counted as a value).  Only the rows of repeated ids are shuffled whole.
    """
    keyed = listings.where(F.col("property_id").isNotNull())
    repeated = keyed.groupBy("property_id").agg(F.count(F.lit(1)).alias("listing_rows")).where("listing_rows > 1")
    rows = keyed.join(repeated.select("property_id"), "property_id", "left_semi")
    versions = rows.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("_n"))

    def distinct_values(column: str) -> Column:
        return F.size(F.collect_set(F.coalesce(F.col(column).cast("string"), F.lit("\u0000null"))))

    per_id = versions.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        distinct_values("property_type").cast("bigint").alias("property_types"),
        distinct_values("destination_id").cast("bigint").alias("destination_ids"),
        distinct_values("base_price").cast("bigint").alias("base_prices"),
    )
    return (
        repeated.join(per_id, "property_id", "inner")
        .where(F.col("distinct_rows") > 1)
        .select("property_id", "listing_rows", "distinct_rows", "property_types", "destination_ids", "base_prices")
    )


LISTING_VERSION_CONFLICTS_SQL = """
SELECT property_id, COUNT(*) AS listing_rows,
       COUNT(DISTINCT (property_id, host_id, destination_id, title, description, base_price, property_type,
                       max_guests, bedrooms, bathrooms, property_latitude, property_longitude, created_at))
         AS distinct_rows,
       COUNT(DISTINCT COALESCE(property_type, chr(0) || 'null')) AS property_types,
       COUNT(DISTINCT COALESCE(CAST(destination_id AS VARCHAR), chr(0) || 'null')) AS destination_ids,
       COUNT(DISTINCT COALESCE(CAST(base_price AS VARCHAR), chr(0) || 'null')) AS base_prices
FROM listings WHERE property_id IS NOT NULL
GROUP BY property_id
HAVING COUNT(*) > 1
   AND COUNT(DISTINCT (property_id, host_id, destination_id, title, description, base_price, property_type,
                       max_guests, bedrooms, bathrooms, property_latitude, property_longitude, created_at)) > 1"""
