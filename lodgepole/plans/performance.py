"""Gold per-property performance: bookings, revenue, mean live rating and review count.

The stored revenue is defined by joining bookings and live reviews to each listing row
before summing.  Every booking amount is therefore
counted once per live review row of its property and once per repeated listing row
("as_joined").  Materialising that join would cost bookings x reviews rows for a busy
property, so this module aggregates each side to one row per property first and applies
the multiplication arithmetically:

    total_revenue = sum(amount) x max(1, live review rows) x listing rows in the group

`revenue="per_booking"` gives the plain sum instead, each valid booking row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.values import nights, valid_checkout
from lodgepole.operators.quality import live_reviews
from lodgepole.plans.layers import listing_rows
from lodgepole.sources import schemas

AS_JOINED = "as_joined"
PER_BOOKING = "per_booking"


def performance_groups(silver_properties_df: DataFrame) -> DataFrame:
    """One row per distinct ten-column listing group, with its number of listing rows."""
    return (
        silver_properties_df.withColumnRenamed("base_price", "avg_base_price")
        .groupBy(*schemas.PERFORMANCE_KEYS)
        .agg(F.count(F.lit(1)).alias("_listing_rows"))
    )


def booking_side(silver_bookings_df: DataFrame) -> DataFrame:
    """Per property: silver booking rows, distinct booking ids, amount sum, nights sum.

    Distinct ids are counted in two aggregation steps, (property, booking) then property,
    both combined map-side, so a property holding a large share of all bookings is never
    gathered into one task.
    """
    per_booking = silver_bookings_df.groupBy("property_id", "booking_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_amount").alias("_amount"),
        F.sum("nights_stayed").alias("_nights"),
    )
    return per_booking.groupBy("property_id").agg(
        F.sum("_rows").alias("booking_rows"),
        F.count("booking_id").alias("booking_count"),
        F.sum("_amount").alias("amount_sum"),
        F.sum("_nights").alias("nights_sum"),
    )


def booking_totals(bookings_df: DataFrame, properties_df: DataFrame) -> DataFrame:
    """What `booking_side` gives for silver bookings, from the raw bookings and listings.

    Bookings shrink to one row per property before they meet the listings, so a property with
    a third of all bookings sends one row through the join.  Repeated listing rows repeat a
    booking in the silver table, which is a multiplication here.
    """
    valid = bookings_df.where(valid_checkout() & F.col("property_id").isNotNull()).withColumn("nights_stayed", nights())
    repeats = F.col("listing_rows")
    return (
        booking_side(valid)
        .join(listing_rows(properties_df), "property_id")
        .select(
            "property_id",
            (F.col("booking_rows") * repeats).alias("booking_rows"),
            "booking_count",
            (F.col("amount_sum") * repeats).alias("amount_sum"),
            (F.col("nights_sum") * repeats).alias("nights_sum"),
        )
    )


def review_side(reviews_df: DataFrame) -> DataFrame:
    """Per property: live review rows, distinct live review ids, rated rows and rating sum."""
    live = live_reviews(reviews_df)
    per_review = live.groupBy("property_id", "review_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rated"),
    )
    return per_review.groupBy("property_id").agg(
        F.sum("_rows").alias("review_rows"),
        F.count("review_id").alias("review_count"),
        F.sum("_rated").alias("rated_rows"),
        F.sum("_rating_sum").alias("rating_sum"),
    )


def mean_rating(rating_sum: str = "rating_sum", rated_rows: str = "rated_rows"):
    """rating_sum / rated_rows, NULL when nothing was rated."""
    return F.when(F.col(rated_rows) > 0, F.col(rating_sum) / F.col(rated_rows))


def per_booking_amounts(bookings_df: DataFrame) -> DataFrame:
    """Per property: sum of amounts over valid booking rows, each source row once."""
    return (
        bookings_df.where(valid_checkout() & F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.sum("total_amount").alias("per_booking_amount"))
    )


def gold_property_performance(
    silver_properties_df: DataFrame,
    bookings_per_property: DataFrame,
    reviews_df: DataFrame,
    revenue: str = AS_JOINED,
    bookings_df: DataFrame | None = None,
) -> DataFrame:
    """Booking count, revenue, mean live rating and review count for every listing group.

    `bookings_per_property` comes from `booking_side` over stored silver bookings or from
    `booking_totals`.  Groups without bookings or reviews appear with zero counts, zero revenue and a NULL
    rating.  `revenue="per_booking"` needs the bronze `bookings_df` and sums each valid
    booking row once instead of the stored, review-multiplied form.
    """
    if revenue not in (AS_JOINED, PER_BOOKING):
        raise ValueError(f"revenue must be {AS_JOINED!r} or {PER_BOOKING!r}, not {revenue!r}")
    per_booking = None
    if revenue == PER_BOOKING:
        if bookings_df is None:
            raise ValueError("revenue='per_booking' needs the bronze bookings DataFrame")
        per_booking = per_booking_amounts(bookings_df)
    return performance_from_sides(
        silver_properties_df,
        bookings_per_property,
        review_side(reviews_df).where(F.col("property_id").isNotNull()),
        per_booking,
    )


def revenue_forms(
    silver_properties_df: DataFrame,
    bookings_per_property: DataFrame,
    reviews_df: DataFrame,
    bookings_df: DataFrame,
) -> DataFrame:
    """Both revenue forms of every listing group in one pass.

    Columns: the ten group keys, as_joined_revenue (the stored form) and
    per_booking_revenue (each valid booking row once).
    """
    groups = performance_groups(silver_properties_df)
    bookings = bookings_per_property.select("property_id", "amount_sum")
    review_rows = review_side(reviews_df).where(F.col("property_id").isNotNull()).select("property_id", "review_rows")
    joined = (
        groups.join(bookings, "property_id", "left")
        .join(review_rows, "property_id", "left")
        .join(per_booking_amounts(bookings_df), "property_id", "left")
    )
    live_rows = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    return joined.select(
        *schemas.PERFORMANCE_KEYS,
        F.coalesce(F.col("amount_sum") * live_rows * F.col("_listing_rows"), F.lit(0.0)).alias("as_joined_revenue"),
        F.coalesce(F.col("per_booking_amount"), F.lit(0.0)).alias("per_booking_revenue"),
    )


def performance_from_sides(
    silver_properties_df: DataFrame,
    bookings: DataFrame,
    reviews: DataFrame,
    per_booking: DataFrame | None = None,
) -> DataFrame:
    """The performance table from per-property booking and review aggregates.

    `bookings` has property_id, booking_count and amount_sum (over silver booking rows);
    `reviews` has property_id, review_rows, review_count, rated_rows and rating_sum.  With
    `per_booking` (property_id, per_booking_amount) the revenue is that amount instead of
    the stored, review-multiplied form.
    """
    groups = performance_groups(silver_properties_df)
    joined = groups.join(bookings.select("property_id", "booking_count", "amount_sum"), "property_id", "left").join(
        reviews.select("property_id", "review_rows", "review_count", "rated_rows", "rating_sum"), "property_id", "left"
    )
    if per_booking is None:
        live_rows = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
        total = F.col("amount_sum") * live_rows * F.col("_listing_rows")
    else:
        joined = joined.join(per_booking, "property_id", "left")
        total = F.col("per_booking_amount")

    return joined.select(
        *schemas.PERFORMANCE_KEYS,
        F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count"),
        F.coalesce(total.cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.round(mean_rating(), 2).alias("avg_review_rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
    )
