"""Activity reports: per-property, per-guest, per-host and per-month booking and review figures.

"Valid bookings" throughout are bookings rows, each source row once, whose property_id
some listing has and whose check-out follows check-in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.values import is_live, month_start, nights, normalized_status, ratio, valid_checkout
from lodgepole.operators.percentiles import approx_group_stats, exact_group_stats
from lodgepole.plans.current_state import bookings_current_state
from lodgepole.plans.performance import mean_rating, review_side
from lodgepole.plans.quality import listing_ids
from lodgepole.plans.sqltext import LIVE_REVIEWS_CTE, SILVER_BOOKINGS_CTE, SILVER_PROPERTIES_CTE, VALID_BOOKINGS_CTE


def utc_date(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def valid_bookings(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Bookings rows with a listed property and a valid stay, each source row once."""
    return bookings.where(valid_checkout()).join(listing_ids(listings), "property_id", "left_semi")


def property_booking_stats(bookings_per_property: DataFrame) -> DataFrame:
    """Per property of silver bookings: rows, distinct bookings, amount sum and nights sum.

    The input comes from `performance.booking_totals` or `performance.booking_side`.
    """
    return bookings_per_property.select(
        "property_id",
        F.col("booking_rows").cast("bigint"),
        "booking_count",
        "amount_sum",
        F.col("nights_sum").cast("bigint"),
    )


def property_review_stats(reviews: DataFrame) -> DataFrame:
    """Per property (NULL a group): live review rows, distinct reviews, rated rows, mean rating."""
    return review_side(reviews).select(
        "property_id",
        F.col("review_rows").cast("bigint"),
        "review_count",
        F.col("rated_rows").cast("bigint"),
        mean_rating().alias("avg_rating"),
    )


def monthly_booking_trend(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Per check-in month: valid booking rows, distinct bookings, nights and amount."""
    valid = valid_bookings(bookings, listings).withColumn("month", month_start(F.col("check_in")))
    per_booking = valid.groupBy("month", "booking_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(nights()).alias("_nights"),
        F.sum("total_amount").alias("_amount"),
    )
    return per_booking.groupBy("month").agg(
        F.sum("_rows").cast("bigint").alias("booking_rows"),
        F.count("booking_id").alias("booking_count"),
        F.sum("_nights").cast("bigint").alias("nights_sum"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("amount_sum"),
    )


def review_activity_by_month(reviews: DataFrame) -> DataFrame:
    """Per UTC month of review creation: live review rows, rated rows and mean rating."""
    live = reviews.where(is_live()).withColumn("month", F.trunc(utc_date("created_at"), "month"))
    return live.groupBy("month").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("rating").alias("rated_rows"),
        F.avg("rating").alias("avg_rating"),
    )


def average_nightly_rate(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Per property: paid nights, amount, realised nightly rate and the listed base price.

    The base price is reported only when the property's listing rows agree on one value.
    Bookings are summed per property before they meet the listings.
    """
    valid = bookings.where(valid_checkout() & F.col("property_id").isNotNull())
    paid = F.col("total_amount").isNotNull()
    per_property = valid.groupBy("property_id").agg(
        F.coalesce(F.sum(F.when(paid, nights())), F.lit(0)).cast("bigint").alias("paid_nights"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount_sum"),
    )
    prices = (
        listings.where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.min("base_price").alias("_lo"), F.max("base_price").alias("_hi"))
        .select("property_id", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("base_price"))
    )
    return per_property.join(prices, "property_id").select(
        "property_id",
        "paid_nights",
        "amount_sum",
        F.when(F.col("paid_nights") > 0, F.col("amount_sum") / F.col("paid_nights")).alias("nightly_rate"),
        "base_price",
    )


def guest_booking_summary(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Per guest: distinct bookings and properties, nights and spend over valid bookings."""
    valid = valid_bookings(bookings, listings).where(F.col("user_id").isNotNull())
    return valid.groupBy("user_id").agg(
        F.count_distinct("booking_id").alias("booking_count"),
        F.count_distinct("property_id").alias("property_count"),
        F.sum(nights()).cast("bigint").alias("nights_sum"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount_sum"),
    )


def host_performance(silver_properties_df: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per host: listed properties, distinct valid bookings, per-booking revenue, mean live rating.

    Bookings and reviews are reduced to per-property (and per-booking) partial sums before
    they meet the host mapping, so the joins carry aggregates rather than raw rows.
    """
    hosts = (
        silver_properties_df.select("host_id", "property_id")
        .where(F.col("host_id").isNotNull() & F.col("property_id").isNotNull())
        .distinct()
    )
    per_booking = (
        bookings.where(valid_checkout() & F.col("property_id").isNotNull())
        .groupBy("property_id", "booking_id")
        .agg(F.sum("total_amount").alias("_amount"))
    )
    host_bookings = (
        per_booking.join(hosts, "property_id", "inner")
        .groupBy("host_id", "booking_id")
        .agg(F.sum("_amount").alias("_amount"))
        .groupBy("host_id")
        .agg(F.count("booking_id").alias("booking_count"), F.sum("_amount").alias("_revenue"))
    )
    per_property_reviews = (
        reviews.where(is_live() & F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rated"))
    )
    host_reviews = (
        per_property_reviews.join(hosts, "property_id", "inner")
        .groupBy("host_id")
        .agg(F.sum("_rating_sum").alias("rating_sum"), F.sum("_rated").alias("rated_rows"))
    )
    host_counts = hosts.groupBy("host_id").agg(F.count(F.lit(1)).alias("property_count"))
    return (
        host_counts.join(host_bookings, "host_id", "left")
        .join(host_reviews, "host_id", "left")
        .select(
            "host_id",
            "property_count",
            F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count"),
            F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"),
            mean_rating().alias("avg_rating"),
        )
    )


def approx_distinct_guests_by_destination(silver_bookings_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per destination: exact guest rows and a HyperLogLog++ estimate of distinct guests."""
    return silver_bookings_df.groupBy("destination_id").agg(
        F.count("user_id").alias("guest_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_guests"),
    )


def approx_booking_amount_quantiles(silver_bookings_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per property type: booking rows and sketch-based median and 90th percentile amount."""
    stats = approx_group_stats(
        silver_bookings_df.select("property_type", "total_amount"),
        ["property_type"],
        "total_amount",
        {"median_amount": 0.5, "p90_amount": 0.9},
        accuracy=accuracy,
        rows_name="booking_rows",
    )
    return stats.select("property_type", "booking_rows", "median_amount", "p90_amount")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

PROPERTY_BOOKING_STATS_SQL = (
    "WITH "
    + SILVER_BOOKINGS_CTE
    + """
SELECT property_id, COUNT(*) AS booking_rows, COUNT(DISTINCT booking_id) AS booking_count,
       SUM(total_amount) AS amount_sum, SUM(nights_stayed) AS nights_sum
FROM silver_bookings GROUP BY property_id"""
)

PROPERTY_REVIEW_STATS_SQL = (
    "WITH "
    + LIVE_REVIEWS_CTE
    + """
SELECT property_id, COUNT(*) AS review_rows, COUNT(DISTINCT review_id) AS review_count,
       COUNT(rating) AS rated_rows, AVG(rating) AS avg_rating
FROM live_reviews GROUP BY property_id"""
)

MONTHLY_BOOKING_TREND_SQL = (
    "WITH "
    + VALID_BOOKINGS_CTE
    + """
SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, COUNT(*) AS booking_rows,
       COUNT(DISTINCT booking_id) AS booking_count,
       SUM(date_diff('day', check_in, check_out)) AS nights_sum,
       COALESCE(SUM(total_amount), 0) AS amount_sum
FROM valid_bookings GROUP BY 1"""
)

REVIEW_ACTIVITY_BY_MONTH_SQL = (
    "WITH "
    + LIVE_REVIEWS_CTE
    + """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       COUNT(*) AS review_rows, COUNT(rating) AS rated_rows, AVG(rating) AS avg_rating
FROM live_reviews GROUP BY 1"""
)

AVERAGE_NIGHTLY_RATE_SQL = (
    "WITH "
    + VALID_BOOKINGS_CTE
    + """,
per_property AS (
  SELECT property_id,
         COALESCE(SUM(date_diff('day', check_in, check_out)) FILTER (WHERE total_amount IS NOT NULL), 0)
           AS paid_nights,
         COALESCE(SUM(total_amount), 0) AS amount_sum
  FROM valid_bookings GROUP BY property_id
),
prices AS (
  SELECT property_id, CASE WHEN COUNT(DISTINCT base_price) = 1 THEN MIN(base_price) END AS base_price
  FROM listings WHERE property_id IS NOT NULL GROUP BY property_id
)
SELECT pp.property_id, pp.paid_nights, pp.amount_sum,
       CASE WHEN pp.paid_nights > 0 THEN pp.amount_sum / pp.paid_nights END AS nightly_rate,
       pr.base_price
FROM per_property pp LEFT JOIN prices pr ON pp.property_id = pr.property_id"""
)

GUEST_BOOKING_SUMMARY_SQL = (
    "WITH "
    + VALID_BOOKINGS_CTE
    + """
SELECT user_id, COUNT(DISTINCT booking_id) AS booking_count, COUNT(DISTINCT property_id) AS property_count,
       SUM(date_diff('day', check_in, check_out)) AS nights_sum,
       COALESCE(SUM(total_amount), 0) AS amount_sum
FROM valid_bookings WHERE user_id IS NOT NULL GROUP BY user_id"""
)

HOST_PERFORMANCE_SQL = (
    "WITH "
    + SILVER_PROPERTIES_CTE
    + ",\n"
    + VALID_BOOKINGS_CTE
    + ",\n"
    + LIVE_REVIEWS_CTE
    + """,
hosts AS (
  SELECT DISTINCT host_id, property_id FROM silver_properties
  WHERE host_id IS NOT NULL AND property_id IS NOT NULL
),
hb AS (
  SELECT h.host_id, COUNT(DISTINCT b.booking_id) AS booking_count, SUM(b.total_amount) AS revenue
  FROM hosts h JOIN valid_bookings b ON b.property_id = h.property_id GROUP BY h.host_id
),
hr AS (
  SELECT h.host_id, AVG(r.rating) AS avg_rating
  FROM hosts h JOIN live_reviews r ON r.property_id = h.property_id GROUP BY h.host_id
),
hc AS (SELECT host_id, COUNT(*) AS property_count FROM hosts GROUP BY host_id)
SELECT hc.host_id, hc.property_count, COALESCE(hb.booking_count, 0) AS booking_count,
       COALESCE(hb.revenue, 0) AS revenue, hr.avg_rating
FROM hc LEFT JOIN hb ON hc.host_id = hb.host_id LEFT JOIN hr ON hc.host_id = hr.host_id"""
)


def segment_price_drift(silver_bookings_df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Per segment and check-in month: realised nightly rate against the listed segment mean.

    Realised rate = amount / nights over silver booking rows with an amount; the ratio to
    the segment's mean listed price shows where list prices lag or lead what guests pay.
    Segments whose key is NULL have no benchmark and get a NULL ratio.
    """
    paid = F.col("total_amount").isNotNull()
    monthly = (
        silver_bookings_df.withColumn("month", month_start(F.col("check_in")))
        .groupBy("property_type", "destination_id", "month")
        .agg(
            F.count(F.lit(1)).alias("booking_rows"),
            F.coalesce(F.sum(F.when(paid, F.col("nights_stayed"))), F.lit(0)).cast("bigint").alias("paid_nights"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount_sum"),
        )
    )
    listed = benchmarks.select("property_type", "destination_id", "avg_price_by_segment")
    rate = F.when(F.col("paid_nights") > 0, F.col("amount_sum") / F.col("paid_nights"))
    return (
        monthly.join(listed, ["property_type", "destination_id"], "left")
        .withColumn("realised_nightly_rate", rate)
        .select(
            "property_type",
            "destination_id",
            "month",
            "booking_rows",
            "paid_nights",
            "realised_nightly_rate",
            "avg_price_by_segment",
            F.when(F.col("avg_price_by_segment") > 0, F.col("realised_nightly_rate") / F.col("avg_price_by_segment"))
            .alias("rate_to_list_ratio"),
        )
    )


SEGMENT_PRICE_DRIFT_SQL = (
    "WITH "
    + ",\n".join([SILVER_PROPERTIES_CTE, SILVER_BOOKINGS_CTE])
    + """,
listed AS (
  SELECT property_type, destination_id, AVG(base_price) AS avg_price_by_segment
  FROM silver_properties GROUP BY property_type, destination_id
),
monthly AS (
  SELECT property_type, destination_id, CAST(date_trunc('month', check_in) AS DATE) AS month,
         COUNT(*) AS booking_rows,
         COALESCE(SUM(nights_stayed) FILTER (WHERE total_amount IS NOT NULL), 0) AS paid_nights,
         COALESCE(SUM(total_amount), 0) AS amount_sum
  FROM silver_bookings GROUP BY 1, 2, 3
)
SELECT m.property_type, m.destination_id, m.month, m.booking_rows, m.paid_nights,
       CASE WHEN m.paid_nights > 0 THEN m.amount_sum / m.paid_nights END AS realised_nightly_rate,
       l.avg_price_by_segment,
       CASE WHEN l.avg_price_by_segment > 0 AND m.paid_nights > 0
            THEN (m.amount_sum / m.paid_nights) / l.avg_price_by_segment END AS rate_to_list_ratio
FROM monthly m
LEFT JOIN listed l ON m.property_type = l.property_type AND m.destination_id = l.destination_id"""
)


def review_response_latency(reviews: DataFrame, bookings: DataFrame, prompt_days: int = 14) -> DataFrame:
    """Per UTC month of review creation: how many days after check-out guests write reviews.

    Live reviews citing a booking are matched to that booking's latest check-out date among
    its versions; days = UTC review date minus check-out.  Mean, exact median and 90th
    percentile come from the distributed percentile operator; `prompt_share` is the share
    written within `prompt_days` days.  Reviews dated before check-out count with negative
    days, so data errors stay visible.
    """
    checkouts = (
        bookings.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.max("check_out").alias("check_out"))
        .where(F.col("check_out").isNotNull())
    )
    dated = (
        reviews.where(is_live() & F.col("booking_id").isNotNull() & F.col("created_at").isNotNull())
        .select("booking_id", utc_date("created_at").alias("review_date"))
        .join(checkouts, "booking_id", "inner")
        .select(
            F.trunc("review_date", "month").alias("month"),
            F.datediff("review_date", "check_out").cast("double").alias("days"),
        )
    )
    stats = exact_group_stats(
        dated, ["month"], "days", {"median_days": 0.5, "p90_days": 0.9}, mean_name="mean_days", rows_name="reviews"
    )
    prompt = dated.groupBy("month").agg(F.avg((F.col("days") <= prompt_days).cast("double")).alias("prompt_share"))
    return stats.join(prompt, "month", "inner").select(
        "month", F.col("reviews").cast("bigint").alias("reviews"), "mean_days", "median_days", "p90_days", "prompt_share"
    )


REVIEW_RESPONSE_LATENCY_SQL = (
    "WITH "
    + LIVE_REVIEWS_CTE
    + """,
checkouts AS (
  SELECT booking_id, MAX(check_out) AS check_out FROM bookings
  WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING MAX(check_out) IS NOT NULL
),
dated AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', r.created_at) AS DATE)) AS DATE) AS month,
         CAST(date_diff('day', c.check_out, CAST(timezone('UTC', r.created_at) AS DATE)) AS DOUBLE) AS days
  FROM live_reviews r JOIN checkouts c ON r.booking_id = c.booking_id
  WHERE r.created_at IS NOT NULL
)
SELECT month, COUNT(*) AS reviews, AVG(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       AVG(CASE WHEN days <= 14 THEN 1.0 ELSE 0.0 END) AS prompt_share
FROM dated GROUP BY month"""
)


def destination_occupancy(bookings: DataFrame, listings: DataFrame, silver_properties_df: DataFrame) -> DataFrame:
    """Per destination and check-in month: booked nights against the nights on offer.

    Only the latest version of each booking counts, and none that is cancelled.  Nights of
    valid bookings are credited to their check-in month; the offer is the number
    of distinct listed properties of the destination times the days of that month, so
    occupancy shows seasonal peaks that segment prices do not react to.  A property listed
    under two destinations counts for both.
    """
    places = (
        silver_properties_df.select("property_id", "destination_id")
        .where(F.col("property_id").isNotNull() & F.col("destination_id").isNotNull())
        .distinct()
    )
    listed = places.groupBy("destination_id").agg(F.count(F.lit(1)).alias("listed_properties"))
    monthly = (
        valid_bookings(bookings_current_state(bookings), listings)
        .where(F.coalesce(normalized_status() != "cancelled", F.lit(True)))
        .join(places, "property_id", "inner")
        .withColumn("month", month_start(F.col("check_in")))
        .groupBy("destination_id", "month")
        .agg(F.count(F.lit(1)).alias("booking_rows"), F.sum(nights()).cast("bigint").alias("booked_nights"))
    )
    days = F.dayofmonth(F.last_day(F.col("month")))
    return monthly.join(listed, "destination_id", "inner").select(
        "destination_id",
        "month",
        "booking_rows",
        "booked_nights",
        "listed_properties",
        (F.col("booked_nights") / (F.col("listed_properties") * days)).alias("occupancy"),
    )


def host_portfolio_concentration(silver_properties_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per destination and host: the host's listings and revenue, and their share of the destination's.

    A property counts once per host and destination that list it, however often its row repeats.
    Revenue sums every valid booking row once.
    """
    listed = silver_properties_df.select("destination_id", "host_id", "property_id").where("property_id is not null")
    paid = bookings.where(valid_checkout()).groupBy("property_id").agg(F.sum("total_amount").alias("amount"))

    def portfolio(keys: list[str], properties: str, revenue: str) -> DataFrame:
        held = listed.select(*keys, "property_id").distinct().join(paid, "property_id", "left")
        return held.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(properties), F.coalesce(F.sum("amount"), F.lit(0.0)).alias(revenue)
        )

    hosts = portfolio(["destination_id", "host_id"], "property_count", "revenue").where("host_id is not null")
    places = portfolio(["destination_id"], "all_properties", "all_revenue")
    return hosts.join(places, "destination_id").select(
        *("destination_id", "host_id", "property_count"),
        ratio(F.col("property_count"), F.col("all_properties")).alias("property_share"),
        "revenue",
        ratio(F.col("revenue"), F.col("all_revenue")).alias("revenue_share"),
    )
