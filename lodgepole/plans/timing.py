"""Jobs that look at bookings as of a moment: pace, features for price models, backtest, seasons."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.functions.pricing import DEFAULT_RULES, PricingRules, demand_index
from lodgepole.functions.values import is_live, month_start, nights, valid_checkout
from lodgepole.operators.lineage import reuse
from lodgepole.plans.activity import utc_date
from lodgepole.plans.bookings_history import not_cancelled

#: Month starts at which the bookings of an arrival month are counted, relative to that month.
FIRST_LOOK, LAST_LOOK = -10, 1


def utc_midnight(day: Column) -> Column:
    """The moment a UTC day begins, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def booking_pace(history: DataFrame, silver_properties_df: DataFrame) -> DataFrame:
    """Nights and amount on the books per destination, arrival month and month start before it.

    A booking counts as it stood at that moment, so later changes leave earlier rows alone.
    `nights_year_before` is the figure of the same arrival month and lead time one year earlier.
    """
    by_update = Window.partitionBy("booking_id").orderBy(F.col("updated_at").asc_nulls_first())
    since = F.when(F.row_number().over(by_update) > 1, F.col("updated_at"))  # the first version holds since ever
    arrival = month_start(F.col("check_in"))
    looks = F.explode(F.transform(F.sequence(F.lit(FIRST_LOOK), F.lit(LAST_LOOK)), lambda i: F.add_months("arrival_month", i)))
    moment = utc_midnight(F.col("as_of"))

    def reached(column: str) -> Column:
        return F.col(column).isNull() | (F.col(column) <= moment)

    per_property = (
        history.withColumn("since", since)
        .where(valid_checkout() & not_cancelled() & F.col("property_id").isNotNull())
        .withColumn("arrival_month", arrival)
        .withColumn("as_of", looks)
        .where(reached("since") & reached("created_at") & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        .groupBy("property_id", "arrival_month", "as_of")
        .agg(F.sum(nights()).alias("nights"), F.sum("total_amount").alias("amount"))
    )
    places = silver_properties_df.select("property_id", "destination_id").distinct()
    keys = ["destination_id", "arrival_month", "as_of"]
    booked = per_property.join(places, "property_id").groupBy(*keys).agg(F.sum("nights").alias("nights"), F.sum("amount").alias("amount"))
    # Every figure also counts for the row one year later, which saves joining the table to itself.
    own = F.struct(*keys[1:], "nights", F.coalesce("amount", F.lit(0.0)).alias("amount"), F.lit(None).cast("long").alias("before"))
    later = F.struct(
        *[F.add_months(key, 12).alias(key) for key in keys[1:]],
        F.lit(None).cast("long").alias("nights"),
        F.lit(None).cast("double").alias("amount"),
        F.col("nights").alias("before"),
    )
    return (
        booked.select("destination_id", F.inline(F.array(own, later)))
        .groupBy(*keys)
        .agg(F.sum("nights").alias("nights"), F.sum("amount").alias("amount"), F.coalesce(F.sum("before"), F.lit(0)).alias("nights_year_before"))
        .where("nights is not null")
    )


def booking_time_features(history: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every current booking with what was known about its property just before it was made.

    Bookings and reviews are known from their last update on (from their creation if never
    updated).  Counts are running sums over a property's changes.  They are summed per month first
    and each month then adds its own days, so no task sees the whole past of a busy property.
    """
    counts = ["booking_count", "review_count", "ratings", "rated"]
    known = F.coalesce("updated_at", "created_at")

    def first_known(rows: DataFrame, key: str, count: str) -> DataFrame:
        once = rows.where(F.col(key).isNotNull()).groupBy("property_id", key).agg(F.min(known).alias("at"))
        return once.select("property_id", "at", F.lit(1).alias(count))

    live = reviews.where(is_live())
    rated = live.where("rating is not null").select("property_id", known.alias("at"), F.col("rating").cast("double").alias("ratings"), F.lit(1).alias("rated"))
    changes = (
        first_known(bookings.where(valid_checkout()), "booking_id", "booking_count")
        .unionByName(first_known(live, "review_id", "review_count"), allowMissingColumns=True)
        .unionByName(rated, allowMissingColumns=True)
        .where("property_id is not null and at is not null")
        .groupBy("property_id", "at")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
        .withColumn("month", month_start(F.col("at")))
    )
    asked = history.where(
        F.col("is_current") & valid_checkout() & F.col("property_id").isNotNull() & F.col("created_at").isNotNull() & F.col("total_amount").isNotNull()
    ).select(
        "property_id",
        F.col("created_at").alias("at"),
        month_start(F.col("created_at")).alias("month"),
        F.struct(
            "booking_id",
            (F.col("total_amount") / nights()).alias("nightly_rate"),
            F.datediff("check_in", utc_date("created_at")).alias("lead_days"),
        ).alias("booking"),
    )
    events = reuse(changes.unionByName(asked, allowMissingColumns=True))

    # One row per property and month with the sums of all earlier months; it opens the month.
    earlier = Window.partitionBy("property_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = events.groupBy("property_id", "month").agg(*[F.sum(c).alias(c) for c in counts])
    opening = monthly.select("property_id", "month", *[F.sum(c).over(earlier).alias(c) for c in counts])
    # At the same moment bookings come before changes, as only earlier changes are known to them.
    so_far = Window.partitionBy("property_id", "month").orderBy(F.col("at").asc_nulls_first(), F.col("booking").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in counts}
    found = events.unionByName(opening, allowMissingColumns=True).withColumns(sums).where("booking is not null")
    return found.select(
        "booking.booking_id",
        "property_id",
        F.col("at").alias("created_at"),
        *("booking.nightly_rate", "booking.lead_days", "booking_count", "review_count"),
        F.when(F.col("rated") > 0, F.col("ratings") / F.col("rated")).alias("avg_review_rating"),
    )


def recommendation_backtest(predictions: DataFrame, history: DataFrame, since: datetime.datetime) -> DataFrame:
    """How properties sold after `since` by the label they had before, and which price was nearer.

    `predictions` must be made from what was known before `since`.  Properties whose prediction
    rows disagree are left out.
    """
    facts = F.struct("property_type", "actual_price", "predicted_optimal_price", "pricing_recommendation")
    labelled = (
        predictions.groupBy("property_id")
        .agg(F.min(facts).alias("first"), F.max(facts).alias("last"))
        .where(F.col("first").eqNullSafe(F.col("last")))
        .select("property_id", "first.*")
    )
    paid_nights = F.when(F.col("total_amount").isNotNull(), nights())
    sold = (
        history.where(F.col("is_current") & (F.col("created_at") >= F.lit(since).cast("timestamp")) & valid_checkout() & not_cancelled())
        .groupBy("property_id")
        .agg(F.sum(nights()).alias("nights"), (F.sum("total_amount") / F.sum(paid_nights)).alias("paid"))
    )

    def error(price: str) -> Column:
        known = F.col("paid").isNotNull() & F.col("actual_price").isNotNull() & F.col("predicted_optimal_price").isNotNull()
        return F.avg(F.when(known, F.abs(F.col(price) - F.col("paid"))))

    return (
        labelled.join(sold, "property_id", "left")
        .groupBy("property_type", "pricing_recommendation")
        .agg(
            F.count("*").alias("property_count"),
            F.coalesce(F.sum("nights"), F.lit(0)).alias("nights_sold"),
            error("predicted_optimal_price").alias("prediction_error"),
            error("actual_price").alias("listing_error"),
        )
    )


def seasonal_price_calendar(scored: DataFrame, silver_bookings_df: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Twelve monthly prices per property and destination from its predicted price and the season.

    The season of a month is the destination's mean demand in it relative to all months.  Months
    are averaged over how often they occur, so a year cut short does not look like a low season.
    """
    price = F.col("predicted_optimal_price")
    agreed = (F.count(price) == F.count("*")) & (F.min(price) == F.max(price))
    priced = scored.groupBy("property_id", "destination_id").agg(F.when(agreed, F.min(price)).alias("predicted_optimal_price"))

    arrival = month_start(F.col("check_in"))
    span = silver_bookings_df.agg(F.sequence(F.min(arrival), F.max(arrival), F.expr("interval 1 month")).alias("months"))
    occurring = (
        span.select(F.explode("months").alias("start"), F.least(F.size("months"), F.lit(12)).alias("n_months"))
        .groupBy(F.month("start").alias("month"), "n_months")
        .agg(F.count("*").alias("times"))
    )
    booked = silver_bookings_df.groupBy("destination_id", F.month("check_in").alias("month")).agg(F.sum("nights_stayed").alias("nights"))
    demand = booked.join(occurring, "month").withColumn("demand", F.col("nights") / F.col("times"))
    place = Window.partitionBy("destination_id")  # at most twelve rows
    seasons = demand.select("destination_id", F.struct("month", "demand").alias("season"), (F.sum("demand").over(place) / F.col("n_months")).alias("mean"))
    seasons = seasons.groupBy("destination_id", "mean").agg(F.map_from_entries(F.collect_list("season")).alias("demand"))
    calendar = (
        priced.join(seasons, "destination_id", "left")
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(occurring.select("month", "times"), "month", "left")
    )
    demand_then = F.coalesce(F.element_at("demand", F.col("month")), F.lit(0.0))
    index = demand_index(demand_then, F.when(F.col("times").isNotNull(), F.col("mean")), rules)
    factor = F.lit(1.0) + F.lit(rules.demand_weight) * (F.col("season_index") - F.lit(1.0))
    return calendar.withColumn("season_index", index).select(
        *("property_id", "destination_id", "month", "predicted_optimal_price", "season_index"),
        F.round(price * factor, rules.price_digits).alias("seasonal_price"),
    )
