"""Bookings over time: their versions, the nights they claim, and what the current ones amount to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.functions.values import normalized_status, valid_checkout
from lodgepole.plans.reports import kpi_total_revenue
from lodgepole.sources import schemas
from lodgepole.sources.catalog import TableInfo
from lodgepole.sources.tables import conform

HISTORY_INFO = TableInfo(
    "Every version of every booking with the period in which it held",
    {"layer": "history", "source": "bookings", "grain": "booking_id, updated_at"},
)


def booking_version_history(bookings: DataFrame) -> DataFrame:
    """One row per booking and update time, with `valid_to` and `is_current`.

    A version holds from `updated_at` (NULL: since ever) until just before `valid_to`, the
    booking's next update.  Of several rows with the same update time, the one created last counts,
    then the one with the greatest values from left to right.  Bookings without an id are left out.
    """
    keys = ["booking_id", "updated_at"]
    others = [c for c in schemas.BOOKING_COLUMNS if c not in (*keys, "created_at")]
    versions = (
        conform(bookings, "bookings")
        .where("booking_id is not null")
        .groupBy(*keys)
        .agg(F.max(F.struct("created_at", *others)).alias("row"))
        .select(*keys, "row.*")
        .select(*schemas.BOOKING_COLUMNS)
    )
    by_update = Window.partitionBy("booking_id").orderBy(F.col("updated_at").asc_nulls_first())
    dated = versions.withColumn("valid_to", F.lead("updated_at").over(by_update))
    return dated.withColumn("is_current", F.col("valid_to").isNull())


def not_cancelled():
    """Whether a booking stands; a NULL status is not a cancellation."""
    return F.coalesce(normalized_status() != "cancelled", F.lit(True))


def overbooked_periods(history: DataFrame) -> DataFrame:
    """Unbroken runs of nights that two or more standing bookings of one property claim.

    Arrivals and departures are summed per property and day before they are put in order, so a
    property has at most one row per calendar day, however many bookings it takes.
    """
    standing = history.where(F.col("is_current") & F.col("property_id").isNotNull() & valid_checkout() & not_cancelled())
    changes = F.inline(
        F.array(
            F.struct(F.col("check_in").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("check_out").alias("day"), F.lit(-1).alias("change")),
        )
    )
    days = standing.select("property_id", changes).groupBy("property_id", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("property_id").orderBy("day")
    stretches = days.select(
        *("property_id", "day"),
        F.lead("day").over(order).alias("until"),
        F.sum("change").over(order).alias("bookings"),
    )
    # Stretches of a run follow each other directly; each free or single-booked one ends a run.
    breaks = F.sum((F.col("bookings") < 2).cast("int")).over(order)
    return (
        stretches.withColumn("run", breaks)
        .where("bookings >= 2")
        .groupBy("property_id", "run")
        .agg(
            F.min("day").alias("first_night"),
            F.date_sub(F.max("until"), 1).alias("last_night"),
            F.max("bookings").alias("peak_bookings"),
            F.sum((F.col("bookings") - 1) * F.datediff("until", "day")).alias("excess_nights"),
        )
        .drop("run")
    )


def revenue_reconciliation(perf: DataFrame, silver_properties_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Five stages from the stored total revenue to the amount of all standing bookings.

    Each stage changes one thing: counting every booking row once, then only current versions,
    then without cancelled ones, then with properties that never reached the gold table.
    """
    listed = silver_properties_df.select("property_id").where("property_id is not null").distinct()
    listed = listed.withColumn("listed", F.lit(True))

    def amounts(rows: DataFrame, **stages) -> DataFrame:
        # Summed per property first, so no property's bookings meet in one task.
        sums = {name: F.sum(F.when(condition, F.col("total_amount"))).alias(name) for name, condition in stages.items()}
        return rows.where(valid_checkout()).groupBy("property_id").agg(*sums.values()).join(listed, "property_id", "left")

    in_gold = F.col("listed").isNotNull()
    rows = amounts(conform(bookings, "bookings"), paid=F.lit(True)).agg(
        F.sum(F.when(in_gold, F.col("paid"))).alias("per_booking_row")
    )
    current = amounts(booking_version_history(bookings).where("is_current"), paid=F.lit(True), kept=not_cancelled()).agg(
        F.sum(F.when(in_gold, F.col("paid"))).alias("current_version"),
        F.sum(F.when(in_gold, F.col("kept"))).alias("not_cancelled"),
        F.sum("kept").alias("all_properties"),
    )
    stored = kpi_total_revenue(perf).toDF("stored")

    def staged(totals: DataFrame, first: int) -> DataFrame:
        stages = [
            F.struct(F.lit(first + i).alias("position"), F.lit(name).alias("stage"), F.coalesce(name, F.lit(0.0)).alias("amount"))
            for i, name in enumerate(totals.columns)
        ]
        return totals.select(F.inline(F.array(*stages)))

    found = staged(stored, 1).union(staged(rows, 2)).union(staged(current, 3))
    before = F.lag("amount").over(Window.orderBy("position"))  # five rows
    return found.withColumn("change", F.col("amount") - before).orderBy("position")
