"""Forecast of booked nights per destination and month from the same months of earlier years."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.functions.values import month_start

#: Whole years of history that a forecast looks at.
YEARS = 3
#: Nights that the season shared by all destinations weighs against a destination's own.
SHARED_NIGHTS = 5000


def demand_forecast(
    silver_bookings_df: DataFrame, destinations: DataFrame, first_month: datetime.date, horizon: int = 6
) -> DataFrame:
    """Actual and forecast nights of every destination in `horizon` months from `first_month` on.

    A forecast is the destination's mean nights per year times the month's share of a year.  That
    share mixes the destination's own with that of all destinations: few bookings say little
    about a season, many say enough.  Stays from `first_month` on change no forecast.  A
    destination without earlier bookings gets 0.
    """
    start = F.lit(first_month).cast("date")
    nights = (
        silver_bookings_df.withColumn("month", month_start(F.col("check_in")))
        .groupBy("destination_id", "month")
        .agg(F.sum("nights_stayed").alias("nights"))
    )
    years_back = F.floor((F.months_between(start, "month") - 1) / 12)
    past = (
        nights.where((F.col("month") < start) & (F.col("month") >= F.add_months(start, -12 * YEARS)))
        .withColumn("year", years_back)
        .withColumn("season", F.month("month"))
    )
    whole = Window.partitionBy()  # at most 12 rows a year
    shared = (
        past.groupBy("year", "season")
        .agg(F.sum("nights").alias("nights"))
        .select("season", "nights", F.size(F.collect_set("year").over(whole)).alias("years"), F.sum("nights").over(whole).alias("all"))
        .groupBy("season", "years")
        .agg((F.sum("nights") / F.max("all")).alias("shared"))
    )
    own = past.groupBy("destination_id", "season").agg(F.sum("nights").alias("own"))
    level = past.groupBy("destination_id").agg(F.sum("nights").alias("level"))

    months = F.explode(F.array(*[F.add_months(start, i) for i in range(horizon)])).alias("month")
    wanted = destinations.select("destination_id", months).withColumn("season", F.month("month"))
    share = (F.coalesce("own", F.lit(0)) + SHARED_NIGHTS * F.col("shared")) / (F.col("level") + SHARED_NIGHTS)
    return (
        wanted.join(nights, ["destination_id", "month"], "left")
        .join(own, ["destination_id", "season"], "left")
        .join(level, "destination_id", "left")
        .join(shared, "season", "left")
        .select(
            *("destination_id", "month"),
            F.coalesce("nights", F.lit(0)).cast("long").alias("actual_nights"),
            F.coalesce(F.col("level") / F.col("years") * share, F.lit(0.0)).alias("forecast_nights"),
        )
    )
