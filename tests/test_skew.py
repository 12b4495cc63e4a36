"""One property holding a third of all bookings and reviews, one segment a third of listings.

The rows are generated for the test.  Results must equal the literal-join reference SQL,
and the plans must never gather rows into a single partition on the way.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

import golden
import plain
from lodgepole.plans.jobs import Layers
from lodgepole.sources import schemas
from lodgepole.sources.tables import Sources

N = 900


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    listings = spark.range(1, 151).select(
        F.col("id").alias("property_id"),
        (F.col("id") % 7).alias("host_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 4 + 1).cast("bigint").alias("destination_id"),
        F.concat(F.lit("Listing "), F.col("id").cast("string")).alias("title"),
        F.lit("made-up listing").alias("description"),
        (F.lit(80.0) + (F.col("id") * 37) % 200).alias("base_price"),
        F.when(F.col("id") % 3 == 0, F.lit("Apartment")).otherwise(F.lit("Villa")).alias("property_type"),
        F.lit(2).alias("max_guests"),
        F.lit(1).alias("bedrooms"),
        F.lit(1).alias("bathrooms"),
        F.lit(0.0).alias("property_latitude"),
        F.lit(0.0).alias("property_longitude"),
        F.lit(golden.TS).cast("timestamp").alias("created_at"),
    )
    bookings = ids.select(
        F.col("id").alias("booking_id"),
        (F.col("id") % 50).alias("user_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 149 + 2).cast("bigint").alias("property_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("check_in"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300 + F.col("id") % 4).cast("int")).alias("check_out"),
        F.lit(2).alias("guests_count"),
        (F.lit(50.0) + F.col("id") % 90).alias("total_amount"),
        F.lit("confirmed").alias("status"),
        F.lit(golden.TS).cast("timestamp").alias("created_at"),
        F.lit(golden.TS).cast("timestamp").alias("updated_at"),
    )
    reviews = ids.select(
        F.col("id").alias("review_id"),
        F.col("id").alias("booking_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 149 + 2).cast("bigint").alias("property_id"),
        (F.col("id") % 50).alias("user_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"),
        F.lit("made-up review").alias("comment"),
        (F.col("id") % 11 == 0).alias("is_deleted"),
        F.lit(golden.TS).cast("timestamp").alias("created_at"),
        F.lit(golden.TS).cast("timestamp").alias("updated_at"),
    )
    destinations = spark.createDataFrame(
        [(i, f"Place {i}", "Land", None, None) for i in range(1, 6)], schemas.DESTINATIONS
    )
    src = Sources(bookings=bookings, listings=listings, reviews=reviews, destinations=destinations)
    folder = golden.write_sources(src, str(tmp_path_factory.mktemp("skew")))
    return Layers(src), folder


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_plan_gathers_rows_into_one_partition(skewed):
    lay, _ = skewed
    for df in (lay.performance, lay.performance_per_booking, lay.silver_bookings):
        assert "SinglePartition" not in explained(df)


def test_no_raw_booking_crosses_a_join(skewed, spark):
    lay, _ = skewed
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lay.booking_totals._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    below = plan[plan.index("Join Inner") :].split("\n")[1]
    assert "Aggregate [property_id" in below
