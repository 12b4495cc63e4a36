"""Streaming jobs end where their batch counterparts are, across restarts and late rows.

The odd tables are copied into a landing folder in parts: the first run sees only some
booking and review files, a second run (a restart from the checkpoint) sees the rest.  The
later parts hold rows whose days were already reported, so lateness is exercised too.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from conftest import assert_frames_equal, data_dir, duck
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lodgepole.plans import jobs
from lodgepole.sources import catalog
from lodgepole.streaming import jobs as streams

AUDIT = ("_ingested_at", "_computed_at")
PARTS = 4


def land(folder: str, source_dir: str, upto: int) -> None:
    """Copy listings and destinations whole and the first `upto` parts of the event tables."""
    for name in ("listings", "destinations"):
        target = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(target):
            pq.write_table(pq.read_table(os.path.join(source_dir, f"{name}.parquet")), target)
    for name in ("bookings", "reviews"):
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        size = -(-table.num_rows // PARTS)
        for part in range(upto):
            target = os.path.join(folder, f"{name}-{part:04d}.parquet")
            if not os.path.exists(target):
                pq.write_table(table.slice(part * size, size), target)


@pytest.fixture
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return folder


def run_twice(spark, landing, job, **kwargs):
    """First run on half of the files, second run (restart) after the rest arrive."""
    source = data_dir("odd")
    schema = f"t_stream_{uuid.uuid4().hex[:8]}"
    land(landing, source, PARTS // 2)
    job(spark, landing, schema=schema, max_files_per_trigger=1, **kwargs)
    land(landing, source, PARTS)
    return schema, job(spark, landing, schema=schema, max_files_per_trigger=1, **kwargs)


def test_bronze_bookings_stream_keeps_every_row_once(spark, landing):
    _, got = run_twice(spark, landing, streams.stream_bronze_bookings)
    assert_frames_equal(got, jobs.bronze_bookings(spark, data_dir("odd")), drop=AUDIT)


def test_bronze_reviews_stream_keeps_every_row_once(spark, landing):
    _, got = run_twice(spark, landing, streams.stream_bronze_reviews)
    assert_frames_equal(got, jobs.bronze_reviews(spark, data_dir("odd")), drop=AUDIT)


def test_silver_stream_and_its_running_expectation_totals(spark, landing):
    schema, got = run_twice(spark, landing, streams.stream_silver_bookings)
    assert_frames_equal(got, jobs.silver_bookings(spark, data_dir("odd")), drop=AUDIT)
    totals = streams.expectation_totals(spark, schema).collect()[0]
    batch = jobs.expectation_counts(spark, data_dir("odd")).collect()[0]
    assert (totals.passed_rows, totals.failed_rows) == (batch.passed_rows, batch.failed_rows)


def test_latest_bookings_stream_holds_the_current_state(spark, landing):
    schema, got = run_twice(spark, landing, streams.stream_latest_bookings)
    want = jobs.bookings_current_state(spark, data_dir("odd"))
    ordering = ["booking_id", "updated_at", "created_at"]
    assert got.count() == want.count()
    assert_frames_equal(got.select(*ordering), want.select(*ordering))
    stored = catalog.read_published(spark, schema, "bookings_current_state")
    assert_frames_equal(stored.select(*ordering), want.select(*ordering))


def test_property_bookings_stream_equals_the_batch_stats(spark, landing):
    _, got = run_twice(spark, landing, streams.stream_property_bookings)
    assert_frames_equal(got, jobs.property_booking_stats(spark, data_dir("odd")))


def test_daily_bookings_stream_credits_late_rows_to_their_day(spark, landing):
    _, got = run_twice(spark, landing, streams.stream_daily_bookings)
    sql = """
      SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, COUNT(*) AS booking_rows,
             COUNT(DISTINCT booking_id) AS booking_count, SUM(total_amount) AS amount_sum
      FROM bookings WHERE created_at IS NOT NULL GROUP BY 1"""
    rows = duck(data_dir("odd")).execute(sql).fetchall()
    want = spark.createDataFrame(rows, "created_date date, booking_rows bigint, booking_count bigint, amount_sum double")
    assert_frames_equal(got, want)


@pytest.mark.parametrize("each_batch", [False, True])
def test_price_prediction_stream_ends_at_the_batch_table(spark, landing, each_batch):
    _, got = run_twice(spark, landing, streams.stream_price_prediction, publish_each_batch=each_batch)
    assert_frames_equal(got, jobs.gold_price_prediction(spark, data_dir("odd")), drop=AUDIT)
    assert got.where(F.col("_computed_at").isNull()).count() == 0


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    rows = spark.read.parquet(data_dir("sf0.001") + "/bookings.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "bookings.parquet"))
    rows.limit(2).write.parquet(str(tmp_path / "bookings_old.parquet"))  # another table
    got = streams.stream_bronze_bookings(spark, str(tmp_path))
    assert got.count() == rows.count()


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streams.stream_bronze_bookings(spark, str(tmp_path))


def test_sink_tables_are_named_in_the_catalog(spark):
    schema = f"t_sink_{uuid.uuid4().hex[:8]}"
    returned = streams.stream_bronze_bookings(spark, data_dir("sf0.001"), schema=schema)
    again = streams.stream_bronze_bookings(spark, data_dir("sf0.001"), schema=schema)
    stored = catalog.read_published(spark, schema, "bronze_bookings")
    assert stored.count() == returned.count() == again.count() > 0
    assert catalog.table_tags(spark, schema, "bronze_bookings")["layer"] == "bronze"
