"""Merges into tables split by key: same rows as a plain merge, untouched buckets left as they are."""

from __future__ import annotations

import uuid

import pytest
from conftest import assert_frames_equal, data_dir
from pyspark.sql import functions as F

from lodgepole.plans import current_state
from lodgepole.sources import buckets, catalog
from lodgepole.sources.tables import load_sources


def test_a_small_batch_touches_few_buckets(spark):
    schema = f"t_buckets_{uuid.uuid4().hex[:8]}"
    state = current_state.bookings_current_state(load_sources(spark, data_dir("odd")).bookings)
    current_state.publish_current_state(spark, schema, "current", state, "booking_id", n=16)
    assert_frames_equal(catalog.read_published(spark, schema, "current"), state)
    before = set(catalog.read_published(spark, schema, "current").inputFiles())

    some = state.orderBy("booking_id").limit(2).withColumn("updated_at", F.lit("2031-01-01").cast("timestamp"))
    some = some.withColumn("status", F.lit("it's changed")).withColumn("created_at", F.col("updated_at"))
    orphan = some.limit(1).withColumn("booking_id", F.lit(None).cast("long"))
    got = current_state.upsert(spark, schema, "current", some.union(orphan), "booking_id")
    assert_frames_equal(got, current_state.merged(state, some, "booking_id"))
    after = set(got.inputFiles())
    written = {path for path in after - before if f"{buckets.BUCKET}=-1" not in path}
    assert 1 <= len(written) <= 2 and len(before & after) >= 14
    again = current_state.upsert(spark, schema, "current", orphan, "booking_id")
    assert set(again.inputFiles()) == after


def test_empty_table_takes_a_batch(spark):
    schema = f"t_buckets_{uuid.uuid4().hex[:8]}"
    state = current_state.bookings_current_state(load_sources(spark, data_dir("sf0.001")).bookings)
    empty = current_state.publish_current_state(spark, schema, "current", state.limit(0), "booking_id", n=4)
    assert empty.count() == 0 and empty.dtypes == state.dtypes
    assert_frames_equal(current_state.upsert(spark, schema, "current", state, "booking_id"), state)
    catalog.materialize(spark, state.limit(1), schema, "plain")
    with pytest.raises(ValueError):
        current_state.publish_current_state(spark, schema, "plain", state, "booking_id")
