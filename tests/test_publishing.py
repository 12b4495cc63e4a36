"""Publishing jobs: full refresh, restart, annotations, incremental loads and upserts."""

from __future__ import annotations

import dataclasses
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from conftest import assert_frames_equal, data_dir, duck
from pyspark.sql import functions as F

import golden
from lodgepole.plans import current_state, jobs, quality, refresh
from lodgepole.sources import catalog, schemas
from lodgepole.plans.jobs import Layers
from lodgepole.sources.tables import load_sources
from lodgepole.streaming.totals import IncrementalPerformance

SMALL = "sf0.001"
AUDIT = ("_ingested_at", "_computed_at")


def fresh_schema(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def refreshed(spark):
    schema = fresh_schema("t_refresh")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, data_dir(SMALL), schema).collect()}
    return schema, counts


def test_refresh_publishes_every_table_as_its_job_computes_it(spark, refreshed):
    schema, counts = refreshed
    assert list(counts) == refresh.LAYER_TABLES
    src = data_dir(SMALL)
    for name in refresh.LAYER_TABLES:
        stored = catalog.read_published(spark, schema, name)
        assert stored.count() == counts[name]
        assert_frames_equal(stored, getattr(jobs, name)(spark, src), drop=AUDIT)
    stamps = catalog.read_published(spark, schema, "bronze_bookings").select(F.count_distinct("_ingested_at"))
    assert stamps.collect()[0][0] == 1


def test_second_refresh_stores_the_same_rows_and_keeps_tags(spark, refreshed):
    schema, _ = refreshed
    before = {n: catalog.read_published(spark, schema, n).drop(*AUDIT).collect() for n in refresh.LAYER_TABLES}
    refresh.full_refresh(spark, data_dir(SMALL), schema)
    for name in refresh.LAYER_TABLES:
        after = catalog.read_published(spark, schema, name).drop(*AUDIT).collect()
        assert sorted(map(tuple, after), key=str) == sorted(map(tuple, before[name]), key=str)
    tags = {(r.table_name, r.tag): r.value for r in refresh.table_annotations(spark, schema).collect()}
    assert tags[("silver_bookings", "layer")] == "silver"
    assert tags[("bronze_reviews", "source")] == "reviews"
    assert tags[("gold_price_prediction", "model_version")] == "1.0"
    assert tags[("gold_price_prediction", "model_type")] == "rule_based_pricing"
    assert tags[("gold_property_performance", "grain")] == "property_id"
    assert "check_out > check_in" in tags[("silver_bookings", "dq_rule_1")]
    assert all(tags[(t, "comment")] for t in refresh.LAYER_TABLES)
    log = catalog.read_published(spark, schema, refresh.EXPECTATION_LOG)
    assert log.select("run_id").distinct().count() == 2


@pytest.mark.parametrize("written", [0, 3, 6])
def test_rerun_after_a_stopped_refresh_matches_an_uninterrupted_one(spark, refreshed, written):
    schema = fresh_schema("t_restart")
    src = data_dir(SMALL)
    if written:
        refresh.full_refresh(spark, src, schema, tables=refresh.LAYER_TABLES[:written])
    # Files of a version of the next table whose write stopped before the table was
    # pointed at it.
    root = catalog.ensure_schema(spark, schema)
    load_sources(spark, src).listings.write.parquet(f"{root}/{refresh.LAYER_TABLES[written]}/v_stopped")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, src, schema).collect()}
    assert counts == refreshed[1]
    for name in refresh.LAYER_TABLES:
        assert_frames_equal(
            catalog.read_published(spark, schema, name), catalog.read_published(spark, refreshed[0], name), drop=AUDIT
        )


def test_refresh_stops_before_writing_when_a_column_is_missing(spark, scratch_dir):
    src = golden.sources(spark)
    folder = golden.write_sources(dataclasses.replace(src, bookings=src.bookings.drop("status")), scratch_dir)
    check = {(r.table_name, r.column_name): r.status for r in quality.source_schema_check(spark, folder).collect()}
    assert len(check) == 37
    assert check[("bookings", "status")] == "missing"
    assert check[("bookings", "booking_id")] == "ok"
    schema = fresh_schema("t_missing")
    with pytest.raises(ValueError, match="bookings.status"):
        refresh.full_refresh(spark, folder, schema)
    assert not catalog.table_exists(spark, schema, "bronze_bookings")


def test_quarantine_and_silver_account_for_every_booking_row(spark):
    src = load_sources(spark, data_dir("odd"))
    lost = quality.booking_quarantine(src.bookings, src.listings)
    reaching = src.bookings.where(F.coalesce(F.col("check_out") > F.col("check_in"), F.lit(False))).join(
        quality.listing_ids(src.listings), "property_id", "left_semi"
    )
    assert lost.count() + reaching.count() == src.bookings.count()
    reasons = {r.reason for r in lost.select("reason").distinct().collect()}
    assert reasons <= {"null_property", "orphan_property", "missing_date", "invalid_stay"}


@pytest.mark.parametrize("cutoff", ["2023-06-01", "2025-01-01"])
def test_incremental_loads_end_with_the_full_refresh_result(spark, scratch_dir, cutoff):
    src = load_sources(spark, data_dir("odd"))
    first = F.coalesce(F.col("created_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    landing = os.path.join(scratch_dir, "landing")
    state = IncrementalPerformance(spark, fresh_schema("t_incr"), landing)
    state.load_dimensions(src.listings, src.destinations)
    src.bookings.where(first).write.parquet(f"{landing}/bookings/load_1")
    src.reviews.where(first).write.parquet(f"{landing}/reviews/load_1")
    state.apply_pending()
    first_table = state.publish()
    expected_first = Layers(dataclasses.replace(src, bookings=src.bookings.where(first), reviews=src.reviews.where(first)))
    assert_frames_equal(first_table, expected_first.performance)
    src.bookings.where(~first).write.parquet(f"{landing}/bookings/load_2")
    src.reviews.where(~first).write.parquet(f"{landing}/reviews/load_2")
    state.apply_pending()
    state.apply_pending()
    assert_frames_equal(state.publish(), jobs.gold_property_performance(spark, data_dir("odd")))


def test_current_state_keeps_the_latest_version(spark):
    src = load_sources(spark, data_dir("odd"))
    got = {r.booking_id: (r.updated_at, r.created_at) for r in current_state.bookings_current_state(src.bookings).collect()}
    sql = """
      SELECT booking_id, updated_at, created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id
                                     ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM bookings WHERE booking_id IS NOT NULL) WHERE rn = 1"""
    want = {r[0]: (r[1], r[2]) for r in duck(data_dir("odd")).execute(sql).fetchall()}
    assert set(got) == set(want)
    for key, (upd, cre) in want.items():
        g_upd, g_cre = got[key]
        assert (None if g_upd is None else g_upd.replace(tzinfo=None)) == (None if upd is None else upd.replace(tzinfo=None))


@pytest.mark.parametrize("kind", ["bookings", "reviews"])
def test_upsert_reaches_the_current_state_and_reruns_are_no_ops(spark, kind):
    src = load_sources(spark, data_dir("odd"))
    rows = getattr(src, kind)
    key, build = {
        "bookings": (current_state.BOOKING_KEY, current_state.bookings_current_state),
        "reviews": (current_state.REVIEW_KEY, current_state.reviews_current_state),
    }[kind]
    early = F.coalesce(F.col("updated_at") < F.lit("2025-01-01").cast("timestamp"), F.lit(True))
    schema = fresh_schema("t_merge")
    current_state.publish_current_state(spark, schema, "current", build(rows.where(early)), key)
    once = current_state.upsert(spark, schema, "current", rows.where(~early), key).collect()
    twice = current_state.upsert(spark, schema, "current", rows.where(~early), key)
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice.collect()), key=str)
    full = build(rows)
    assert twice.count() == full.count() == full.select(key).distinct().count()
    ordering = ["updated_at", "created_at", key]
    assert_frames_equal(twice.select(*ordering), full.select(*ordering))


def test_published_tables_use_declared_column_order(spark, refreshed):
    schema, _ = refreshed
    assert catalog.read_published(spark, schema, "silver_properties").columns == schemas.SILVER_PROPERTY_COLUMNS
    assert catalog.read_published(spark, schema, "gold_price_prediction").columns == schemas.PREDICTION_COLUMNS
    assert os.path.basename(catalog.ensure_schema(spark, schema)).startswith(schema)


def test_publishing_never_replaces_a_managed_table(spark):
    schema = fresh_schema("t_managed")
    catalog.ensure_schema(spark, schema)
    spark.range(3).write.saveAsTable(f"{schema}.kept")
    with pytest.raises(ValueError, match="managed table"):
        catalog.materialize(spark, spark.range(5), schema, "kept")
    assert spark.table(f"{schema}.kept").count() == 3


def test_stored_tables_are_packed_tightly(spark):
    rows = spark.range(1000).selectExpr("id", "concat('listing ', id) AS title")
    folder = catalog.materialize(spark, rows, "t_packed", "packed").removeprefix("file:")
    files = [pq.ParquetFile(f) for f in glob.glob(f"{folder}/*.parquet")]
    assert {f.metadata.row_group(0).column(1).compression for f in files} == {"ZSTD"}
    assert catalog.read_published(spark, "t_packed", "packed").count() == 1000
