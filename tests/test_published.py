"""Layer queries that store their table, reports from stored gold tables, and earlier versions."""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from conftest import assert_frames_equal, data_dir

import golden
from lodgepole.plans import jobs, published, refresh
from lodgepole.sources import catalog

SMALL = "sf0.001"


def fresh_schema(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("name", [*refresh.LAYER_TABLES, refresh.QUARANTINE_TABLE])
def test_layer_queries_store_their_table(spark, name):
    schema = fresh_schema("t_layer")
    returned = getattr(jobs, name)(spark, data_dir(SMALL), schema=schema)
    assert_frames_equal(catalog.read_published(spark, schema, name), returned)
    tags = catalog.table_tags(spark, schema, name)
    assert tags["comment"] and tags["layer"] == tags["quality"] and {"project", "team"} <= set(tags)
    if name == "silver_bookings":
        (log,) = catalog.read_published(spark, schema, refresh.EXPECTATION_LOG).collect()
        assert log.passed_rows == returned.count() and log.failed_rows > 0
    if name != "gold_price_prediction":
        return
    getattr(jobs, name)(spark, data_dir(SMALL), schema=schema)
    assert len(catalog.published_versions(spark, schema, name)) == 2
    with pytest.raises(ValueError):
        catalog.read_version(spark, schema, name, "unknown")


def test_reports_come_from_stored_tables_only(spark, scratch_dir):
    schema, raw = fresh_schema("t_reports"), fresh_schema("t_sources")
    counts = {r.report: r.row_count for r in jobs.publish_reports(spark, data_dir(SMALL), schema, raw).collect()}
    assert list(counts) == [report.__name__ for report in published.REPORTS]
    before = {name: catalog.read_published(spark, schema, name).collect() for name in counts}
    for name, rows in before.items():
        assert len(rows) == counts[name]
        assert_frames_equal(catalog.read_published(spark, schema, name), getattr(jobs, name)(spark, data_dir(SMALL)))

    # The catalog's sources change, but nothing is refreshed.
    small = golden.write_sources(golden.sources(spark), scratch_dir)
    published.register_sources(spark, small, raw)
    published.publish_reports(spark, schema)
    assert {name: catalog.read_published(spark, schema, name).collect() for name in counts} == before
    again = jobs.publish_reports(spark, small, schema, raw)
    assert {r.report: r.row_count for r in again.collect()} != counts
