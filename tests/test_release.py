"""Releases replace all tables or none, and readers keep what they hold."""

from __future__ import annotations

from conftest import data_dir

from lodgepole.plans import refresh, release
from lodgepole.sources import catalog
from lodgepole.sources.tables import load_sources


def test_a_short_delivery_changes_nothing(spark):
    src, schema = load_sources(spark, data_dir("sf0.001")), "t_release"
    names = {name: f"t_{name}" for name in ("bookings", "listings", "reviews", "destinations")}
    for name, view in names.items():
        getattr(src, name).createOrReplaceTempView(view)
    assert release.read_released(spark, schema) == {}
    first = release.release(spark, names, schema).collect()
    assert len(first) == len(refresh.LAYER_TABLES) and all(r.released and r.published_rows == 0 for r in first)
    held = release.read_released(spark, schema)
    sizes = {name: table.count() for name, table in held.items()}
    assert sizes == {r.table_name: r.candidate_rows for r in first}

    src.bookings.where("booking_id % 2 = 0").createOrReplaceTempView("t_bookings")  # half of the delivery is missing
    second = {r.table_name: r for r in release.release(spark, names, schema).collect()}
    assert not second["bronze_bookings"].passed and second["bronze_reviews"].passed
    assert not any(r.released for r in second.values())
    assert {name: table.count() for name, table in release.read_released(spark, schema).items()} == sizes

    third = release.release(spark, names, schema, min_percent=40).collect()
    assert all(r.released for r in third)
    now = release.read_released(spark, schema)
    assert now["bronze_bookings"].count() == second["bronze_bookings"].candidate_rows
    assert {name: table.count() for name, table in held.items()} == sizes
    stored = catalog.read_published(spark, schema, release.CHECKS)
    assert sorted(r.delivery for r in stored.collect()) == [1] * 7 + [2] * 7 + [3] * 7
