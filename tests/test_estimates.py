"""Approximate jobs within their stated error, and the learned model on held-out rows."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import golden
from lodgepole.plans import activity, jobs, learned
from lodgepole.plans.jobs import Layers, build_layers


def rank_ok(values: list[float], v: float, q: float, tolerance: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + tolerance * n and at_or_below >= q * n - tolerance * n


def test_approx_amount_quantiles_within_one_percent_rank(spark):
    silver = build_layers(spark, data_dir("odd")).silver_bookings
    got = {r.property_type: r for r in activity.approx_booking_amount_quantiles(silver).collect()}
    amounts: dict = {}
    for r in silver.select("property_type", "total_amount").collect():
        amounts.setdefault(r.property_type, []).append(r.total_amount)
    for key, row in got.items():
        values = sorted(v for v in amounts[key] if v is not None)
        assert row.booking_rows == len(amounts[key])
        if values:
            assert rank_ok(values, row.median_amount, 0.5) and rank_ok(values, row.p90_amount, 0.9)


def test_approx_distinct_guests_within_five_percent(spark):
    silver = build_layers(spark, data_dir("sf0.1")).silver_bookings
    exact = {
        r.destination_id: (r.guest_rows, r.guests)
        for r in silver.groupBy("destination_id")
        .agg(F.count("user_id").alias("guest_rows"), F.count_distinct("user_id").alias("guests"))
        .collect()
    }
    for r in activity.approx_distinct_guests_by_destination(silver).collect():
        rows, guests = exact[r.destination_id]
        assert r.guest_rows == rows
        assert abs(r.approx_guests - guests) <= 0.05 * guests + 1


def test_learned_job_scores_every_complete_listing(spark):
    source = data_dir("odd")
    out = jobs.learned_price_model(spark, source)
    silver = build_layers(spark, source).silver_properties
    assert out.count() == learned.complete_rows(silver).count()
    assert out.columns == ["property_id", "actual_price", "learned_price"]


def test_learned_model_on_listings_without_prices(spark):
    rows = [r[:5] + (None,) + r[6:] for r in golden.listing_rows()]
    lay = Layers(golden.sources(spark, listings=rows))
    out = learned.learned_price_model(lay.silver_properties)
    assert out.count() == 0 and out.columns == ["property_id", "actual_price", "learned_price"]
