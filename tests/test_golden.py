"""Hand-computed results on the golden data set (see golden.py)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from lodgepole.functions.pricing import pricing_label
from lodgepole.plans import layers, performance, reports
from lodgepole.plans.jobs import Layers


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(golden.sources(spark))


def by_id(df, *cols):
    return {r["property_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_silver_tables_keep_expected_rows(lay):
    expectation = layers.valid_checkout_expectation()
    silver = layers.silver_bookings(lay.sources.bookings, lay.sources.listings, expectation)
    assert sorted(r.booking_id for r in silver.collect()) == [1, 2, 3, 4, 5, 9, 10]
    assert expectation.counts() == {"passed": 7, "failed": 3}
    assert sorted(r.property_id for r in lay.silver_properties.collect()) == [1, 2, 3, 4, 5, 6, 7]
    nights = {r.booking_id: r.nights_stayed for r in silver.collect()}
    assert nights[1] == 1 and nights[2] == 2


def test_performance_both_revenue_modes(lay):
    perf = by_id(lay.performance, "booking_count", "total_revenue", "avg_review_rating", "review_count")
    assert perf == {
        1: (4, 2000.0, 4.5, 2),
        2: (1, 250.0, 2.0, 1),
        3: (0, 0.0, 4.0, 2),
        4: (0, 0.0, None, 0),
        5: (0, 0.0, None, 0),
        6: (0, 0.0, None, 0),
        7: (1, 80.0, None, 0),
    }
    per_booking = by_id(lay.performance_per_booking, "total_revenue")
    assert per_booking == {1: (1000.0,), 2: (250.0,), 3: (0.0,), 4: (0.0,), 5: (0.0,), 6: (0.0,), 7: (80.0,)}


def test_price_prediction(lay):
    pred = by_id(
        lay.prediction, "demand_index", "rating_premium_factor", "predicted_optimal_price", "pricing_recommendation"
    )
    assert pred == {
        1: (3.0, 0.2, 344.76, "UNDERPRICED"),
        2: (0.8, -0.1, 249.68, "OPTIMALLY PRICED"),
        3: (0.1, 0.143, 228.12, "OVERPRICED"),
        4: (0.1, 0.0, 224.9, "OVERPRICED"),
        5: (1.0, 0.0, 500.0, "OPTIMALLY PRICED"),
        6: (1.0, 0.0, None, "OPTIMALLY PRICED"),
    }
    assert lay.prediction.select(F.count_distinct("_computed_at")).collect()[0][0] == 1


def test_reports(lay):
    perf, pred = lay.performance, lay.prediction
    assert [r.property_id for r in reports.top_properties_by_revenue(perf).collect()] == [1, 2, 7, 3, 4, 5, 6]
    by_type = [tuple(r) for r in reports.revenue_by_property_type(perf).collect()]
    assert by_type == [
        ("Apartment", 4, 5, 2250.0, 3.5, 260.0),
        (None, 1, 1, 80.0, None, 150.0),
        ("Cabin", 1, 0, 0.0, None, None),
        ("Villa", 1, 0, 0.0, None, 500.0),
    ]
    dest = [tuple(r) for r in reports.top_destinations(perf).collect()]
    assert dest == [("Lisbon", "Portugal", 5, 6, 2330.0, 3.5), ("Kyoto", "Japan", 2, 0, 0.0, None)]
    dist = [tuple(r) for r in reports.recommendation_distribution(pred).collect()]
    assert dist == [
        ("OPTIMALLY PRICED", 3, 370.0, 374.84, 4.84),
        ("OVERPRICED", 2, 350.0, 226.51, -123.49),
        ("UNDERPRICED", 1, 100.0, 344.76, 244.76),
    ]
    assert [r.property_id for r in reports.high_demand_properties(pred).collect()] == [1]
    assert reports.kpi_total_revenue(perf).collect()[0][0] == 2330.0
    assert reports.kpi_property_count(perf).collect()[0][0] == 7
    assert reports.kpi_average_rating(perf).collect()[0][0] == pytest.approx(3.5)
    series = [tuple(r) for r in reports.revenue_by_type_series(perf).collect()]
    assert series == [("Apartment", 2250.0), (None, 80.0), ("Cabin", 0.0), ("Villa", 0.0)]
    assert reports.property_listing(perf).count() == 7


@pytest.mark.parametrize(
    "actual,label",
    [(170.0, "OPTIMALLY PRICED"), (169.99, "UNDERPRICED"), (230.0, "OVERPRICED"), (None, "OPTIMALLY PRICED")],
)
def test_pricing_label_band_edges(spark, actual, label):
    df = spark.createDataFrame([(actual, 200.0)], "actual double, predicted double")
    assert df.select(pricing_label(F.col("actual"), F.col("predicted"))).collect()[0][0] == label


def test_empty_inputs(spark):
    lay = Layers(golden.sources(spark, bookings=[], listings=[], reviews=[], destinations=[]))
    assert lay.performance.count() == 0
    assert lay.prediction.count() == 0
    assert reports.kpi_total_revenue(lay.performance).collect()[0][0] is None
    assert reports.kpi_property_count(lay.performance).collect()[0][0] == 0


def test_repeated_rows_follow_the_joined_definition(spark):
    """A repeated booking counts once but sums twice; a repeated listing doubles revenue."""
    src = golden.sources(
        spark,
        bookings=golden.booking_rows([golden.booking_rows()[0]]),
        listings=golden.listing_rows([golden.listing_rows()[0]]),
        reviews=golden.review_rows([golden.review_rows()[0]]),
    )
    lay = Layers(src)
    row = lay.performance.where("property_id = 1").collect()[0]
    # Bookings 100+100+200+300+400 = 1100, each joined with two listing rows (silver) and
    # three live review rows, in a group of two listing rows: 1100 x 2 x 3 x 2.
    assert row.booking_count == 4
    assert row.review_count == 2
    assert row.total_revenue == pytest.approx(13200.0)
    assert performance.PER_BOOKING == "per_booking"
