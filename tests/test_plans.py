"""Physical plan checks: no Python in the hot path, no cross products, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import data_dir

from lodgepole.plans import jobs, quality

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [
    "gold_property_performance_per_booking",
    "segment_benchmarks",
    "top_properties_by_revenue",
    "revenue_by_property_type",
    "top_destinations",
    "recommendation_distribution",
    "high_demand_properties",
    "duplicate_keys_report",
    "null_profile",
    "review_booking_mismatch",
    "host_performance",
    "guest_booking_summary",
    "revenue_inflation_check",
    "bookings_current_state",
    "overbooked_periods",
    "host_portfolio_concentration",
    "nearby_price_comparison",
]


def plan_of(df) -> str:
    """The physical plan as `explain()` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cross_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_layer_tables_need_no_python_and_no_cross_products(spark):
    lay = jobs.build_layers(spark, data_dir("sf0.01"))
    lost = quality.booking_quarantine(lay.sources.bookings, lay.sources.listings)
    for df in (lay.performance, lay.prediction, lost):
        assert not [node for node in FORBIDDEN if node in plan_of(df)]


def test_performance_never_copies_rows_for_distinct_counts(spark):
    plan = plan_of(jobs.build_layers(spark, data_dir("sf0.01")).performance)
    assert "Expand" not in plan


def test_live_review_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(jobs.property_review_stats(spark, data_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "reviews.parquet" in line)
    pushed = scan.split("PushedFilters:")[1].split("ReadSchema:")[0]
    assert "is_deleted" in pushed
    assert "comment" not in scan.split("ReadSchema:")[1]


def test_performance_reads_only_the_booking_columns_it_needs(spark):
    plan = plan_of(jobs.build_layers(spark, data_dir("sf0.01")).performance)
    scan = next(line for line in plan.splitlines() if "bookings.parquet" in line)
    read = scan.split("ReadSchema:")[1]
    for unused in ("user_id", "status", "guests_count", "created_at"):
        assert unused not in read
