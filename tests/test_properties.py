"""Property tests on generated small tables with repeated keys, repeated rows and NULLs.

The generated rows are made up for the tests.  The pre-aggregated performance table must
equal the literal three-way join, the factors must stay inside their clamps, the
expectation counts must add up, and repartitioning must not change any result.
"""

from __future__ import annotations

from datetime import date, timedelta

from conftest import assert_frames_equal, assert_matches_sql
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import golden
import plain
from lodgepole.functions.values import valid_checkout
from lodgepole.operators.quality import expectation_counts
from lodgepole.plans import layers
from lodgepole.plans.jobs import Layers

PIDS = st.one_of(st.none(), st.integers(1, 6))
DAY = date(2024, 1, 1)

listing = st.tuples(
    PIDS,
    st.sampled_from([1, 2, 99, None]),
    st.sampled_from(["Apartment", "Villa", "apartment ", None]),
    st.one_of(st.none(), st.sampled_from([80.0, 100.0, 120.5, 300.0])),
)
booking = st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    PIDS,
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(-1, 4)),
    st.one_of(st.none(), st.sampled_from([10.0, 55.5, 99.99])),
)
review = st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    PIDS,
    st.one_of(st.none(), st.sampled_from([1.0, 3.5, 5.0])),
    st.one_of(st.none(), st.booleans()),
)


def build(spark, ls, bs, rs):
    listings = [
        (pid, 1, dest, "t", "d", price, ptype, 2, 1, 1, 0.0, 0.0, golden.TS) for pid, dest, ptype, price in ls
    ]
    bookings = []
    for bid, pid, start, length, amount in bs:
        check_in = None if start is None else DAY + timedelta(days=start)
        check_out = None if check_in is None or length is None else check_in + timedelta(days=length)
        bookings.append((bid, 7, pid, check_in, check_out, 2, amount, "confirmed", golden.TS, golden.TS))
    reviews = [(rid, 1, pid, 7, rating, "c", deleted, golden.TS, golden.TS) for rid, pid, rating, deleted in rs]
    return golden.sources(spark, bookings=bookings, listings=listings, reviews=reviews)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    ls=st.lists(listing, max_size=8),
    bs=st.lists(booking, max_size=14),
    rs=st.lists(review, max_size=14),
)
def test_pre_aggregated_performance_equals_plain_counting(spark, ls, bs, rs):
    src = build(spark, ls, bs, rs)
    lay = Layers(src)
    plain.assert_performance(lay.performance, src)
    plain.assert_performance(lay.performance_per_booking, src, per_booking=True)

    scored = lay.scored.collect()
    for row in scored:
        assert 0.1 <= row.demand_index <= 3.0
        assert -0.10 <= row.rating_premium_factor <= 0.20
        if row.avg_review_rating is None:
            assert row.rating_premium_factor == 0.0

    pairs = layers.enriched_bookings(src.bookings, src.listings)
    counts = expectation_counts(pairs, "valid_checkout", valid_checkout()).collect()[0]
    assert counts.passed_rows + counts.failed_rows == pairs.count()
    assert counts.passed_rows == lay.silver_bookings.count()


def test_repartitioning_changes_nothing(spark):
    src = golden.sources(spark)
    shuffled = type(src)(
        bookings=src.bookings.repartition(5, F.rand(seed=3)),
        listings=src.listings.repartition(3, F.rand(seed=4)),
        reviews=src.reviews.repartition(4, F.rand(seed=5)),
        destinations=src.destinations,
    )
    assert_frames_equal(Layers(src).prediction, Layers(shuffled).prediction, drop=("_computed_at",))
