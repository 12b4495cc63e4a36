"""The performance and pricing tables worked out row by row in plain Python.

An independent calculation to compare the Spark jobs with on small tables.
"""

from __future__ import annotations

from collections import defaultdict

from lodgepole.sources import schemas



def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def performance(src, per_booking: bool = False) -> dict[tuple, list]:
    """Group key -> [bookings, revenue, rating, reviews], and the listing rows behind it."""
    places = {d.destination_id: d for d in src.destinations.collect()}
    listings = src.listings.collect()
    rows_of = defaultdict(int)
    for x in listings:
        rows_of[x.property_id] += 1
    stays, reviews = defaultdict(list), defaultdict(list)
    for b in src.bookings.collect():
        if b.property_id is not None and b.check_in and b.check_out and b.check_out > b.check_in:
            stays[b.property_id].append(b)
    for r in src.reviews.collect():
        if r.property_id is not None and r.is_deleted is False:
            reviews[r.property_id].append(r)
    groups = defaultdict(int)
    for x in listings:
        if x.destination_id in places:
            d = places[x.destination_id]
            facts = {**x.asDict(), **d.asDict(), "avg_base_price": x.base_price}
            groups[tuple(facts[k] for k in schemas.PERFORMANCE_KEYS)] += 1
    found = {}
    for key, repeats in groups.items():
        own, live = stays[key[0]], reviews[key[0]]
        amount = sum(b.total_amount or 0 for b in own)
        if not per_booking:
            amount *= rows_of[key[0]] * max(1, len(live)) * repeats
        rating = mean([r.rating for r in live])
        ids = {b.booking_id for b in own} - {None}
        found[key] = [len(ids), amount, rating, len({r.review_id for r in live} - {None})]
    return found


def assert_performance(df, src, per_booking: bool = False) -> None:
    want = performance(src, per_booking)
    got = {tuple(row[k] for k in schemas.PERFORMANCE_KEYS): row for row in df.collect()}
    assert got.keys() == want.keys()
    for key, (bookings, revenue, rating, reviews) in want.items():
        row = got[key]
        assert (row.booking_count, row.review_count) == (bookings, reviews)
        assert abs(row.total_revenue - revenue) <= 1e-6 * max(1.0, abs(revenue))
        assert (row.avg_review_rating is None) == (rating is None)
        assert rating is None or abs(row.avg_review_rating - rating) <= 0.005 + 1e-9


def assert_prediction(df) -> None:
    """Every priced row follows from its own factors, benchmark and listed price."""
    for row in df.collect():
        assert 0.1 <= row.demand_index <= 3.0 and -0.10 <= row.rating_premium_factor <= 0.20
        price = row.benchmark_avg_price * (1 + (row.demand_index - 1) * 0.15) * (1 + row.rating_premium_factor * 0.10)
        assert abs(row.predicted_optimal_price - price) <= 0.02
        share = row.actual_price / row.predicted_optimal_price
        label = "UNDERPRICED" if share < 0.85 else "OVERPRICED" if share > 1.15 else "OPTIMALLY PRICED"
        assert row.pricing_recommendation == label
