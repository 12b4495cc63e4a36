"""Nearest similar listings against all pairs, on places made up for the test."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from conftest import data_dir

from lodgepole.plans import jobs, nearby

SCHEMA = (
    "property_id long, property_type string, bedrooms int, property_latitude double, property_longitude double, "
    "base_price double"
)


def distance(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (a[3], a[4], b[3], b[4]))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, chord)))


def all_pairs(rows, comparables=10, km=25.0) -> dict:
    found = {}
    for a in rows:
        others = (b for b in rows if b[0] != a[0] and b[1:3] == a[1:3])
        near = sorted((distance(a, b), b[0], b[5]) for b in others)
        near = [x for x in near if x[0] <= km][:comparables]
        found[a] = (len(near), statistics.median(x[2] for x in near) if near else None, near[-1][0] if near else None)
    return found


def scattered(turn: float = 0.0) -> list[tuple]:
    """Crowded, lonely and shared places, at both poles and across the 180th meridian."""
    random.seed(3)
    rows = []
    for n, lat, lon, spread in [(250, 40, 180, 0.2), (250, 90, 0, 0.2), (150, -90, 50, 0.1), (150, 0, 10, 0.01), (250, 0, 10, 0.3)]:
        for _ in range(n):
            y = random.gauss(lat, spread)
            y = math.copysign(180 - abs(y), y) if abs(y) > 90 else y  # over the pole
            x = random.gauss(lon, spread / max(0.02, math.cos(math.radians(y))))
            price = float(random.randrange(50, 90))
            rows.append((random.randrange(700), random.choice("AB"), random.randint(1, 2), y, x, price))
    rows += [(i, "A", 1, 10.0, 20.0, float(i % 7)) for i in range(120)]
    rows += [(5, "A", 1, 10.0, 20.0, float(100 + i)) for i in range(30)]
    rows += [(900, "C", 1, 90.0, 0.0, 5.0), (901, "C", 1, 90.0, 180.0, 6.0), (902, "C", 1, 0.0, 180.0, 5.0), (903, "C", 1, 0.0, -180.0, 0.0)]
    return list(dict.fromkeys((*r[:4], (r[4] + turn + 180) % 360 - 180, r[5]) for r in rows))


@pytest.mark.parametrize("turn", [0.0, 77.7])
def test_comparables_equal_all_pairs(spark, turn):
    rows = scattered(turn)
    got = nearby.nearby_price_comparison(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    want = all_pairs(rows)
    assert len(got) == len(want)
    for row in got:
        count, median, farthest = want[tuple(row[:6])]
        assert (row.comparable_count, row.median_price) == (count, median)
        assert row.farthest_km == (None if farthest is None else pytest.approx(farthest, abs=1e-6))
        assert row.price_ratio == (pytest.approx(row.base_price / median) if median else None)


def test_listings_without_place_or_price_are_left_out(spark):
    rows = [(1, "A", 1, None, 0.0, 5.0), (2, "A", 1, 0.0, 0.0, None), (3, "A", 1, 91.0, 0.0, 5.0), (4, "A", 1, 0.0, 0.0, 5.0)]
    got = nearby.nearby_price_comparison(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.property_id, r.comparable_count, r.median_price) for r in got] == [(4, 0, None)]


def test_odd_listings_equal_all_pairs(spark):
    got = jobs.nearby_price_comparison(spark, data_dir("odd")).collect()
    want = all_pairs([tuple(row[:6]) for row in got])
    assert all((row.comparable_count, row.median_price) == want[tuple(row[:6])][:2] for row in got)


def test_pairs_of_listings_stay_in_their_task(spark):
    compared = nearby.nearby_price_comparison(spark.createDataFrame(scattered(), SCHEMA))
    steps = compared._jdf.queryExecution().executedPlan().toString()
    after_comparing = steps[: steps.index("FlatMapCoGroupsInArrow")]
    assert not any(step in after_comparing for step in ("Exchange", "Sort", "Window", "Join"))
