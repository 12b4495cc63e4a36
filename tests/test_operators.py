"""The reusable operators against brute-force Python on generated rows.

The generated rows are made up for the tests and include NULL keys, NULL values, repeated
rows and ties.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodgepole.operators.percentiles import exact_group_stats
from lodgepole.operators.versions import latest_version

QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def interpolated(values: list[float], q: float) -> float | None:
    if not values:
        return None
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.one_of(st.none(), st.sampled_from([1.0, 2.5, 2.5, 7.25, 100.0, 0.01])),
        ),
        max_size=40,
    )
)
def test_exact_group_stats_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_group_stats(df, ["k"], "v", QUANTILES).collect()}
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        present = [v for v in values if v is not None]
        row = got[k]
        assert row.rows == len(values)
        if present:
            assert math.isclose(row.mean, sum(present) / len(present), rel_tol=1e-12)
        else:
            assert row.mean is None
        for name, q in QUANTILES.items():
            want = interpolated(present, q)
            if want is None:
                assert row[name] is None
            else:
                assert math.isclose(row[name], want, rel_tol=1e-12, abs_tol=1e-12)


T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
stamp = st.one_of(st.none(), st.integers(0, 3).map(lambda d: T0 + timedelta(days=d)))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 9), stamp, stamp), max_size=30))
def test_latest_version_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, payload int, updated_at timestamp, created_at timestamp")
    got = {r.k: (r.updated_at, r.created_at) for r in latest_version(df, "k").collect()}

    def order(row):
        _, _, upd, cre = row
        return (upd is not None, upd or T0, cre is not None, cre or T0)

    best: dict = {}
    for row in rows:
        if row[0] is None:
            continue
        if row[0] not in best or order(row) > order(best[row[0]]):
            best[row[0]] = row
    assert set(got) == set(best)
    for k, row in best.items():
        g_upd, g_cre = got[k]
        upd, cre = row[2], row[3]
        assert (g_upd is None) == (upd is None) and (g_cre is None) == (cre is None)
        if upd is not None:
            assert g_upd.replace(tzinfo=None) == upd.replace(tzinfo=None)
        if cre is not None:
            assert g_cre.replace(tzinfo=None) == cre.replace(tzinfo=None)


def test_quantiles_of_a_large_group_are_sorted_in_parts(spark):
    """One group of 40,000 distinct prices and heavy ties: right values, and no sort by group alone."""
    prices = [round(10 + (i * 7919 % 40_000) / 100, 2) for i in range(40_000)] + [99.5] * 25_000
    df = spark.createDataFrame([("a", p) for p in prices] + [("b", 5.0), ("b", None)], "k string, v double")
    stats = exact_group_stats(df, ["k"], "v", QUANTILES)
    got = {row.k: row for row in stats.collect()}
    for name, q in QUANTILES.items():
        assert math.isclose(got["a"][name], interpolated(prices, q), rel_tol=1e-12) and got["b"][name] == 5.0
    assert (got["a"].rows, got["b"].rows) == (65_000, 2)
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Window [" in line and " v#" in line]
    assert sorts and all("_part#" in line.split("], [")[1] for line in sorts)
