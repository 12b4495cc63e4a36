"""Booking versions, overbooked nights, revenue steps and host shares against plain Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from lodgepole.plans import bookings_history, jobs
from lodgepole.sources import schemas
from lodgepole.sources.tables import load_sources

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def src(spark):
    return load_sources(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def history(spark):
    return jobs.booking_version_history(spark, data_dir("odd"), schema="t_history").collect()


def low_null(values) -> tuple:
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def plain_versions(rows) -> dict:
    """(booking_id, updated_at) -> the row that counts."""
    best = {}
    for row in rows:
        if row.booking_id is not None:
            order = low_null([row.created_at, *row])
            key = (row.booking_id, row.updated_at)
            if key not in best or order > best[key][0]:
                best[key] = (order, tuple(row))
    return {key: row for key, (_, row) in best.items()}


def stands(row) -> bool:
    return row.status is None or row.status.strip().lower() != "cancelled"


def valid(row) -> bool:
    return row.check_in is not None and row.check_out is not None and row.check_out > row.check_in


def test_history_keeps_one_row_per_update(src, history):
    want = plain_versions(src.bookings.collect())
    assert {(r.booking_id, r.updated_at): tuple(r)[: len(schemas.BOOKING_COLUMNS)] for r in history} == want
    assert len(history) == len(want)
    versions = defaultdict(list)
    for row in history:
        versions[row.booking_id].append(row)
    for rows in versions.values():
        rows.sort(key=lambda r: low_null([r.updated_at]))
        assert [r.valid_to for r in rows] == [r.updated_at for r in rows[1:]] + [None]
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]


def nightly(rows) -> dict:
    """Overbooked runs by counting every single night."""
    nights = Counter()
    for r in rows:
        if r.is_current and r.property_id is not None and valid(r) and stands(r):
            nights.update((r.property_id, r.check_in + i * DAY) for i in range((r.check_out - r.check_in).days))
    found, last = {}, None
    for (prop, night), n in sorted((k, n) for k, n in nights.items() if n > 1):
        if last is None or last != (prop, night - DAY):
            first = (prop, night)
            found[first] = [night, n, 0]
        found[first] = [night, max(found[first][1], n), found[first][2] + n - 1]
        last = (prop, night)
    return found


def test_overbooked_periods_equal_a_nightly_count(spark, history):
    got = jobs.overbooked_periods(spark, data_dir("odd")).collect()
    want = nightly(history)
    assert len(got) == len(want) > 10
    assert {(r.property_id, r.first_night): [r.last_night, r.peak_bookings, r.excess_nights] for r in got} == want


def test_touching_stays_do_not_clash(spark):
    day = datetime.date(2025, 1, 1)
    stays = [(1, 0, 3), (2, 3, 5), (3, 2, 4), (4, 4, 6), (5, 8, 9), (6, 8, 9)]
    rows = [(i, 1, 7, day + a * DAY, day + b * DAY, 1, 1.0, " confirmed", None, None) for i, a, b in stays]
    bookings = spark.createDataFrame(rows, schemas.BOOKINGS)
    found = bookings_history.overbooked_periods(bookings_history.booking_version_history(bookings)).collect()
    spans = sorted(((r.first_night - day).days, (r.last_night - day).days, r.peak_bookings, r.excess_nights) for r in found)
    assert spans == [(2, 4, 2, 3), (8, 8, 2, 1)]


def test_revenue_steps_add_up(spark, src, history):
    rows = jobs.revenue_reconciliation(spark, data_dir("odd")).collect()
    places = {d.destination_id for d in src.destinations.collect()}
    listed = {x.property_id for x in src.listings.collect() if x.destination_id in places}
    current = [r for r in history if r.is_current and valid(r)]

    def amount(some):
        return sum(r.total_amount or 0 for r in some)

    want = [
        jobs.kpi_total_revenue(spark, data_dir("odd")).first()[0],
        amount(r for r in src.bookings.collect() if valid(r) and r.property_id in listed - {None}),
        amount(r for r in current if r.property_id in listed - {None}),
        amount(r for r in current if r.property_id in listed - {None} and stands(r)),
        amount(r for r in current if stands(r)),
    ]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [r.amount for r in rows] == pytest.approx(want)
    assert [r.change for r in rows] == [None, *[pytest.approx(b - a, abs=1e-3) for a, b in zip(want, want[1:])]]


def test_host_shares(spark, src):
    places = {d.destination_id for d in src.destinations.collect()}
    paid, held = Counter(), defaultdict(set)
    for b in src.bookings.collect():
        if valid(b):
            paid[b.property_id] += b.total_amount or 0
    for x in src.listings.collect():
        if x.destination_id in places and x.property_id is not None:
            held[x.destination_id].add(x.property_id)
            held[x.destination_id, x.host_id].add(x.property_id)
    got = jobs.host_portfolio_concentration(spark, data_dir("odd")).collect()
    assert len(got) == sum(isinstance(k, tuple) and k[1] is not None for k in held)
    for row in got:
        own, whole = held[row.destination_id, row.host_id], held[row.destination_id]
        total = sum(paid[p] for p in whole)
        assert row.property_count == len(own) and row.property_share == pytest.approx(len(own) / len(whole))
        assert row.revenue == pytest.approx(sum(paid[p] for p in own))
        assert row.revenue_share == (pytest.approx(row.revenue / total) if total else None)
