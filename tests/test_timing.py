"""Jobs that look at bookings as of a moment against plain Python on the odd tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from conftest import data_dir
from test_history import stands, valid

from lodgepole.plans import bookings_history, jobs, timing
from lodgepole.sources.tables import load_sources

SINCE = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def lay(spark):
    return jobs.build_layers(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def history(lay):
    return bookings_history.booking_version_history(lay.sources.bookings).collect()


def month_after(day: datetime.date, months: int) -> datetime.date:
    index = day.year * 12 + day.month - 1 + months
    return datetime.date(index // 12, index % 12 + 1, 1)


def midnight(day: datetime.date) -> datetime.datetime:
    return datetime.datetime(day.year, day.month, day.day)


def test_pace_counts_bookings_as_they_stood(spark, lay, history):
    places = defaultdict(set)
    for row in lay.silver_properties.collect():
        places[row.property_id].add(row.destination_id)
    versions = defaultdict(list)
    for row in history:
        versions[row.booking_id].append(row)
    want = defaultdict(lambda: [0, 0.0])
    for rows in versions.values():
        rows.sort(key=lambda r: (r.updated_at is not None, r.updated_at or SINCE.replace(tzinfo=None)))
        for month in {r.check_in.replace(day=1) for r in rows if r.check_in}:
            for look in (month_after(month, i) for i in range(-10, 2)):
                held = [r for r in rows if r.updated_at is None or r.updated_at <= midnight(look)]
                row = held[-1] if held else rows[0]
                made = row.created_at is None or row.created_at <= midnight(look)
                if made and valid(row) and stands(row) and row.check_in.replace(day=1) == month and row.property_id is not None:
                    for place in places[row.property_id]:
                        want[place, month, look][0] += (row.check_out - row.check_in).days
                        want[place, month, look][1] += row.total_amount or 0
    got = {(r.destination_id, r.arrival_month, r.as_of): r for r in jobs.booking_pace(spark, data_dir("odd")).collect()}
    assert got.keys() == want.keys() and got
    for (place, month, look), row in got.items():
        nights, amount = want[place, month, look]
        before = want.get((place, month_after(month, -12), month_after(look, -12)), [0])[0]
        assert (row.nights, row.nights_year_before) == (nights, before) and row.amount == pytest.approx(amount)


def test_features_know_only_what_was_known(spark, lay, history):
    def known(row):
        return row.updated_at or row.created_at

    bookings, reviews = defaultdict(list), defaultdict(list)
    for row in lay.sources.bookings.collect():
        if known(row) and valid(row):
            bookings[row.property_id].append(row)
    for row in lay.sources.reviews.collect():
        if known(row) and row.is_deleted is False:
            reviews[row.property_id].append(row)
    want = {}
    for row in history:
        if row.is_current and None not in (row.property_id, row.created_at, row.total_amount) and valid(row):
            live = [r for r in reviews[row.property_id] if known(r) < row.created_at]
            ratings = [r.rating for r in live if r.rating is not None]
            want[row.booking_id] = (
                row.property_id,
                row.created_at,
                pytest.approx(row.total_amount / (row.check_out - row.check_in).days),
                (row.check_in - row.created_at.date()).days,
                len({b.booking_id for b in bookings[row.property_id] if known(b) < row.created_at} - {None}),
                len({r.review_id for r in live} - {None}),
                pytest.approx(sum(ratings) / len(ratings)) if ratings else None,
            )
    rows = jobs.booking_time_features(spark, data_dir("odd")).collect()
    assert {row.booking_id: tuple(row)[1:] for row in rows} == want and len(rows) == len(want)


def test_backtest_compares_labels_with_later_sales(spark, lay, history):
    predictions = lay.prediction
    rows_of = defaultdict(set)
    for r in predictions.collect():
        rows_of[r.property_id].add((r.property_type, r.actual_price, r.predicted_optimal_price, r.pricing_recommendation))
    later = defaultdict(list)
    for r in history:
        if r.is_current and r.created_at and r.created_at >= SINCE.replace(tzinfo=None) and valid(r) and stands(r):
            later[r.property_id].append(r)
    want = defaultdict(lambda: [0, 0, [], []])
    for key, facts in rows_of.items():
        if len(facts) > 1:
            continue
        ((kind, actual, predicted, label),) = facts
        group = want[kind, label]
        group[0] += 1
        group[1] += sum((r.check_out - r.check_in).days for r in later[key])
        paid = [r for r in later[key] if r.total_amount is not None]
        if paid and actual is not None and predicted is not None:
            rate = sum(r.total_amount for r in paid) / sum((r.check_out - r.check_in).days for r in paid)
            group[2].append(abs(predicted - rate))
            group[3].append(abs(actual - rate))
    got = timing.recommendation_backtest(predictions, bookings_history.booking_version_history(lay.sources.bookings), SINCE).collect()
    assert len(got) == len(want)
    for row in got:
        count, nights, *errors = want[row.property_type, row.pricing_recommendation]
        assert (row.property_count, row.nights_sold) == (count, nights)
        for value, each in zip((row.prediction_error, row.listing_error), errors):
            assert value == (pytest.approx(sum(each) / len(each)) if each else None)


def test_calendar_follows_the_season(spark):
    """Made-up stays: place 1 is busy in July, place 2 has no stays; January and February occur twice."""
    day = datetime.date
    stays = spark.createDataFrame(
        [(1, day(2023, 1, 5), 10), (1, day(2023, 7, 9), 70), (1, day(2024, 2, 1), 20), (None, day(2023, 3, 1), 5)],
        "destination_id long, check_in date, nights_stayed int",
    )
    prices = [(7, 1, 100.0), (7, 1, 100.0), (8, 2, 50.0), (9, 1, 10.0), (9, 1, None)]
    scored = spark.createDataFrame(prices, "property_id long, destination_id long, predicted_optimal_price double")
    got = {(r.property_id, r.month): r for r in timing.seasonal_price_calendar(scored, stays).collect()}
    assert len(got) == 36
    mean = (10 / 2 + 70 + 20 / 2) / 12
    assert got[7, 1].season_index == round(5 / mean, 3) and got[7, 7].season_index == 3.0 and got[7, 5].season_index == 0.1
    assert got[7, 7].seasonal_price == 130.0 and got[7, 5].seasonal_price == 86.5
    assert {got[8, m].seasonal_price for m in range(1, 13)} == {50.0} and got[9, 7].seasonal_price is None
    twice = timing.seasonal_price_calendar(scored, stays.union(stays)).collect()
    assert {(r.property_id, r.month): r for r in twice} == got
