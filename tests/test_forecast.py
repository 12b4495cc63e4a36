"""The demand forecast against last year's months, and its cut-off."""

from __future__ import annotations

import datetime

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from lodgepole.plans import forecast, jobs

FIRST = datetime.date(2025, 7, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_last_years_months(spark, folder):
    stays = jobs.build_layers(spark, data_dir(folder)).silver_bookings
    nights = {}
    for row in stays.select("destination_id", "check_in", "nights_stayed").collect():
        key = (row.destination_id, row.check_in.replace(day=1))
        nights[key] = nights.get(key, 0) + row.nights_stayed
    rows = jobs.demand_forecast(spark, data_dir(folder)).collect()
    assert len(rows) == 42 * 6 and {row.month.month for row in rows} == {7, 8, 9, 10, 11, 12}
    missed = last_year = 0
    for row in rows:
        assert row.actual_nights == nights.get((row.destination_id, row.month), 0) and row.forecast_nights >= 0
        missed += abs(row.forecast_nights - row.actual_nights)
        last_year += abs(nights.get((row.destination_id, row.month.replace(year=row.month.year - 1)), 0) - row.actual_nights)
    assert missed <= last_year


def test_later_stays_change_no_forecast(spark):
    lay = jobs.build_layers(spark, data_dir("sf0.001"))

    def forecasts(stays):
        found = forecast.demand_forecast(stays, lay.sources.destinations, FIRST).collect()
        return {(r.destination_id, r.month): r.forecast_nights for r in found}

    before = lay.silver_bookings.where(F.col("check_in") < F.lit(FIRST))
    assert forecasts(before) == pytest.approx(forecasts(lay.silver_bookings))
    assert set(forecasts(before.limit(0)).values()) == {0.0}


def test_a_steady_year_repeats_itself(spark):
    months = [datetime.date(2022 + i // 12, i % 12 + 1, 3) for i in range(6, 42)]
    rows = [(1, month, 100 * month.month) for month in months] + [(2, month, 10 * month.month) for month in months]
    stays = spark.createDataFrame(rows, "destination_id long, check_in date, nights_stayed int")
    places = spark.createDataFrame([(1,), (2,), (3,)], "destination_id long")
    for row in forecast.demand_forecast(stays, places, FIRST).collect():
        assert row.forecast_nights == pytest.approx({1: 100, 2: 10, 3: 0}[row.destination_id] * row.month.month)
