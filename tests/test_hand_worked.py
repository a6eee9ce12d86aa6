"""Test queries on small inputs against hand-calculated results, independent of the reference SQL."""

import math
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest

from tests.support import assert_rows_equal, hourly_rows, meter_row, utc, write_source
from wattledger.jobs import discover_jobs

FETCHED = utc(2024, 3, 1)
REVISED = utc(2024, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_jobs()[name](
        spark, write_source(tmp_path, **tables)
    )


def make_timestamp(hour, day=2):
    return datetime(2024, 1, day, hour)


def daily_rows(energy_deltas):
    """Build daily 08:00 readings for plant A, with the given deltas from the second day onwards."""
    readings = accumulate(energy_deltas, initial=0.0)
    return [
        meter_row("A", make_timestamp(8, day), value)
        for day, value in enumerate(readings, 2)
    ]


def test_revenue_uses_price_of_local_delivery_hour(run):
    # Berlin is UTC+1, so the readings at 23:00, 00:00 and 01:00 cover UTC hours 21, 22 and 23.
    prices = [
        (21, 9.0, FETCHED),
        (21, 2.0, REVISED),
        (22, -3.0, FETCHED),
        (20, 500.0, FETCHED),
    ]
    result = run(
        "plant_revenue",
        meter_readings=hourly_rows("A", [0, 10, 30, 35], make_timestamp(22)),
        plants=[("A", "North", None, None)],
        day_ahead_prices=[
            ("North", utc(2024, 1, 2, hour), *rest) for hour, *rest in prices
        ],
    )
    assert_rows_equal(
        result,
        [("A", date(2024, 1, 2), 30, 30, -40), ("A", date(2024, 1, 3), 5, None, None)],
    )


def test_meter_unit_reconciliation_uses_only_overlapping_hours(run):
    published = [(7, 12.0), (8, 16.0), (9, None), (10, 99.0)]
    result = run(
        "meter_unit_reconciliation",
        meter_readings=hourly_rows("A", [0, 10, 30, 35], make_timestamp(8)),
        unit_generation=[
            ("A", "N", utc(2024, 1, 2, h), mw, None, FETCHED) for h, mw in published
        ],
    )
    assert_rows_equal(result, [("A", 2, 30, 28, 3)])


def test_residual_load_subtracts_hourly_mean_wind_and_solar(run):
    hour = utc(2024, 1, 2, 8)
    quarter_hour = utc(2024, 1, 2, 8, 15)
    next_hour = utc(2024, 1, 2, 9)
    generation = [
        ("B16", hour, 10.0),
        ("B16", quarter_hour, 30.0),
        ("B19", hour, 140.0),
        ("B04", hour, 999.0),
    ]
    result = run(
        "residual_load",
        grid_load=[
            ("N", ts, mw, FETCHED)
            for ts, mw in ((hour, 100), (quarter_hour, 200), (next_hour, 7))
        ],
        area_generation=[("N", *row, FETCHED) for row in generation],
        day_ahead_prices=[("N", hour, -4.0, FETCHED)],
    )
    assert_rows_equal(
        result, [("N", hour, 150, 160, -10, -4), ("N", next_hour, 7, 0, 7, None)]
    )


def test_negative_price_run_ends_at_zero_or_missing_hour_but_not_midnight(run):
    hours = [utc(2024, 1, 2, 22) + timedelta(hours=step) for step in range(8)]
    prices = [-1.0, -2.0, -6.0, 0.0, -4.0, None, -5.0]
    result = run(
        "negative_price_spells",
        day_ahead_prices=[("N", *point, FETCHED) for point in zip(hours, prices)],
    )
    assert_rows_equal(
        result,
        [
            ("N", hours[0], hours[3], 3, -6, -3),
            ("N", hours[4], hours[5], 1, -4, -4),
            ("N", hours[6], hours[7], 1, -5, -5),
        ],
    )


def test_feed_gaps_include_retracted_values_and_use_feed_resolution(run):
    hours = [utc(2024, 1, 2, hour) for hour in range(3)]
    result = run(
        "feed_gaps",
        day_ahead_prices=[
            *(("N", ts, 1, FETCHED) for ts in hours),
            ("N", hours[1], None, REVISED),
        ],
        grid_load=[("N", ts, 1.0, FETCHED) for ts in hours[:2]],
        area_generation=[
            ("N", code, ts, 1.0, FETCHED) for code, ts in zip(("B01", "B04"), hours)
        ],
    )
    assert_rows_equal(
        result,
        [("price", "N", "", hours[0], hours[2], 1), ("load", "N", "", *hours[:2], 3)],
    )


def test_fault_episode_ends_when_reading_recovers_to_previous_max(run):
    result = run(
        "fault_episodes",
        meter_readings=hourly_rows("A", [50, 20, None, 40, 50, 70, 69]),
    )
    assert_rows_equal(
        result,
        [
            ("A", make_timestamp(1), make_timestamp(3), 2, 30, make_timestamp(4)),
            ("A", make_timestamp(6), make_timestamp(6), 1, 1, None),
        ],
    )


def test_classifies_each_drop_cause(run):
    readings = [0, 10, 1, 11, 20, 5, 30, 7, 8, 6]
    assert_rows_equal(
        run("drop_causes", meter_readings=hourly_rows("A", readings)),
        [
            ("A", make_timestamp(2), 9, "out_of_order"),
            ("A", make_timestamp(5), 15, "overwritten"),
            ("A", make_timestamp(7), 23, "stays_low"),
            ("A", make_timestamp(9), 2, "open"),
        ],
    )


def test_finds_outliers_above_and_below_hourly_median(run):
    result = run("hourly_outliers", meter_readings=daily_rows([20, 21, 22, 23, 40, 2]))
    assert_rows_equal(
        result,
        [
            ("A", make_timestamp(8, 7), 40, 21.5, 1.5, 0.6745 * 18.5 / 1.5),
            ("A", make_timestamp(8, 8), 2, 21.5, 1.5, 0.6745 * -19.5 / 1.5),
        ],
    )


def test_backtest_forecasts_from_earlier_days_only(run):
    # The forecasts are 10 and 15, so the errors are -10 and 12.
    result = run("forecast_backtest", meter_readings=daily_rows([10, 20, 3]))
    assert_rows_equal(result, [("A", 2, 11, math.sqrt(122), 1)])


def test_rollup_counts_distinct_plants_across_weeks(run):
    rows = hourly_rows("A", [0, 60, 55, 58], make_timestamp(22, 7)) + hourly_rows(
        "unlisted", [1], make_timestamp(0, 8)
    )
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    assert_rows_equal(
        run("dashboard_rollup", meter_readings=rows, plants=[("A", "N", None, "B01")]),
        [
            (3, "N", "B01", first_week, 1, 2, 1, 0, 60),
            (3, "N", "B01", second_week, 1, 2, 0, 1, 3),
            (2, "N", "B01", None, 1, 4, 1, 1, 63),
            (1, "N", None, None, 1, 4, 1, 1, 63),
            (3, "unknown", "unknown", second_week, 1, 1, 0, 0, None),
            (2, "unknown", "unknown", None, 1, 1, 0, 0, None),
            (1, "unknown", None, None, 1, 1, 0, 0, None),
            (0, None, None, None, 2, 5, 1, 1, 63),
        ],
    )


def test_peaks_in_peak_demand_hour_correlate_perfectly_on_any_date(run):
    # The peak is delivered from 18:00 to 19:00 Berlin time, which is 17:00 to 18:00 UTC.
    readings = accumulate((80 if hour == 18 else 20 for hour in range(24)), initial=0.0)
    result = run(
        "peak_demand_alignment",
        meter_readings=hourly_rows("A", readings, datetime(2024, 2, 20)),
        plants=[("A", "N", None, None)],
        grid_load=[
            ("N", utc(2024, 2, 20, h), 900 if h == 17 else 500, FETCHED)
            for h in range(24)
        ],
    )
    assert_rows_equal(result, [("N", 24, 1, 1)])


@pytest.mark.parametrize("limit", [None, 4])
def test_ordered_report_sorts_by_plant_then_day(spark, tmp_path, limit):
    rows = [
        meter_row(plant, make_timestamp(8, day), 1)
        for day in (9, 2, 5)
        for plant in "cBaDbA"
    ]
    report_df = discover_jobs()["ordered_report"](
        spark, write_source(tmp_path, meter_readings=rows), limit=limit
    )
    expected = [(plant, day) for plant in "ABDabc" for day in (2, 5, 9)]
    assert [(row.plant, row.day.day) for row in report_df.collect()] == expected[:limit]
