"""Distinguish similar metric definitions using hand-computed results for 17 readings."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, hourly_rows, meter_row, write_source
from wattledger.plans import readings, refresh, reports, study

DROPPED = "dropped"

# Columns: plant, day in January, hour, reading, raw delta, masked delta, bridged delta
EXAMPLE = [
    ("A", 1, 0, 100, None, None, None),
    ("A", 1, 1, 120, 20, 20, 20),
    ("A", 1, 2, 170, 50, 50, 50),
    ("A", 1, 3, 230, 60, 60, 60),
    ("A", 1, 4, 130, -100, None, DROPPED),
    ("A", 1, 5, 270, 140, 140, 40),
    ("A", 2, 0, 280, 10, 10, 10),
    ("A", 2, 1, 310, 30, 30, 30),
    ("A", 3, 0, 330, 20, 20, 20),
    ("A", 3, 1, 300, -30, None, DROPPED),
    ("A", 3, 2, 340, 40, 40, 10),
    ("B", 1, 0, 500, None, None, None),
    ("B", 1, 1, 510, 10, 10, 10),
    ("B", 1, 2, 400, -110, None, DROPPED),
    ("B", 1, 3, 300, -100, None, DROPPED),
    ("B", 1, 4, 320, 20, 20, -190),
    ("B", 2, 1, 350, 30, 30, 30),
]


def make_timestamp(day, hour):
    return datetime(2024, 1, day, hour)


def make_date(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    rows = [
        meter_row(plant, make_timestamp(day, hour), reading)
        for plant, day, hour, reading, *_ in EXAMPLE
    ]
    return write_source(tmp_path_factory.mktemp("example"), meter_readings=rows[::-1])


@pytest.mark.parametrize(
    ("query", "column"),
    [(readings.raw_delta, 4), (readings.masked_delta, 5), (readings.bridged_delta, 6)],
)
def test_raw_masked_and_bridged_deltas(spark, source, query, column):
    assert_rows_equal(
        query(spark, source).select("plant", "ts", "energy"),
        [
            (row[0], make_timestamp(*row[1:3]), row[column])
            for row in EXAMPLE
            if row[column] != DROPPED
        ],
    )


def test_daily_metrics_classify_threshold_value_as_base_load(spark, source):
    assert_rows_equal(
        reports.daily_metrics(spark, source),
        [
            ("A", make_date(1), 5, 35, 100, 20, 40, 270),
            ("A", make_date(2), 2, 20, None, 0, 0, 40),
            ("A", make_date(3), 3, 30, None, 33.33, 0, 60),
            ("B", make_date(1), 4, 15, None, 50, 0, 30),
            ("B", make_date(2), 1, 30, None, 0, 0, 30),
        ],
    )


def test_last_day_metrics_include_only_measured_rows(spark, source):
    assert_rows_equal(
        reports.last_day_metrics(spark, source),
        [("A", make_date(3), 2, 30, 0, 0, 0, 60)],
    )


def test_forecasts_differ_for_plant_without_readings_on_last_day(spark, source):
    common_rows = [
        ("A", make_timestamp(3, 3), 60),
        ("A", make_timestamp(3, 5), 140),
        ("B", make_timestamp(3, 4), 20),
    ]
    columns = ("plant", "ts", "forecast")
    assert_rows_equal(
        reports.remaining_hour_forecast(spark, source).select(*columns), common_rows
    )
    assert_rows_equal(
        reports.missing_hour_forecast(spark, source).select(*columns),
        [
            *common_rows,
            ("B", make_timestamp(3, 1), 20),
        ],
    )


def test_kpis_weight_days_by_row_count(spark, source):
    assert_rows_equal(
        reports.plant_kpis(spark, source),
        [
            ("A", 27.5, 100, 1430 / 7, 1000 / 29, 500 / 29, 260),
            ("B", 20, None, 30, 0, 800 / 17, 20),
        ],
    )
    assert_rows_equal(
        reports.day_weighted_kpis(spark, source),
        [("A", 2, 155, 200 / 7, 100 / 7), ("B", 2, 30, 0, 40)],
    )


def test_daily_deviation_includes_negative_deltas(spark, source):
    assert_rows_equal(
        refresh.daily_deviation(spark, source).select(
            "plant", "overall_mean", "deviation"
        ),
        [("A", 24, 10), ("A", 24, -4), ("A", 24, -14), ("B", -30, -15), ("B", -30, 60)],
    )


def test_incident_window_bounds_are_inclusive(spark, source):
    counts = (
        study.incident_window(spark, source)
        .groupBy("incident_plant", "incident_ts")
        .count()
    )
    assert_rows_equal(counts, [("B", make_timestamp(1, 3), 11)])


def test_fleet_splits(spark, source):
    assert_rows_equal(
        study.fleet_daily_split(spark, source),
        [
            (make_date(1), -35, 30, 2),
            (make_date(2), 35, 0, 2),
            (make_date(3), 15, 0, 2),
        ],
    )
    hourly_df = (
        study.fleet_hourly_split(spark, source)
        .where("hour_of_day IN (1, 3)")
        .drop("total")
    )
    assert_rows_equal(hourly_df, [(1, 90 / (13 / 24), 0), (3, 0, 60 / (13 / 24))])


def test_peak_threshold_is_configurable(spark, source, configure):
    configure("spark.wattledger.peak_threshold", 100)
    assert_rows_equal(
        reports.all_exceptions(spark, source).where("is_peak").select("energy"),
        [(140,)],
    )


def test_report_row_counts_for_five_plants_and_1000_hours(spark, tmp_path):
    rising = [20.0 * hour for hour in range(1000)]
    with_last_day_drop = [*rising[:990], 0.0, *rising[991:]]
    rows = hourly_rows("E", with_last_day_drop, make_timestamp(1, 0))
    rows += [
        row
        for plant in "ABCD"
        for row in hourly_rows(plant, rising, make_timestamp(1, 0))
    ]
    totals = refresh.refresh_report_tables(
        spark, write_source(tmp_path, meter_readings=rows)
    )
    assert dict(totals.groupBy("table_name").agg(F.sum("row_count")).collect()) == {
        "staged_readings": 4995,
        "daily_metrics": 210,
        "last_day_metrics": 5,
        "plant_kpis": 5,
        "missing_hour_forecast": 40,
        "today_energy": 119,
        "all_exceptions": 2,
    }
