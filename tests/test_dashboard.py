"""Tests for dashboard publishing against hand-computed results."""

import shutil
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, hourly_rows, meter_row, write_source
from wattledger import cli
from wattledger.plans import dashboard, reports

# Energy deltas are 10, 20 and 60 from 01:00 to 03:00 on day one, then 4 and 1 in the same hour.
READINGS = [
    *hourly_rows("A", [100.0, 110.0, 130.0, 190.0]),
    meter_row("A", datetime(2024, 1, 3, 1), 194.0),
    meter_row("A", datetime(2024, 1, 3, 1, 30), 195.0),
    meter_row("B", datetime(2024, 1, 2, 5), 7.0),
]
PLANT_A_PANELS = [
    ("A", "kpi", "avg_base", 15.0),
    ("A", "kpi", "avg_peak", 60.0),
    ("A", "kpi", "pct_peak", 25.0),
    ("A", "kpi", "pct_decreasing", 0.0),
    ("A", "kpi", "expected_energy", 85.0),
    ("A", "day", "2024-01-02", 90.0),
    ("A", "day", "2024-01-03", 5.0),
    ("A", "actual", "01", 5.0),
    ("A", "forecast", "02", 20.0),
    ("A", "forecast", "03", 60.0),
]
PLANT_B_PANELS = [
    ("B", "kpi", "avg_base", None),
    ("B", "kpi", "avg_peak", None),
    ("B", "kpi", "pct_peak", 0.0),
    ("B", "kpi", "pct_decreasing", 0.0),
    ("B", "kpi", "expected_energy", None),
    ("B", "day", "2024-01-02", None),
]


def test_panels_can_be_filtered_by_plant_and_are_overwritten_by_next_run(
    spark, tmp_path, target
):
    source = write_source(tmp_path / "first", meter_readings=READINGS)
    assert_rows_equal(
        dashboard.publish_plant_dashboard(spark, source, target),
        PLANT_A_PANELS + PLANT_B_PANELS,
    )
    assert_rows_equal(dashboard.read_dashboard(spark, target, ["B"]), PLANT_B_PANELS)

    source = write_source(
        tmp_path / "second", meter_readings=hourly_rows("C", [1.0, 3.0])
    )
    dashboard.publish_plant_dashboard(spark, source, target)
    expected = [("C", "day", "2024-01-02", 2.0), ("C", "actual", "01", 2.0)]
    assert_rows_equal(dashboard.read_dashboard(spark, target), expected)


def test_publishes_from_standalone_staging_table_and_requires_success_marker(
    spark, tmp_path, target
):
    source = write_source(tmp_path / "raw", meter_readings=READINGS)
    reports.staged_readings(spark, source, str(tmp_path / "warehouse"))
    staging_dir = tmp_path / "warehouse/analysis/staged_readings"
    shutil.copytree(staging_dir, tmp_path / "alone")
    shutil.copytree(
        staging_dir, tmp_path / "unfinished", ignore=shutil.ignore_patterns("_SUCCESS")
    )

    options = ["--source", str(tmp_path), "--staging", "alone", "--target", target]
    published_df = cli.run(
        spark, cli.build_parser().parse_args(["publish_plant_dashboard", *options])
    )
    assert_rows_equal(published_df, PLANT_A_PANELS + PLANT_B_PANELS)
    with pytest.raises(FileNotFoundError):
        dashboard.publish_from_staging(spark, str(tmp_path / "unfinished"), target)
    assert_rows_equal(
        dashboard.read_dashboard(spark, target), PLANT_A_PANELS + PLANT_B_PANELS
    )
