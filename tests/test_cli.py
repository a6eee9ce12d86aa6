"""Tests for the command-line interface."""

import re
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import assert_matches_definition, assert_rows_equal, utc
from wattledger import cli
from wattledger.jobs import discover_jobs
from wattledger.settings import Settings


def test_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in discover_jobs())


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_metrics", "--source", "tables"])
    assert "--target" in capsys.readouterr().err


def test_query_writes_result_to_output_path(spark, small_source, target):
    cli.main(["price_by_day", "--source", small_source, "--output", target])
    assert_matches_definition(spark.read.parquet(target), small_source, "price_by_day")


def test_accepts_job_specific_options(spark, small_source, target, capsys):
    path_args = ["--source", small_source, "--target", target]
    cli.main(["price_feed_export", *path_args, "--as-of", "2024-01-20T00:00+01:00"])
    assert "2024-01-13 " in capsys.readouterr().out
    cli.main(["stream_latest_reading", *path_args, "--files-per-batch", "1"])
    assert "last_received_at" in capsys.readouterr().out


def test_market_jobs_read_downloaded_csv_and_accept_as_of_now(
    spark, tmp_path, target, configure
):
    recent_ts = datetime.now(UTC).replace(microsecond=0) - timedelta(hours=1)
    header = "timestamp,price_eur_mwh,area"
    line_by_area = {"A": "2024-01-02 00:00:00+01:00,-5.5,A", "B": f"{recent_ts},7,B"}
    for area, line in line_by_area.items():
        (tmp_path / f"day_ahead_prices_{area}.csv").write_text(f"{header}\n{line}\n")
    source_args = ["--source", str(tmp_path)]

    cli.main(["negative_price_spells", *source_args, "--output", f"{tmp_path}/spells"])
    expected_run = ("A", utc(2024, 1, 1, 23), utc(2024, 1, 2), 1, -5.5, -5.5)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/spells"), [expected_run])

    configure("spark.wattledger.feed_time_header", "timestamp")
    cli.main(["price_feed_export", *source_args, "--target", target, "--as-of", "now"])
    (exported_file,) = Path(target).rglob("*.csv")
    assert re.fullmatch(f"{header}\n.*,7.0,B\n", exported_file.read_text())


def test_documentation_lists_every_job_and_setting():
    root = Path(__file__).parents[1]
    documented_jobs = re.findall(
        r"^\| `(\w+)`", (root / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert documented_jobs == list(discover_jobs())
    readme = (root / "README.md").read_text()
    assert all(f"`{field.name}`" in readme for field in fields(Settings))
