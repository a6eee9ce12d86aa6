"""Test that incremental and streaming jobs match a full recomputation after every batch."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    meter_row,
    collect_rows,
    utc,
    write_source,
)
from wattledger.plans import incremental
from wattledger.sources.schemas import SchemaMismatchError
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import market, meters, outlook, runner

STREAMS = [
    (meters.stream_meter_file_ingest, ["meter_files"]),
    (meters.stream_latest_reading, ["meter_readings"]),
    (meters.stream_exception_alerts, ["meter_readings"]),
    (outlook.stream_expected_energy, ["meter_readings"]),
    (market.stream_hourly_load, ["grid_load"]),
    (market.stream_load_cost, ["grid_load", "day_ahead_prices"]),
]


def fail_before_next_commit(monkeypatch):
    """Make the next micro-batch fail after writing its output but before Spark commits it."""

    def run_failing_stream(stream, apply_batch, *args, **kwargs):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise InterruptedError

        runner.run_stream(stream, apply_then_fail, *args, **kwargs)

    for module in (market, meters, outlook):
        monkeypatch.setattr(module, "run_stream", run_failing_stream)


def make_reading(day, hour, value, plant="A"):
    return meter_row(plant, datetime(2024, 1, day, hour), value)


def test_late_reading_retracts_alert_on_later_day(spark, tmp_path, target):
    source = write_source(
        tmp_path, meter_readings=[make_reading(2, 8, 100), make_reading(9, 8, 180)]
    )
    alerts_df = meters.stream_exception_alerts(spark, source, target)
    assert_rows_equal(alerts_df, [("A", datetime(2024, 1, 9, 8), "peak", 80)])
    write_source(
        tmp_path,
        meter_readings=[make_reading(5, 8, 140), make_reading(5, 8, 1, plant=None)],
    )
    assert meters.stream_exception_alerts(spark, source, target).isEmpty()
    quarantined_df = spark.read.parquet(f"{target}/quarantine/alerts_readings")
    assert_rows_equal(quarantined_df.select("reason"), [("missing_plant",)])


def test_new_day_for_one_plant_advances_outlook_for_all_plants(spark, tmp_path, target):
    rows = [make_reading(2, 8, 0), make_reading(2, 9, 10), make_reading(3, 8, 30)]
    source = write_source(tmp_path, meter_readings=rows)
    outlook_df = outlook.stream_expected_energy(spark, source, target)
    assert_rows_equal(outlook_df, [("A", datetime(2024, 1, 3).date(), 20, 10, 30)])
    write_source(tmp_path, meter_readings=[make_reading(4, 0, 7, plant="B")])
    outlook_df = outlook.stream_expected_energy(spark, source, target)
    assert_rows_equal(outlook_df, [("A", datetime(2024, 1, 4).date(), 0, 10, 10)])


def test_ingest_deduplicates_redelivered_file(spark, tmp_path, target):
    file = (
        1,
        "export.csv",
        datetime(2024, 1, 3),
        "Kraftwerk;Timestamp;Zaehlerstand\nA;2.1.2024 8:00;5",
    )
    for _ in range(2):
        source = write_source(tmp_path, meter_files=[file])
        assert meters.stream_meter_file_ingest(spark, source, target).count() == 1
    assert (
        "RocksDB"
        in Path(target, "progress", "file_readings", "offsets", "1").read_text()
    )


def test_load_cost_reflects_late_price_and_retracted_load(spark, tmp_path, target):
    quarter_hour = utc(2024, 2, 5, 8, 15)
    hour = utc(2024, 2, 5, 8)
    load = [("A", quarter_hour, 8.0, utc(2024, 2, 6))]
    source = write_source(tmp_path, grid_load=load, day_ahead_prices=[])
    assert_rows_equal(
        market.stream_load_cost(spark, source, target),
        [("A", quarter_hour, 8, None, None)],
    )
    write_source(tmp_path, day_ahead_prices=[("A", hour, -3.0, utc(2024, 2, 6))])
    assert_rows_equal(
        market.stream_load_cost(spark, source, target), [("A", quarter_hour, 8, -3, -6)]
    )
    write_source(tmp_path, grid_load=[("A", quarter_hour, None, utc(2024, 2, 7))])
    assert market.stream_load_cost(spark, source, target).isEmpty()


def test_generation_upsert_processes_only_new_files_regardless_of_fetch_time(
    spark, tmp_path, target
):
    def make_generation_row(fetch_day, value):
        return "A", "B01", utc(2024, 2, 1), value, utc(2024, 2, fetch_day)

    def get_output_mtimes():
        return {file: file.stat().st_mtime_ns for file in Path(target).rglob("*")}

    source = write_source(
        tmp_path,
        area_generation=[make_generation_row(5, 2.0), make_generation_row(6, 3.0)],
    )
    incremental.upsert_generation_feed(spark, source, target)
    mtimes_before = get_output_mtimes()
    incremental.upsert_generation_feed(spark, source, target)
    assert get_output_mtimes() == mtimes_before
    write_source(tmp_path, area_generation=[make_generation_row(2, 1.0)])
    generation_df = incremental.upsert_generation_feed(spark, source, target)
    assert_rows_equal(generation_df.select("first_mw", "generation_mw"), [(1, 3)])


@pytest.mark.parametrize("absurd", [1e18, 1e300])
def test_extreme_reading_does_not_affect_outlook_once_invalidated(
    spark, tmp_path, target, absurd
):
    history = [
        make_reading(2, 8, 0),
        make_reading(2, 9, 10),
        make_reading(3, 9, absurd),
    ]
    late_reading = make_reading(3, 8, 2 * absurd)
    for rows in (
        [*history, make_reading(4, 7, 20), make_reading(4, 8, 25)],
        [late_reading],
    ):
        source = write_source(tmp_path, meter_readings=rows)
        outlook_df = outlook.stream_expected_energy(spark, source, target)
    assert_rows_equal(outlook_df, [("A", datetime(2024, 1, 4).date(), 5, 10, 15)])


def test_batch_without_energy_leaves_outlook_unchanged(spark, tmp_path, target):
    history = [
        make_reading(2, 8, 0),
        *[make_reading(2, 9, 10)] * 2,
        make_reading(3, 8, 30),
    ]
    # The invalid rows are synthetic test data.
    null_ts_row = ("A", None, 5.0, datetime(2024, 1, 3))
    no_energy_rows = [
        make_reading(3, 9, None),
        make_reading(3, 9, 1, "B"),
        make_reading(3, 9, 1, None),
        null_ts_row,
    ]
    for rows in (history, no_energy_rows):
        source = write_source(tmp_path, meter_readings=rows)
        outlook_df = outlook.stream_expected_energy(spark, source, target)
        assert_rows_equal(outlook_df, [("A", datetime(2024, 1, 3).date(), 20, 5, 25)])


def test_merge_meter_files_is_idempotent(spark, odd_source, target):
    first_run = collect_rows(incremental.merge_meter_files(spark, odd_source, target))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert_rows_equal(
        incremental.merge_meter_files(spark, odd_source, target), first_run
    )


def test_generation_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_source, target
):
    generation_df = spark.read.parquet(f"{odd_source}/area_generation.parquet")
    table = incremental.current_generation(Warehouse(spark, target))
    for fetch_day in (11, 6, 7, 6):
        incremental.apply_generation_batch(
            table, generation_df.where(F.day("fetched_at") == fetch_day)
        )
    assert_matches_definition(
        table.read().drop("day"), odd_source, "upsert_generation_feed"
    )
    with pytest.raises(SchemaMismatchError):
        incremental.apply_generation_batch(table, generation_df.drop("psr_type"))
