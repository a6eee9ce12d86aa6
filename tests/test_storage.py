"""Storage tests covering table overwrites, upserts and recovery from interrupted writes."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from wattledger.plans import health, reports
from wattledger.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from wattledger.sources.files import StoragePath
from wattledger.sources.schemas import SchemaMismatchError
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse

REPORTS = [
    "staged_readings",
    "daily_metrics",
    "last_day_metrics",
    "plant_kpis",
    "missing_hour_forecast",
    "today_energy",
    "all_exceptions",
]
SCHEMA = "key string, value int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def greatest(rows):
    return rows.groupBy("key", "day").agg(F.max("value").alias("value"))


@pytest.fixture
def table(spark, target):
    upsert_table = UpsertTable(spark, target, SCHEMA)
    rows = [("a", 1, MONDAY), ("b", 5, MONDAY), ("a", 1, TUESDAY)]
    upsert_table.merge(spark.createDataFrame(rows, SCHEMA), greatest)
    return upsert_table


def test_rejects_mismatched_input_schema(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", "t", "1")], "plant string, ts_text string, reading string"
    )
    df.write.parquet(f"{tmp_path}/meter_readings.parquet")
    with pytest.raises(
        SchemaMismatchError, match="reading should be double.*received_at .* missing"
    ):
        health.validate_readings(spark, str(tmp_path))


def test_merge_leaves_other_partitions_untouched(spark, table, target):
    (tuesday_partition,) = Path(target).rglob(f"day={TUESDAY}")
    files_before = set(tuesday_partition.rglob("*"))
    updates = [("a", 2, MONDAY), ("b", 2, MONDAY), ("c", 2, MONDAY)]
    table.merge(spark.createDataFrame(updates, SCHEMA), greatest)
    assert_rows_equal(
        table.read(), [updates[0], ("b", 5, MONDAY), updates[2], ("a", 1, TUESDAY)]
    )
    assert set(tuesday_partition.rglob("*")) == files_before


def test_replacing_keys_can_empty_a_partition(spark, table):
    table.merge(spark.createDataFrame([("a", 2, TUESDAY)], SCHEMA), greatest)
    keys = spark.createDataFrame(
        [("a", MONDAY), ("a", TUESDAY)], "key string, day date"
    )
    table.replace_keys(keys, spark.createDataFrame([("a", 9, MONDAY)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 9, MONDAY), ("b", 5, MONDAY)])


def test_merge_interrupted_during_commit_loses_no_data(
    spark, table, target, monkeypatch
):
    write_text = StoragePath.write_text
    rows_before = collect_rows(table.read())
    updates_df = spark.createDataFrame([("a", 2, MONDAY)], SCHEMA)

    def fail_after_partial_write(path, text):
        write_text(path, text[: len(text) // 2])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "write_text", fail_after_partial_write)
        table.merge(updates_df, greatest)
    reopened = UpsertTable(spark, target, SCHEMA)
    assert_rows_equal(reopened.read(), rows_before)
    reopened.merge(updates_df, greatest)
    assert_rows_equal(
        Warehouse(spark, str(Path(target).parent)).read_table("target"),
        [("a", 2, MONDAY), ("b", 5, MONDAY), ("a", 1, TUESDAY)],
    )


def test_bucket_count_is_fixed_at_table_creation(spark, target, configure):
    df = spark.range(60)
    for num_buckets in (3, 50):
        configure("spark.wattledger.table_buckets", num_buckets)
        table = UpsertTable(spark, target, "id bigint, bucket int", bucket_by="id")
        table.replace_keys(df, df)
        assert (table.partitions(), table.read().count()) == (["0", "1", "2"], 60)


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer = create_scratch_folder(spark)
    with scratch_scope():
        inner = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(StoragePath(spark, folder).exists() for folder in inner)
    assert not any(StoragePath(spark, folder).exists() for folder in inner)
    assert StoragePath(spark, outer).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_exception_report_is_sorted_across_files(spark, odd_source, target, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = reports.ordered_exception_report(spark, odd_source, target).count()
    files = sorted(
        Path(target, "analysis", "ordered_exception_report").glob("*.parquet")
    )
    row_numbers = [
        number for file in files for number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, row_count + 1))
