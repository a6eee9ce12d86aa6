"""Test that the reading log minimises scans of each batch, regardless of its contents."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, hourly_rows
from wattledger.sources.reading_log import ReadingLog
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.warehouse import Warehouse


@pytest.fixture
def append(spark, target):
    log = ReadingLog(Warehouse(spark, target), "log")
    schema = INPUT_SCHEMAS["meter_readings"]
    return lambda rows, batch_id: log.append(
        spark.createDataFrame(rows, schema), batch_id
    )


def test_deltas_read_stored_batch_without_triggering_spark_jobs(spark, target, append):
    rows = hourly_rows("A", [1.0, 3.0, 7.0], datetime(2024, 1, 2, 22))
    for batch_id, batch in enumerate([rows[:2], rows[2:]]):
        revision = append(batch, batch_id)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", target)
        deltas_df = revision.deltas()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert any(f"/batch={batch_id}/" in file for file in deltas_df.inputFiles())
    assert_rows_equal(deltas_df, [("A", datetime(2024, 1, 3), 7.0, 4.0)])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(target)


def test_duplicate_rows_are_distributed_across_partitions_in_every_batch(
    configure, sliced, append
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for batch_id, row in enumerate(
        hourly_rows("A", [1.0, 3.0], datetime(2024, 1, 2, 23))
    ):
        deltas_df = append([row] * 4000, batch_id).deltas()
        partition_sizes = (
            deltas_df.groupBy(F.spark_partition_id()).agg(F.count("energy")).collect()
        )
        assert sum(size for _, size in partition_sizes) == 3999 + batch_id
        assert max(size for _, size in partition_sizes) < 2000
