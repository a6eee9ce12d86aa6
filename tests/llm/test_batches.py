"""Tests that executors process text in small batches and Python workers release unused memory."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattledger.llm import batches

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def long_texts(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    spark.conf.unset(SCAN_ROWS_CONF)
    return spark.range(40, numPartitions=1).selectExpr("repeat('x', 500000) AS text")


def test_map_batches_limits_batch_size_without_data_loss(long_texts):
    batch_sizes = batches.map_batches(
        long_texts,
        "size long",
        lambda batch_iter: ([[batch.nbytes]] for batch in batch_iter),
    )
    max_bytes, total_bytes = batch_sizes.agg(F.max("size"), F.sum("size")).first()
    assert max_bytes < 6 << 20
    assert total_bytes >= 40 * 500_000


def test_with_computed_columns_lowers_only_unset_batch_limits(
    spark, long_texts, configure
):
    def apply_and_get_limits():
        batches.with_computed_columns(
            long_texts, "one double", lambda chunk: [np.ones(len(chunk))]
        )
        return int(spark.conf.get(BATCH_BYTES_CONF)), int(
            spark.conf.get(SCAN_ROWS_CONF)
        )

    assert apply_and_get_limits() == (4 << 20, 512)
    configure(SCAN_ROWS_CONF, 100)
    assert apply_and_get_limits() == (4 << 20, 100)


def test_task_releases_unused_memory_after_last_batch(monkeypatch):
    events = []

    class FakeMemoryPool:
        def release_unused(self):
            events.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    monkeypatch.setattr(pa, "system_memory_pool", FakeMemoryPool)
    for batch in batches._iter_output_batches(
        [[[1]], [[2]]], pa.schema({"number": pa.int64()})
    ):
        events += batch["number"].to_pylist()
    assert events == [1, 2, "released", "released"]
