"""Helpers for running streaming queries that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattledger.runtime import scratch_scope
from wattledger.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as ``1 minute``. If set, the job polls for
            new files until stopped. Otherwise it processes the available files and returns.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint in the warehouse.

    On restart, Spark replays the uncommitted batch with the same rows and the same batch ID.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df, batch_id)

    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", warehouse.path(f"progress.{name}"))
            .foreachBatch(apply_batch_with_cleanup)
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    Late rows are never dropped, so state such as ingested file IDs would outgrow the heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
