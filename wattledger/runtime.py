"""Helpers for scratch space on shared storage and concurrent execution of Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.files import TemporaryFolder

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until the application does.
    """
    folder = TemporaryFolder(spark, _checkpoint_root(spark))
    _scoped_scratch_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. They must not be read afterwards."""
    folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as the action finishes.

    By default they remain until garbage collection, so they accumulate across consecutive steps.
    An explicit session setting takes precedence.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, True)
    try:
        yield
    finally:
        spark.conf.unset(key)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a scratch table that survives executor loss, and read it back.

    The result is bound to ``spark`` if given, otherwise to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialize`, but delete the intermediate scratch tables created by ``build``."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    If any action fails, the first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def set_conf_default(spark: SparkSession, key: str, value: int) -> None:
    """Set a config value for the rest of the session, unless it is already set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches of large rows at a few MB, since the JVM and Python both hold copies."""
    set_conf_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def limit_parquet_batch_size(spark: SparkSession) -> None:
    """Reduce the Parquet reader batch size; batches of 4,096 documents use too much heap."""
    set_conf_default(spark, "spark.sql.parquet.columnarReaderBatchSize", 512)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if their scan would leave most cores idle.

    Text compresses well, so a small input on disk can still be expensive to process. Large inputs
    are not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(num_cores, key)
        if 2 * num_nonempty_partitions <= num_cores
        else df
    )


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()
