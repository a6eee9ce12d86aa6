"""A Parquet table partitioned by day, with idempotent appends keyed by batch ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.sources.files import StoragePath, read_partitions


class AppendTable:
    """An append-only table partitioned as ``<path>/day=<date>/batch=<number>``.

    A batch replayed after an interruption overwrites its own partitions, so no rows are duplicated.

    Args:
        schema: DDL schema, including the date column ``day``. ``batch`` is added automatically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, batch bigint")

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch", F.lit(batch_id)).to(self._schema)
        batch_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self._path, mode="overwrite", partitionBy=["day", "batch"])

    def read(
        self, days: Sequence[str] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the table, or only the given days or batch without listing other partitions."""
        day_pattern = "*" if days is None else f"{{{','.join(days)}}}"
        batch_pattern = "*" if batch_id is None else batch_id
        pattern = f"day={day_pattern}/batch={batch_pattern}"
        partition_paths = StoragePath(self._spark, self._path).glob(pattern)
        return read_partitions(self._spark, self._path, partition_paths, self._schema)
