"""A partitioned Parquet table that applies upserts by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.operators.frames import union_all
from wattledger.settings import Settings
from wattledger.sources.files import StoragePath, read_partitions


class UpsertTable:
    """A plain Parquet table with atomic upserts. Supports one writer at a time.

    Each partition has two slots, ``<path>/_slots/<column>=<value>/slot=<0 or 1>``, and a manifest
    records the active one. New data is written once, to the inactive slot, and committed by writing
    a new manifest. A failure before the commit leaves the table unchanged, and readers never see a
    partial upsert.

    Partitions are identified by their value as a string.

    Args:
        schema: The DDL schema, with the partition column last. That column must be a date or a
            small integer, because its distinct values are collected to the driver.
        partition_value: Expression that derives the partition column if the input rows lack it.
        bucket_by: Partition by a hash of this column instead. The number of buckets comes from the
            ``table_buckets`` setting and is fixed when the table is created.
        arranged: Whether the input is already clustered into few table partitions per task, in
            which case it is written without rebalancing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_value: Column | None = None,
        bucket_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        self._arranged = arranged
        self._spark = spark
        self._path = path
        self._slots = f"{path}/_slots"
        self._schema = StructType.fromDDL(schema)
        self._column = self._schema.names[-1]
        if StoragePath(spark, path).glob(f"{self._column}=*"):
            raise FileExistsError(
                f"{path} holds a table without slots; choose a new target."
            )
        defaults = {
            "version": 0,
            "schema": schema,
            "buckets": Settings.of(spark).table_buckets,
        }
        self._manifest = _read_manifest(spark, path) or defaults | {"slots": {}}
        if bucket_by is not None:
            partition_value = F.pmod(F.hash(bucket_by), self._manifest["buckets"])
        self._partition_value = (
            F.col(self._column) if partition_value is None else partition_value
        )

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> UpsertTable | None:
        """Open the existing table at ``path`` for reading, or return ``None`` if there is none."""
        manifest = _read_manifest(spark, path)
        return cls(spark, path, manifest["schema"]) if manifest else None

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return sorted(self._manifest["slots"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        values = df.select(self._partition_value.alias("value")).distinct()
        return [
            row.value for row in values.select(F.col("value").cast("string")).collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions without listing the others."""
        slots = self._manifest["slots"]
        selected = sorted(
            slots if partitions is None else slots.keys() & set(partitions)
        )
        paths = [self._folder(partition, slots[partition]) for partition in selected]
        df = read_partitions(self._spark, self._slots, paths, self._schema)
        return df.select(*self._schema.names)

    def merge(
        self,
        changes: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        partitions: list[str] | None = None,
    ) -> list[str]:
        """Upsert ``changes``, using ``deduplicate`` to reduce existing and new rows to one per key.

        Unless ``partitions`` covering the changes are given, ``changes`` is evaluated twice, so it
        should be a plain scan. Returns the rewritten partitions.
        """
        if partitions is None:
            partitions = self.partitions_of(changes)
        self.replace_partitions(
            partitions, deduplicate(union_all([self.read(partitions), changes]))
        )
        return partitions

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Delete the stored rows that match ``keys`` on all its columns and insert ``df``.

        If ``partitions`` is omitted, it is computed from ``keys``.
        """
        if partitions is None:
            partitions = self.partitions_of(keys)
        unmatched_df = self.read(partitions).join(keys, keys.columns, "left_anti")
        self.replace_partitions(partitions, union_all([unmatched_df, df]))

    def replace_partitions(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``."""
        if partitions:
            self._replace(partitions, df, f"{{{','.join(partitions)}}}")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(self.partitions(), df, "*")

    def _replace(self, partitions: Sequence[str], df: DataFrame, pattern: str) -> None:
        def list_data_files() -> set[str]:
            slots_path = StoragePath(self._spark, self._slots)
            return set(slots_path.glob(f"{self._column}={pattern}/slot=*/*.parquet"))

        slots = self._manifest["slots"]
        existing_files = list_data_files()
        slot_zero_partitions = [
            partition for partition in partitions if slots.get(partition) == 0
        ]
        inactive_slot = (
            F.col(self._column).cast("string").isin(slot_zero_partitions).cast("int")
        )
        conformed_df = df.withColumn(self._column, self._partition_value).to(
            self._schema
        )
        slotted_df = conformed_df.withColumn("slot", inactive_slot)
        output_df = (
            slotted_df if self._arranged else slotted_df.hint("rebalance", self._column)
        )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._slots, mode="overwrite", partitionBy=[self._column, "slot"]
        )
        # An overwritten partition with no new files is now empty, so drop it from the manifest.
        new_slots = {name: slots[name] for name in slots.keys() - set(partitions)}
        for file in list_data_files() - existing_files:
            partition, slot = (
                part.partition("=")[2] for part in file.split("/")[-3:-1]
            )
            new_slots[partition] = int(slot)
        self._publish(new_slots)

    def _publish(self, slots: dict[str, int]) -> None:
        manifest = self._manifest | {
            "version": self._manifest["version"] + 1,
            "slots": slots,
        }
        _get_manifest_path(self._spark, self._path, manifest["version"]).write_json(
            manifest
        )
        self._manifest = manifest

    def _folder(self, partition: str, slot: int) -> str:
        return f"{self._slots}/{self._column}={partition}/slot={slot}"


def _get_manifest_path(spark: SparkSession, path: str, version: int) -> StoragePath:
    # Alternate between two files so that the previous manifest survives an interrupted write.
    return StoragePath(spark, f"{path}/_manifest-{version % 2}.json")


def _read_manifest(spark: SparkSession, path: str) -> dict | None:
    manifests = filter(
        None, (_get_manifest_path(spark, path, i).read_json() for i in (0, 1))
    )
    return max(manifests, key=lambda manifest: manifest["version"], default=None)
