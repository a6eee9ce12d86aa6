"""Read and write tables in a job's warehouse directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.runtime import run_concurrently, create_scratch_folder
from wattledger.settings import Settings
from wattledger.sources.files import StoragePath, read_partitions
from wattledger.sources.upsert import UpsertTable


class Warehouse:
    """Parquet tables named ``namespace.table`` and stored at ``<root>/namespace/table``.

    When the ``register_tables`` setting is enabled, namespaces are also created as databases in the
    session catalog, and tables written with :meth:`write_table` can be queried there by name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark)
        self._in_catalog = Settings.of(spark).register_tables

    def path(self, name: str) -> str:
        """Return the directory of a namespace or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        StoragePath(self.spark, self.path(namespace)).make_folder()
        if self._in_catalog:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
            )

    def write_table(
        self,
        df: DataFrame,
        name: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, conforming it to ``schema`` if given, and read it back."""
        if schema is not None:
            target_schema = StructType.fromDDL(schema)
            df = df.select(*target_schema.names).to(target_schema)
        self.create_namespace(name.partition(".")[0])
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .options(path=self.path(name), partitionOverwriteMode="static")
            .partitionBy(*partition_by)
        )
        if self._in_catalog:
            writer.saveAsTable(name)
        else:
            writer.save()
        return self.read_table(name, df.schema).select(*df.columns)

    def write_tables(
        self, namespace: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables in one namespace concurrently and read them back."""
        writes = [
            partial(self.write_table, df, f"{namespace}.{name}")
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch to its own partition of a table so that replays are idempotent."""
        df.write.parquet(f"{self.path(name)}/batch={batch_id}", mode="overwrite")

    def has_table(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If ``schema`` is given, the table may be empty or not yet exist."""
        path = self.path(name)
        if schema is None:
            upsert_table = UpsertTable.stored_at(self.spark, path)
            return (
                upsert_table.read() if upsert_table else self.spark.read.parquet(path)
            )
        return read_partitions(
            self.spark, path, [path] if self.has_table(name) else [], schema
        )
