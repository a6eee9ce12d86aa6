"""Read and write market feeds as CSV files with headers and local times, partitioned by area.

Each file is self-contained: the columns used for partitioning are also stored in the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattledger.functions.clock import instant, format_local_time
from wattledger.operators.series import Series
from wattledger.runtime import set_conf_default, get_target_parallelism
from wattledger.settings import DEFAULTS
from wattledger.sources import csv_folders
from wattledger.sources.files import StoragePath, TemporaryFolder

# Quoted fields may span lines, so the files are not splittable on read.
_ROWS_PER_FILE = 2_000_000
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_folders)


def write_feed_csv(
    rows: DataFrame,
    path: str,
    by: Sequence[str] = ("area",),
    zone: str = DEFAULTS.zone,
    like: DataFrame | None = None,
    time_header: str = "ts",
) -> None:
    """Overwrite ``path`` with CSV files partitioned by the ``by`` columns.

    Each partition gets one file, except skewed partitions, which are split across tasks by time
    range. ``like`` is an optional, cheaper DataFrame used to detect skew. The time column is
    written as ``time_header``.
    """
    partition_columns = {
        _partition_column_name(name): _safe_partition_value(F.col(name)) for name in by
    }
    output_df = (
        Series.of(rows, by, ["ts"], like)
        .spread()
        .withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "ts")
        .withColumn("ts", format_local_time("ts", zone))
        .withColumnRenamed("ts", time_header)
    )
    location = StoragePath(rows.sparkSession, path).qualified()
    if partition_columns and location.startswith("file:"):
        _write_mounted(
            output_df, list(partition_columns), Path(location.removeprefix("file:"))
        )
    else:
        _build_writer(output_df, list(partition_columns)).csv(path)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    by: Sequence[str] = ("area",),
    *,
    areas: Sequence[str] | None = None,
    psr_types: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    time_header: str = "ts",
) -> DataFrame:
    """Read a feed using the ``schema`` and ``by`` columns it was written with.

    ``ts`` is the parsed timestamp and ``local_time`` is the original string. Filtering by area or
    type prunes partitions. ``start`` is inclusive and ``end`` is exclusive. For external files,
    pass an empty ``by`` if they are unpartitioned, and ``time_header`` to name their time column.
    """
    feed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    data_fields = [
        StructField(time_header, StringType()) if f.name == "ts" else f
        for f in feed_schema
    ]
    partition_fields = [
        StructField(_partition_column_name(name), StringType()) for name in by
    ]
    # By default, Spark launches one task per area partition just to list its files.
    set_conf_default(spark, _LISTING_PARALLELISM_CONF, get_target_parallelism(spark))
    df = spark.read.csv(
        path,
        StructType(data_fields + partition_fields),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\n",
        # The default nullValue would also convert quoted empty strings to null.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    ).withColumnRenamed(time_header, "local_time")
    df = df.withColumn("ts", F.col("local_time").cast("timestamp"))
    for name, filter_values in (("area", areas), ("psr_type", psr_types)):
        if filter_values is not None:
            df = df.where(F.col(name).isin(*filter_values))
            if name in by:
                partition_values = [
                    _safe_partition_value(F.lit(value)) for value in filter_values
                ]
                df = df.where(
                    F.col(_partition_column_name(name)).isin(*partition_values)
                )
    if start is not None:
        df = df.where(F.col("ts") >= instant(start))
    if end is not None:
        df = df.where(F.col("ts") < instant(end))
    return df.select(*feed_schema.names, "local_time")


def _build_writer(rows: DataFrame, partition_columns: Sequence[str]) -> DataFrameWriter:
    layout_options = {
        "partitionOverwriteMode": "static",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    writer = rows.write.mode("overwrite").partitionBy(*partition_columns)
    return writer.options(header=True, **layout_options, **_CSV_OPTIONS)


def _write_mounted(
    rows: DataFrame, partition_columns: Sequence[str], path: Path
) -> None:
    """Stage the same output as :func:`_build_writer` next to ``path``, then commit it by rename."""

    def to_csv_line(fields: Iterable[Column]) -> Column:
        return F.concat(F.to_csv(F.struct(*fields), _CSV_OPTIONS), F.lit("\n")).cast(
            "binary"
        )

    spark = rows.sparkSession
    data_columns = rows.drop(*partition_columns).columns
    path_segments = (
        F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit(_HIVE_DEFAULT_PARTITION)))
        for name in partition_columns
    )
    lines_df = rows.select(
        F.concat_ws("/", *path_segments).alias("folder"),
        to_csv_line(
            F.col(f"`{name.replace('`', '``')}`") for name in data_columns
        ).alias("line"),
    )
    header = bytes(
        spark.range(1, numPartitions=1)
        .select(to_csv_line(map(F.lit, data_columns)))
        .first()[0]
    )
    staging = TemporaryFolder(spark, f"file:{path.parent}")
    try:
        root = Path(staging.location.removeprefix("file:"), "files")
        root.mkdir()
        write_batches = partial(
            csv_folders.write_batches,
            root=str(root),
            header=header,
            rows_per_file=_ROWS_PER_FILE,
        )
        lines_df.mapInArrow(write_batches, "files bigint").write.format("noop").mode(
            "append"
        ).save()
        (root / "_SUCCESS").touch()
        _build_writer(rows.limit(0), partition_columns).option(
            _SUCCESS_MARKER_CONF, False
        ).csv(f"file:{path}")
        root.rename(path)
    finally:
        staging.remove()


def _partition_column_name(name: str) -> str:
    return f"by_{name}"


def _safe_partition_value(value: Column) -> Column:
    """Return the value if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(value.rlike(r"\A[A-Za-z0-9][\w-]{0,62}\z"), value).otherwise(
        F.sha2(value, 256)
    )
