"""Read input tables from ``<source>/<name>.parquet``, either a single file or a directory.

Market feeds can also be provided as downloaded CSV files in the source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.numeric import finite_or_null
from wattledger.sources.files import StoragePath
from wattledger.sources.schemas import INPUT_SCHEMAS, validate_schema

# Glob patterns for the CSV files used as a fallback when a feed has no Parquet table.
FEED_FILES = {
    "day_ahead_prices": "day_ahead_prices*.csv",
    "grid_load": "{grid_load,load}*.csv",
    "area_generation": "{area_generation,generation}*.csv",
    "unit_generation": "unit_generation*.csv",
    "border_flows": "border_flows*.csv",
    "installed_capacity": "installed_capacity*.csv",
}


def has_input(spark: SparkSession, source: str, table: str) -> bool:
    return StoragePath(spark, f"{source}/{table}.parquet").exists()


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    if table in FEED_FILES and not has_input(spark, source, table):
        if StoragePath(spark, source).glob(FEED_FILES[table]):
            return read_feed_files(spark, f"{source}/{FEED_FILES[table]}", table)
    return validate_schema(spark.read.parquet(f"{source}/{table}.parquet"), table)


def read_feed_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a feed from downloaded CSV files, which must all have the same header.

    The timestamp column includes its UTC offset and is named ``ts`` or ``timestamp``. If there is
    no ``fetched_at`` column, it defaults to the file's modification time.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    if "fetched_at" not in raw_df.columns:
        raw_df = raw_df.withColumn(
            "fetched_at", F.col("_metadata.file_modification_time")
        )
    raw_df = raw_df.withColumnRenamed("timestamp", "ts")
    fields = [
        f for f in StructType.fromDDL(INPUT_SCHEMAS[table]) if f.name in raw_df.columns
    ]
    return validate_schema(
        raw_df.select(*(raw_df[f.name].cast(f.dataType) for f in fields)), table
    )


def stream_input(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source}/{table}.parquet"
    if StoragePath(spark, path).is_file():
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = f"{source}/{{{table}.parquet}}"
    return reader.parquet(path)


def read_weather(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Read daily mean temperatures, optionally filtered by location and inclusive date range."""
    weather = read_input(spark, source, "daily_weather")
    if location is not None:
        weather = weather.where(F.col("location") == location)
    if first_day is not None:
        weather = weather.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        weather = weather.where(F.col("day") <= F.lit(last_day).cast("date"))
    return weather.select("location", "day", finite_or_null("tavg").alias("tavg"))
