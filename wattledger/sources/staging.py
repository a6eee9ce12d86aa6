"""The staging table that reports are built from, partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import parse_meter_time, wall_clock
from wattledger.operators import readings
from wattledger.operators.frames import union_all
from wattledger.runtime import materialize, run_concurrently, scratch_scope
from wattledger.settings import Settings
from wattledger.sources.files import StoragePath
from wattledger.sources.meter_csv import RAW_READINGS_TABLE
from wattledger.sources.warehouse import Warehouse

STAGING_TABLE = "analysis.staged_readings"
_SCHEMA = (
    "plant string, ts timestamp_ntz, hour_of_day bigint, reading double, is_decreasing boolean, "
    "is_last_day boolean, energy double, is_peak boolean, is_forecast boolean, forecast double, "
    "drop_energy double, day date"
)
# Drops (negative deltas) are reported for all dates, so those before the report start are kept too.
_EARLY_DROPS_TABLE = "raw.early_drops"
_EARLY_DROPS_SCHEMA = "plant string, ts timestamp_ntz, reading double, energy double"


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read the staging table at ``path``, which must have a ``_SUCCESS`` marker."""
    if not StoragePath(spark, f"{path}/_SUCCESS").exists():
        raise FileNotFoundError(f"{path} holds no completely written staging table")
    return _scan_staged_readings(spark, path)


def _scan_staged_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged readings at ``path``. Filtering on ``is_last_day`` prunes to one partition."""
    staged_df = spark.read.schema(_SCHEMA).parquet(path)
    days = [
        folder.rpartition("=")[2] for folder in StoragePath(spark, path).glob("day=*")
    ]
    if days:
        staged_df = staged_df.withColumn(
            "is_last_day", F.col("day") == F.lit(max(days)).cast("date")
        )
    return staged_df.drop("drop_energy", "day")


@dataclass(frozen=True)
class Staging:
    warehouse: Warehouse

    def is_current(self) -> bool:
        """Return whether the staging output is complete and no older than the raw table."""
        markers = [
            self._folder(name, "/_SUCCESS")
            for name in (RAW_READINGS_TABLE, STAGING_TABLE, _EARLY_DROPS_TABLE)
        ]
        raw_mtime, *output_mtimes = (
            marker.modified() if marker.exists() else 0 for marker in markers
        )
        return min(output_mtimes) >= max(raw_mtime, 1)

    @scratch_scope()
    def replace(self, raw_df: DataFrame) -> None:
        """Sort and write the history once, quarantining rows without a plant or valid timestamp.

        A preliminary pass finds the latest day and materializes the rows excluded from staging.
        """
        spark = self.warehouse.spark
        write = self.warehouse.write_table
        settings = Settings.of(spark)
        observation = Observation()
        latest_day = F.to_date(
            F.max(F.when(F.col("plant").isNotNull(), F.col("ts")))
        ).cast("string")
        unstaged_df = (
            raw_df.withColumn("ts", parse_meter_time("ts_text"))
            .observe(observation, latest_day.alias("day"))
            .withColumn("reason", readings.rejection_reason(F.col("ts")))
            .where(
                F.col("reason").isNotNull()
                | (F.col("ts") <= wall_clock(settings.report_start))
            )
        )
        excluded_df, deltas = run_concurrently(
            spark,
            lambda: materialize(unstaged_df.drop("ts")),
            lambda: readings.compute_raw_deltas(readings.parse_timestamps(raw_df)),
        )
        staged_df = readings.staged_readings(
            deltas.withColumn(
                "drop_energy", F.when(F.col("energy") < 0, F.col("energy"))
            ),
            settings.report_start,
            settings.peak_threshold,
            last_day=F.lit(observation.get["day"]).cast("date"),
            also=["drop_energy"],
        )
        rebalanced_df = staged_df.withColumn("day", F.to_date("ts")).hint(
            "rebalance", "day"
        )

        def compute_early_drops() -> DataFrame:
            return readings.compute_raw_deltas(
                readings.parse_timestamps(excluded_df)
            ).where(F.col("energy") < 0)

        run_concurrently(
            spark,
            lambda: write(rebalanced_df, STAGING_TABLE, _SCHEMA, partition_by=["day"]),
            lambda: write(
                compute_early_drops(), _EARLY_DROPS_TABLE, _EARLY_DROPS_SCHEMA
            ),
            lambda: write(
                excluded_df.where(F.col("reason").isNotNull()), "quarantine.readings"
            ),
        )

    def read(self) -> DataFrame:
        return _scan_staged_readings(
            self.warehouse.spark, self.warehouse.path(STAGING_TABLE)
        )

    def reported_deltas(self) -> DataFrame:
        """Return the raw deltas of the staged readings, plus the drops before the report start."""
        staged_df = self.warehouse.read_table(STAGING_TABLE, _SCHEMA).select(
            *readings.READING_COLUMNS,
            F.coalesce("energy", "drop_energy").alias("energy"),
        )
        return union_all(
            [
                staged_df,
                self.warehouse.read_table(_EARLY_DROPS_TABLE, _EARLY_DROPS_SCHEMA),
            ]
        )

    def _folder(self, table: str, suffix: str = "") -> StoragePath:
        return StoragePath(self.warehouse.spark, self.warehouse.path(table) + suffix)
