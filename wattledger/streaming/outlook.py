"""Streaming estimate of today's expected energy per plant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import is_true
from wattledger.functions.numeric import sum_or_zero
from wattledger.operators.frames import union_all
from wattledger.operators.readings import filter_measured, staged_readings
from wattledger.runtime import materialize, run_concurrently
from wattledger.settings import Settings
from wattledger.sources.reading_log import ReadingLog, ChangeSet
from wattledger.sources.tables import stream_input
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

EXPECTED_ENERGY_SCHEMA = (
    "plant string, forecast_date date, actual_energy double, forecast_energy double, "
    "expected_energy double"
)
_HOUR_SUMS_SCHEMA = (
    "plant string, hour_of_day bigint, magnitude bigint, units decimal(38, 18), samples bigint, "
    "batch_id bigint, bucket int"
)
_DAY_SUMS_SCHEMA = "plant string, energy double, last_ts timestamp_ntz, day date"
_LAST_MEASURED_SCHEMA = "plant string, last_ts timestamp_ntz, bucket int"
# Energy of magnitude m is stored in units of 1e6 ** m. No finite double reaches magnitude 52.
_UNIT, _INFINITE_MAGNITUDE = 1e6, 52
_EXPECTED_ENERGY_TABLE = "live.expected_energy"


def stream_expected_energy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream today's expected energy: actuals so far plus the forecast for the remaining hours."""
    warehouse = Warehouse(spark, target)
    readings_stream = stream_input(
        spark, source, "meter_readings", pace.files_per_batch
    )
    run_stream(
        readings_stream,
        _OutlookAggregator(warehouse).apply_batch,
        warehouse,
        "expected_energy",
        pace,
    )
    return warehouse.read_table(_EXPECTED_ENERGY_TABLE, EXPECTED_ENERGY_SCHEMA)


class _OutlookAggregator:
    """Compute expected energy from running sums by (plant, hour of day) and (plant, day).

    The forecast depends on a plant's full history, but is updated incrementally: each batch adds
    the changed days' current contributions and subtracts their previous ones. The hourly sums are
    decimals, one per order of magnitude, so retracting even an extreme outlier is exact.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        def open_table(
            name: str, schema: str, bucket_by: str | None = None
        ) -> UpsertTable:
            path = warehouse.path(f"outlook.{name}")
            return UpsertTable(warehouse.spark, path, schema, bucket_by=bucket_by)

        self._warehouse = warehouse
        self._settings = Settings.of(warehouse.spark)
        self._log = ReadingLog(warehouse, "outlook")
        self._day_sums = open_table("day_sums", _DAY_SUMS_SCHEMA)
        self._hour_sums = open_table("hour_sums", _HOUR_SUMS_SCHEMA, "plant")
        self._last_measured = open_table(
            "last_measured", _LAST_MEASURED_SCHEMA, "plant"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._warehouse.spark
        changes = self._log.append(batch_df, batch_id)
        after, before = run_concurrently(
            spark,
            lambda: materialize(self._energy(changes.deltas())),
            lambda: materialize(self._energy(changes.former_deltas())),
        )
        run_concurrently(
            spark,
            lambda: self._replace_days(changes, after),
            lambda: self._correct_hour_sums(
                changes.plant_days, after, before, batch_id
            ),
        )
        self._warehouse.write_table(
            self._figures(), _EXPECTED_ENERGY_TABLE, EXPECTED_ENERGY_SCHEMA
        )

    def _energy(self, deltas: DataFrame) -> DataFrame:
        staged = staged_readings(
            deltas, self._settings.report_start, self._settings.peak_threshold
        )
        return filter_measured(staged).select("plant", "ts", "hour_of_day", "energy")

    def _replace_days(self, changes: ChangeSet, after: DataFrame) -> None:
        changed_days = changes.plant_days
        day_sums = materialize(
            after.groupBy("plant", F.to_date("ts").alias("day")).agg(
                F.sum("energy").alias("energy"), F.max("ts").alias("last_ts")
            )
        )
        self._day_sums.replace_keys(changed_days, day_sums, changes.days)

        # A plant's last measured timestamp stays valid unless its day changed. Scan the plant's
        # earlier days only if that day has no measurements left and no later day has any.
        stored_ts = F.col("stored")
        new_ts = F.col("fresh")
        buckets = self._last_measured.partitions_of(changed_days)
        existing = self._last_measured.read(buckets)
        is_outdated = F.bool_or(F.col("day").eqNullSafe(F.to_date(stored_ts)))
        affected_plants = materialize(
            changed_days.join(
                existing.select("plant", F.col("last_ts").alias("stored")),
                "plant",
                "left",
            )
            .join(day_sums, ["plant", "day"], "left")
            .groupBy("plant", "stored")
            .agg(F.max("last_ts").alias("fresh"), is_outdated.alias("is_outdated"))
        )
        needs_rescan = F.col("is_outdated") & ~is_true(
            F.to_date(new_ts) >= F.to_date(stored_ts)
        )
        last_ts = F.greatest(new_ts, F.when(~F.col("is_outdated"), stored_ts)).alias(
            "last_ts"
        )
        updates = affected_plants.where(~needs_rescan).select("plant", last_ts)
        plants_to_rescan = affected_plants.where(needs_rescan)
        if not plants_to_rescan.isEmpty():
            history_by_plant = (
                self._day_sums.read()
                .join(plants_to_rescan, "plant", "left_semi")
                .groupBy("plant")
            )
            updates = updates.unionByName(
                history_by_plant.agg(F.max("last_ts").alias("last_ts"))
            )
        self._last_measured.replace_keys(
            affected_plants.select("plant"), updates.dropna(), buckets
        )

    def _correct_hour_sums(
        self,
        changed_days: DataFrame,
        after: DataFrame,
        before: DataFrame,
        batch_id: int,
    ) -> None:
        energy = F.col("energy")
        magnitude = F.floor(
            F.least(F.log(_UNIT, energy + 1), F.lit(_INFINITE_MAGNITUDE))
        )
        units = F.nanvl(energy / F.pow(_UNIT, magnitude), F.lit(1.0)).cast(
            "decimal(26, 18)"
        )
        corrections = union_all(
            df.withColumns(
                {"magnitude": magnitude, "units": signed_units, "samples": F.lit(sign)}
            )
            for df, signed_units, sign in ((after, units, 1), (before, -units, -1))
        )

        def merge_sums(df: DataFrame) -> DataFrame:
            # Stored rows record the last applied batch ID, which makes batch replays idempotent.
            is_stored = F.col("batch_id").isNotNull()
            is_batch_applied = F.max("batch_id") >= batch_id
            sum_exprs = [
                F.when(is_batch_applied, F.sum(F.when(is_stored, F.col(col_name))))
                .otherwise(F.sum(col_name))
                .alias(col_name)
                for col_name in ("units", "samples")
            ]
            hour_sums = df.groupBy("plant", "hour_of_day", "magnitude").agg(*sum_exprs)
            return hour_sums.withColumn("batch_id", F.lit(batch_id))

        self._hour_sums.merge(
            corrections, merge_sums, self._hour_sums.partitions_of(changed_days)
        )

    def _figures(self) -> DataFrame:
        """Compute expected energy for every plant, since a date rollover affects them all.

        Only today's partition of the daily sums is read.
        """
        today = self._log.latest_day()
        total_energy = F.sum(F.col("units").cast("double") * F.pow(_UNIT, "magnitude"))
        hourly_means = (
            self._hour_sums.read()
            .where(F.col("samples") > 0)
            .groupBy("plant", "hour_of_day")
            .agg((total_energy / F.sum("samples")).alias("mean"))
        )
        remaining_hour_mean = F.when(
            F.col("hour_of_day") > F.hour("last_ts"), F.col("mean")
        )
        return (
            self._last_measured.read()
            .join(hourly_means, "plant")
            .groupBy("plant")
            .agg(sum_or_zero(remaining_hour_mean).alias("forecast_energy"))
            .join(self._day_sums.read([today]), "plant", "left")
            .withColumn("forecast_date", F.lit(today).cast("date"))
            .withColumn("actual_energy", F.zeroifnull("energy"))
            .withColumn(
                "expected_energy", F.col("actual_energy") + F.col("forecast_energy")
            )
        )
