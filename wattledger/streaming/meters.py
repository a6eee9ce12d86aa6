"""Streaming jobs that maintain live tables from meter files and meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import parse_meter_time
from wattledger.operators import exceptions, readings
from wattledger.runtime import materialize, run_concurrently
from wattledger.settings import Settings
from wattledger.sources import meter_csv
from wattledger.sources.append import AppendTable
from wattledger.sources.reading_log import ReadingLog
from wattledger.sources.tables import stream_input
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

FILE_READINGS_SCHEMA = (
    "file_id bigint, plant string, ts timestamp_ntz, reading double, day date"
)
LATEST_READING_SCHEMA = "plant string, ts timestamp_ntz, reading double, last_received_at timestamp_ntz, bucket int"
ALERTS_SCHEMA = "plant string, ts timestamp_ntz, kind string, energy double, day date"


def stream_meter_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append the valid lines of incoming meter files to a typed table exactly once."""
    warehouse = Warehouse(spark, target)
    readings_table = AppendTable(
        spark, warehouse.path("live.file_readings"), FILE_READINGS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = (
            meter_csv.split_meter_files(batch_df)
            .withColumn("ts", parse_meter_time("ts_text"))
            .withColumn(
                "reason", F.coalesce("reason", readings.rejection_reason(F.col("ts")))
            )
        )
        # Use the outer session: the append relies on AQE, which is off in a stateful stream's own.
        lines = materialize(validated_df, spark)
        valid_df = meter_csv.get_accepted_lines(lines).withColumn(
            "day", F.to_date("ts")
        )
        invalid_df = lines.where(F.col("reason").isNotNull()).drop("ts")
        run_concurrently(
            spark,
            lambda: readings_table.append(valid_df, batch_id),
            lambda: warehouse.write_batch(
                invalid_df, "quarantine.streamed_lines", batch_id
            ),
        )

    file_stream = stream_input(spark, source, "meter_files", pace.files_per_batch)
    run_stream(
        file_stream.dropDuplicates(["file_id"]),
        process_batch,
        warehouse,
        "file_readings",
        pace,
    )
    return readings_table.read().select("file_id", "plant", "ts", "day", "reading")


def stream_latest_reading(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a status table with each plant's latest reading and last received time."""
    warehouse = Warehouse(spark, target)
    status_table = UpsertTable(
        spark,
        warehouse.path("live.latest_reading"),
        LATEST_READING_SCHEMA,
        bucket_by="plant",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(batch_df, spark)
        status_table.replace_keys(updates_df.select("plant"), updates_df)

    raw_stream = stream_input(spark, source, "meter_readings", pace.files_per_batch)
    latest_stream = (
        readings.filter_valid_readings(readings.parse_timestamps(raw_stream))
        .groupBy("plant")
        .agg(
            F.max(F.struct("ts", "received_at", "reading")).alias("newest"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("plant", "newest.ts", "newest.reading", "last_received_at")
    )
    run_stream(
        latest_stream,
        process_batch,
        warehouse,
        "latest_reading",
        pace,
        output_mode="update",
    )
    return status_table.read().drop("bucket")


def stream_exception_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Emit alerts for peaks and drops, and update or retract those invalidated by late readings."""
    warehouse = Warehouse(spark, target)
    settings = Settings.of(spark)
    reading_log = ReadingLog(warehouse, "alerts")
    alerts_table = UpsertTable(spark, warehouse.path("live.alerts"), ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_set = reading_log.append(batch_df, batch_id)
        exceptions_df = exceptions.all_exceptions(
            change_set.deltas(), settings.report_start, settings.peak_threshold
        )
        kind = F.when(F.col("is_peak"), "peak").otherwise("negative")
        alerts_table.replace_keys(
            change_set.plant_days, exceptions_df.withColumn("kind", kind)
        )

    raw_stream = stream_input(spark, source, "meter_readings", pace.files_per_batch)
    run_stream(raw_stream, process_batch, warehouse, "alerts", pace)
    return alerts_table.read().drop("day")
