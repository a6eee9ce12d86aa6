"""Jobs that update a stored table incrementally instead of rebuilding it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import instant, to_utc_date, wall_clock
from wattledger.operators import deliveries, feeds, metrics, readings
from wattledger.plans.inputs import Inputs
from wattledger.runtime import materialize, run_concurrently, scratch_scope
from wattledger.sources import meter_csv
from wattledger.sources.files import StoragePath
from wattledger.sources.ledger import BatchLedger
from wattledger.sources.reading_log import ReadingLog
from wattledger.sources.schemas import validate_schema
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse

CURRENT_READINGS_SCHEMA = (
    "plant string, ts timestamp_ntz, reading double, received_at timestamp_ntz, "
    "starting_reading double, day date"
)
DAILY_METRICS_SCHEMA = (
    "plant string, total_hours bigint, avg_base double, avg_peak double, pct_decreasing double, "
    "pct_peak double, total_energy double, day date"
)
CURRENT_GENERATION_SCHEMA = (
    "area string, psr_type string, ts timestamp, generation_mw double, last_fetched_at timestamp, "
    "first_mw double, first_fetched_at timestamp, is_revised boolean, day date"
)

# Default arrival-time batch boundaries for updating the daily report.
BATCH_ENDS = ("2024-02-01", "2024-02-10")


def merge_meter_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert meter files into the current readings, applying corrections and ignoring stale data.

    The first run initialises the table from the raw meter table. ``outcome`` describes how the
    files have affected each reading since that initial load.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    path = warehouse.path("raw.current_readings")
    table = UpsertTable(
        spark, path, CURRENT_READINGS_SCHEMA, F.to_date("ts"), arranged=True
    )

    def initialise_table() -> None:
        init_marker = StoragePath(spark, f"{path}.started")
        if not init_marker.exists():
            invalid_readings = deliveries.get_invalid_readings(inputs.raw)
            run_concurrently(
                spark,
                lambda: table.replace_all(
                    deliveries.get_initial_readings(inputs.readings)
                ),
                lambda: warehouse.write_table(
                    invalid_readings, "quarantine.starting_readings"
                ),
            )
            init_marker.write_text("")

    def ingest_files() -> DataFrame:
        lines = materialize(meter_csv.split_meter_files(inputs.table("meter_files")))
        accepted_lines = meter_csv.get_accepted_lines(lines)
        quarantine_tables = {
            "lines": meter_csv.get_rejected_lines(lines),
            "delivered_readings": deliveries.get_invalid_readings(accepted_lines),
        }
        warehouse.write_tables("quarantine", quarantine_tables)
        return readings.filter_valid_readings(readings.parse_timestamps(accepted_lines))

    with scratch_scope():
        changes, _ = run_concurrently(spark, ingest_files, initialise_table)
        table.merge(changes, deliveries.merged_readings)
    return deliveries.with_merge_outcome(table.read())


def incremental_daily_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batch_ends: Sequence[str] = BATCH_ENDS,
) -> DataFrame:
    """Update the daily report, recomputing only the plant days affected by new readings.

    Each run reads the table's unprocessed files, regardless of ``received_at``, and applies them
    in one batch per boundary in ``batch_ends`` plus one for the remainder. If a processed file
    has since been rewritten or deleted, the report is fully rebuilt.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    report = UpsertTable(
        spark, warehouse.path("live.daily_metrics"), DAILY_METRICS_SCHEMA
    )

    def get_batch_boundaries(raw: DataFrame) -> list[str]:
        earliest, latest = raw.agg(F.min("received_at"), F.max("received_at")).first()
        ends = sorted(set(map(datetime.fromisoformat, batch_ends)))
        return [
            end.isoformat() for end in ends if earliest and earliest < end <= latest
        ]

    ledger = BatchLedger(
        spark, warehouse.path("daily.batches"), "received_at", wall_clock
    )
    for batch in ledger.open_batches(source, "meter_readings", get_batch_boundaries):
        with scratch_scope():
            reading_log = ReadingLog(warehouse, f"daily{batch.era or ''}")
            revision = reading_log.append(batch.rows, batch.number)
            daily = metrics.daily_metrics(inputs.stage(revision.deltas()))
            if batch.number == 0:
                report.replace_all(daily)
            else:
                report.replace_keys(revision.plant_days, daily, revision.days)
        ledger.mark_applied(batch)
    report_df = report.read()
    return report_df.select("plant", "day", *report_df.drop("plant", "day").columns)


def upsert_generation_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each day's downloads into the generation table, retaining the first fetched values.

    Each run reads only unprocessed files, regardless of the age of their downloads.
    """
    warehouse = Warehouse(spark, target)
    table = current_generation(warehouse)

    def get_batch_boundaries(downloads: DataFrame) -> list[str]:
        days = downloads.agg(
            F.sort_array(F.collect_set(to_utc_date("fetched_at")))
        ).first()[0]
        return [f"{day} 00:00+00:00" for day in days[1:]]

    ledger = BatchLedger(
        spark, warehouse.path("progress.generation"), "fetched_at", instant
    )
    for batch in ledger.open_batches(
        source, feeds.GENERATION.table, get_batch_boundaries
    ):
        apply_generation_batch(table, batch.rows)
        ledger.mark_applied(batch)
    return table.read().drop("day")


def current_generation(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by :func:`upsert_generation_feed`."""
    path = warehouse.path("live.generation")
    return UpsertTable(
        warehouse.spark, path, CURRENT_GENERATION_SCHEMA, to_utc_date("ts")
    )


def apply_generation_batch(table: UpsertTable, downloads: DataFrame) -> None:
    """Upsert one batch of downloads. The merge is idempotent and independent of batch order."""
    validated = validate_schema(downloads, feeds.GENERATION.table)
    table.merge(feeds.as_revisions(validated), feeds.fold_revisions)
