"""Full loads: from meter files to the raw table, and from raw rows to all stored reports.

Every table is fully overwritten, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import exceptions, forecast, metrics
from wattledger.operators.digest import ReadingAggregates
from wattledger.operators.frames import time_range, union_all
from wattledger.plans.inputs import Inputs
from wattledger.plans.publish import log_row_counts, run_with_quarantine
from wattledger.runtime import run_concurrently, scratch_scope
from wattledger.settings import Settings
from wattledger.sources import meter_csv
from wattledger.sources.meter_csv import RAW_READINGS_TABLE, RAW_READINGS_SCHEMA
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.staging import Staging
from wattledger.sources.tables import read_input
from wattledger.sources.warehouse import Warehouse

MEAN_ENERGY_SCHEMA = "plant string, mean_energy double"
DAILY_DEVIATION_SCHEMA = (
    "plant string, day date, day_mean double, overall_mean double, deviation double"
)

# Energy columns of each stored table. At most one of them is non-null in any row.
_ENERGY_COLUMNS = {
    "staged_readings": ["energy"],
    "daily_metrics": ["total_energy"],
    "last_day_metrics": ["total_energy"],
    "plant_kpis": ["expected_energy"],
    "missing_hour_forecast": ["forecast"],
    "today_energy": ["energy", "forecast"],
    "all_exceptions": ["energy"],
}


def load_meter_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Overwrite the raw table with the well-formed lines of the meter files; quarantine the rest.

    Reads the ``meter_files`` table by default. If ``files`` is set, reads the CSV files matching
    that path or glob pattern, relative to ``source``.
    """
    return _load_raw_table(Warehouse(spark, target), source, files)


def store_raw_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's copy of the raw meter table, using its declared schema."""
    raw = read_input(spark, source, "meter_readings")
    schema = INPUT_SCHEMAS["meter_readings"]
    return Warehouse(spark, target).write_table(raw, "raw.meter_readings", schema)


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from the meter files; return row and plant counts per table."""
    warehouse = Warehouse(spark, target)
    raw = _load_raw_table(warehouse, source, files)
    tables = {"raw_readings": raw, **materialize_reports(warehouse, raw)}
    return union_all(
        df.agg(
            _table_name_column(name),
            F.count("*").alias("row_count"),
            F.count_distinct("plant").alias("plant_count"),
        )
        for name, df in tables.items()
    )


def refresh_report_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table and six reports; return control totals per table and plant."""
    tables = materialize_reports(Warehouse(spark, target), Inputs(spark, source).raw)
    return union_all(
        df.groupBy(_table_name_column(name), "plant").agg(
            F.count("*").alias("row_count"),
            F.sum(F.coalesce(*_ENERGY_COLUMNS[name])).alias("energy_sum"),
        )
        for name, df in tables.items()
    )


def mean_energy(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plant's mean delta per reading, including peaks and drops."""
    return metrics.mean_energy(_deviation_deltas(Inputs(spark, source)))


def daily_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the deviation of each plant's daily mean delta from its overall mean."""
    return metrics.daily_deviation(_deviation_deltas(Inputs(spark, source)))


def transform_daily_deviation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each plant's mean output and daily deviations from it; return the deviations."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)

    def write_deviation_tables() -> DataFrame:
        deviations = metrics.daily_deviation(_deviation_deltas(inputs))
        stored_deviations = warehouse.write_table(
            deviations, "analysis.daily_deviation", DAILY_DEVIATION_SCHEMA
        )
        means = stored_deviations.groupBy("plant").agg(
            F.max("overall_mean").alias("mean_energy")
        )
        warehouse.write_table(means, "analysis.mean_energy", MEAN_ENERGY_SCHEMA)
        return stored_deviations

    return run_with_quarantine(warehouse, inputs.raw, write_deviation_tables)


@scratch_scope()
def materialize_reports(warehouse: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the staging table and six reports, and return the stored tables keyed by name.

    The history is sorted and written once. The reports are built from that stored table, so they
    are consistent with it and with each other.
    """
    settings = Settings.of(warehouse.spark)
    staging = Staging(warehouse)
    staging.replace(raw)
    staged = staging.read()

    def write_reports(**tables: DataFrame) -> dict[str, DataFrame]:
        return warehouse.write_tables("analysis", tables)

    def write_aggregate_reports() -> dict[str, DataFrame]:
        aggs = ReadingAggregates.of(staged, with_days=True)
        return write_reports(
            today_energy=aggs.today_energy(), plant_kpis=aggs.plant_kpis()
        )

    criteria = settings.report_start, settings.peak_threshold
    results = run_concurrently(
        warehouse.spark,
        write_aggregate_reports,
        lambda: write_reports(
            missing_hour_forecast=forecast.missing_hour_forecast(staged)
        ),
        lambda: write_reports(daily_metrics=metrics.daily_metrics(staged)),
        lambda: write_reports(last_day_metrics=metrics.last_day_metrics(staged)),
        lambda: write_reports(
            all_exceptions=exceptions.all_exceptions(
                staging.reported_deltas(), *criteria
            )
        ),
    )
    stored_tables = {"staged_readings": staged} | {
        name: result[name] for result in results for name in result
    }
    log_row_counts(stored_tables)
    return stored_tables


def _load_raw_table(warehouse: Warehouse, source: str, files: str | None) -> DataFrame:
    spark = warehouse.spark
    if files is None:
        lines = meter_csv.split_meter_files(read_input(spark, source, "meter_files"))
    else:
        lines = meter_csv.read_meter_csv(spark, f"{source}/{files}")
    accepted = meter_csv.get_accepted_lines(lines)
    rejected = meter_csv.get_rejected_lines(lines)
    raw, quarantined = run_concurrently(
        spark,
        lambda: warehouse.write_table(
            accepted, RAW_READINGS_TABLE, RAW_READINGS_SCHEMA
        ),
        lambda: warehouse.write_table(rejected, "quarantine.lines"),
    )
    log_row_counts({"raw_readings": raw, "quarantined lines": quarantined})
    return raw


def _deviation_deltas(inputs: Inputs) -> DataFrame:
    return time_range(
        inputs.deltas, inputs.settings.report_start, inputs.settings.deviation_end
    )


def _table_name_column(table: str) -> Column:
    return F.lit(table).alias("table_name")
