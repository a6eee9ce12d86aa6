"""Meter health jobs: data quality checks, fault detection, and counter cleaning and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import (
    counters,
    faults,
    names,
    outliers,
    quality,
    readings,
    repair,
)
from wattledger.operators.revisions import get_versions_as_of, build_reading_versions
from wattledger.plans.inputs import Inputs
from wattledger.runtime import materialize, run_concurrently, scratch_scope
from wattledger.sources import meter_csv
from wattledger.sources.warehouse import Warehouse

READING_VERSIONS = "analysis.reading_versions"


def validate_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split raw readings into accepted and quarantined rows; return a per-plant scorecard."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    parsed = inputs.readings
    write = warehouse.write_table
    accepted_count, quarantined_count, scorecard = run_concurrently(
        spark,
        lambda: write(
            readings.placed_readings(parsed), "raw.accepted_readings"
        ).count(),
        lambda: write(
            readings.get_rejected_readings(inputs.raw), "quarantine.readings"
        ).count(),
        lambda: write(quality.quality_scorecard(parsed), "analysis.quality_scorecard"),
    )
    total = scorecard.agg(F.sum("row_count")).first()[0] or 0
    if accepted_count + quarantined_count != total:
        raise RuntimeError(
            f"{accepted_count} accepted and {quarantined_count} quarantined rows do not add up to {total}"
        )
    return scorecard


def resolve_plant_names(spark: SparkSession, source: str) -> DataFrame:
    """Match names to the plant registry to find typos, unknown meters and non-reporting plants."""
    inputs = Inputs(spark, source)
    return names.resolve_plant_names(inputs.raw, inputs.plants)


def reading_revisions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each reading's version history, flagging overwrites that caused a counter drop."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    lines = meter_csv.get_accepted_lines(
        meter_csv.split_meter_files(inputs.table("meter_files"))
    )
    columns = [*readings.READING_COLUMNS, "received_at"]
    with scratch_scope():
        csv_df = materialize(readings.parse_timestamps(lines).select(columns))
        versions = build_reading_versions(
            inputs.readings.select(columns).unionByName(csv_df)
        )
        return warehouse.write_table(versions, READING_VERSIONS)


def get_readings_as_of(
    spark: SparkSession, target: str, at: str | None = None
) -> DataFrame:
    """Return the stored reading versions as of wall-clock time ``at``, or the current ones."""
    return get_versions_as_of(Warehouse(spark, target).read_table(READING_VERSIONS), at)


def plant_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lag between each plant's last valid measurement and the fleet's latest data."""
    return quality.plant_freshness(Inputs(spark, source).staged)


def reading_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the meter data, including entirely missing days that row counts miss."""
    return quality.find_reading_gaps(Inputs(spark, source).readings)


def approx_reporting_plants(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of plants with a valid reading per day and trailing week."""
    return quality.approx_reporting_plants(Inputs(spark, source).readings)


def delta_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the three energy definitions per plant, including false peaks caused by faults."""
    inputs = Inputs(spark, source)
    return faults.reconcile_deltas(
        faults.build_fault_trace(inputs.readings), inputs.threshold
    )


def drop_causes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each decreasing reading by its likely cause."""
    return faults.drop_causes(Inputs(spark, source).readings)


def fault_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find the periods when a meter read below its previous maximum, with their recovery times."""
    return faults.fault_episodes(Inputs(spark, source).readings)


def incident_neighbourhoods(spark: SparkSession, source: str) -> DataFrame:
    """Check for drops at other plants in the area around each double drop (likely import fault)."""
    inputs = Inputs(spark, source)
    return faults.summarise_incident_neighbours(
        faults.build_fault_trace(inputs.readings), inputs.plants
    )


def repeated_drop_removal(spark: SparkSession, source: str) -> DataFrame:
    """Repeatedly remove decreasing readings until every counter is monotonic."""
    return counters.enforce_monotonic_readings(Inputs(spark, source).readings)


def hourly_interpolation(spark: SparkSession, source: str) -> DataFrame:
    """Interpolate each counter onto an hourly grid so that gaps do not cause false peaks."""
    return counters.interpolate_hourly(Inputs(spark, source).readings)


def repair_meter_series(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each counter, correcting for swaps, dips, replacements and frozen readings."""
    inputs = Inputs(spark, source)
    return repair.repair_meter_series(inputs.readings, threshold=inputs.threshold)


def hourly_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find production that is unusually high or low for its plant and hour of day."""
    inputs = Inputs(spark, source)
    return outliers.hourly_outliers(inputs.staged, like=inputs.raw)


def clipped_base_load(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each plant's base load and peak threshold by iteratively clipping outliers."""
    inputs = Inputs(spark, source)
    return outliers.clipped_base_load(inputs.staged, like=inputs.raw)
