"""Standalone queries for inspecting each transformation from raw meter rows to energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import frames, readings
from wattledger.plans.inputs import Inputs


def raw_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw meter table unchanged, after schema validation."""
    return Inputs(spark, source).raw


def parse_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Return all raw rows with the timestamp string and its parsed value (null if invalid)."""
    return Inputs(spark, source).readings.select(
        "plant", "ts_text", "ts", "reading", "received_at"
    )


def calendar_columns(spark: SparkSession, source: str) -> DataFrame:
    """Add the reporting date and hour of day to each reading."""
    return frames.with_calendar_columns(Inputs(spark, source).placed)


def time_range(spark: SparkSession, source: str) -> DataFrame:
    """Filter readings to the period covered by both the reports and the fleet study."""
    inputs = Inputs(spark, source)
    return frames.time_range(
        inputs.placed, inputs.settings.report_start, inputs.settings.study_end
    )


def flag_last_day(spark: SparkSession, source: str) -> DataFrame:
    """Flag readings on the fleet's latest date."""
    return readings.flag_last_day(Inputs(spark, source).placed)


def raw_delta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each reading's delta from the previous one, keeping negative deltas."""
    return Inputs(spark, source).deltas


def flag_decreasing(spark: SparkSession, source: str) -> DataFrame:
    """Flag deltas where the meter reading decreased."""
    return readings.flag_decreasing(Inputs(spark, source).deltas)


def flag_peak(spark: SparkSession, source: str) -> DataFrame:
    """Flag deltas that exceed the peak threshold."""
    inputs = Inputs(spark, source)
    return readings.flag_peak(inputs.deltas, inputs.threshold)


def masked_delta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each reading's energy as used in the reports, with negative deltas set to null."""
    return readings.mask_negative_deltas(Inputs(spark, source).deltas)


def drop_decreasing(spark: SparkSession, source: str) -> DataFrame:
    """Return the full history, excluding readings lower than the previous one."""
    return readings.drop_decreasing(Inputs(spark, source).readings)


def bridged_delta(spark: SparkSession, source: str) -> DataFrame:
    """Compute energy deltas over the full history after removing decreasing readings."""
    return readings.compute_bridged_deltas(Inputs(spark, source).readings)
