"""Merge deliveries with duplicates and corrections into one current reading per plant and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import parse_meter_time
from wattledger.functions.numeric import finite_or_null
from wattledger.operators.readings import rejection_reason, filter_valid_readings
from wattledger.operators.series import apply_with_skew_split


def get_invalid_readings(raw_df: DataFrame) -> DataFrame:
    """Return raw rows missing a plant, valid timestamp or reading, with the rejection ``reason``."""
    invalid_key_reason = rejection_reason(parse_meter_time("ts_text"))
    reason = F.coalesce(
        invalid_key_reason,
        F.when(finite_or_null("reading").isNull(), "missing_reading"),
    )
    return raw_df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def get_initial_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate valid parsed readings and record each value as its ``starting_reading``."""
    latest_df = _deduplicate_readings(
        filter_valid_readings(readings_df), like=readings_df
    )
    return latest_df.withColumn("starting_reading", F.col("reading"))


def merged_readings(stored_and_delivered: DataFrame) -> DataFrame:
    """Return the latest reading per plant and timestamp across stored and newly delivered rows."""
    return _deduplicate_readings(stored_and_delivered, "starting_reading")


def with_merge_outcome(merged_df: DataFrame) -> DataFrame:
    """Label each reading as inserted, updated or unchanged relative to its ``starting_reading``."""
    starting_reading = F.col("starting_reading")
    outcome = (
        F.when(starting_reading.isNull(), "inserted")
        .when(starting_reading != F.col("reading"), "updated")
        .otherwise("unchanged")
    )
    return merged_df.select(
        "plant", "ts", "reading", "received_at", outcome.alias("outcome")
    )


def _deduplicate_readings(
    df: DataFrame, *extra_cols: str, like: DataFrame | None = None
) -> DataFrame:
    """Keep the last received reading per plant and timestamp, breaking ties by highest value.

    Each of ``extra_cols`` keeps its maximum. The output is range-partitioned by time, so it can be
    written by day without another shuffle. Skewed plants are pre-aggregated, since all duplicates
    of a reading would otherwise be shuffled to a single task.
    """
    latest_reading = F.max(F.struct("received_at", "reading")).alias("winner")
    extra_aggs = [F.max(name).alias(name) for name in extra_cols]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        aggregated_df = input_df.groupBy("plant", "ts").agg(latest_reading, *extra_aggs)
        return aggregated_df.select("plant", "ts", *extra_cols, "winner.*")

    projected_df = df.select("plant", "ts", *extra_cols, "received_at", "reading")
    preaggregated_df = apply_with_skew_split(
        projected_df, "plant", lambda unskewed_df: unskewed_df, deduplicate, like
    )
    return deduplicate(preaggregated_df.repartitionByRange("ts", "plant"))
