"""Data quality checks for the completeness, freshness and consistency of meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import to_epoch_minutes
from wattledger.functions.numeric import sum_or_zero
from wattledger.operators.readings import counter_series, filter_valid_readings
from wattledger.runtime import materialize

# 2**14 HyperLogLog registers give a standard error below one percent.
_SKETCH_BITS = 14


def quality_scorecard(readings_df: DataFrame) -> DataFrame:
    """Count each plant's invalid, missing, duplicate, conflicting and late parsed readings.

    Rows with a null plant form one group. A row is late if received over an hour after its ``ts``.
    """
    is_late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(1), "ts")
    value_counts_df = readings_df.groupBy("plant", "ts", "reading").agg(
        F.count("*").alias("rows"), F.count_if(is_late).alias("late")
    )
    ts_counts_df = value_counts_df.groupBy("plant", "ts").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("reading").isNull(), F.col("rows"))).alias("missing"),
        F.sum(F.col("rows") - 1).alias("repeats"),
        F.count("reading").alias("distinct_readings"),
        F.sum("late").alias("late"),
    )
    has_ts = F.col("ts").isNotNull()
    return ts_counts_df.groupBy("plant").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(~has_ts, F.col("rows"))).alias("bad_time_count"),
        sum_or_zero("missing").alias("missing_reading_count"),
        sum_or_zero(F.when(has_ts, F.col("repeats"))).alias("repeat_count"),
        F.count_if(has_ts & (F.col("distinct_readings") > 1)).alias("conflict_count"),
        F.sum("late").alias("late_count"),
    )


def find_reading_gaps(readings_df: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``max_gap_minutes`` between a plant's consecutive valid readings."""
    days_between = F.datediff(F.to_date("ts"), F.to_date("gap_start")) - 1
    return (
        counter_series(readings_df)
        .lag("ts", "gap_start")
        .select(
            "plant",
            "gap_start",
            F.col("ts").alias("gap_end"),
            (to_epoch_minutes("ts") - to_epoch_minutes("gap_start")).alias(
                "gap_minutes"
            ),
            F.greatest(days_between, F.lit(0)).cast("long").alias("missing_days"),
        )
        .where(F.col("gap_minutes") > max_gap_minutes)
    )


def plant_freshness(staged_df: DataFrame) -> DataFrame:
    """Compute how many minutes each plant's last measurement lags the fleet's latest timestamp."""
    latest_df = materialize(
        staged_df.groupBy("plant").agg(
            F.max("ts").alias("last_ts"),
            F.max(F.when(F.col("energy").isNotNull(), F.col("ts"))).alias(
                "last_measured_ts"
            ),
        )
    )
    return latest_df.withColumn(
        "horizon_ts", latest_df.agg(F.max("last_ts")).scalar()
    ).withColumns(
        {
            "horizon_date": F.to_date("horizon_ts"),
            "minutes_behind": to_epoch_minutes("horizon_ts")
            - to_epoch_minutes("last_measured_ts"),
        }
    )


def approx_reporting_plants(readings_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct plants with a valid reading per day and over the trailing ``window_days``.

    One scan builds a HyperLogLog sketch per day; the rolling count merges those sketches.
    """
    sketches_df = (
        filter_valid_readings(readings_df)
        .groupBy(F.to_date("ts").alias("sketch_day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("plant"), _SKETCH_BITS).alias("sketch"),
        )
    )
    window_end_dates = F.sequence(
        "sketch_day", F.date_add("sketch_day", window_days - 1)
    )
    is_same_day = F.col("day") == F.col("sketch_day")
    return (
        sketches_df.withColumn("day", F.explode(window_end_dates))
        .groupBy("day")
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "plants_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("plants_week"),
        )
        .where(F.col("row_count").isNotNull())
    )
