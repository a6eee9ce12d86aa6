"""Clean faulty counters into monotonic series. All operators take parsed readings as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import from_epoch_minutes, to_epoch_minutes
from wattledger.functions.numeric import interpolate
from wattledger.operators.frames import time_range
from wattledger.operators.readings import (
    counter_series,
    compute_series_deltas,
    is_counter_drop,
    filter_valid_readings,
)
from wattledger.operators.series import Series
from wattledger.runtime import get_target_parallelism

_HOURS_PER_CHUNK = 10_000


def daily_counter_curve(readings_df: DataFrame, before: str | None = None) -> DataFrame:
    """Return the first, last, min and max reading per plant and day, so charts still show drops."""
    ts, reading = F.col("ts"), F.col("reading")
    return (
        time_range(filter_valid_readings(readings_df), before=before)
        .groupBy("plant", F.to_date(ts).alias("day"))
        .agg(
            F.min(F.struct(ts, reading))["reading"].alias("first_reading"),
            F.max(F.struct(ts, reading))["reading"].alias("last_reading"),
            F.min(reading).alias("min_reading"),
            F.min(F.struct(reading, ts))["ts"].alias("min_ts"),
            F.max(reading).alias("max_reading"),
            F.min(F.struct(-reading, ts))["ts"].alias("max_ts"),
        )
    )


def enforce_monotonic_readings(readings_df: DataFrame) -> DataFrame:
    """Drop readings below any earlier reading and compute the energy between the remaining rows.

    Filtering on a running maximum is equivalent to removing drops repeatedly until none remain.
    """
    return compute_series_deltas(_filter_to_running_max(counter_series(readings_df)))


def interpolate_hourly(readings_df: DataFrame) -> DataFrame:
    """Linearly interpolate each plant's counter at every full hour between anchor readings.

    A reading is an anchor if it is the maximum for its timestamp and not below any earlier reading.
    """
    valid_df = filter_valid_readings(readings_df)
    deduplicated_df = valid_df.groupBy("plant", "ts").agg(
        F.max("reading").alias("reading")
    )
    anchors = (
        _filter_to_running_max(
            Series.of(deduplicated_df, ["plant"], ["ts"], like=readings_df)
        )
        .with_columns(end=F.struct(to_epoch_minutes("ts").alias("minute"), "reading"))
        .lag("end", "start")
    )
    start = F.col("start.minute")
    end = F.col("end.minute")
    # Each anchor covers the full hours in the interval (previous anchor, this anchor].
    first_hour = F.floor(F.coalesce(start, end - 1) / 60) + 1
    last_hour = F.floor(end / 60)

    def interpolate_at(hour: Column) -> Column:
        return interpolate(
            hour * 60, start, end, F.col("start.reading"), F.col("end.reading")
        )

    intervals_df = (
        anchors.where(first_hour <= last_hour)
        .with_columns(closing=interpolate_at(last_hour))
        .lag("closing", "opening")
        .select("plant", "start", "end", "opening")
    )
    # A mistyped year can create a gap of millions of hours, so chunk long gaps across many tasks.
    is_long_gap = last_hour - first_hour >= _HOURS_PER_CHUNK
    long_gap_chunks_df = (
        intervals_df.where(is_long_gap)
        .withColumn(
            "chunk",
            F.explode(F.sequence(first_hour, last_hour, F.lit(_HOURS_PER_CHUNK))),
        )
        .repartition(get_target_parallelism(readings_df.sparkSession), "plant", "chunk")
    )
    chunks_df = (
        intervals_df.where(~is_long_gap)
        .withColumn("chunk", first_hour)
        .unionByName(long_gap_chunks_df)
    )
    hour = F.col("hour")
    chunk_end = F.least(F.col("chunk") + _HOURS_PER_CHUNK - 1, last_hour)
    previous_reading = F.when(hour == first_hour, F.col("opening")).otherwise(
        interpolate_at(hour - 1)
    )
    return chunks_df.withColumn(
        "hour", F.explode(F.sequence("chunk", chunk_end))
    ).select(
        "plant",
        from_epoch_minutes(hour * 60).alias("ts"),
        interpolate_at(hour).alias("reading"),
        (hour * 60 != end).alias("is_interpolated"),
        (interpolate_at(hour) - previous_reading).alias("energy"),
    )


def _filter_to_running_max(series: Series) -> Series:
    return series.earlier_max("reading", "high").where(
        ~is_counter_drop("reading", "high")
    )
