"""Convert cumulative meter readings to energy deltas.

A decreasing reading (a *drop*) indicates a meter fault, and there are three ways to compute
energy around it. For the readings 230, 130, 270:

* the **raw** delta is -100, 140;
* the **masked** delta is null, 140, so the recovery from a fault can look like a peak;
* the **bridged** delta skips the decreasing row and is 40.

The report tables use the masked delta and the fleet study uses the bridged delta. None of the
three is normalized by the time between readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import hour_of_day, parse_meter_time
from wattledger.functions.columns import prevent_filter_pushdown, is_true
from wattledger.functions.numeric import finite_or_null
from wattledger.operators.frames import latest_day, time_range
from wattledger.operators.series import KeySizes, Series
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS

READING_COLUMNS = ("plant", "ts", "reading")


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Parse ``ts_text`` into ``ts`` (null if invalid) and set non-finite readings to null."""
    return df.withColumns(
        {"ts": parse_meter_time("ts_text"), "reading": finite_or_null("reading")}
    )


def placed_readings(readings: DataFrame) -> DataFrame:
    """Return parsed rows with a non-null plant and timestamp."""
    return readings.withColumn("ts", prevent_filter_pushdown("ts")).where(
        F.col("plant").isNotNull() & F.col("ts").isNotNull()
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return parsed rows with a non-null plant, timestamp and reading."""
    return placed_readings(readings).where(F.col("reading").isNotNull())


def rejection_reason(ts: Column) -> Column:
    """Return the rejection reason for a missing plant or invalid timestamp, otherwise null."""
    return F.when(F.col("plant").isNull(), "missing_plant").when(
        ts.isNull(), "invalid_time"
    )


def get_rejected_readings(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with a missing plant or invalid timestamp, adding a ``reason`` column."""
    reason = rejection_reason(parse_meter_time("ts_text"))
    return raw_df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def closing_readings(placed: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last reading per plant and ``day``, plus any named aggregates for that day."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        placed.groupBy("plant", F.to_date("ts").alias("day"))
        .agg(F.max(F.struct("ts", "reading")).alias("closing"), *agg_exprs)
        .select("plant", "day", "closing.*", *aggregates)
    )


def get_last_day_readings(readings: DataFrame) -> DataFrame:
    """Return each plant's rows for the fleet's latest day, plus its last row before that day.

    This is enough to compute the latest day's deltas without shuffling the full history.
    """
    placed = placed_readings(readings).select(*READING_COLUMNS)
    closing_df = materialize(closing_readings(placed))
    last_day = latest_day(closing_df)
    previous_df = (
        closing_df.where(F.col("day") < last_day)
        .groupBy("plant")
        .agg(
            F.max_by("ts", "day").alias("ts"),
            F.max_by("reading", "day").alias("reading"),
        )
    )
    return placed.where(F.to_date("ts") == last_day).unionByName(previous_df)


def plant_series(
    readings: DataFrame,
    before: str | None = None,
    also: Sequence[str] = (),
    sizes: KeySizes | None = None,
) -> Series:
    """Build a per-plant series ordered by timestamp, then reading.

    Rows with a null plant or timestamp are excluded. ``before`` is an optional time cutoff.
    """
    df = readings.select(*READING_COLUMNS, *also)
    series = Series.of(df, ["plant"], ["ts", "reading"], sizes=sizes)
    return series.transform(placed_readings).transform(time_range, before=before)


def counter_series(readings: DataFrame) -> Series:
    """Build a :func:`plant_series` that excludes null readings."""
    return plant_series(readings).where(F.col("reading").isNotNull())


def is_counter_drop(
    reading_col: str = "reading", previous_col: str = "previous"
) -> Column:
    """Return whether a reading is lower than the previous one; false if either is null."""
    return is_true(F.col(reading_col) < F.col(previous_col))


def compute_series_deltas(series: Series, also: Sequence[str] = ()) -> DataFrame:
    """Compute ``energy`` as the difference between consecutive readings in a meter series."""
    energy = F.col("reading") - F.col("_baseline")
    lagged = series.lag("reading", "_baseline")
    return lagged.select(*READING_COLUMNS, energy.alias("energy"), *also)


def compute_raw_deltas(
    readings: DataFrame, also: Sequence[str] = (), sizes: KeySizes | None = None
) -> DataFrame:
    """Compute energy since the previous reading (negative on a drop), keeping ``also`` columns."""
    return compute_series_deltas(plant_series(readings, also=also, sizes=sizes), also)


def flag_decreasing(deltas_df: DataFrame) -> DataFrame:
    """Add ``is_decreasing`` to raw deltas."""
    return deltas_df.withColumn("is_decreasing", is_true(F.col("energy") < 0))


def mask_negative_deltas(deltas_df: DataFrame) -> DataFrame:
    """Flag negative raw deltas and set their energy to null."""
    return flag_decreasing(deltas_df).withColumn(
        "energy", F.when(F.col("energy") >= 0, F.col("energy"))
    )


def drop_decreasing(readings: DataFrame, before: str | None = None) -> DataFrame:
    """Remove rows whose reading is lower than the previous one, in a single pass."""
    return _without_drops(readings, before).select(*READING_COLUMNS)


def compute_bridged_deltas(readings: DataFrame, before: str | None = None) -> DataFrame:
    """Compute deltas after removing drops. Energy is still negative if a meter stays low."""
    return compute_series_deltas(_without_drops(readings, before))


def flag_peak(
    deltas_df: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Add ``is_peak``, true when energy is strictly above the threshold."""
    return deltas_df.withColumn("is_peak", is_true(F.col("energy") > threshold))


def flag_last_day(df: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Add ``is_last_day``, true for rows on ``last_day`` (by default the latest date in ``df``)."""
    last_day = latest_day(df) if last_day is None else last_day
    return df.withColumn("is_last_day", F.to_date("ts") == last_day)


def staged_readings(
    deltas_df: DataFrame,
    after: str = DEFAULTS.report_start,
    threshold: float = DEFAULTS.peak_threshold,
    last_day: Column | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build the report staging table from raw deltas, passing through the ``also`` columns.

    The cutoff is applied after computing deltas, so excluded rows still act as previous readings.
    """
    flagged_df = flag_peak(
        mask_negative_deltas(flag_last_day(deltas_df, last_day)), threshold
    )
    return time_range(flagged_df, after=after).select(
        "plant",
        "ts",
        hour_of_day("ts").alias("hour_of_day"),
        "reading",
        "is_decreasing",
        "is_last_day",
        "energy",
        "is_peak",
        F.lit(False).alias("is_forecast"),
        F.lit(None).cast("double").alias("forecast"),
        *also,
    )


def filter_measured(df: DataFrame) -> DataFrame:
    """Return rows with non-null energy."""
    return df.where(F.col("energy").isNotNull())


def _without_drops(readings: DataFrame, before: str | None) -> Series:
    return (
        plant_series(readings, before)
        .lag("reading", "previous")
        .where(~is_counter_drop())
    )
