"""Repair faulty cumulative meter readings instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import to_epoch_minutes
from wattledger.functions.columns import is_true
from wattledger.functions.numeric import interpolate
from wattledger.operators.frames import union_all
from wattledger.operators.readings import is_counter_drop, placed_readings
from wattledger.operators.series import Series
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS

_IMPUTED_FAULTS = ("missing", "spike", "dip", "frozen")
# Spike detection uses the medians of this many readings before and after each row.
_SPIKE_WINDOW_RADIUS = 5
# Columns passed between repair steps. ``level`` is the counter value as repaired so far.
_REPAIR_STATE_COLUMNS = ("reading", "level", "repair")


def repair_meter_series(
    readings: DataFrame,
    lookahead_rows: int = 6,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Return a non-decreasing ``repaired_reading`` and its ``energy`` per plant and timestamp.

    Readings are deduplicated by keeping the latest received, or the highest if arrival times are
    unavailable. ``repair`` holds the detected fault type, and is null for valid rows:

    * ``swapped``: two adjacent values were out of order and have been swapped back;
    * ``replaced``: the counter dropped and stayed low for ``lookahead_rows`` more readings. Values
      from this row on are offset to continue the old counter, assuming zero energy during the
      meter replacement;
    * ``missing``, ``spike`` and ``dip``: the value was null, too high or too low, and has been
      interpolated from the surrounding valid values;
    * ``frozen``: the counter was flat at an hour when the plant usually produces, and then jumped
      by more than ``threshold``. That energy is distributed over the flat interval.
    """
    has_value = F.col("reading").isNotNull()
    dedup_order = [
        name for name in ("received_at", "reading") if name in readings.columns
    ]
    latest_reading = F.max(F.when(has_value, F.struct(*dedup_order)))["reading"]
    deduped = (
        placed_readings(readings)
        .groupBy("plant", "ts")
        .agg(latest_reading.alias("reading"))
    )
    all_readings = Series.of(materialize(deduped), ["plant"], ["ts"])
    missing = all_readings.where(~has_value).with_columns(repair=F.lit("missing")).rows

    series = _undo_swaps_and_mark_spikes(all_readings.where(has_value)).keep(
        *_REPAIR_STATE_COLUMNS
    )
    series = _offset_meter_replacements(series, lookahead_rows).keep(
        *_REPAIR_STATE_COLUMNS
    )
    series = _mark_dips_and_freezes(series, threshold)
    series = series.transform(lambda df: union_all([df, missing])).keep(
        *_REPAIR_STATE_COLUMNS
    )
    energy = F.col("level") - F.col("previous")
    return (
        _interpolate_flagged_rows(series)
        .lag("level", "previous")
        .select(
            "plant",
            "ts",
            "reading",
            F.col("level").alias("repaired_reading"),
            energy.alias("energy"),
            "repair",
        )
    )


def _undo_swaps_and_mark_spikes(series: Series) -> Series:
    """Initialize ``level``, undoing swaps and temporarily setting spikes to the trailing median."""
    lags = _offset_column_names("back", _SPIKE_WINDOW_RADIUS)
    leads = _offset_column_names("ahead", _SPIKE_WINDOW_RADIUS)
    reading = F.col("reading")
    previous = F.col(lags[0])
    following = F.col(leads[0])
    median_before = _upper_median(lags)
    median_after = _upper_median(leads)
    # The counter returns to its prior level after a spike, but not after a meter replacement.
    has_lower_lead = (F.least(*leads) < reading) & F.col(leads[1]).isNotNull()
    is_spike = (
        has_lower_lead & (median_before <= median_after) & (median_after < reading)
    )
    # Avoid misclassifying a valid value between two dips or two spikes as part of a swap.
    is_early = _ascend(
        previous, following, reading, F.col(leads[1])
    ) & ~is_counter_drop(*lags[:2])
    is_late = _ascend(F.col(lags[1]), reading, previous, following) & ~is_counter_drop(
        *lags[1:3]
    )
    is_late &= previous <= median_after
    return (
        series.lag("reading", *lags)
        .lead("reading", *leads)
        .with_columns(
            repair=F.when(is_spike, "spike").when(is_early | is_late, "swapped"),
            level=F.when(is_spike, median_before)
            .when(is_early, following)
            .when(is_late, previous)
            .otherwise(reading),
        )
    )


def _offset_meter_replacements(series: Series, lookahead_rows: int) -> Series:
    leads = _offset_column_names("ahead", lookahead_rows)
    is_replaced = F.col(leads[-1]).isNotNull() & (
        F.greatest("level", *leads) < F.col("previous")
    )
    return (
        series.lag("level", "previous")
        .lead("level", *leads)
        .with_columns(
            lift=F.when(is_replaced, F.col("previous") - F.col("level")).otherwise(0.0),
            repair=F.when(is_replaced, "replaced").otherwise(F.col("repair")),
        )
        .earlier_sum("lift", "earlier_lifts")
        .with_columns(level=F.col("level") + (F.col("earlier_lifts") + F.col("lift")))
    )


def _mark_dips_and_freezes(series: Series, threshold: float) -> Series:
    level, running_max = F.col("level"), F.col("high")

    def add_hourly_profile(df: DataFrame) -> DataFrame:
        df = df.withColumn("hour", F.hour("ts"))
        rising_count = F.count_if(level > running_max)
        flat_count = F.count_if(level == running_max)
        if series.heavy is None:
            # The data is already partitioned by plant, so this window needs no shuffle.
            hour_window = Window.partitionBy("plant", "hour")
            is_production_hour = rising_count.over(hour_window) >= flat_count.over(
                hour_window
            )
            return df.withColumn("usually_produces", is_production_hour)
        stored = materialize(df)
        usually_produces = rising_count >= flat_count
        profile = stored.groupBy("plant", "hour").agg(
            usually_produces.alias("usually_produces")
        )
        return stored.join(profile, ["plant", "hour"])

    precedes_jump = F.col("next_high") - level > threshold
    is_frozen = (level == running_max) & F.col("usually_produces") & precedes_jump
    # Rounding can leave an offset level just below the old one; keep it flagged as a replacement.
    is_dip = (level < running_max) & ~is_true(F.col("repair").isin("replaced", "spike"))
    return (
        series.earlier_max("level", "high")
        .later_min(F.when(level > running_max, level), "next_high")
        .transform(add_hourly_profile)
        .with_columns(
            level=F.greatest(level, running_max),
            repair=F.coalesce(
                F.when(is_dip, "dip"), "repair", F.when(is_frozen, "frozen")
            ),
        )
    )


def _interpolate_flagged_rows(series: Series) -> Series:
    """Linearly interpolate flagged rows, using the nearest valid value at the series edges."""
    is_flagged = is_true(F.col("repair").isin(*_IMPUTED_FAULTS))
    anchor = F.when(
        ~is_flagged, F.struct(to_epoch_minutes("ts").alias("minute"), "level")
    )
    start, end = F.col("start"), F.col("end")
    interpolated = interpolate(
        to_epoch_minutes("ts"),
        start["minute"],
        end["minute"],
        start["level"],
        end["level"],
    )
    level = (
        F.when(~is_flagged, F.col("level"))
        .when(start.isNotNull() & end.isNotNull(), interpolated)
        .otherwise(F.coalesce(start, end)["level"])
    )
    return (
        series.later_min(anchor, "end")
        .earlier_max(anchor, "start")
        .with_columns(level=level)
    )


def _offset_column_names(direction: str, count: int) -> list[str]:
    return [f"{direction}_{offset}" for offset in range(1, count + 1)]


def _ascend(first: Column, lower: Column, higher: Column, last: Column) -> Column:
    return (first <= lower) & (lower < higher) & (higher <= last)


def _upper_median(columns: list[str]) -> Column:
    """Return the row-wise median of the non-null columns, using the higher of two middle values."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in columns)
    return F.get(
        F.sort_array(F.array(*columns), asc=False),
        ((non_null_count - 1) / 2).cast("int"),
    )
