"""Counter drop diagnostics. ``readings`` are parsed rows; ``trace`` is their fault trace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import from_epoch_minutes, to_epoch_minutes
from wattledger.operators.readings import (
    READING_COLUMNS,
    counter_series,
    is_counter_drop,
    plant_series,
)
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS

_MINUTES_PER_WEEK = 7 * 24 * 60


def build_fault_trace(readings: DataFrame, before: str | None = None) -> DataFrame:
    """Return each plant's series with two lagged readings and a ``bridged`` delta (null on drops).

    This lets all drop analyses share one sort. Columns that a query does not use are pruned.
    """
    is_not_drop = ~is_counter_drop("reading", "previous_reading")
    bridged_delta = F.when(is_not_drop, F.col("reading") - F.col("last_kept.reading"))
    return (
        plant_series(readings, before)
        .lag("reading", "previous_reading", "start_reading")
        .earlier_max(F.when(is_not_drop, F.struct("ts", "reading")), "last_kept")
        .select(
            *READING_COLUMNS,
            "previous_reading",
            "start_reading",
            (~is_not_drop).alias("is_drop"),
            is_counter_drop("previous_reading", "start_reading").alias("follows_drop"),
            bridged_delta.alias("bridged"),
        )
    )


def find_consecutive_drops(trace: DataFrame) -> DataFrame:
    """Return every *double drop*: a counter drop that immediately follows another."""
    return trace.where("is_drop AND follows_drop").select(
        *READING_COLUMNS, "previous_reading", "start_reading"
    )


def find_first_double_drop(trace: DataFrame) -> DataFrame:
    """Return the earliest double drop, breaking ties by plant name. Empty if there is none."""
    return find_consecutive_drops(trace).orderBy("ts", "plant").limit(1)


def filter_incident_window(
    readings: DataFrame, incident: DataFrame, hours: int = 3
) -> DataFrame:
    """Return all plants' readings within ``hours`` (inclusive) of the single-row ``incident``."""
    incident_key = incident.select(F.struct("plant", "ts")).scalar()
    return (
        readings.withColumn("incident", incident_key)
        .where(
            F.abs(to_epoch_minutes("ts") - to_epoch_minutes("incident.ts"))
            <= hours * 60
        )
        .select(
            F.col("incident.plant").alias("incident_plant"),
            F.col("incident.ts").alias("incident_ts"),
            "plant",
            "ts",
            "reading",
        )
    )


def drop_causes(readings: DataFrame) -> DataFrame:
    """Return each drop with its size and likely cause, inferred from adjacent readings."""
    cause = (
        F.when(F.col("next").isNull(), "open")
        .when(F.col("next") < F.col("previous"), "stays_low")
        .when(F.col("two_back") <= F.col("reading"), "out_of_order")
        .otherwise("overwritten")
    )
    drop_size = F.col("previous") - F.col("reading")
    return (
        counter_series(readings)
        .lag("reading", "previous", "two_back")
        .lead("reading", "next")
        .where(is_counter_drop())
        .select("plant", "ts", drop_size.alias("drop_size"), cause.alias("cause"))
    )


def fault_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive rows below a plant's running max, with depth and recovery time."""
    # The latest row at the running max directly precedes the run, so it serves as the episode key.
    below_max = (
        counter_series(readings)
        .earlier_max(F.struct("reading", "ts"), "high")
        .lead("ts", "next_ts")
        .where(F.col("reading") < F.col("high.reading"))
        .select("plant", "ts", "reading", "high", "next_ts")
    )
    has_recovered = F.bool_and(F.col("next_ts").isNotNull())
    return (
        below_max.groupBy("plant", "high")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("row_count"),
            F.max(F.col("high.reading") - F.col("reading")).alias("max_depth"),
            F.when(has_recovered, F.max("next_ts")).alias("recovered_ts"),
        )
        .drop("high")
    )


def reconcile_deltas(
    trace: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Compare each plant's energy totals and peak counts across raw, masked and bridged deltas.

    A *false peak* is a masked peak caused by the counter recovering from a drop.
    """
    raw_delta = F.col("reading") - F.col("previous_reading")
    return trace.groupBy("plant").agg(
        F.sum(raw_delta).alias("raw_total"),
        F.sum(F.when(raw_delta >= 0, raw_delta)).alias("masked_total"),
        F.sum("bridged").alias("bridged_total"),
        F.count_if(raw_delta < 0).alias("drop_count"),
        F.count_if(raw_delta > threshold).alias("masked_peaks"),
        F.count_if(F.col("bridged") > threshold).alias("bridged_peaks"),
        F.count_if((raw_delta > threshold) & F.col("follows_drop")).alias(
            "false_peaks"
        ),
    )


def summarise_incident_neighbours(
    trace: DataFrame, plants: DataFrame, hours: int = 3
) -> DataFrame:
    """Count readings and drops of the area's other plants within ``hours`` of each double drop.

    To avoid a range join between incidents and readings, rows are pre-aggregated per minute.
    Neighbour counts are the area's windowed counts minus those of the incident's own plant.
    """
    plant_counts = materialize(
        trace.groupBy("plant", to_epoch_minutes("ts").alias("minute"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_drop").alias("drops"),
            F.bool_or(F.col("is_drop") & F.col("follows_drop")).alias("has_incident"),
        )
        .join(plants.select("plant", "area"), "plant", "left")
    )
    area_counts = (
        plant_counts.where(F.col("area").isNotNull())
        .groupBy("area", "minute")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("drops").alias("drops"),
            F.bool_or("has_incident").alias("has_incident"),
        )
    )
    plant_totals = _count_around_incidents(
        plant_counts, ["plant", "area"], hours * 60, "own"
    )
    area_totals = _count_around_incidents(area_counts, ["area"], hours * 60, "all")
    return plant_totals.join(area_totals, ["area", "minute"], "left").select(
        "plant",
        from_epoch_minutes("minute").alias("ts"),
        "area",
        F.zeroifnull(F.col("all.readings") - F.col("own.readings")).alias(
            "neighbour_readings"
        ),
        F.zeroifnull(F.col("all.drops") - F.col("own.drops")).alias("neighbour_drops"),
    )


def _count_around_incidents(
    minute_counts: DataFrame, keys: Sequence[str], radius: int, output_col: str
) -> DataFrame:
    """Count readings and drops within ``radius`` minutes of each minute that has an incident.

    The window is partitioned by key and week. Rows near a week boundary are replicated into the
    adjacent week's partition.
    """
    minute = F.col("minute")
    overlapping_weeks = F.sequence(
        F.floor((minute - radius) / _MINUTES_PER_WEEK),
        F.floor((minute + radius) / _MINUTES_PER_WEEK),
    )
    week_window = Window.partitionBy(*keys, "week").orderBy("minute")
    # Two running sums cost the same for any radius, whereas a sliding frame is recomputed per row.
    through_end = week_window.rangeBetween(Window.unboundedPreceding, radius)
    before_start = week_window.rangeBetween(Window.unboundedPreceding, -radius - 1)
    counts = [
        (total.over(through_end) - F.zeroifnull(total.over(before_start))).alias(column)
        for column, total in (
            ("readings", F.sum("readings")),
            ("drops", F.sum("drops")),
        )
    ]
    return (
        minute_counts.withColumn("week", F.explode(overlapping_weeks))
        .withColumn(output_col, F.struct(*counts))
        .where(
            F.col("has_incident")
            & (F.col("week") == F.floor(minute / _MINUTES_PER_WEEK))
        )
        .select(*keys, "minute", output_col)
    )
