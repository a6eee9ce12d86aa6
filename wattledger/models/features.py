"""Meter data features shared by several models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import truncate_to_hour
from wattledger.operators.readings import filter_measured

HOURS = range(24)

_MIN_TASKS = 8
_PLANTS_PER_TASK = 200_000


def hourly_energy(df: DataFrame) -> DataFrame:
    """Sum each plant's energy per wall-clock hour: 8,760 rows a year, however often it is polled."""
    return (
        filter_measured(df)
        .groupBy("plant", truncate_to_hour("ts").alias("ts"))
        .agg(F.sum("energy").alias("energy"))
    )


def repartition_deterministically(
    plants_df: DataFrame, row_count: int, key_col: str
) -> DataFrame:
    """Partition and sort ``row_count`` rows the same way on any cluster.

    MLlib's seeded sampling depends on row position, so reproducible fits require a fixed layout.
    """
    return plants_df.repartition(
        _MIN_TASKS + row_count // _PLANTS_PER_TASK, key_col
    ).sortWithinPartitions(key_col)


def base_energy(threshold: float) -> Column:
    """Return the energy, or null if it is negative or above the peak threshold."""
    return F.when(F.col("energy").between(0, threshold), F.col("energy"))


def base_profile(threshold: float) -> Column:
    """Aggregate base energy into 24 means by ``hour_of_day``, with null for hours without data."""
    energy = base_energy(threshold)
    return F.array(
        *(F.avg(F.when(F.col("hour_of_day") == hour, energy)) for hour in HOURS)
    )
