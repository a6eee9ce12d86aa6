"""Daily and per-plant KPIs for the dashboard."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.numeric import percent
from wattledger.operators.readings import filter_measured

_UNKNOWN = "unknown"


def daily_metrics(staged_df: DataFrame) -> DataFrame:
    """Compute metrics per plant and day, to two decimals. Percentages include null-energy rows."""
    metrics = {
        "avg_base": F.avg(_base_energy()),
        "avg_peak": F.avg(_peak_energy()),
        "pct_decreasing": percent(F.count_if("is_decreasing"), F.count("*")),
        "pct_peak": percent(F.count_if("is_peak"), F.count("*")),
        "total_energy": F.sum("energy"),
    }
    return staged_df.groupBy("plant", _day()).agg(
        F.count("*").alias("total_hours"),
        *(F.round(expr, 2).alias(name) for name, expr in metrics.items()),
    )


def last_day_metrics(staged_df: DataFrame) -> DataFrame:
    """Compute the latest day's metrics over measured rows; ``avg_peak`` is 0 without peaks."""
    return daily_metrics(filter_measured(staged_df).where("is_last_day")).fillna(
        {"avg_peak": 0.0}
    )


def find_incomplete_days(df: DataFrame, expected_rows: int = 24) -> DataFrame:
    """Return plant days with an unexpected row count. Days with no rows are not detected."""
    return (
        df.groupBy("plant", _day())
        .agg(F.count("*").alias("total_hours"))
        .where(F.col("total_hours") != expected_rows)
        .withColumn("status", F.lit(f"NOT {expected_rows}"))
    )


def total_aggregates() -> list[Column]:
    """Return unrounded sum, mean and count expressions for a group of staged readings."""
    return [
        F.sum("energy").alias("total_energy"),
        F.avg("energy").alias("mean_energy"),
        F.sum(_base_energy()).alias("base_energy"),
        F.count(_base_energy()).alias("base_count"),
        F.sum(_peak_energy()).alias("peak_energy"),
        F.count_if("is_peak").alias("peak_count"),
        F.count_if("is_decreasing").alias("drop_count"),
        F.count("*").alias("row_count"),
    ]


def daily_totals(staged_df: DataFrame) -> DataFrame:
    """Compute historical totals per plant and day, excluding the latest day."""
    return (
        staged_df.where(~F.col("is_last_day"))
        .groupBy("plant", _day())
        .agg(*total_aggregates())
    )


def historical_kpis(
    daily_df: DataFrame, weighting: Literal["rows", "days"] = "rows"
) -> DataFrame:
    """Compute each plant's mean base load, peak load and daily total, and its peak and fault rates.

    With ``rows``, each daily total is weighted by its row count, so partial days contribute less
    to the mean daily total and the two rates. With ``days``, all days are weighted equally.
    """
    if weighting not in ("rows", "days"):
        raise ValueError(f"weighting must be 'rows' or 'days', not {weighting!r}")
    weight = F.col("row_count").cast("double") if weighting == "rows" else F.lit(1.0)

    def weighted_sum(column: str) -> Column:
        return F.sum(weight * F.col(column))

    measured_weight = F.sum(F.when(F.col("total_energy").isNotNull(), weight))
    return daily_df.groupBy("plant").agg(
        F.count("*").alias("day_count"),
        F.try_divide(F.sum("base_energy"), F.sum("base_count")).alias("avg_base"),
        F.try_divide(F.sum("peak_energy"), F.sum("peak_count")).alias("avg_peak"),
        (weighted_sum("total_energy") / measured_weight).alias("avg_daily_total"),
        percent(weighted_sum("peak_count"), weighted_sum("row_count")).alias(
            "pct_peak"
        ),
        percent(weighted_sum("drop_count"), weighted_sum("row_count")).alias(
            "pct_decreasing"
        ),
    )


def mean_energy(deltas_df: DataFrame) -> DataFrame:
    """Compute each plant's mean energy per reading, including peaks and negative values."""
    return deltas_df.groupBy("plant").agg(F.avg("energy").alias("mean_energy"))


def daily_deviation(deltas_df: DataFrame) -> DataFrame:
    """Compute the deviation of each day's mean energy from the plant's mean over all rows."""
    daily_df = deltas_df.groupBy("plant", _day()).agg(
        F.sum("energy").alias("total"), F.count("energy").alias("values")
    )
    plant_window = Window.partitionBy("plant")
    overall_mean = F.try_divide(
        F.sum("total").over(plant_window), F.sum("values").over(plant_window)
    )
    return daily_df.select(
        "plant",
        "day",
        F.try_divide("total", "values").alias("day_mean"),
        overall_mean.alias("overall_mean"),
    ).withColumn("deviation", F.col("day_mean") - F.col("overall_mean"))


def dashboard_rollup(staged_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Roll up KPIs along the hierarchy of fleet (level 0), area (1), type (2) and week (3)."""
    week_start = F.date_sub(F.to_date("ts"), F.weekday(F.to_date("ts")))
    metrics = {
        "row_count": F.count("*"),
        "peak_count": F.count_if("is_peak"),
        "drop_count": F.count_if("is_decreasing"),
        "total_energy": F.sum("energy"),
    }
    weekly_df = (
        staged_df.groupBy("plant", week_start.alias("week"))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .join(plants_df, "plant", "left")
        .fillna(_UNKNOWN, ["area", "psr_type"])
    )
    rollup_cols = ("area", "psr_type", "week")
    return (
        weekly_df.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.count_distinct("plant").alias("plant_count"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select("level", *rollup_cols, "plant_count", *metrics)
    )


def _day() -> Column:
    return F.to_date("ts").alias("day")


def _base_energy() -> Column:
    return F.when(~F.col("is_peak"), F.col("energy"))


def _peak_energy() -> Column:
    return F.when(F.col("is_peak"), F.col("energy"))
