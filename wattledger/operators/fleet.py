"""Fleet-level base and peak production, joined with prices and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.numeric import min_max_scale, sum_or_zero
from wattledger.operators.frames import with_calendar_columns, with_global_aggregates
from wattledger.settings import DEFAULTS


def count_plants(df: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct plants."""
    return df.agg(F.count_distinct("plant").alias("plant_count"))


def fleet_hourly_split(
    cleaned: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Compute base and peak energy per plant-day (24 rows) for each hour of day."""
    hourly_totals = (
        with_calendar_columns(cleaned)
        .groupBy("hour_of_day")
        .agg(F.count("*").alias("rows"), *_base_peak_aggregates(threshold))
    )
    base = F.col("base") / F.col("plant_days")
    peak = F.col("peak") / F.col("plant_days")
    return (
        with_global_aggregates(hourly_totals, plant_days=F.sum("rows") / 24)
        .where(F.col("values") > 0)
        .select(
            "hour_of_day",
            base.alias("base"),
            peak.alias("peak"),
            (base + peak).alias("total"),
        )
    )


def fleet_daily_split(
    cleaned: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Average daily base and peak energy over all plants, including those with no data that day."""
    # Group by day and by plant in one pass; the plant rows then collapse into one null-day row.
    daily_totals = (
        with_calendar_columns(cleaned)
        .groupingSets([["day"], ["plant"]], "day", "plant")
        .agg(*_base_peak_aggregates(threshold))
        .groupBy("day")
        .agg(
            F.count("plant").alias("plants"),
            *(F.sum(name).alias(name) for name in ("values", "base", "peak")),
        )
    )
    return (
        with_global_aggregates(daily_totals, plant_count=F.sum("plants"))
        .where(F.col("day").isNotNull() & (F.col("values") > 0))
        .select(
            "day",
            (F.col("base") / F.col("plant_count")).alias("base"),
            (F.col("peak") / F.col("plant_count")).alias("peak"),
            "plant_count",
        )
    )


def lag_temperature(weather: DataFrame, offset: int = 2) -> DataFrame:
    """Add the temperature lagged by ``offset`` rows. Missing days make the lag span more days."""
    location_window = Window.partitionBy("location").orderBy("day")
    return weather.withColumn(
        f"tavg_lag{offset}", F.lag("tavg", offset).over(location_window)
    )


def join_hourly_prices(production: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """Full outer join the fleet's hourly profile with one area's mean price per hour of day."""
    return production.join(
        hourly_prices.select("hour_of_day", "price"), "hour_of_day", "full"
    )


def join_daily_price_and_weather(
    production: DataFrame, daily_prices: DataFrame, weather: DataFrame
) -> DataFrame:
    """Inner join daily production with one area's price and one location's weather."""
    return (
        production.select("day", "base", "peak")
        .join(daily_prices.select("day", "price"), "day")
        .join(weather.drop("location"), "day")
    )


def scale_price_and_temperature(
    daily: DataFrame, temperature: str = "tavg"
) -> DataFrame:
    """Add price and temperature min-max scaled to 0-100, with colder days scoring higher.

    ``daily`` is the output of :func:`join_daily_price_and_weather`.
    """
    with_bounds = with_global_aggregates(
        daily,
        cheapest=F.min("price"),
        dearest=F.max("price"),
        coldest=F.min(temperature),
        warmest=F.max(temperature),
    )
    scaled_price = min_max_scale(F.col("price"), F.col("cheapest"), F.col("dearest"))
    scaled_temp = min_max_scale(F.col(temperature), F.col("coldest"), F.col("warmest"))
    return with_bounds.select(
        *daily.columns,
        scaled_price.alias("price_scaled"),
        (100 - scaled_temp).alias("temp_scaled"),
    )


def _base_peak_aggregates(threshold: float) -> list[Column]:
    energy = F.col("energy")
    return [
        F.count(energy).alias("values"),
        sum_or_zero(F.when(energy <= threshold, energy)).alias("base"),
        sum_or_zero(F.when(energy > threshold, energy)).alias("peak"),
    ]
