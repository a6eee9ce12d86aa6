"""Day-ahead price statistics and production revenue. ``feed_df`` is the raw price feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import (
    delivery_hour,
    to_local_date,
    local_time,
    truncate_to_utc_hour,
)
from wattledger.functions.columns import is_true
from wattledger.functions.numeric import stable_mean, sum_or_zero
from wattledger.operators.feeds import PRICE, get_current_values, feed_series
from wattledger.operators.frames import with_calendar_columns
from wattledger.operators.joins import JoinSalts
from wattledger.operators.readings import filter_measured
from wattledger.settings import DEFAULTS

_MICROS_PER_HOUR = 3_600_000_000
_QUARTERS_PER_HOUR = 4
_SECONDS_PER_DAY = 86_400


def price_by_hour(feed_df: DataFrame, timezone: str = DEFAULTS.zone) -> DataFrame:
    """Compute each area's mean price by local hour of day."""
    return (
        with_calendar_columns(get_current_values(feed_df, PRICE), timezone)
        .groupBy("area", "hour_of_day")
        .agg(F.count("*").alias("price_count"), stable_mean(PRICE.value).alias("price"))
    )


def price_by_day(feed_df: DataFrame, timezone: str = DEFAULTS.zone) -> DataFrame:
    """Compute each area's mean, min and max price per local day (23 to 25 hours, due to DST)."""
    return (
        with_calendar_columns(get_current_values(feed_df, PRICE), timezone)
        .groupBy("area", "day")
        .agg(
            F.count("*").alias("price_count"),
            stable_mean(PRICE.value).alias("price"),
            F.min(PRICE.value).alias("min_price"),
            F.max(PRICE.value).alias("max_price"),
        )
    )


def negative_price_spells(feed_df: DataFrame) -> DataFrame:
    """Find runs of consecutive negative prices spaced exactly one elapsed hour apart."""
    price = F.col(PRICE.value)
    hour_end = F.timestamp_micros(F.unix_micros("ts") + _MICROS_PER_HOUR)
    continues_run = is_true(F.col("negative_until") == F.col("ts"))
    return (
        feed_series(feed_df, PRICE)
        .lag(F.when(price < 0, hour_end), "negative_until")
        .where(price < 0)
        .with_columns(opening=F.when(~continues_run, F.col("ts")))
        .earlier_max("opening", "last_opening")
        .rows.groupBy("area", F.coalesce("opening", "last_opening").alias("start_ts"))
        .agg(
            F.max(hour_end).alias("end_ts"),
            F.count("*").alias("hour_count"),
            F.min(price).alias("min_price"),
            F.avg(price).alias("mean_price"),
        )
    )


def capture_prices(df: DataFrame, timezone: str = DEFAULTS.zone) -> DataFrame:
    """Compute energy and the volume-weighted price of its priced portion, per series and local day.

    ``df`` holds both prices and quarter-hourly power in MW, distinguished by ``feed``. Rows are
    deduplicated per series and timestamp by latest fetch, then highest value. Each value uses its
    area's price at the start of its UTC hour. All steps reuse one shuffle by area and UTC day,
    which also distributes a large area across tasks.
    """
    series_keys = ["feed", "area", "psr_type"]
    is_price = F.col("feed") == PRICE.name
    value = F.col("value")
    price = F.col("price")
    hour = F.col("hour")
    area_hour_keys = ["area", "utc_day", "hour"]
    hour_start_price = F.when(is_price & (F.col("ts") == hour), value)
    priced_sum = sum_or_zero(F.when(price.isNotNull(), value))
    return (
        df.withColumn("utc_day", F.floor(F.unix_seconds("ts") / _SECONDS_PER_DAY))
        .repartition("area", "utc_day")
        .withColumn("hour", truncate_to_utc_hour("ts"))
        .groupBy(*area_hour_keys, "feed", "psr_type", "ts")
        .agg(F.max(F.struct("fetched_at", "value"))["value"].alias("value"))
        .where(value.isNotNull())
        .withColumn(
            "price", F.max(hour_start_price).over(Window.partitionBy(*area_hour_keys))
        )
        .where(~is_price)
        .groupBy(*series_keys, to_local_date("ts", timezone).alias("day"))
        .agg(
            (F.sum(value) / _QUARTERS_PER_HOUR).alias("energy_mwh"),
            (priced_sum / _QUARTERS_PER_HOUR).alias("priced_mwh"),
            F.try_divide(F.sum(value * price), priced_sum).alias("capture_price"),
        )
    )


def delivered_energy(staged_df: DataFrame) -> DataFrame:
    """Sum each plant's measured energy by local delivery ``hour``."""
    return (
        filter_measured(staged_df)
        .groupBy("plant", delivery_hour("ts").alias("hour"))
        .agg(F.sum("energy").alias("energy"))
    )


def plant_revenue(
    staged_df: DataFrame,
    plants_df: DataFrame,
    feed_df: DataFrame,
    timezone: str = DEFAULTS.zone,
) -> DataFrame:
    """Compute each plant's energy per delivery day and its revenue for hours with a known price.

    Energy and prices are pivoted into daily 24-element arrays, so no join shuffles hourly rows.
    """
    prices_df = get_current_values(feed_df, PRICE)
    prices_df = _pivot_by_hour(
        prices_df, "area", local_time("ts", timezone), F.avg, PRICE.value
    )
    daily_df = _pivot_by_hour(
        filter_measured(staged_df), "plant", delivery_hour("ts"), F.sum, "energy"
    )
    daily_df = daily_df.join(plants_df.select("plant", "area"), "plant", "left")
    priced_mwh = F.zip_with(
        "energy", PRICE.value, lambda mwh, price: F.when(price.isNotNull(), mwh)
    )
    hourly_revenue = F.zip_with("energy", PRICE.value, lambda mwh, price: mwh * price)
    return (
        JoinSalts.of(plants_df, "area")
        .join(daily_df, prices_df, ["area", "day"], "plant", "left")
        .select(
            "plant",
            "day",
            _sum_non_null(F.col("energy")).alias("total_energy"),
            _sum_non_null(priced_mwh).alias("priced_energy"),
            _sum_non_null(hourly_revenue).alias("revenue_eur"),
        )
    )


def _pivot_by_hour(
    df: DataFrame,
    key: str,
    local_ts: Column,
    agg_func: Callable[[Column], Column],
    column: str,
) -> DataFrame:
    """Aggregate ``column`` into 24 hourly values per key and ``day``; empty hours are null."""
    hourly_aggs = (
        agg_func(F.when(F.col("hour") == hour, F.col(column))) for hour in range(24)
    )
    return (
        df.select(
            key,
            column,
            F.to_date(local_ts).alias("day"),
            F.hour(local_ts).alias("hour"),
        )
        .groupBy(key, "day")
        .agg(F.array(*hourly_aggs).alias(column))
    )


def _sum_non_null(values: Column) -> Column:
    """Sum the non-null elements of an array; return null if there are none."""
    initial_value = F.lit(None).cast("double")
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(F.zeroifnull(acc) + x, acc)
    )
