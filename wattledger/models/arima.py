"""Forecast the latest day with one seasonal ARIMA model per plant."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import sarima
from wattledger.functions.clock import make_hour_timestamp
from wattledger.models.features import hourly_energy

_FORECAST_SCHEMA = (
    "plant string, hour int, forecast double, lower_bound double, upper_bound double"
)

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sarima)


def seasonal_arima_forecast(
    staged_df: DataFrame, min_hours: int = 14 * 24
) -> DataFrame:
    """Forecast each hour of the latest day with a 95 percent interval, using earlier days only.

    Plants with fewer than ``min_hours`` hourly values before that day are excluded. Readings are
    summed per hour before a plant's history is shuffled to one task, so the date range bounds its size.
    """
    last_day = F.lit(staged_df.agg(F.to_date(F.max("ts"))).first()[0]).cast("date")
    hour_offset = F.datediff(F.to_date("ts"), last_day) * 24 + F.hour("ts")
    history_df = (
        hourly_energy(staged_df.where(F.to_date("ts") < last_day))
        .withColumn("values", F.count("*").over(Window.partitionBy("plant")))
        .where(F.col("values") >= min_hours)
        .select("plant", hour_offset.alias("hour"), "energy")
    )
    return (
        history_df.groupBy("plant")
        .applyInArrow(sarima.forecast_day, _FORECAST_SCHEMA)
        .withColumn("ts", make_hour_timestamp(last_day, "hour"))
        .select("plant", "ts", "forecast", "lower_bound", "upper_bound")
    )
