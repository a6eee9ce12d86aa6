"""Forecast the rest of the latest day from each plant's mean energy per hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.clock import make_hour_timestamp
from wattledger.operators.frames import latest_day
from wattledger.operators.readings import filter_measured
from wattledger.operators.series import apply_with_skew_split
from wattledger.runtime import materialize


def hourly_profile(staged: DataFrame) -> DataFrame:
    """Build the forecast model: all-time mean energy per plant and hour of day, including peaks."""
    return (
        filter_measured(staged)
        .groupBy("plant", "hour_of_day")
        .agg(F.count("*").alias("sample_count"), F.avg("energy").alias("mean_energy"))
    )


def get_latest_date_and_time(staged: DataFrame) -> DataFrame:
    """Return a single row with the latest date and timestamp across the fleet."""
    return staged.agg(
        F.to_date(F.max("ts")).alias("horizon_date"), F.max("ts").alias("horizon_ts")
    )


def get_last_measurement_time(staged: DataFrame) -> DataFrame:
    """Return each plant's latest timestamp with non-null energy."""
    return (
        filter_measured(staged)
        .groupBy("plant")
        .agg(F.max("ts").alias("last_measured_ts"))
    )


def missing_hour_forecast(staged: DataFrame) -> DataFrame:
    """Forecast each on-the-hour timestamp of the latest day for which a plant has no row at all."""
    profile = materialize(
        staged.groupBy("plant", "hour_of_day").agg(
            F.avg("energy").alias("forecast"),
            F.max("ts").alias("ts"),
            F.max(F.when(F.minute("ts") == 0, F.col("ts"))).alias("last_on_the_hour"),
        )
    )
    return (
        profile.withColumn(
            "ts", make_hour_timestamp(latest_day(profile), "hour_of_day")
        )
        .where(
            F.col("forecast").isNotNull()
            & ~F.col("last_on_the_hour").eqNullSafe(F.col("ts"))
        )
        .select(
            "plant", "ts", "hour_of_day", "forecast", F.lit(True).alias("is_forecast")
        )
    )


def forecast_remaining_hours(staged: DataFrame) -> DataFrame:
    """Forecast the hours of the latest day that follow the hour of a plant's last measurement.

    Only the hour of day is compared, even if the measurement is days old.
    """
    profile = materialize(
        staged.groupBy("plant", "hour_of_day").agg(
            F.avg("energy").alias("forecast"),
            F.max("ts").alias("ts"),
            F.max(F.when(F.col("energy").isNotNull(), F.col("ts"))).alias("last_ts"),
        )
    )
    return forecast_remaining_from_profile(profile, profile)


def forecast_remaining_from_profile(
    profile: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Forecast the remaining hours from ``forecast`` and measured ``last_ts`` per plant and hour.

    The latest day is the date of the maximum ``ts`` in ``timestamps``.
    """
    return (
        profile.withColumn(
            "last_hour", F.hour(F.max("last_ts").over(Window.partitionBy("plant")))
        )
        .where(
            (F.col("hour_of_day") > F.col("last_hour")) & F.col("forecast").isNotNull()
        )
        .withColumn("ts", make_hour_timestamp(latest_day(timestamps), "hour_of_day"))
        .select("plant", "ts", "hour_of_day", "forecast")
    )


def expected_energy(today: DataFrame) -> DataFrame:
    """Sum the latest day's actuals and remaining forecasts per plant."""
    actual_or_forecast = F.coalesce("energy", "forecast")
    return today.groupBy("plant").agg(
        F.sum(actual_or_forecast).alias("expected_energy")
    )


def forecast_backtest(staged: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Compute error metrics per plant, forecasting each row as its hour's mean over prior days.

    ``like`` is an optional, cheaper DataFrame with the same plants, used to detect skewed keys.
    """
    day = F.unix_date(F.to_date("ts"))
    actuals = filter_measured(staged).select(
        "plant", "hour_of_day", day.alias("day"), "energy"
    )
    error = F.col("forecast") - F.col("energy")
    return (
        apply_with_skew_split(
            actuals, "plant", _hindcast_with_windows, _hindcast_from_daily_sums, like
        )
        .where(F.col("forecast").isNotNull())
        .groupBy("plant")
        .agg(
            F.count("*").alias("scored_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )


def _prior_days_window() -> WindowSpec:
    plant_hour_window = Window.partitionBy("plant", "hour_of_day").orderBy("day")
    return plant_hour_window.rangeBetween(Window.unboundedPreceding, -1)


def _hindcast_with_windows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("forecast", F.avg("energy").over(_prior_days_window()))


def _hindcast_from_daily_sums(rows: DataFrame) -> DataFrame:
    join_keys = ["plant", "hour_of_day", "day"]
    prior_mean = F.sum("total").over(_prior_days_window()) / F.sum("values").over(
        _prior_days_window()
    )
    forecasts = (
        rows.groupBy(*join_keys)
        .agg(F.sum("energy").alias("total"), F.count("*").alias("values"))
        .select(*join_keys, prior_mean.alias("forecast"))
    )
    return rows.join(forecasts, join_keys)
