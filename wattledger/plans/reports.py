"""Standalone jobs for each of the seven dashboard tables, plus related queries.

Jobs that accept ``staging`` can read an existing staging table at that path under ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import exceptions, forecast, frames, metrics
from wattledger.plans.inputs import Inputs
from wattledger.sources.staging import Staging
from wattledger.sources.warehouse import Warehouse


def staged_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the staging table: readings with energy and flags for drops, peaks and the last day."""
    staging = Staging(Warehouse(spark, target))
    staging.replace(Inputs(spark, source).raw)
    return staging.read()


def daily_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Write each plant's daily base and peak output, total energy, and peak and fault rates."""
    report = metrics.daily_metrics(Inputs(spark, source, staging).staged)
    return Warehouse(spark, target).write_table(report, "analysis.daily_metrics")


def last_day_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each plant's metrics for the latest day, using measured energy only."""
    inputs = Inputs(spark, source)
    staged = inputs.staged if inputs.staging else inputs.stage(inputs.last_day_deltas)
    report = metrics.last_day_metrics(staged)
    return Warehouse(spark, target).write_table(report, "analysis.last_day_metrics")


def plant_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Write each plant's historical KPIs and expected energy for the latest day."""
    report = Inputs(spark, source, staging).digest(with_days=True).plant_kpis()
    return Warehouse(spark, target).write_table(report, "analysis.plant_kpis")


def missing_hour_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Write a forecast for each hour of the latest day in which a plant has no reading."""
    report = forecast.missing_hour_forecast(Inputs(spark, source, staging).staged)
    return Warehouse(spark, target).write_table(
        report, "analysis.missing_hour_forecast"
    )


def today_energy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Write the latest day's measured energy, followed by forecasts for the rest of the day."""
    report = Inputs(spark, source, staging).digest().today_energy()
    return Warehouse(spark, target).write_table(report, "analysis.today_energy")


def all_exceptions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all peaks and decreasing readings."""
    report = _find_exceptions(Inputs(spark, source))
    return Warehouse(spark, target).write_table(report, "analysis.all_exceptions")


def ordered_exception_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all exceptions with row numbers, newest first, globally sorted across output files."""
    numbered = exceptions.number_exceptions(_find_exceptions(Inputs(spark, source)))
    report = frames.ordered_report(numbered, ["row_no"])
    return Warehouse(spark, target).write_table(
        report, "analysis.ordered_exception_report"
    )


def ordered_report(
    spark: SparkSession, source: str, *, limit: int | None = None
) -> DataFrame:
    """Return the daily metrics sorted by plant and day."""
    daily = metrics.daily_metrics(Inputs(spark, source).staged)
    return frames.ordered_report(daily, ["plant", "day"], limit)


def last_day_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest day's measured deltas with peak and negative flags, for the hourly view."""
    inputs = Inputs(spark, source)
    return exceptions.flag_last_day_exceptions(inputs.last_day_deltas, inputs.threshold)


def incomplete_days(spark: SparkSession, source: str) -> DataFrame:
    """Find plant days in the reporting period that do not have exactly 24 readings."""
    inputs = Inputs(spark, source)
    if inputs.staging:
        return metrics.find_incomplete_days(inputs.staged)
    return metrics.find_incomplete_days(
        frames.time_range(inputs.placed, inputs.settings.report_start)
    )


def daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unrounded daily sums and counts used for the historical KPIs."""
    return metrics.daily_totals(Inputs(spark, source).staged)


def historical_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plant's KPIs before the latest day, weighting days by reading count."""
    return metrics.historical_kpis(daily_totals(spark, source))


def day_weighted_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plant's mean daily total and peak and fault rates, weighting days equally."""
    kpis = metrics.historical_kpis(daily_totals(spark, source), weighting="days")
    return kpis.drop("avg_base", "avg_peak")


def dashboard_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up KPIs at every drill-down level: fleet, area, production type and week."""
    inputs = Inputs(spark, source)
    return metrics.dashboard_rollup(inputs.staged, inputs.plants)


def hourly_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plant's mean energy by hour of day, which serves as the forecast model."""
    return forecast.hourly_profile(Inputs(spark, source).staged)


def data_horizon(spark: SparkSession, source: str) -> DataFrame:
    """Return the fleet's latest date and time, which the reports treat as "today" and "now"."""
    return forecast.get_latest_date_and_time(Inputs(spark, source).staged)


def last_measurement(spark: SparkSession, source: str) -> DataFrame:
    """Return the time of each plant's last non-null energy value, where its forecast starts."""
    return forecast.get_last_measurement_time(Inputs(spark, source).staged)


def remaining_hour_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the hours of the latest day after each plant's last measurement."""
    return forecast.forecast_remaining_hours(Inputs(spark, source).staged)


def expected_energy(spark: SparkSession, source: str) -> DataFrame:
    """Sum each plant's measured energy and remaining forecast for the latest day."""
    return forecast.expected_energy(Inputs(spark, source).digest().today_energy())


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest each plant's hour-of-day mean forecast, using only data from earlier days."""
    inputs = Inputs(spark, source)
    return forecast.forecast_backtest(
        inputs.staged, like=None if inputs.staging else inputs.raw
    )


def _find_exceptions(inputs: Inputs) -> DataFrame:
    deltas = inputs.staging.reported_deltas() if inputs.staging else inputs.deltas
    return exceptions.all_exceptions(
        deltas, inputs.settings.report_start, inputs.threshold
    )
