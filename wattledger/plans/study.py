"""Fleet study: clean meter readings, compare plants, and relate output to prices and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import (
    counters,
    distributions,
    faults,
    fleet,
    influences,
    prices,
    significance,
)
from wattledger.operators.feeds import LOAD, PRICE
from wattledger.operators.frames import time_range
from wattledger.operators.readings import READING_COLUMNS, compute_bridged_deltas
from wattledger.operators.repair import repair_meter_series
from wattledger.plans.inputs import Inputs
from wattledger.plans.publish import run_with_quarantine
from wattledger.runtime import materialize, run_concurrently
from wattledger.sources.tables import read_weather
from wattledger.sources.warehouse import Warehouse


def fleet_analysis_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the full study, write its tables, and return its summary metrics as a single row."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    threshold = inputs.threshold

    def write(name: str, df: DataFrame) -> DataFrame:
        return warehouse.write_table(df, f"study.{name}")

    trace_df = run_with_quarantine(
        warehouse, inputs.raw, lambda: materialize(_build_fault_trace(inputs))
    )
    energy = F.col("bridged")
    clean_df = trace_df.where(~F.col("is_drop")).select(
        *READING_COLUMNS, energy.alias("energy")
    )
    incident_df = faults.filter_incident_window(
        trace_df, faults.find_first_double_drop(trace_df)
    )
    kruskal_df, anova_df, context_df, *_ = run_concurrently(
        spark,
        lambda: write("kruskal_peak", significance.kruskal_peak(clean_df, threshold)),
        lambda: write("anova_base", significance.anova_base(clean_df, threshold)),
        lambda: write(
            "daily_context",
            fleet.scale_price_and_temperature(_build_daily_context(inputs, clean_df)),
        ),
        lambda: write("hourly_price_overlay", _build_hourly_overlay(inputs, clean_df)),
        lambda: write("clean_readings", clean_df),
        lambda: write("incident_window", incident_df),
        lambda: write("energy_histogram", distributions.energy_histogram(clean_df)),
        lambda: write(
            "distribution_summary",
            distributions.distribution_summary(clean_df, threshold),
        ),
    )
    totals_df = trace_df.agg(
        F.count_distinct("plant").alias("plant_count"),
        F.count("*").alias("reading_count"),
        F.count_if("is_drop").alias("drop_count"),
        F.count_if(energy > threshold).alias("peak_count"),
        F.avg(F.when(energy <= threshold, energy)).alias("base_mean"),
    )
    metric_columns = {
        "f_statistic": anova_df.select("f_statistic").scalar(),
        "h_statistic": kruskal_df.select("h_statistic").scalar(),
        "context_days": context_df.agg(F.count("*")).scalar(),
    }
    return write("headline_figures", totals_df.withColumns(metric_columns))


def clean_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return study-period readings with counter drops removed and energy bridged across them."""
    return Inputs(spark, source).clean


def plant_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the plants covered by the study."""
    return fleet.count_plants(_get_study_readings(Inputs(spark, source)))


def daily_counter_curve(spark: SparkSession, source: str) -> DataFrame:
    """Downsample each counter to a few values per day for the overview chart, preserving dips."""
    inputs = Inputs(spark, source)
    return counters.daily_counter_curve(inputs.readings, inputs.settings.study_end)


def consecutive_drops(spark: SparkSession, source: str) -> DataFrame:
    """Find every occurrence of two consecutive counter drops in the study period."""
    return faults.find_consecutive_drops(_build_fault_trace(Inputs(spark, source)))


def first_double_drop(spark: SparkSession, source: str) -> DataFrame:
    """Find the earliest occurrence of two consecutive counter drops on any meter."""
    return faults.find_first_double_drop(_build_fault_trace(Inputs(spark, source)))


def incident_window(spark: SparkSession, source: str) -> DataFrame:
    """Return all plants' readings within three hours of the first double drop."""
    inputs = Inputs(spark, source)
    incident_df = faults.find_first_double_drop(_build_fault_trace(inputs))
    return faults.filter_incident_window(_get_study_readings(inputs), incident_df)


def energy_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of base and peak production for each plant."""
    return distributions.energy_histogram(Inputs(spark, source).clean)


def distribution_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean base production and maximum production for each plant."""
    inputs = Inputs(spark, source)
    return distributions.distribution_summary(inputs.clean, inputs.threshold)


def approx_energy_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate fleet production quantiles by hour of day, to validate the peak threshold."""
    return distributions.approx_energy_quantiles(Inputs(spark, source).staged)


def peak_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each plant's peaks from highest to lowest."""
    inputs = Inputs(spark, source)
    return distributions.rank_peaks(inputs.clean, inputs.threshold)


def anova_base(spark: SparkSession, source: str) -> DataFrame:
    """Test whether mean base production is equal across all plants."""
    inputs = Inputs(spark, source)
    return significance.anova_base(inputs.clean, inputs.threshold)


def peer_group_anova(spark: SparkSession, source: str) -> DataFrame:
    """Test whether plants of the same area and registered type have equal mean base production."""
    inputs = Inputs(spark, source)
    return significance.peer_group_anova(inputs.clean, inputs.plants, inputs.threshold)


def kruskal_peak(spark: SparkSession, source: str) -> DataFrame:
    """Test whether all plants' peaks come from the same distribution."""
    inputs = Inputs(spark, source)
    return significance.kruskal_peak(inputs.clean, inputs.threshold)


def fleet_hourly_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fleet's typical base and peak production per plant by hour of day."""
    inputs = Inputs(spark, source)
    return fleet.fleet_hourly_split(inputs.clean, inputs.threshold)


def fleet_daily_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fleet's base and peak production per plant for each day."""
    inputs = Inputs(spark, source)
    return fleet.fleet_daily_split(inputs.clean, inputs.threshold)


def lag_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return each location's study-period temperatures along with a two-observation lag."""
    return fleet.lag_temperature(Inputs(spark, source).study_weather())


def hourly_price_overlay(spark: SparkSession, source: str) -> DataFrame:
    """Join the fleet's hourly profile with the home market's mean price by hour of day."""
    inputs = Inputs(spark, source)
    return _build_hourly_overlay(inputs, inputs.clean)


def daily_context(spark: SparkSession, source: str) -> DataFrame:
    """Join daily production with the home market's price and temperature, both scaled to 0-100."""
    inputs = Inputs(spark, source)
    return fleet.scale_price_and_temperature(_build_daily_context(inputs, inputs.clean))


def scale_context(spark: SparkSession, source: str) -> DataFrame:
    """Scale the daily context using lagged temperature, to check for a delayed response to cold."""
    inputs = Inputs(spark, source)
    return fleet.scale_price_and_temperature(
        _build_daily_context(inputs, inputs.clean), temperature="tavg_lag2"
    )


def price_temperature_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each plant's daily production with its area's price and its local temperature."""
    inputs = Inputs(spark, source)
    weather_df = fleet.lag_temperature(inputs.study_weather())
    return influences.price_temperature_correlation(
        _build_plant_days(inputs, weather_df)
    )


def energy_driver_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress each plant's daily production on both price and temperature."""
    plant_days_df = _build_plant_days(
        Inputs(spark, source), read_weather(spark, source)
    )
    return influences.price_temperature_regression(plant_days_df)


def production_trend(spark: SparkSession, source: str) -> DataFrame:
    """Test each plant's daily production for a trend, which the hourly mean would miss.

    The fit uses complete days of the repaired counter, so meter faults are not mistaken for drift.
    """
    repaired_df = repair_meter_series(Inputs(spark, source).readings)
    return influences.production_trend(influences.complete_day_totals(repaired_df))


def peak_demand_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each area's peaks with hourly demand, to distinguish real peaks from faults."""
    inputs = Inputs(spark, source)
    deltas_df = compute_bridged_deltas(inputs.readings)
    return influences.peak_demand_alignment(
        deltas_df, inputs.plants, inputs.feed(LOAD), inputs.threshold, inputs.zone
    )


def _get_study_readings(inputs: Inputs) -> DataFrame:
    return time_range(inputs.placed, before=inputs.settings.study_end)


def _build_fault_trace(inputs: Inputs) -> DataFrame:
    return faults.build_fault_trace(inputs.readings, inputs.settings.study_end)


def _build_hourly_overlay(inputs: Inputs, clean_df: DataFrame) -> DataFrame:
    return fleet.join_hourly_prices(
        fleet.fleet_hourly_split(clean_df, inputs.threshold),
        prices.price_by_hour(inputs.home_prices, inputs.zone),
    )


def _build_daily_context(inputs: Inputs, clean_df: DataFrame) -> DataFrame:
    return fleet.join_daily_price_and_weather(
        fleet.fleet_daily_split(clean_df, inputs.threshold),
        prices.price_by_day(inputs.home_prices, inputs.zone),
        fleet.lag_temperature(inputs.study_weather(inputs.settings.home_location)),
    )


def _build_plant_days(inputs: Inputs, weather_df: DataFrame) -> DataFrame:
    daily_prices_df = prices.price_by_day(inputs.feed(PRICE), inputs.zone)
    return influences.plant_days(
        inputs.clean, inputs.plants, daily_prices_df, weather_df
    )
