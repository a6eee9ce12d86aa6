"""Jobs that fit a model to the meter data and return its predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import arima, clusters, hourly_energy, peaks, plant_types
from wattledger.operators.feeds import PRICE
from wattledger.operators.prices import price_by_day
from wattledger.plans.inputs import Inputs
from wattledger.runtime import materialize, run_concurrently
from wattledger.sources.tables import read_weather
from wattledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def seasonal_arima_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the latest day with prediction intervals, using a seasonal ARIMA model per plant."""
    return arima.seasonal_arima_forecast(Inputs(spark, source).staged)


def plant_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster plants by the shape of their daily base production profile."""
    inputs = Inputs(spark, source)
    return clusters.cluster_plant_profiles(inputs.clean, threshold=inputs.threshold)


def plant_type_classifier(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each plant's type from its meter data to complete and validate the plant registry."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    features = plant_types.build_behaviour_features(
        inputs.clean, threshold=inputs.threshold
    )
    predictions = warehouse.write_table(
        plant_types.predict_plant_types(features, inputs.plants), "models.plant_types"
    )
    _write_and_log_metrics(
        warehouse,
        plant_types.held_out_accuracy(predictions),
        "models.plant_type_accuracy",
    )
    return predictions


def hourly_energy_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save a day-ahead hourly production model, and evaluate it against the hourly mean."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    daily_df = hourly_energy.build_plant_day_examples(
        inputs.clean,
        inputs.plants,
        price_by_day(inputs.feed(PRICE), inputs.zone),
        read_weather(spark, source),
        inputs.settings.first_test_day,
    )
    daily_df = materialize(daily_df)
    examples = hourly_energy.build_hourly_examples(daily_df)
    parameters = hourly_energy.extract_plant_parameters(daily_df)
    model, _ = run_concurrently(
        spark,
        lambda: hourly_energy.fit_hourly_model(examples),
        lambda: warehouse.write_table(parameters, "models.hourly_energy_plants"),
    )
    if model is not None:
        model.write().overwrite().save(warehouse.path("models.hourly_energy"))
    predictions = warehouse.write_table(
        hourly_energy.predict_hours(examples, model), "models.hourly_predictions"
    )
    _write_and_log_metrics(
        warehouse,
        hourly_energy.evaluate_predictions(predictions),
        "models.hourly_errors",
    )
    return predictions


def peak_probability_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save peak probabilities per plant and hour of day, with test-period actuals."""
    inputs = Inputs(spark, source)
    counts = peaks.count_peaks(
        inputs.clean, inputs.settings.first_test_day, inputs.threshold
    )
    model = peaks.fit_peak_model(materialize(counts))
    saved_model = Warehouse(spark, target).write_table(model, "models.peak_probability")
    return saved_model.select(
        "plant", "hour_of_day", "probability", "test_count", "test_peaks"
    )


def _write_and_log_metrics(
    warehouse: Warehouse, metrics_df: DataFrame, name: str
) -> None:
    """Write and log a single-row table of evaluation metrics."""
    logger.info(
        "%s: %s", name, warehouse.write_table(metrics_df, name).first().asDict()
    )
