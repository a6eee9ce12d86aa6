"""Test the models on held-out data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows, run_sql
from wattledger.definitions import build_sql_definition
from wattledger.functions.sarima import forecast_day
from wattledger.models import hourly_energy, plant_types
from wattledger.operators.feeds import PRICE
from wattledger.operators.prices import price_by_day
from wattledger.plans import learning
from wattledger.plans.inputs import Inputs
from wattledger.runtime import materialize

TRAINING_END = datetime(2024, 2, 4)


def load_measurements(source, definition):
    pdf = (
        run_sql(source, build_sql_definition(definition))
        .to_pandas()
        .dropna(subset="energy")
    )
    return pdf.assign(hour=pdf.ts.dt.hour)


def aggregate_hourly(pdf):
    truncated_pdf = pdf.assign(ts=pdf.ts.dt.floor("h"))
    return truncated_pdf.groupby(["plant", "ts", "hour"]).energy.sum().reset_index()


def test_arima_recovers_daily_seasonality_despite_gaps_and_peaks():
    rng = np.random.default_rng(0)
    hours = np.arange(-24 * 30, 0)
    pattern = 20 + 8 * np.sin(np.arange(24) / 24 * 2 * np.pi)
    energy = (
        pattern[hours % 24] + rng.normal(0, 1, len(hours)) + 500 * (hours % 211 == 0)
    )
    history = pd.DataFrame({"plant": "A", "hour": hours, "energy": energy})
    forecast = forecast_day(
        pa.table(history.sample(frac=0.8, random_state=0))
    ).to_pandas()
    assert np.abs(forecast.forecast - pattern).mean() < 0.5
    assert ((forecast.lower_bound < pattern) & (pattern < forecast.upper_bound)).all()


def test_arima_forecasts_zero_for_all_zero_history():
    history = pd.DataFrame({"plant": "A", "hour": range(-900, -500), "energy": 0.0})
    forecast = forecast_day(pa.table(history)).to_pandas()
    assert (forecast[["forecast", "lower_bound", "upper_bound"]] == 0).all(axis=None)


def test_arima_stays_finite_after_extreme_readings():
    energy = [20.0] * 398 + [1e200, np.inf]
    history = pd.DataFrame({"plant": "A", "hour": range(-400, 0), "energy": energy})
    forecast = forecast_day(pa.table(history)).to_pandas()
    assert np.isfinite(forecast.select_dtypes("number")).all(axis=None)


def test_plant_label_does_not_leak_into_own_prediction(spark):
    rows = [(f"plant {n}", [n % 2 + n / 100], "AB"[n % 2]) for n in range(30)]
    examples_df = spark.createDataFrame(
        rows, "plant string, behaviour array<double>, psr_type string"
    )
    is_test_plant = F.col("plant") == "plant 4"

    def predict_with_label(label):
        plants_df = examples_df.withColumn(
            "psr_type", F.when(is_test_plant, label).otherwise(F.col("psr_type"))
        )
        predictions_df = plant_types.predict_plant_types(
            examples_df.drop("psr_type"), plants_df
        )
        return (
            predictions_df.where(is_test_plant)
            .select("predicted_type", "confidence")
            .first()
        )

    baseline = predict_with_label("A")
    assert baseline.predicted_type == "A"
    assert predict_with_label("a label of its own") == baseline


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [("AB-", ["B", "A", "A"]), ("A--", [None, "A", "A"]), ("---", [None] * 3)],
)
def test_single_fold_predictions_use_labels_of_other_plants(spark, labels, predicted):
    rows = [
        (f"plant {n}", [1.0], label.strip("-") or None)
        for n, label in enumerate(labels)
    ]
    examples_df = spark.createDataFrame(
        rows, "plant string, behaviour array<double>, psr_type string"
    )
    actual = collect_rows(
        plant_types.predict_plant_types(examples_df.drop("psr_type"), examples_df)
    )
    assert [row[2] for row in actual] == predicted
    assert [row[3] is None for row in actual] == [label is None for label in predicted]


def test_predicts_plant_types_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [(f"plant {n}", [float(n)], "AB"[n % 2]) for n in range(20)]
    examples_df = spark.createDataFrame(
        rows, "plant string, behaviour array<double>, psr_type string"
    )
    actual = collect_rows(
        plant_types.predict_plant_types(
            examples_df.drop("psr_type"), examples_df, folds=2
        )
    )
    assert len(actual) == 20 and all(row[2] in ("A", "B") for row in actual)


def test_hourly_features_do_not_leak_same_day_or_future_energy(spark, small_source):
    inputs = Inputs(spark, small_source)
    clean_df = materialize(inputs.clean)
    context_dfs = (
        inputs.plants,
        price_by_day(inputs.feed(PRICE)),
        inputs.study_weather(),
    )
    day = F.to_date("ts")
    perturbed_df = clean_df.withColumn(
        "energy", F.col("energy") / F.when(day >= "2024-02-07", 2).otherwise(1)
    )

    def build_features(df):
        plant_days_df = hourly_energy.build_plant_day_examples(df, *context_dfs)
        examples_df = hourly_energy.build_hourly_examples(plant_days_df).where(
            day == "2024-02-07"
        )
        return examples_df.select(
            "plant", "ts", "usual", "size", F.posexplode("features")
        )

    assert_rows_equal(
        build_features(perturbed_df), collect_rows(build_features(clean_df))
    )


@pytest.mark.parametrize(
    "job", [learning.hourly_energy_model, learning.peak_probability_model]
)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_source, job):
    result = job(spark, odd_source).toPandas()
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)
