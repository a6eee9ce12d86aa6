"""A single fleet-wide model for day-ahead forecasts of hourly production.

It starts from the plant's mean energy for the hour of day excluding outliers (``usual``) and learns
the residual, normalised by plant size (``departure``). All steps operate on hourly sums, so the
date range bounds the size of each per-plant window partition.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.models.features import hourly_energy
from wattledger.operators.frames import with_calendar_columns
from wattledger.operators.influences import with_price_and_weather
from wattledger.settings import DEFAULTS

# An hour is an outlier if its energy is negative or exceeds this multiple of the plant's size.
_OUTLIER_LIMIT = 3.0
_EVENING_START_HOUR = 21
# Predictors that are available at the start of the day.
_PREDICTORS = ("yesterday", "last_evening", "is_weekend", "price", "tavg")


def build_plant_day_examples(
    clean_df: DataFrame,
    plants_df: DataFrame,
    daily_prices_df: DataFrame,
    weather_df: DataFrame,
    first_test_day: str = DEFAULTS.first_test_day,
) -> DataFrame:
    """Build one row per plant and day with its ``hours``, predictors and the plant's ``response``.

    ``response`` holds the plant's regression slope and mean for each predictor on its training days.
    This lets one set of coefficients fit both a wind farm and a price-driven hydro plant.
    """
    residual = F.col("departure")
    previous_day_window = (
        Window.partitionBy("plant").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    daily_df = (
        _compute_hourly_baselines(clean_df, first_test_day)
        .groupBy("plant", "day", "is_training", "size")
        .agg(
            F.collect_list(
                F.struct("ts", "energy", "baseline", "usual", residual)
            ).alias("hours"),
            F.avg(residual).alias("whole_day"),
            F.avg(F.when(F.col("hour_of_day") >= _EVENING_START_HOUR, residual)).alias(
                "evening"
            ),
        )
        .transform(with_price_and_weather, plants_df, daily_prices_df, weather_df)
        .withColumns(
            {
                "yesterday": F.max("whole_day").over(previous_day_window),
                "last_evening": F.max("evening").over(previous_day_window),
                "is_weekend": (F.weekday("day") >= 5).cast("double"),
            }
        )
    )
    plant_window = Window.partitionBy("plant")
    target = F.when(F.col("is_training"), F.col("whole_day"))
    predictor_fits = [
        F.struct(
            F.regr_slope(target, predictor).over(plant_window).alias("slope"),
            F.regr_avgx(target, predictor).over(plant_window).alias("centre"),
        ).alias(predictor)
        for predictor in _PREDICTORS
    ]
    response = F.struct(*predictor_fits).alias("response")
    return daily_df.select(
        "plant", "is_training", "size", "hours", *_PREDICTORS, response
    )


def build_hourly_examples(daily_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_plant_day_examples` into hourly rows with ``features``."""
    hourly_weight = F.col("usual") / F.col("size")
    decay = F.exp(-F.hour("ts") / 12)
    effects = {
        predictor: hourly_weight * _clipped_predictor_effect(predictor)
        for predictor in _PREDICTORS
    }
    decayed_effects = [decay * effects["yesterday"], decay * effects["last_evening"]]
    features = map(F.zeroifnull, [hourly_weight, *effects.values(), *decayed_effects])
    hourly_df = daily_df.select("*", F.inline("hours")).drop("hours")
    return hourly_df.withColumn("features", F.array(*features))


def extract_plant_parameters(daily_df: DataFrame) -> DataFrame:
    """Return the per-plant model parameters: size, predictor responses and ``usual`` energy by hour."""
    profiles_df = (
        build_hourly_examples(daily_df)
        .groupBy("plant", F.hour("ts").alias("hour"))
        .agg(F.max("usual").alias("usual"))
        .groupBy("plant")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "usual"))).alias("usual")
        )
    )
    return (
        daily_df.select("plant", "size", "response")
        .distinct()
        .join(profiles_df, "plant")
    )


def fit_hourly_model(examples_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression on non-outlier training hours; return None if all residuals are zero."""
    training_df = examples_df.where(
        F.col("is_training") & F.col("departure").isNotNull()
    )
    if training_df.where(F.col("departure") != 0).isEmpty():
        return None
    regression = LinearRegression(labelCol="departure", solver="normal", regParam=1e-4)
    return regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def predict_hours(
    examples_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Return each test hour's baseline and prediction, falling back to ``usual`` without a model."""
    test_df = examples_df.where(~F.col("is_training"))
    if model is None:
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        scored_df = model.transform(
            test_df.withColumn("features", array_to_vector("features"))
        )
    predicted = F.col("usual") + F.zeroifnull("size") * F.col("prediction")
    # Round away floating-point noise caused by nondeterministic summation order.
    predicted = F.round(
        F.greatest(F.when(F.col("usual") > 0, predicted), F.lit(0.0)), 6
    )
    return scored_df.select(
        "plant", "ts", "energy", "baseline", predicted.alias("predicted")
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the mean and approximate median absolute error of model and baseline."""
    metrics = [F.count("*").alias("hours")]
    for label, column in (("model", "predicted"), ("baseline", "baseline")):
        error = F.abs(F.col(column) - F.col("energy"))
        metrics.append(F.avg(error).alias(f"{label}_mean_error"))
        metrics.append(F.percentile_approx(error, 0.5).alias(f"{label}_median_error"))
    return predictions_df.agg(*metrics)


def _clipped_predictor_effect(predictor: str) -> Column:
    """Return a predictor's effect, clipped to one plant size as slopes from few days are unstable."""
    response = F.col("response")[predictor]
    effect = F.zeroifnull(response["slope"] * (F.col(predictor) - response["centre"]))
    return F.least(F.greatest(effect, F.lit(-1.0)), F.lit(1.0))


def _compute_hourly_baselines(clean_df: DataFrame, first_test_day: str) -> DataFrame:
    """Return hourly energy with plant size and hour-of-day means including and excluding outliers."""
    energy = F.col("energy")
    size = F.col("size")
    is_training = F.col("is_training")
    is_inlier = energy.between(0, _OUTLIER_LIMIT * size)
    plant_window = Window.partitionBy("plant")
    plant_hour_window = Window.partitionBy("plant", "hour_of_day")
    return (
        with_calendar_columns(hourly_energy(clean_df))
        .withColumn("is_training", F.col("day") < F.lit(first_test_day).cast("date"))
        .withColumn(
            "size",
            F.median(F.when(is_training & (energy > 0), energy)).over(plant_window),
        )
        .withColumns(
            {
                "baseline": F.avg(F.when(is_training, energy)).over(plant_hour_window),
                "usual": F.avg(F.when(is_training & is_inlier, energy)).over(
                    plant_hour_window
                ),
            }
        )
        .where(F.col("baseline").isNotNull())
        .withColumn("usual", F.coalesce("usual", "baseline"))
        .withColumn("departure", F.when(is_inlier, (energy - F.col("usual")) / size))
    )
