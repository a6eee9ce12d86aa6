"""Estimate the probability of a peak for each plant and hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import hour_of_day, wall_clock
from wattledger.models.features import HOURS
from wattledger.operators.frames import with_global_aggregates
from wattledger.operators.readings import filter_measured
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS

# Variance floor that keeps the prior strength finite when the counts show no overdispersion.
_MIN_VARIANCE = 1e-6


def count_peaks(
    clean_df: DataFrame,
    first_test_day: str = DEFAULTS.first_test_day,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Count training and test rows and peaks for all 24 hours of each plant with training data."""
    is_training = F.col("ts") < wall_clock(first_test_day)
    is_peak = F.col("energy") > threshold
    counts = F.struct(
        F.count_if(is_training).alias("train_count"),
        F.count_if(is_training & is_peak).alias("train_peaks"),
        F.count_if(~is_training).alias("test_count"),
        F.count_if(~is_training & is_peak).alias("test_peaks"),
    )
    return (
        filter_measured(clean_df)
        .groupBy("plant", hour_of_day("ts").alias("hour_of_day"))
        .agg(counts.alias("counts"))
        .groupBy("plant")
        .agg(
            F.sum("counts.train_count").alias("training_rows"),
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "counts"))).alias(
                "by_hour"
            ),
        )
        .where(F.col("training_rows") > 0)
        .withColumn("hour_of_day", F.explode(F.lit(list(HOURS)).cast("array<bigint>")))
        .withColumn("counts", F.try_element_at("by_hour", F.col("hour_of_day")))
        .select("plant", "hour_of_day", "counts.*")
        .fillna(0)
    )


def fit_peak_model(counts_df: DataFrame) -> DataFrame:
    """Add peak probabilities to the output of :func:`count_peaks`, using only the training counts.

    ``probability`` is the product of the fleet's ``hour_rate``, a ``plant_factor`` and a
    ``cell_factor`` for the plant at that hour. Peaks are rare, so each factor is shrunk towards 1 by
    empirical Bayes. Lower true variance between plants, or their hours, means stronger shrinkage.
    """
    hourly_totals_df = counts_df.groupBy("hour_of_day").agg(
        F.sum("train_count").alias("rows"), F.sum("train_peaks").alias("peaks")
    )
    # Smooth with one pseudo-observation at the overall rate so hours with no rows still get a rate.
    smoothed_rate = (F.col("peaks") + F.col("overall")) / (F.col("rows") + 1)
    hourly_rates_df = with_global_aggregates(
        hourly_totals_df, overall=F.try_divide(F.sum("peaks"), F.sum("rows"))
    ).select("hour_of_day", smoothed_rate.alias("hour_rate"))
    plant_window = Window.partitionBy("plant")
    expected = F.col("train_count") * F.col("hour_rate")
    plant_hours_df = materialize(
        counts_df.join(F.broadcast(hourly_rates_df), "hour_of_day").withColumns(
            {
                "plant_peaks": F.sum("train_peaks").over(plant_window),
                "plant_expected": F.sum(expected).over(plant_window),
            }
        )
    )
    plant_hours_df = _with_shrinkage_factor(
        plant_hours_df, F.col("plant_peaks"), F.col("plant_expected"), "plant_factor"
    )
    plant_rate = F.col("hour_rate") * F.col("plant_factor")
    plant_hour_expected = F.col("train_count") * plant_rate
    plant_hours_df = _with_shrinkage_factor(
        plant_hours_df, F.col("train_peaks"), plant_hour_expected, "cell_factor"
    )
    probability = F.least(plant_rate * F.col("cell_factor"), F.lit(1.0))
    return plant_hours_df.withColumn("probability", probability).drop(
        "plant_peaks", "plant_expected"
    )


def _with_shrinkage_factor(
    df: DataFrame, observed: Column, expected: Column, output_col: str
) -> DataFrame:
    """Add the gamma-Poisson estimate of observed / expected, with a method-of-moments prior."""
    excess_variance = F.sum((observed - expected) ** 2 - observed)
    prior_variance = df.agg(
        F.try_divide(excess_variance, F.sum(expected**2))
    ).first()[0]
    prior_strength = 1 / max(prior_variance or 0, _MIN_VARIANCE)
    return df.withColumn(
        output_col, (observed + prior_strength) / (expected + prior_strength)
    )
