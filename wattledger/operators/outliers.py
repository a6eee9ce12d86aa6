"""Per-plant outlier detection, for anomalies that a single fixed threshold would miss.

``like`` is an optional, cheaper DataFrame with the same plants, used to detect skewed plants.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.readings import filter_measured
from wattledger.operators.series import Series, apply_with_skew_split
from wattledger.runtime import materialize

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_MAD_TO_SIGMA = 0.6745
_SCORE_LIMIT = 3.5

_PLANT_HOUR = ["plant", "hour_of_day"]


def hourly_outliers(
    staged_df: DataFrame, threshold: float = _SCORE_LIMIT, like: DataFrame | None = None
) -> DataFrame:
    """Return rows whose absolute modified z-score exceeds ``threshold``.

    Scores use the exact median and median absolute deviation (MAD) per plant and hour of day.
    Groups with a MAD of 0 have no defined score and produce no rows.
    """
    measured_df = filter_measured(staged_df).select(*_PLANT_HOUR, "ts", "energy")
    score = F.try_divide(_MAD_TO_SIGMA * _deviation(), "mad")
    return (
        apply_with_skew_split(
            measured_df, "plant", _medians_with_windows, _medians_from_counts, like
        )
        .select("plant", "ts", "energy", "median_energy", "mad", score.alias("score"))
        .where(F.abs("score") > threshold)
    )


def clipped_base_load(
    staged_df: DataFrame,
    sigmas: float = 3.0,
    passes: int = 10,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute each plant's base load and peak threshold using sigma clipping.

    Each pass removes values more than ``sigmas`` population standard deviations from the mean of
    the remaining values. A non-skewed plant runs all passes within one task; a skewed plant is too
    large for that and is aggregated across the cluster once per pass.
    """
    clip_regular = partial(_clip_with_windows, sigmas=sigmas, passes=passes)
    clip_skewed = partial(_clip_by_aggregation, sigmas=sigmas, passes=passes)
    clipped_df = apply_with_skew_split(
        filter_measured(staged_df).select("plant", "energy"),
        "plant",
        clip_regular,
        clip_skewed,
        like,
    )
    return clipped_df.withColumn(
        "peak_threshold", F.col("base_load") + sigmas * F.col("base_sd")
    )


def _deviation() -> Column:
    return F.col("energy") - F.col("median_energy")


def _medians_with_windows(rows: DataFrame) -> DataFrame:
    plant_hour_window = Window.partitionBy(*_PLANT_HOUR)
    with_median_df = rows.withColumn(
        "median_energy", F.median("energy").over(plant_hour_window)
    )
    return with_median_df.withColumn(
        "mad", F.median(F.abs(_deviation())).over(plant_hour_window)
    )


def _medians_from_counts(rows: DataFrame) -> DataFrame:
    """Add the exact median and MAD for skewed plants, computed from value counts.

    The number of skewed plants is bounded, so their medians (24 per plant) are safe to broadcast.
    """
    for output_col, value_expr in (
        ("median_energy", F.col("energy")),
        ("mad", F.abs(_deviation())),
    ):
        counts_df = materialize(
            rows.groupBy(*_PLANT_HOUR, value_expr.alias("value")).count()
        )
        # The one or two middle values are those whose cumulative count range includes the midpoint.
        midpoint = F.col("size") / 2
        medians_df = (
            Series.of(counts_df, _PLANT_HOUR, ["value"])
            .earlier_sum("count", "smaller")
            .total("count", "size")
            .where(
                midpoint.between(F.col("smaller"), F.col("smaller") + F.col("count"))
            )
            .rows.groupBy(*_PLANT_HOUR)
            .agg(F.avg("value").alias(output_col))
        )
        rows = rows.join(F.broadcast(materialize(medians_df)), _PLANT_HOUR)
    return rows


def _clip_with_windows(values: DataFrame, sigmas: float, passes: int) -> DataFrame:
    plant_window = Window.partitionBy("plant")
    moments = {
        "base_load": F.avg("energy").over(plant_window),
        "base_sd": F.stddev_pop("energy").over(plant_window),
    }
    retained_energy = F.when(_is_within_sigmas(sigmas), F.col("energy"))
    for _ in range(passes):
        values = values.withColumns(moments).select(
            "plant", retained_energy.alias("energy")
        )
    return values.groupBy("plant").agg(*_clipping_aggregates(F.col("energy")))


def _clip_by_aggregation(values: DataFrame, sigmas: float, passes: int) -> DataFrame:
    """Apply sigma clipping to skewed plants with a distributed aggregation on each pass.

    The number of skewed plants is bounded, so their summaries are safe to broadcast.
    """

    def summarize(
        rows: DataFrame, retained_energy: Column
    ) -> tuple[DataFrame, int | None]:
        bounds = F.min(retained_energy).alias("lowest"), F.max(retained_energy).alias(
            "highest"
        )
        stats_df = materialize(
            rows.groupBy("plant").agg(*_clipping_aggregates(retained_energy), *bounds)
        )
        return stats_df, stats_df.agg(F.sum("kept_count")).first()[0]

    # Clipping only trims the tails, so the min and max are enough to identify the retained values.
    is_within_bounds = F.col("energy").between(F.col("lowest"), F.col("highest"))
    is_retained = is_within_bounds & _is_within_sigmas(sigmas)
    summary_df, retained_count = summarize(values, F.col("energy"))
    for _ in range(passes):
        previous_count = retained_count
        joined_df = values.join(F.broadcast(summary_df), "plant")
        summary_df, retained_count = summarize(
            joined_df, F.when(is_retained, F.col("energy"))
        )
        if retained_count == previous_count:
            break
    return summary_df.drop("lowest", "highest")


def _is_within_sigmas(sigmas: float) -> Column:
    mean = F.col("base_load")
    stddev = F.col("base_sd")
    # The mean of identical values can have a rounding error, which must not cause all to be clipped.
    return (stddev == 0) | (F.abs(F.col("energy") - mean) <= sigmas * stddev)


def _clipping_aggregates(retained_energy: Column) -> list[Column]:
    return [
        F.count("*").alias("value_count"),
        F.count(retained_energy).alias("kept_count"),
        F.avg(retained_energy).alias("base_load"),
        F.stddev_pop(retained_energy).alias("base_sd"),
    ]
