"""Significance tests for differences in energy production between plants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numeric import stable_mean, sum_or_zero, has_multiple_values
from wattledger.functions.tails import chi_squared_upper_tail, f_upper_tail
from wattledger.operators.series import Series
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS


def anova_base(
    clean_readings: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Run a one-way ANOVA across plants on energy strictly below the threshold.

    Returns exactly one row. The statistic and p-value are null if there are fewer than two plants
    or there is no within-plant variance.
    """
    return _compute_f_tests(
        _plant_moments(clean_readings.where(F.col("energy") < threshold), "energy"), ()
    )


def peer_group_anova(
    clean_readings: DataFrame,
    plants: DataFrame,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Compute :func:`anova_base` per area and registered type with at least two plants."""
    peer_keys = ["area", "psr_type"]
    moments = _plant_moments(
        clean_readings.where(F.col("energy") < threshold), "energy"
    )
    peer_moments = moments.join(plants.select("plant", *peer_keys).dropna(), "plant")
    return _compute_f_tests(peer_moments, peer_keys).where(F.col("group_count") >= 2)


def kruskal_peak(
    clean_readings: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Run a Kruskal-Wallis test across plants on energy strictly above the threshold.

    The tie-corrected statistic equals N - 1 times the between-plant share of the rank variance
    (Kruskal and Wallis, 1952). It is null for fewer than two plants or distinct values.
    """
    peaks = materialize(
        clean_readings.where(F.col("energy") > threshold).select("plant", "energy")
    )
    mid_rank = F.col("smaller") + (F.col("count") + 1) / 2
    ranks = (
        Series.of(peaks.groupBy("energy").count(), [], ["energy"], like=peaks)
        .earlier_sum("count", "smaller")
        .select("energy", mid_rank.alias("rank"))
    )
    dof = F.col("group_count") - 1
    statistic = (F.col("value_count") - 1) * F.try_divide("between", "total")
    return (
        _sums_of_squares(_plant_moments(peaks.join(ranks, "energy"), "rank"), ())
        .select(
            "group_count",
            "value_count",
            F.when(dof > 0, statistic).alias("h_statistic"),
        )
        .withColumn("p_value", chi_squared_upper_tail(F.col("h_statistic"), dof))
    )


def _compute_f_tests(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums_of_squares = _sums_of_squares(moments, keys)
    between_dof = F.col("group_count") - 1
    within_dof = F.col("value_count") - F.col("group_count")
    f_ratio = F.try_divide(F.col("between") * within_dof, F.col("within") * between_dof)
    f_stat = F.when(F.col("a_plant_varies"), f_ratio)
    tests = sums_of_squares.select(
        *keys, "group_count", "value_count", f_stat.alias("f_statistic")
    )
    return tests.withColumn(
        "p_value", f_upper_tail(F.col("f_statistic"), between_dof, within_dof)
    )


def _plant_moments(df: DataFrame, value_col: str) -> DataFrame:
    return materialize(
        df.groupBy("plant").agg(
            F.count("*").alias("values"),
            stable_mean(value_col).alias("mean"),
            (F.var_pop(value_col) * F.count("*")).alias("squares"),
            has_multiple_values(value_col).alias("varies"),
        )
    )


def _sums_of_squares(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose the total sum of squares into within-plant and between-plant components."""
    count, mean = F.col("values"), F.col("mean")
    grand_mean = F.when(
        has_multiple_values(mean), F.sum(count * mean) / F.sum(count)
    ).otherwise(F.min(mean))
    grand_means = moments.groupBy(*keys).agg(grand_mean.alias("centre"))
    plant_stats = (
        moments.join(materialize(grand_means), list(keys)) if keys else moments
    )
    deviation = mean - (F.col("centre") if keys else grand_means.scalar())
    return (
        plant_stats.withColumn("offset", deviation)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("group_count"),
            sum_or_zero(count).alias("value_count"),
            F.sum("squares").alias("within"),
            F.sum(count * F.col("offset") ** 2).alias("between"),
            F.bool_or("varies").alias("a_plant_varies"),
        )
        .withColumn("total", F.col("within") + F.col("between"))
    )
