"""Distribution statistics for production: histograms, ranks and quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.readings import filter_measured
from wattledger.operators.series import Series
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS

# The ranges in MWh of the base and the peak histogram, and the number of bins in each.
BANDS = {"base": (0.0, 50.0), "peak": (50.0, 851.0)}
BINS = 49

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def energy_histogram(
    cleaned: DataFrame,
    bands: Mapping[str, tuple[float, float]] = BANDS,
    num_bins: int = BINS,
) -> DataFrame:
    """Compute an energy histogram per plant and band, including empty bins.

    Bins are half-open, except that the last includes its upper edge. Values outside a band are
    not counted in it.
    """
    bin_structs = [
        F.struct(
            F.lit(band).alias("band"),
            F.lit(float(low)).alias("low"),
            F.lit((high - low) / num_bins).alias("width"),
            _bin_index(F.col("energy"), low, high, num_bins).alias("bin"),
        )
        for band, (low, high) in bands.items()
    ]
    group_keys = ("plant", "band", "low", "width")
    bin_counts = F.collect_list(
        F.when(F.col("bin").isNotNull(), F.struct("bin", "count"))
    )
    return (
        cleaned.select("plant", F.inline(F.array(*bin_structs)))
        .groupBy(*group_keys, "bin")
        .count()
        .groupBy(*group_keys)
        .agg(F.map_from_entries(bin_counts).alias("counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            "plant",
            "band",
            "bin",
            (F.col("low") + (F.col("bin") + 0.5) * F.col("width")).alias("bin_centre"),
            F.zeroifnull(F.try_element_at("counts", F.col("bin"))).alias("value_count"),
        )
    )


def distribution_summary(
    cleaned: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Return each plant's mean base energy (including negative values) and maximum energy."""
    base_energy = F.when(F.col("energy") <= threshold, F.col("energy"))
    return cleaned.groupBy("plant").agg(
        F.avg(base_energy).alias("base_mean"), F.max("energy").alias("max_energy")
    )


def rank_peaks(
    cleaned: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Rank each plant's peaks from 0 by descending energy, breaking ties by earliest timestamp."""
    peaks = cleaned.where(F.col("energy") > threshold).select(
        "plant", "ts", "energy", (-F.col("energy")).alias("descending_energy")
    )
    return (
        Series.of(materialize(peaks), ["plant"], ["descending_energy", "ts"])
        .numbered("peak_rank")
        .select("plant", "peak_rank", "ts", "energy")
    )


def approx_energy_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate the fleet's median, 90th and 99th percentile of energy per hour of day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "energy", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_measured(staged)
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    width = (high - low) / num_bins
    approx_index = F.floor((value - low) / width)
    # Floating-point division can round across a bin edge, so correct the index against the edges.
    index = (
        F.when(value < low + approx_index * width, approx_index - 1)
        .when(value >= low + (approx_index + 1) * width, approx_index + 1)
        .otherwise(approx_index)
    )
    return F.when(
        value.between(low, high), F.least(index, F.lit(num_bins - 1)).cast("int")
    )
