"""Reconcile generation data across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import truncate_to_hour, local_time
from wattledger.operators.feeds import GENERATION, UNIT, get_current_values
from wattledger.operators.prices import delivered_energy
from wattledger.settings import DEFAULTS


def meter_unit_reconciliation(
    staged_df: DataFrame, unit_feed_df: DataFrame, timezone: str = DEFAULTS.zone
) -> DataFrame:
    """Compare each plant's metered and published energy over the hours present in both sources."""
    published_df = (
        get_current_values(unit_feed_df, UNIT)
        .groupBy("plant", truncate_to_hour(local_time("ts", timezone)).alias("hour"))
        .agg(F.avg(UNIT.value).alias("published"))
    )
    return (
        delivered_energy(staged_df)
        .join(published_df, ["plant", "hour"])
        .groupBy("plant")
        .agg(
            F.count("*").alias("matched_hours"),
            F.sum("energy").alias("metered_mwh"),
            F.sum("published").alias("published_mwh"),
            F.avg(F.abs(F.col("energy") - F.col("published"))).alias("mean_abs_diff"),
        )
    )


def reconcile_documents_with_feed(
    points_df: DataFrame, generation_feed_df: DataFrame
) -> DataFrame:
    """Count document points that are equal, different or missing in the feed, per area and type."""
    feed_value = F.col(GENERATION.value)
    document_value = F.col("quantity")
    current_df = get_current_values(generation_feed_df, GENERATION)
    return (
        points_df.join(current_df, [*GENERATION.series, "ts"], "left")
        .groupBy(*GENERATION.series)
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(document_value == feed_value).alias("equal_count"),
            F.count_if(document_value != feed_value).alias("differing_count"),
            F.count_if(feed_value.isNull()).alias("missing_count"),
            F.max(F.abs(document_value - feed_value)).alias("max_abs_diff"),
        )
    )
