"""Combine the plant dashboard reports into one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.frames import union_all

KPI_ITEMS = ["avg_base", "avg_peak", "pct_peak", "pct_decreasing", "expected_energy"]


def build_dashboard_panels(
    kpis_df: DataFrame, daily_df: DataFrame, today_df: DataFrame
) -> DataFrame:
    """Return one ``value`` per plant, ``panel`` and ``item``.

    The ``kpi`` panel holds the KPIs and ``day`` holds daily energy; both retain nulls. The
    ``actual`` and ``forecast`` panels hold the hours of the latest day with non-null energy.
    """
    kpi_panel_df = kpis_df.unpivot("plant", KPI_ITEMS, "item", "value").withColumn(
        "panel", F.lit("kpi")
    )
    daily_panel_df = daily_df.select(
        "plant",
        F.lit("day").alias("panel"),
        F.col("day").cast("string").alias("item"),
        F.col("total_energy").alias("value"),
    )
    hourly_panels_df = (
        today_df.withColumnRenamed("energy", "actual")
        .unpivot(["plant", "hour_of_day"], ["actual", "forecast"], "panel", "value")
        .where(F.col("value").isNotNull())
        .groupBy("plant", "panel", F.format_string("%02d", "hour_of_day").alias("item"))
        .agg(F.sum("value").alias("value"))
    )
    return union_all([daily_panel_df, kpi_panel_df, hourly_panels_df])
