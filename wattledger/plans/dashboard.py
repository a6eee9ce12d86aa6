"""Publish plant dashboards from the persisted staging table and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.dashboard import build_dashboard_panels
from wattledger.operators.digest import ReadingAggregates
from wattledger.operators.frames import ordered_report
from wattledger.operators.metrics import daily_metrics
from wattledger.plans.inputs import Inputs
from wattledger.runtime import scratch_scope
from wattledger.sources.staging import STAGING_TABLE, Staging, read_staging
from wattledger.sources.warehouse import Warehouse

DASHBOARD = "analysis.plant_dashboard"


def publish_plant_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Publish each plant's KPIs, daily energy, and latest hourly energy with its forecast.

    The raw meter table is staged first, unless ``staging`` gives the path of an existing staging
    table relative to ``source``.
    """
    if staging is not None:
        return publish_from_staging(spark, f"{source}/{staging}", target)
    warehouse = Warehouse(spark, target)
    Staging(warehouse).replace(Inputs(spark, source).raw)
    return publish_from_staging(spark, warehouse.path(STAGING_TABLE), warehouse.root)


def publish_from_staging(
    spark: SparkSession, table: str, target: str | None = None
) -> DataFrame:
    """Overwrite the dashboard using only the staging table at path ``table``.

    A partially written staging table is rejected, leaving the published dashboard unchanged.
    """
    staged = read_staging(spark, table)
    warehouse = Warehouse(spark, target)
    with scratch_scope():
        aggregates = ReadingAggregates.of(staged, with_days=True)
        panels = build_dashboard_panels(
            aggregates.plant_kpis(), daily_metrics(staged), aggregates.today_energy()
        )
        return warehouse.write_table(
            ordered_report(panels, ["plant", "panel", "item"]), DASHBOARD
        )


def read_dashboard(
    spark: SparkSession, target: str, plants: Sequence[str] | None = None
) -> DataFrame:
    """Read the published dashboard, optionally filtered to ``plants``.

    The table is sorted by plant, so the filter benefits from data skipping.
    """
    df = Warehouse(spark, target).read_table(DASHBOARD)
    return df if plants is None else df.where(F.col("plant").isin(*plants))
