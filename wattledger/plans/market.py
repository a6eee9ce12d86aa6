"""Power market queries: prices, load, generation and cross-border flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import feeds, grid, prices, reconcile
from wattledger.operators.feeds import FLOW, GENERATION, LOAD, PRICE, UNIT
from wattledger.operators.frames import union_all
from wattledger.plans.inputs import Inputs


def price_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's mean day-ahead price by local hour of day."""
    inputs = Inputs(spark, source)
    return prices.price_by_hour(inputs.feed(PRICE), inputs.zone)


def price_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's mean day-ahead price and price range per local day."""
    inputs = Inputs(spark, source)
    return prices.price_by_day(inputs.feed(PRICE), inputs.zone)


def negative_price_spells(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of consecutive negative prices, during which producers pay to generate."""
    return prices.negative_price_spells(Inputs(spark, source).feed(PRICE))


def plant_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plant's daily revenue from its production and its area's hourly prices."""
    inputs = Inputs(spark, source)
    return prices.plant_revenue(
        inputs.staged, inputs.plants, inputs.feed(PRICE), inputs.zone
    )


def generation_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's daily generation and share by production type."""
    inputs = Inputs(spark, source)
    production_types = inputs.table("production_types")
    return grid.generation_mix(inputs.feed(GENERATION), production_types, inputs.zone)


def residual_load(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's hourly load net of wind and solar generation, joined with the price."""
    inputs = Inputs(spark, source)
    return grid.residual_load(
        inputs.feed(LOAD), inputs.feed(GENERATION), inputs.feed(PRICE)
    )


def capacity_factor(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of installed capacity used per production type, area and day."""
    inputs = Inputs(spark, source)
    capacity = inputs.table("installed_capacity")
    return grid.capacity_factor(inputs.feed(GENERATION), capacity, inputs.zone)


def approx_load_duration(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's approximate load duration curve."""
    return grid.approx_load_duration(Inputs(spark, source).feed(LOAD))


def net_border_position(spark: SparkSession, source: str) -> DataFrame:
    """Compute each area's daily exports, imports and net position."""
    inputs = Inputs(spark, source)
    return grid.net_border_position(inputs.feed(FLOW), inputs.zone)


def connected_grid_regions(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of areas that exchange power directly or indirectly."""
    return grid.connected_grid_regions(Inputs(spark, source).feed(FLOW))


def feed_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the generation, load and price series that need a backfill."""
    inputs = Inputs(spark, source)
    gaps = union_all(
        feeds.feed_gaps(inputs.feed(feed), feed) for feed in (GENERATION, LOAD, PRICE)
    )
    return gaps.fillna({"psr_type": ""})


def meter_unit_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each plant's metered energy with the values published by the grid operator."""
    inputs = Inputs(spark, source)
    return reconcile.meter_unit_reconciliation(
        inputs.staged, inputs.feed(UNIT), inputs.zone
    )
