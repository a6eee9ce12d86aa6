"""Load, generation and cross-border exchange per market area. All inputs are raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import to_local_date, truncate_to_utc_hour
from wattledger.functions.numeric import percent, sum_or_zero
from wattledger.operators.components import connected_components
from wattledger.operators.feeds import (
    FLOW,
    GENERATION,
    LOAD,
    PRICE,
    Feed,
    get_current_values,
    deduplicate_downloads,
)
from wattledger.operators.joins import JoinSalts, as_of_join
from wattledger.settings import DEFAULTS
from wattledger.sources.schemas import TYPE_COLUMNS

# The production type codes of solar power and of the three kinds of wind power.
WIND_AND_SOLAR = ("B16", "B18", "B19", "B20")

_QUARTERS_PER_HOUR = 4
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def generation_mix(
    generation: DataFrame, labels: DataFrame, timezone: str = DEFAULTS.zone
) -> DataFrame:
    """Compute energy per area, local day and production type, with its share of the daily total."""
    daily = (
        get_current_values(generation, GENERATION)
        .groupBy("area", to_local_date("ts", timezone).alias("day"), "psr_type")
        .agg((F.sum(GENERATION.value) / _QUARTERS_PER_HOUR).alias("energy_mwh"))
    )
    daily_total = F.sum("energy_mwh").over(Window.partitionBy("area", "day"))
    return daily.join(labels, "psr_type", "left").select(
        "area",
        "day",
        "psr_type",
        "generation_type",
        "energy_mwh",
        percent("energy_mwh", daily_total).alias("share_pct"),
    )


def residual_load(
    load: DataFrame, generation: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute load minus wind and solar generation per area and hour, with that hour's price."""
    join_keys = ["area", "hour_start"]
    wind_solar = (
        _hourly_mean(
            generation.where(F.col("psr_type").isin(*WIND_AND_SOLAR)), GENERATION
        )
        .groupBy(*join_keys)
        .agg(F.sum(GENERATION.value).alias("wind_solar_mw"))
    )
    return (
        _hourly_mean(load, LOAD)
        .join(wind_solar, join_keys, "left")
        .join(_hourly_mean(prices, PRICE), join_keys, "left")
        .fillna({"wind_solar_mw": 0.0})
        .select(
            *join_keys,
            "load_mw",
            "wind_solar_mw",
            (F.col("load_mw") - F.col("wind_solar_mw")).alias("residual_mw"),
            F.col(PRICE.value).alias("price"),
        )
    )


def hourly_load(load: DataFrame) -> DataFrame:
    """Compute the sample count and the mean, min and max load per area and hour."""
    return (
        get_current_values(load, LOAD)
        .groupBy("area", truncate_to_utc_hour("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("sample_count"),
            F.avg(LOAD.value).alias("mean_mw"),
            F.min(LOAD.value).alias("min_mw"),
            F.max(LOAD.value).alias("max_mw"),
        )
    )


def load_cost(load: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each 15-minute load interval's cost at its hourly price, or null without a price."""
    hourly_prices = get_current_values(prices, PRICE).withColumnRenamed(
        "ts", "hour_start"
    )
    cost = F.col(LOAD.value) * F.col(PRICE.value) / _QUARTERS_PER_HOUR
    return (
        get_current_values(load, LOAD)
        .withColumn("hour_start", truncate_to_utc_hour("ts"))
        .join(hourly_prices, ["area", "hour_start"], "left")
        .select("area", "ts", LOAD.value, PRICE.value, cost.alias("cost_eur"))
    )


def approx_load_duration(load: DataFrame, step_pct: int = 5) -> DataFrame:
    """Approximate each area's load duration curve: the load exceeded a given share of the time."""
    quantiles = [
        1 - exceeded_pct / 100 for exceeded_pct in range(step_pct, 100, step_pct)
    ]
    return (
        get_current_values(load, LOAD)
        .groupBy("area")
        .agg(
            F.count("*").alias("sample_count"),
            F.percentile_approx(LOAD.value, quantiles, _QUANTILE_ACCURACY).alias(
                "curve"
            ),
        )
        .select("area", "sample_count", F.posexplode("curve").alias("step", "load_mw"))
        .withColumn("exceeded_pct", (F.col("step") + 1) * step_pct)
        .select("area", "exceeded_pct", "sample_count", "load_mw")
    )


def capacity_factor(
    generation: DataFrame, capacity: DataFrame, timezone: str = DEFAULTS.zone
) -> DataFrame:
    """Compute the capacity factor per area, type and local day via an as-of join to capacity."""
    type_columns = [F.col(column).alias(code) for code, column in TYPE_COLUMNS.items()]
    versions = deduplicate_downloads(capacity, ["area"]).unpivot(
        ["area", "ts"], type_columns, "psr_type", "capacity_mw"
    )
    output = F.col(GENERATION.value)
    installed = F.col("capacity_mw")
    factor = F.sum(F.when(installed > 0, output)) / F.sum(
        F.when(installed > 0, installed)
    )
    return (
        as_of_join(
            get_current_values(generation, GENERATION), versions, GENERATION.series
        )
        .groupBy(*GENERATION.series, to_local_date("ts", timezone).alias("day"))
        .agg(
            F.count("*").alias("sample_count"),
            F.avg(output).alias("mean_mw"),
            factor.alias("capacity_factor"),
        )
    )


def net_border_position(flows: DataFrame, timezone: str = DEFAULTS.zone) -> DataFrame:
    """Compute exports, imports and net exports per area and local day."""
    endpoints = get_current_values(flows, FLOW).select(
        F.posexplode(F.array("area", "to_area")).alias("end", "area"),
        to_local_date("ts", timezone).alias("day"),
        FLOW.value,
    )
    is_exporter = F.col("end") == 0
    return (
        endpoints.groupBy("area", "day")
        .agg(
            sum_or_zero(F.when(is_exporter, F.col(FLOW.value))).alias("export_mwh"),
            sum_or_zero(F.when(~is_exporter, F.col(FLOW.value))).alias("import_mwh"),
        )
        .withColumn("net_export_mwh", F.col("export_mwh") - F.col("import_mwh"))
    )


def connected_grid_regions(flows: DataFrame) -> DataFrame:
    """Map each area to its connected component of positive flows, named after its first area."""
    edges = get_current_values(flows, FLOW).where(F.col(FLOW.value) > 0)
    components = connected_components(edges, "area", "to_area").toDF("area", "region")
    areas = (
        flows.select(F.explode(F.array("area", "to_area")).alias("area"))
        .distinct()
        .join(components, "area", "left")
        .withColumn("region", F.coalesce("region", "area"))
    )
    return (
        JoinSalts.of(components, "region")
        .join(areas, components.groupBy("region").count(), ["region"], "area", "left")
        .select("area", "region", (F.zeroifnull("count") + 1).alias("region_size"))
    )


def _hourly_mean(downloads: DataFrame, feed: Feed) -> DataFrame:
    return (
        get_current_values(downloads, feed)
        .groupBy(*feed.series, truncate_to_utc_hour("ts").alias("hour_start"))
        .agg(F.avg(feed.value).alias(feed.value))
    )
