"""Correlation and regression of production against power price, temperature, demand and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import delivery_hour, to_epoch_minutes
from wattledger.functions.numeric import has_multiple_values
from wattledger.functions.tails import f_upper_tail
from wattledger.operators.feeds import LOAD, get_current_values
from wattledger.operators.frames import with_calendar_columns
from wattledger.operators.joins import JoinSalts
from wattledger.operators.readings import filter_measured
from wattledger.settings import DEFAULTS

_MIN_CORRELATION_POINTS = 3
_MIN_REGRESSION_DAYS = 4
# Above this squared correlation, price and temperature are too collinear to fit separate effects.
_COLLINEAR = 0.999999
_MINUTES_PER_DAY = 24 * 60


def plant_days(
    clean_df: DataFrame, plants: DataFrame, daily_prices: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each plant's daily ``total`` with its area price and local weather, if available."""
    grouped = filter_measured(clean_df).groupBy("plant", F.to_date("ts").alias("day"))
    return with_price_and_weather(
        grouped.agg(F.sum("energy").alias("total")), plants, daily_prices, weather
    )


def with_price_and_weather(
    days: DataFrame, plants: DataFrame, daily_prices: DataFrame, weather: DataFrame
) -> DataFrame:
    """Enrich daily plant rows with price and weather, salting skewed areas and locations.

    Both daily lookups are joined to the plants first. The potentially wide ``days`` is then joined
    on plant alone, and needs no shuffle if it is already partitioned by plant.
    """
    sources = {"area": daily_prices.select("area", "day", "price"), "location": weather}
    plant_lookup = plants.select("plant", *sources)
    for key, daily_df in sources.items():
        lookup_df = _build_daily_lookup(daily_df, key)
        plant_lookup = JoinSalts.of(plants, key).join(
            plant_lookup, lookup_df, [key], "plant", "left"
        )
    days = days.join(plant_lookup, "plant", "left")
    for key in sources:
        day_values = F.try_element_at(f"_{key}_calendar", "day")
        days = days.select("*", F.inline_outer(day_values)).drop(f"_{key}_calendar")
    return days


def _build_daily_lookup(daily_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with a map from each day to an array of that day's records."""
    value_struct = F.struct(*daily_df.drop(key, "day").columns)
    rows_by_day = F.map_from_entries(F.collect_list(F.struct("day", "rows")))
    return (
        daily_df.dropna(subset=[key, "day"])
        .groupBy(key, "day")
        .agg(F.collect_list(value_struct).alias("rows"))
        .groupBy(key)
        .agg(rows_by_day.alias(f"_{key}_calendar"))
    )


def price_temperature_correlation(days: DataFrame) -> DataFrame:
    """Correlate each plant's totals with price, temperature and lagged temperature."""
    return days.groupBy("plant").agg(
        F.count("*").alias("day_count"),
        *(
            _correlation("total", name).alias(f"corr_{name}")
            for name in ("price", "tavg", "tavg_lag2")
        ),
    )


def price_temperature_regression(days: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily totals on price and temperature for each plant.

    The normal equations are solved from each plant's covariances, so the fit is one aggregation.
    """
    moments_df = (
        days.dropna(subset=["price", "tavg"])
        .groupBy("plant")
        .agg(
            F.count("*").alias("day_count"),
            (has_multiple_values("price") & has_multiple_values("tavg")).alias(
                "inputs_vary"
            ),
            *(F.avg(name).alias(name) for name in ("total", "price", "tavg")),
            F.var_pop("total").alias("yy"),
            F.var_pop("price").alias("pp"),
            F.var_pop("tavg").alias("tt"),
            F.covar_pop("price", "tavg").alias("pt"),
            F.covar_pop("price", "total").alias("py"),
            F.covar_pop("tavg", "total").alias("ty"),
        )
        .where(F.col("day_count") >= _MIN_REGRESSION_DAYS)
    )
    yy, pp, tt, pt, py, ty = map(F.col, ("yy", "pp", "tt", "pt", "py", "ty"))
    is_solvable = F.col("inputs_vary") & (pt * pt <= _COLLINEAR * pp * tt)
    determinant = F.when(is_solvable, pp * tt - pt * pt)
    price_slope = F.try_divide(py * tt - ty * pt, determinant)
    tavg_slope = F.try_divide(ty * pp - py * pt, determinant)
    intercept = (
        F.col("total") - price_slope * F.col("price") - tavg_slope * F.col("tavg")
    )
    return moments_df.select(
        "plant",
        "day_count",
        intercept.alias("intercept"),
        price_slope.alias("price_slope"),
        tavg_slope.alias("tavg_slope"),
        F.try_divide(price_slope * py + tavg_slope * ty, yy).alias("r_squared"),
    )


def complete_day_totals(repaired_df: DataFrame) -> DataFrame:
    """Return each plant's ``total`` for delivery days fully covered by its repaired readings.

    Excludes days that start or end in a gap, and days on which the meter was replaced. If a meter
    is not read on the hour, the total is scaled from the covered duration to 24 hours.
    """
    duration = F.col("closed") - F.lag("closed").over(
        Window.partitionBy("plant").orderBy("day")
    )
    return (
        repaired_df.where(F.col("repaired_reading").isNotNull())
        .groupBy("plant", F.to_date(delivery_hour("ts")).alias("day"))
        .agg(
            F.sum("energy").alias("energy"),
            F.count_if(F.col("repair") == "replaced").alias("replacements"),
            F.hour(delivery_hour(F.max("ts"))).alias("last_hour"),
            to_epoch_minutes(F.max("ts")).alias("closed"),
        )
        .withColumn("share", duration / _MINUTES_PER_DAY)
        .where((F.col("replacements") == 0) & (F.col("last_hour") == 23))
        .where(F.abs(F.col("share") - 1) < 59.5 / _MINUTES_PER_DAY)
        # Round so that floating-point error in large counters is not mistaken for real variation.
        .select(
            "plant", "day", F.round(F.col("energy") / F.col("share"), 6).alias("total")
        )
    )


def production_trend(totals_df: DataFrame) -> DataFrame:
    """Fit a linear trend to each plant's daily totals, in MWh per day, with a two-sided p-value.

    The test assumes independent days, so it overstates significance for autocorrelated output.
    """
    corr_squared = _correlation("total", "day_number") ** 2
    fits_df = (
        totals_df.withColumn("day_number", F.unix_date("day"))
        .groupBy("plant")
        .agg(
            F.count("*").alias("day_count"),
            F.regr_slope("total", "day_number").alias("slope"),
            F.when(corr_squared > 1, 1.0).otherwise(corr_squared).alias("r_squared"),
        )
    )
    r_squared = F.col("r_squared")
    dof = F.col("day_count") - 2
    f_statistic = F.when(r_squared < 1, F.try_divide(r_squared * dof, 1 - r_squared))
    p_value = F.when(r_squared >= 1, 0.0).otherwise(
        f_upper_tail(f_statistic, F.lit(1), dof)
    )
    return fits_df.withColumn("p_value", p_value)


def peak_demand_alignment(
    clean_df: DataFrame,
    plants: DataFrame,
    load_feed_df: DataFrame,
    threshold: float = DEFAULTS.peak_threshold,
    timezone: str = DEFAULTS.zone,
) -> DataFrame:
    """Correlate the plants' peak rate with mean demand across hours of the day, per area.

    Both are grouped by delivery hour, not by the hour of the reading that ends the interval.
    """
    demand_df = (
        with_calendar_columns(get_current_values(load_feed_df, LOAD), timezone)
        .groupBy("area", "hour_of_day")
        .agg(F.avg(LOAD.value).alias("demand"))
    )
    return (
        with_calendar_columns(
            filter_measured(clean_df).withColumn("ts", delivery_hour("ts"))
        )
        .groupBy("plant", "hour_of_day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("energy") > threshold).alias("peaks"),
        )
        .join(plants.select("plant", "area"), "plant")
        .groupBy("area", "hour_of_day")
        .agg(
            F.sum("peaks").alias("peaks"),
            (F.sum("peaks") / F.sum("rows")).alias("peak_rate"),
        )
        .join(demand_df, ["area", "hour_of_day"])
        .groupBy("area")
        .agg(
            F.count("*").alias("hour_count"),
            F.sum("peaks").alias("peak_count"),
            _correlation("peak_rate", "demand").alias("corr_demand"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r over rows with non-null ``y``; null for too few points or a constant."""
    paired_x = F.when(F.col(y).isNotNull(), F.col(x))
    is_defined = (
        (F.count(y) >= _MIN_CORRELATION_POINTS)
        & has_multiple_values(paired_x)
        & has_multiple_values(y)
    )
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(y)
    return F.when(is_defined, F.try_divide(F.covar_pop(paired_x, y), stddev_product))
