"""Single-pass aggregation of staged readings, shared by today's forecast and historical KPIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators import forecast, metrics
from wattledger.operators.frames import union_all
from wattledger.runtime import materialize


@dataclass(frozen=True)
class ReadingAggregates:
    """Materialized aggregates per plant and hour of day, per measurement of the latest day and,
    optionally, per plant and prior day. The aggregation runs directly after the sort by plant.
    """

    rows: DataFrame

    @classmethod
    def of(cls, staged: DataFrame, with_days: bool = False) -> ReadingAggregates:
        energy = F.col("energy")
        day = F.lit(None).cast("date")
        total_aggs = [
            F.sum(energy).alias("total_energy"),
            F.count("*").alias("row_count"),
        ]
        if with_days:
            # Emit historical rows twice: with a null day for hourly totals, with a date for daily.
            day_keys = F.when(~F.col("is_last_day"), F.array(day, F.to_date("ts")))
            day = F.explode(day_keys.otherwise(F.array(day)))
            total_aggs = metrics.total_aggregates()
        is_actual = F.col("is_last_day") & energy.isNotNull()
        grouped = staged.withColumn("day", day).groupBy(
            "plant",
            "day",
            F.when(F.col("day").isNull(), F.col("hour_of_day")).alias("hour_of_day"),
            F.when(is_actual, F.col("ts")).alias("actual_ts"),
            F.when(is_actual, energy).alias("actual"),
        )
        measured_ts = F.when(energy.isNotNull(), F.col("ts"))
        ts_aggs = F.max("ts").alias("ts"), F.max(measured_ts).alias("last_ts")
        return cls(
            materialize(
                grouped.agg(*total_aggs, F.count(energy).alias("samples"), *ts_aggs)
            )
        )

    def today_energy(self) -> DataFrame:
        """Return the latest day's actuals and remaining forecasts. Earlier gaps are not filled."""
        actuals = (
            self.rows.where(F.col("actual").isNotNull())
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "row_count")))
            .select("plant", "ts", "hour_of_day", F.col("actual").alias("energy"))
        )
        mean = F.try_divide(F.sum("total_energy"), F.sum("samples"))
        profile = (
            self.rows.where(F.col("day").isNull())
            .groupBy("plant", "hour_of_day")
            .agg(mean.alias("forecast"), F.max("last_ts").alias("last_ts"))
        )
        today = union_all(
            [actuals, forecast.forecast_remaining_from_profile(profile, self.rows)]
        )
        return today.withColumn("forecast_date", F.to_date("ts"))

    def plant_kpis(self) -> DataFrame:
        """Return row-weighted KPIs and today's expected energy for each plant with history."""
        history = metrics.historical_kpis(self.rows.where(F.col("day").isNotNull()))
        expected = forecast.expected_energy(self.today_energy())
        return history.drop("day_count").join(expected, "plant", "left")
