"""Input tables of a source directory and the derived DataFrames shared across queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import to_local_date
from wattledger.operators import readings
from wattledger.operators.digest import ReadingAggregates
from wattledger.operators.feeds import PRICE, Feed
from wattledger.runtime import materialize, run_concurrently
from wattledger.settings import Settings
from wattledger.sources.meter_csv import RAW_READINGS_TABLE
from wattledger.sources.staging import Staging, read_staging
from wattledger.sources.tables import has_input, read_input, read_weather
from wattledger.sources.warehouse import Warehouse


class Inputs:
    """Lazily builds each input DataFrame using the session's settings.

    ``staging`` is an optional path to a staging table, relative to ``source``. If set, staged
    readings are always read from it, regardless of what else the source contains.
    """

    def __init__(
        self, spark: SparkSession, source: str, staging: str | None = None
    ) -> None:
        self.spark = spark
        self.source = source
        self._given_staging = staging
        self.settings = Settings.of(spark)
        self.threshold = self.settings.peak_threshold
        self.zone = self.settings.zone

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source, name)

    def feed(self, feed: Feed) -> DataFrame:
        """Read all downloads of a market feed."""
        return self.table(feed.table)

    @cached_property
    def plants(self) -> DataFrame:
        return self.table("plants")

    @cached_property
    def raw(self) -> DataFrame:
        """The raw meter table, falling back to the loaded CSV rows if the source is a warehouse."""
        if not has_input(self.spark, self.source, "meter_readings"):
            warehouse = Warehouse(self.spark, self.source)
            if warehouse.has_table(RAW_READINGS_TABLE):
                return warehouse.read_table(RAW_READINGS_TABLE)
        return self.table("meter_readings")

    @cached_property
    def readings(self) -> DataFrame:
        """All raw meter rows with parsed timestamps."""
        return readings.parse_timestamps(self.raw)

    @cached_property
    def placed(self) -> DataFrame:
        """The meter rows that have a plant and a valid timestamp."""
        return readings.placed_readings(self.readings).select(*readings.READING_COLUMNS)

    @cached_property
    def deltas(self) -> DataFrame:
        return readings.compute_raw_deltas(self.readings)

    @cached_property
    def staging(self) -> Staging | None:
        """The stored staging table, if the source is a warehouse and the table is up to date."""
        if has_input(self.spark, self.source, "meter_readings"):
            return None
        staging = Staging(Warehouse(self.spark, self.source))
        return staging if staging.is_current() else None

    @cached_property
    def staged(self) -> DataFrame:
        """The staged readings used to build the report tables."""
        if self._given_staging:
            return read_staging(self.spark, f"{self.source}/{self._given_staging}")
        return self.staging.read() if self.staging else self.stage(self.deltas)

    def digest(self, with_days: bool = False) -> ReadingAggregates:
        """Aggregate the staged readings, querying the latest date while the sort is planned."""
        if self._given_staging or self.staging:
            return ReadingAggregates.of(self.staged, with_days)
        max_date_df = self.placed.agg(F.to_date(F.max("ts")).cast("string"))
        deltas, (last_day,) = run_concurrently(
            self.spark, lambda: self.deltas, max_date_df.first
        )
        return ReadingAggregates.of(
            self.stage(deltas, F.lit(last_day).cast("date")), with_days
        )

    @cached_property
    def last_day_deltas(self) -> DataFrame:
        """Raw deltas that are complete for the latest day only."""
        return readings.compute_raw_deltas(
            materialize(readings.get_last_day_readings(self.readings))
        )

    def stage(self, deltas: DataFrame, last_day: Column | None = None) -> DataFrame:
        start = self.settings.report_start
        return readings.staged_readings(deltas, start, self.threshold, last_day)

    @cached_property
    def clean(self) -> DataFrame:
        """Bridged deltas for the study period, used as input to the fleet study."""
        return readings.compute_bridged_deltas(self.readings, self.settings.study_end)

    @cached_property
    def home_prices(self) -> DataFrame:
        """The home market's price downloads for the fleet study period."""
        settings = self.settings
        in_range = to_local_date("ts", self.zone).between(
            settings.first_price_day, settings.last_price_day
        )
        return self.feed(PRICE).where((F.col("area") == settings.home_area) & in_range)

    def study_weather(self, location: str | None = None) -> DataFrame:
        """Read temperatures for the fleet study period, optionally filtered by location."""
        date_range = self.settings.first_weather_day, self.settings.last_weather_day
        return read_weather(self.spark, self.source, location, *date_range)
