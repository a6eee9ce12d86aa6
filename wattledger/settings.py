"""Job configuration: thresholds, date ranges and locations."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.wattledger."


@dataclass(frozen=True)
class Settings:
    """Job settings, each overridable through the Spark config key ``spark.wattledger.<field>``.

    Attributes:
        peak_threshold: Energy above this many MWh between two readings is a peak.
        report_start: Reports cover readings after this wall-clock time.
        deviation_end: The deviation job covers readings before this wall-clock time.
        study_end: The fleet study covers readings before this wall-clock time.
        first_test_day: First day of the test set. Models are trained on earlier days.
        first_price_day, last_price_day: Local date range of the prices used in the fleet study.
        first_weather_day, last_weather_day: Date range of the temperatures used in the fleet study.
        as_of: Default end timestamp of the weekly exports.
        feed_time_header: Name of the time column in exported feed files.
        zone: Time zone of the meters' wall-clock times and the markets' local dates.
        home_area, home_location: Reference market area and weather location for the fleet.
        min_slice_rows: Minimum number of rows per slice when splitting an ordered series.
        max_broadcast_bytes: Broadcast size limit for tables that grow with the data.
        table_buckets: Number of buckets in a new live table keyed by plant. A batch rewrites the
            buckets containing its plants, so use more for a large fleet with small batches.
        register_tables: Whether to register namespaces and replaced tables in the session catalog.
    """

    peak_threshold: float = 50.0
    report_start: str = "2024-01-01 00:00:00"
    deviation_end: str = "2024-02-11 01:00:00"
    study_end: str = "2024-02-11 00:00:00"
    first_test_day: str = "2024-02-04"
    first_price_day: str = "2024-01-01"
    last_price_day: str = "2024-02-09"
    first_weather_day: str = "2023-12-30"
    last_weather_day: str = "2024-02-10"
    as_of: str = "2024-02-11 15:00:00+00:00"
    feed_time_header: str = "ts"
    zone: str = "Europe/Berlin"
    home_area: str = "CENTRAL"
    home_location: str = "WX-CENTRAL"
    min_slice_rows: int = 131_072
    max_broadcast_bytes: int = 16 << 20
    table_buckets: int = 16
    register_tables: bool = False

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Return the default settings with any session config overrides applied."""
        overrides = {}
        for field in fields(cls):
            value = spark.conf.get(CONF_PREFIX + field.name, None)
            if value is not None:
                field_type = type(field.default)
                overrides[field.name] = (
                    value.lower() == "true" if field_type is bool else field_type(value)
                )
        return cls(**overrides)


DEFAULTS = Settings()
