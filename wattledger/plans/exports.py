"""Queries that return market feeds in their export schema, and jobs that write them as CSV.

The weekly jobs cover the seven days before ``as_of``, an ISO timestamp with offset or ``now``. They
write to ``<target>/feeds/<feed>`` and return the data read back from that path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.clock import resolve_now
from wattledger.operators import feeds, frames
from wattledger.operators.feeds import FLOW, GENERATION, LOAD, PRICE, UNIT, Feed
from wattledger.plans.inputs import Inputs
from wattledger.runtime import run_concurrently
from wattledger.sources.feed_csv import read_feed, write_feed_csv
from wattledger.sources.warehouse import Warehouse


class _FeedExporter:
    """A single export run. Each public method writes a feed and returns a scan of its files."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        as_of: str | None = None,
    ) -> None:
        self._inputs = Inputs(spark, source)
        self._warehouse = Warehouse(spark, target)
        self._as_of = resolve_now(as_of or self._inputs.settings.as_of)

    def prices(self) -> DataFrame:
        return self._write("prices", self._week_of(PRICE), feeds.price_feed)

    def load(self) -> DataFrame:
        return self._write("load", self._week_of(LOAD), feeds.load_feed)

    def load_history(self) -> DataFrame:
        return self._write("load_history", self._inputs.feed(LOAD), feeds.load_feed)

    def flows(self) -> DataFrame:
        return self._write("flows", self._week_of(FLOW), feeds.crossborder_feed)

    def units(self) -> DataFrame:
        return self._write(
            "unit_generation", self._week_of(UNIT), feeds.unit_generation_feed
        )

    def all_types(self) -> DataFrame:
        downloads = self._week_of(GENERATION)
        return self._write(
            "all_type_generation", downloads, feeds.all_type_generation_feed
        )

    def generation(self) -> DataFrame:
        def add_labels(downloads: DataFrame) -> DataFrame:
            labels = self._inputs.table("production_types")
            return feeds.with_file_label(feeds.generation_feed(downloads, labels))

        return self._write(
            "generation", self._week_of(GENERATION), add_labels, GENERATION.series
        )

    def capacity(self) -> DataFrame:
        get_capacity_as_of = partial(feeds.capacity_feed, as_of=self._as_of)
        return self._write(
            "capacity", self._inputs.table("installed_capacity"), get_capacity_as_of
        )

    def _week_of(self, feed: Feed) -> DataFrame:
        return frames.filter_trailing_window(self._inputs.feed(feed), self._as_of)

    def _write(
        self,
        name: str,
        downloads: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        by: Sequence[str] = ("area",),
    ) -> DataFrame:
        df = transform(downloads)
        path = self._warehouse.path(f"feeds.{name}")
        header = self._inputs.settings.feed_time_header
        write_feed_csv(
            df, path, by, self._inputs.zone, like=downloads, time_header=header
        )
        return read_feed(df.sparkSession, path, df.schema, by, time_header=header)


def market_feed_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of every feed, and summarise each series from the written files."""
    exporter = _FeedExporter(spark, source, target, as_of)
    feed_jobs = {
        GENERATION: exporter.generation,
        PRICE: exporter.prices,
        LOAD: exporter.load,
        FLOW: exporter.flows,
        UNIT: exporter.units,
    }
    exported = run_concurrently(
        spark, *feed_jobs.values(), exporter.all_types, exporter.capacity
    )
    return feeds.summarise_feeds(dict(zip(feed_jobs, exported)))


def load_feed_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the full load history per area in local time, preserving every timestamp."""
    exported = _FeedExporter(spark, source, target).load_history()
    return exported.select("area", "ts", "local_time", "load_mw")


def generation_feed_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of generation per area and production type, with the type's label."""
    exported = _FeedExporter(spark, source, target, as_of).generation()
    return exported.select(
        "area", "psr_type", "ts", "generation_mw", "generation_type", "file_label"
    )


def capacity_feed_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export each area's installed capacity effective at ``as_of``."""
    return _FeedExporter(spark, source, target, as_of).capacity().drop("local_time")


def unit_generation_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of generation per plant, tagged with document and process type."""
    exported = _FeedExporter(spark, source, target, as_of).units().drop("local_time")
    tag_cols = ["area", "document_type", "process_type"]
    return exported.select(*exported.drop(*tag_cols).columns, *tag_cols)


def all_type_generation_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of generation per area, with one column for each production type."""
    return _FeedExporter(spark, source, target, as_of).all_types().drop("local_time")


def price_feed_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of day-ahead prices per area."""
    return _FeedExporter(spark, source, target, as_of).prices()


def border_flow_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Export the last week of cross-border flows per sending area."""
    return _FeedExporter(spark, source, target, as_of).flows()


def price_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the full price history, keeping the latest download of each record."""
    return feeds.price_feed(Inputs(spark, source).feed(PRICE))


def load_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the full load history, keeping the latest download of each record."""
    return feeds.load_feed(Inputs(spark, source).feed(LOAD))


def generation_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the full generation history per labelled production type from the latest downloads."""
    inputs = Inputs(spark, source)
    return feeds.generation_feed(
        inputs.feed(GENERATION), inputs.table("production_types")
    )


def crossborder_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the full cross-border flow history, keeping the latest download of each record."""
    return feeds.crossborder_feed(Inputs(spark, source).feed(FLOW))


def control_area_generation_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return the full history of tagged generation per plant from the latest downloads."""
    return feeds.unit_generation_feed(Inputs(spark, source).feed(UNIT))


def capacity_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return each area's installed capacity effective at the configured ``as_of`` time."""
    inputs = Inputs(spark, source)
    return feeds.capacity_feed(
        inputs.table("installed_capacity"), inputs.settings.as_of
    )


def trailing_window(spark: SparkSession, source: str) -> DataFrame:
    """Return the load records that the next weekly export would write."""
    inputs = Inputs(spark, source)
    return frames.filter_trailing_window(
        feeds.load_feed(inputs.feed(LOAD)), inputs.settings.as_of
    )


def feed_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, range and mean of each market series over its full history."""
    inputs = Inputs(spark, source)
    return feeds.summarise_feeds(
        {
            feed: feeds.deduplicate_downloads(inputs.feed(feed), feed.series)
            for feed in (GENERATION, PRICE, LOAD, FLOW, UNIT)
        }
    )
