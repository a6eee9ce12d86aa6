"""Market feeds: deduplicate overlapping downloads and format them for export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import instant
from wattledger.functions.numeric import finite_or_null
from wattledger.operators.frames import union_all
from wattledger.operators.series import Series
from wattledger.sources.schemas import TYPE_COLUMNS

# Market codes for the per-unit generation document type and the realised process type.
PER_UNIT_DOCUMENT = "A73"
REALISED_PROCESS = "A16"


@dataclass(frozen=True)
class Feed:
    """A feed definition: source table, series key columns, main value column and interval."""

    name: str
    table: str
    series: tuple[str, ...]
    value: str
    step_minutes: int


PRICE = Feed("price", "day_ahead_prices", ("area",), "price_eur_mwh", 60)
LOAD = Feed("load", "grid_load", ("area",), "load_mw", 15)
GENERATION = Feed(
    "generation", "area_generation", ("area", "psr_type"), "generation_mw", 15
)
FLOW = Feed("flow", "border_flows", ("area", "to_area"), "flow_mw", 60)
UNIT = Feed("unit", "unit_generation", ("plant",), "generation_mw", 60)


def deduplicate_downloads(
    downloads: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return the most recently fetched row per series and ``ts``, with all its value columns.

    Non-finite numbers become null. Nulls are never filled from an older download.
    """
    return _top_row_per_key(downloads, [*series_keys, "ts"], F.col("fetched_at"))


def get_current_values(downloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest value per series and ``ts``, omitting those that are null or non-finite."""
    projected = downloads.select(*feed.series, "ts", feed.value, "fetched_at")
    return deduplicate_downloads(projected, feed.series).where(
        F.col(feed.value).isNotNull()
    )


def price_feed(downloads: DataFrame) -> DataFrame:
    """Return deduplicated day-ahead prices for export."""
    return deduplicate_downloads(downloads, PRICE.series).select(
        "ts", PRICE.value, "area"
    )


def load_feed(downloads: DataFrame) -> DataFrame:
    """Return deduplicated grid load for export."""
    return deduplicate_downloads(downloads, LOAD.series).select(
        "ts", LOAD.value, "area"
    )


def crossborder_feed(downloads: DataFrame) -> DataFrame:
    """Return deduplicated cross-border flows for export, keeping all value columns."""
    return deduplicate_downloads(downloads, FLOW.series)


def generation_feed(downloads: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated generation to production type labels, dropping unmatched codes."""
    return (
        deduplicate_downloads(downloads, GENERATION.series)
        .join(labels, "psr_type")
        .select("ts", GENERATION.value, "area", "generation_type", "psr_type")
    )


def with_file_label(generation: DataFrame) -> DataFrame:
    """Add the production type label in snake case for use in file names."""
    return generation.withColumn(
        "file_label", F.lower(F.translate("generation_type", " ", "_"))
    )


def capacity_feed(downloads: DataFrame, as_of: str) -> DataFrame:
    """Return each area's latest capacity row strictly before ``as_of``, with all value columns."""
    prior_versions = downloads.where(F.col("ts") < instant(as_of))
    return _top_row_per_key(prior_versions, ["area"], F.struct("ts", "fetched_at"))


def control_area_generation_feed(
    generation: DataFrame,
    document_type: str = PER_UNIT_DOCUMENT,
    process_type: str = REALISED_PROCESS,
) -> DataFrame:
    """Add document and process type columns to per-unit or all-type generation."""
    return generation.withColumns(
        {"document_type": F.lit(document_type), "process_type": F.lit(process_type)}
    )


def unit_generation_feed(downloads: DataFrame) -> DataFrame:
    """Return generation per plant with all value columns, plus document and process type."""
    return control_area_generation_feed(deduplicate_downloads(downloads, UNIT.series))


def all_type_generation_feed(downloads: DataFrame) -> DataFrame:
    """Pivot generation by production type per area and ``ts``, adding document and process type."""
    psr_type = F.col("psr_type")
    latest_per_type = [
        finite_or_null(
            F.max_by(GENERATION.value, F.when(psr_type == code, F.col("fetched_at")))
        ).alias(column)
        for code, column in TYPE_COLUMNS.items()
    ]
    pivoted = (
        downloads.where(psr_type.isin(*TYPE_COLUMNS))
        .groupBy("area", "ts")
        .agg(*latest_per_type)
    )
    return control_area_generation_feed(pivoted)


def summarise_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute each series' count, min, max and mean. ``series`` identifies it within its area."""

    def build_series_label(feed: Feed) -> Column:
        return F.concat_ws("/", *(column for column in feed.series if column != "area"))

    values = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            "area",
            build_series_label(feed).alias("series"),
            F.col(feed.value).alias("value"),
        )
        for feed, df in feeds.items()
    )
    return values.groupBy("feed", "area", "series").agg(
        F.count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def feed_gaps(downloads: DataFrame, feed: Feed) -> DataFrame:
    """Find gaps where consecutive current values of a series are more than one step apart."""
    elapsed_micros = F.unix_micros("ts") - F.unix_micros("gap_start")
    step_micros = feed.step_minutes * 60_000_000
    return (
        feed_series(downloads, feed)
        .lag("ts", "gap_start")
        .where(elapsed_micros > step_micros)
        .select(
            F.lit(feed.name).alias("feed"),
            *feed.series,
            "gap_start",
            F.col("ts").alias("gap_end"),
            (F.ceil(elapsed_micros / step_micros) - 1).alias("missing_steps"),
        )
    )


def feed_series(downloads: DataFrame, feed: Feed) -> Series:
    """Return the feed's current values, partitioned by series and ordered by ``ts``."""
    return Series.of(
        get_current_values(downloads, feed), feed.series, ["ts"], like=downloads
    )


def as_revisions(downloads: DataFrame) -> DataFrame:
    """Convert generation downloads to :func:`fold_revisions` input, with first equal to last."""
    value = finite_or_null(GENERATION.value)
    return downloads.select(
        *GENERATION.series,
        "ts",
        value.alias("generation_mw"),
        F.col("fetched_at").alias("last_fetched_at"),
        value.alias("first_mw"),
        F.col("fetched_at").alias("first_fetched_at"),
    )


def fold_revisions(revisions: DataFrame) -> DataFrame:
    """Keep each data point's first and last published value, regardless of order or duplicates."""
    return (
        revisions.groupBy(*GENERATION.series, "ts")
        .agg(
            F.max_by("generation_mw", "last_fetched_at").alias("generation_mw"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.min_by("first_mw", "first_fetched_at").alias("first_mw"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .withColumn("is_revised", ~F.col("generation_mw").eqNullSafe(F.col("first_mw")))
    )


def _top_row_per_key(
    downloads: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Ties are assumed to be duplicates."""
    value_aggs = [
        F.max_by(
            finite_or_null(name) if dtype in ("float", "double") else name, order_by
        ).alias(name)
        for name, dtype in downloads.dtypes
        if name not in (*keys, "fetched_at")
    ]
    return downloads.groupBy(*keys).agg(*value_aggs)
