"""Streaming jobs that maintain live tables from market feeds and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import to_utc_date
from wattledger.operators import documents, grid
from wattledger.operators.feeds import LOAD, PRICE, Feed
from wattledger.operators.frames import union_all
from wattledger.runtime import materialize, run_concurrently
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.tables import stream_input
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

HOURLY_LOAD_SCHEMA = (
    "area string, hour_start timestamp, sample_count bigint, mean_mw double, min_mw double, "
    "max_mw double, day date"
)
LOAD_COST_SCHEMA = "area string, ts timestamp, load_mw double, price_eur_mwh double, cost_eur double, day date"
DOCUMENT_POINTS_SCHEMA = (
    "area string, psr_type string, ts timestamp, quantity double, fetched_at timestamp, "
    "doc_id bigint, series_no int, period_no int, point_no int, day date"
)


def stream_hourly_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate the 15-minute load feed by hour, updating the results as revisions arrive."""
    warehouse = Warehouse(spark, target)
    load_table = _LatestFeedTable(warehouse, "hourly_load", LOAD)
    hourly_table = UpsertTable(
        spark,
        warehouse.path("live.hourly_load"),
        HOURLY_LOAD_SCHEMA,
        to_utc_date("hour_start"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = load_table.absorb(batch_df)
        hourly_table.replace_partitions(days, grid.hourly_load(load_table.read(days)))

    load_stream = stream_input(spark, source, LOAD.table, pace.files_per_batch)
    run_stream(load_stream, process_batch, warehouse, "hourly_load", pace)
    return hourly_table.read().drop("day")


def stream_load_cost(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Compute the cost of each 15-minute interval whenever its load or price arrives or changes."""
    warehouse = Warehouse(spark, target)
    load_table, price_table = (
        _LatestFeedTable(warehouse, "load_cost", feed) for feed in (LOAD, PRICE)
    )
    cost_table = UpsertTable(
        spark, warehouse.path("live.load_cost"), LOAD_COST_SCHEMA, to_utc_date("ts")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_days, price_days = run_concurrently(
            spark,
            lambda: load_table.absorb(batch_df.where(F.col("feed") == LOAD.name)),
            lambda: price_table.absorb(batch_df.where(F.col("feed") == PRICE.name)),
        )
        days = sorted({*load_days, *price_days})
        cost_table.replace_partitions(
            days, grid.load_cost(load_table.read(days), price_table.read(days))
        )

    # Union the feeds, as a stream-stream join cannot retract a cost invalidated by a revision.
    combined_stream = union_all(
        stream_input(spark, source, feed.table, pace.files_per_batch).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in (LOAD, PRICE)
    )
    run_stream(combined_stream, process_batch, warehouse, "load_cost", pace)
    return cost_table.read().drop("day")


def stream_document_points(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Parse per-type generation documents as they arrive and upsert each point's latest value."""
    warehouse = Warehouse(spark, target)
    points_table = UpsertTable(
        spark,
        warehouse.path("live.document_points"),
        DOCUMENT_POINTS_SCHEMA,
        to_utc_date("ts"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(documents.parse_documents(batch_df))
        malformed_df = documents.malformed_documents(parsed_df)
        new_points = documents.complete_points(parsed_df)
        run_concurrently(
            spark,
            lambda: points_table.merge(new_points, documents.newest_points),
            lambda: warehouse.write_batch(
                malformed_df, "quarantine.streamed_documents", batch_id
            ),
        )

    document_stream = stream_input(
        spark, source, "market_documents", pace.files_per_batch
    )
    per_type_stream = documents.of_type(document_stream, documents.PER_TYPE_DOCUMENT)
    run_stream(per_type_stream, process_batch, warehouse, "document_points", pace)
    return points_table.read().select(
        "area", "psr_type", "ts", F.col("quantity").alias("generation_mw"), "doc_id"
    )


class _LatestFeedTable:
    """Stores the latest version of each feed point in the feed's schema, partitioned by UTC day."""

    def __init__(self, warehouse: Warehouse, namespace: str, feed: Feed) -> None:
        self._feed = feed
        self._table = UpsertTable(
            warehouse.spark,
            warehouse.path(f"{namespace}.{feed.table}"),
            f"{INPUT_SCHEMAS[feed.table]}, day date",
            to_utc_date("ts"),
        )

    def absorb(self, feed_df: DataFrame) -> list[str]:
        """Upsert new feed records and return the affected days."""
        return self._table.merge(feed_df, self._latest)

    def read(self, days: list[str]) -> DataFrame:
        return self._table.read(days)

    def _latest(self, feed_df: DataFrame) -> DataFrame:
        value_col = self._feed.value
        return feed_df.groupBy(*self._feed.series, "ts").agg(
            F.max_by(value_col, "fetched_at").alias(value_col),
            F.max("fetched_at").alias("fetched_at"),
        )
