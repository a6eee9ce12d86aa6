"""Generic DataFrame operators: calendar columns, time filters, sorting and global aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import hour_of_day, instant, local_time, wall_clock
from wattledger.functions.columns import ColumnOrName

_SECONDS_PER_DAY = 86_400


def with_calendar_columns(rows: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add ``hour_of_day`` and ``day`` from ``ts``. Pass ``timezone`` if ``ts`` holds instants."""
    local_ts = F.col("ts") if timezone is None else local_time("ts", timezone)
    return rows.withColumns(
        {"hour_of_day": hour_of_day(local_ts), "day": F.to_date(local_ts)}
    )


def time_range(
    rows: DataFrame, after: str | None = None, before: str | None = None
) -> DataFrame:
    """Keep the rows whose wall-clock ``ts`` lies strictly between the given bounds."""
    if after is not None:
        rows = rows.where(F.col("ts") > wall_clock(after))
    if before is not None:
        rows = rows.where(F.col("ts") < wall_clock(before))
    return rows


def filter_trailing_window(rows: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Keep rows whose ``ts`` instant is in the ``days * 24`` hours before ``as_of`` (exclusive)."""
    end = instant(as_of)
    start = F.timestamp_seconds(F.unix_seconds(end) - days * _SECONDS_PER_DAY)
    return rows.where((F.col("ts") >= start) & (F.col("ts") < end))


def latest_day(rows: DataFrame) -> Column:
    """Return the date of the latest wall-clock ``ts`` as a scalar subquery."""
    return rows.agg(F.to_date(F.max("ts"))).scalar()


def ordered_report(
    rows: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None = None
) -> DataFrame:
    """Sort a report for presentation, optionally keeping only the first ``limit`` rows."""
    ordered = rows.orderBy(*order_by)
    return ordered if limit is None else ordered.limit(limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without evaluating the DataFrame twice.

    All rows are collected into one array, so use this only with one row per hour of day or date.
    """
    aggregated = df.agg(
        F.collect_list(F.struct(*df.columns)).alias("_rows"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(F.inline("_rows"), *aggregates)
