"""Ordered window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task. :class:`Series` uses a small sample to
range-partition each skewed key into *slices*: contiguous, roughly equal ranges of its sort order.
Windows then run per slice, and the state needed from other slices (boundary values, maximum, row
count) is joined in from a summary table with one row per slice. If no key is skewed, the plan is
a standard window.

The sample only determines the slice boundaries. The result is the same for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.runtime import materialize, get_target_parallelism
from wattledger.settings import Settings

# Slice boundaries are collected to the driver and per-slice summaries are broadcast. This limit
# bounds both: there are at most twice as many slices as boundaries, regardless of data size.
MAX_CUTS = 65_536

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 100
_SLICE = "_slice"


@dataclass(frozen=True)
class KeySizes:
    """The ``total`` row count of a series and the row count of its ``largest`` key."""

    total: int
    largest: int

    @classmethod
    def of(cls, groups: DataFrame, key: str, size: str) -> KeySizes:
        """Compute sizes from pre-aggregated groups, each with one ``key`` and a known ``size``."""
        per_key = groups.groupBy(key).agg(F.sum(size).alias(size))
        return cls(
            *per_key.agg(F.zeroifnull(F.sum(size)), F.zeroifnull(F.max(size))).first()
        )

    def has_heavy_key(self, spark: SparkSession) -> bool:
        """Return whether any key is too large for one slice."""
        return self.largest > _rows_per_slice(spark, self.total)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Ties in ``order`` are resolved nondeterministically, so tied rows must agree on any values
    that other rows look up.

    Attributes:
        rows: The underlying DataFrame, with a slice ID column if the series is sliced.
        heavy: Predicate matching the rows of skewed keys; None if no key was sliced.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    heavy: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        sizes: KeySizes | None = None,
    ) -> Series:
        """Sample the rows and slice the skewed keys. Without keys, all rows form one series.

        ``rows`` is evaluated more than once, so it should be a scan or cheap to compute. ``like``
        is a cheaper DataFrame with the same key and order columns to sample instead.
        Passing ``sizes`` skips the count, and also skips sampling unless a key is skewed.
        """
        if sizes and not sizes.has_heavy_key(rows.sparkSession):
            return cls(rows, tuple(keys), tuple(order))
        tie_breaker = _file_row_index(rows) if like is None else []
        sort_key = F.struct(*keys, *order, *tie_breaker)
        key_id = F.col(keys[0]) if len(keys) == 1 else F.xxhash64(F.lit(0), *keys)

        bounds = _choose_slice_boundaries(
            rows if like is None else like, keys, sort_key, key_id, sizes
        )
        if not bounds:
            return cls(rows, tuple(keys), tuple(order))
        is_skewed = key_id.isin(sorted({key for key, _ in bounds}))
        sliced = _with_slice_number(
            rows, F.when(is_skewed, sort_key), [bound for _, bound in bounds]
        )
        return cls(sliced, tuple(keys), tuple(order), is_skewed)

    def transform(self, func: Callable[..., DataFrame], **kwargs: object) -> Series:
        """Apply ``func``, which must preserve all columns and the order of the remaining rows."""
        return replace(self, rows=func(self.rows, **kwargs))

    def where(self, condition: Column) -> Series:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns. Replacing an order column must preserve the row order."""
        return replace(self, rows=self.rows.withColumns(columns))

    def select(self, *columns: ColumnOrName) -> DataFrame:
        return self.rows.select(*columns)

    def spread(self) -> DataFrame:
        """Repartition across all tasks, co-locating the rows of each slice or non-skewed key."""
        num_partitions = get_target_parallelism(self.rows.sparkSession)
        return self.rows.repartition(
            num_partitions, F.xxhash64(*self._slice_keys)
        ).drop(_SLICE)

    def keep(self, *columns: ColumnOrName) -> Series:
        """Select ``columns`` plus the key and order columns, and truncate the lineage if sliced.

        Each step on a sliced series reads its input twice, so a long chain of steps needs this.
        """
        if self.heavy is None:
            return replace(self, rows=self.select(*self.keys, *self.order, *columns))
        rows = self.select(*self._slice_keys, *self.order, *columns)
        return replace(self, rows=materialize(rows))

    def lag(self, value: ColumnOrName, *names: str) -> Series:
        """Add one lag column of ``value`` per name, at offsets 1, 2, and so on."""
        return self._neighbours(as_column(value), names, backwards=True)

    def lead(self, value: ColumnOrName, *names: str) -> Series:
        """Add one lead column of ``value`` per name, at offsets 1, 2, and so on."""
        return self._neighbours(as_column(value), names, backwards=False)

    def earlier_max(self, value: ColumnOrName, name: str) -> Series:
        """Add the maximum of ``value`` over all preceding rows, or null if there are no values."""
        return self._running(value, name, F.max, F.greatest, F.asc)

    def later_min(self, value: ColumnOrName, name: str) -> Series:
        """Add the minimum of ``value`` over all following rows, or null if there are no values."""
        return self._running(value, name, F.min, F.least, F.desc)

    def earlier_sum(self, value: ColumnOrName, name: str) -> Series:
        """Add the sum of ``value`` over all preceding rows, or 0 if there are no values."""
        summed = self._running(value, name, F.sum, _null_safe_add, F.asc)
        return summed.with_columns(**{name: F.zeroifnull(name)})

    def numbered(self, name: str) -> Series:
        """Add a consecutive, zero-based row number within each key."""
        return self.earlier_sum(F.lit(1), name)

    def total(self, value: ColumnOrName, name: str) -> Series:
        """Add the sum of ``value`` over all rows with the same key."""
        rows = self.rows.withColumn(
            name, F.sum(value).over(Window.partitionBy(*self._slice_keys))
        )
        if self.heavy is None:
            return replace(self, rows=rows)
        summaries = self._summarize(self.rows, F.sum(value))
        key_total = F.sum("_summary").over(Window.partitionBy(*self.keys))
        return self._carry(
            rows, summaries, key_total, {name: F.coalesce("_carried", name)}
        )

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return self.keys if self.heavy is None else (*self.keys, _SLICE)

    def _within_slice(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(
            *map(direction, self.order)
        )

    def _across_slices(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(_SLICE))

    def _running(
        self,
        value: ColumnOrName,
        name: str,
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[str, str], Column],
        direction: Callable[[str], Column],
    ) -> Series:
        frame = (Window.unboundedPreceding, -1)
        local_agg = aggregate(value).over(
            self._within_slice(direction).rowsBetween(*frame)
        )
        rows = self.rows.withColumn(name, local_agg)
        if self.heavy is None:
            return replace(self, rows=rows)
        summaries = self._summarize(self.rows, aggregate(value))
        carry_in = aggregate("_summary").over(
            self._across_slices(direction).rowsBetween(*frame)
        )
        return self._carry(rows, summaries, carry_in, {name: combine(name, "_carried")})

    def _neighbours(
        self, value: Column, names: Sequence[str], backwards: bool
    ) -> Series:
        shift, nearest_first = (F.lag, F.desc) if backwards else (F.lead, F.asc)
        window = self._within_slice()
        max_offset = len(names)
        shifted = {
            name: shift(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }
        if self.heavy is None:
            return self.with_columns(**shifted)

        # Summarize each slice by its boundary values. A slice may have fewer than max_offset rows,
        # so a lookup can span several slices. Every slice with a summary has at least one row.
        boundary_rows = self.rows.withColumn(
            "_depth", F.row_number().over(self._within_slice(nearest_first))
        ).where(F.col("_depth") <= max_offset)
        boundary_values = F.sort_array(
            F.collect_list(F.struct("_depth", value.alias("value")))
        )
        summaries = self._summarize(boundary_rows, boundary_values["value"])
        adjacent_slices = self._across_slices(nearest_first).rowsBetween(1, max_offset)
        carry_in = F.flatten(F.collect_list("_summary").over(adjacent_slices))

        in_slice_count = sum(
            shift(F.lit(1), i, 0).over(window) for i in range(1, max_offset + 1)
        )
        results = {
            name: F.when(F.col("_in_slice") >= offset, F.col(name)).otherwise(
                F.get("_carried", offset - 1 - F.col("_in_slice"))
            )
            for offset, name in enumerate(names, 1)
        }
        rows = self.rows.withColumns({**shifted, "_in_slice": in_slice_count})
        return self._carry(rows, summaries, carry_in, results)

    def _summarize(self, rows: DataFrame, summary: Column) -> DataFrame:
        return (
            rows.where(self.heavy)
            .groupBy(*self._slice_keys)
            .agg(summary.alias("_summary"))
        )

    def _carry(
        self,
        rows: DataFrame,
        summaries: DataFrame,
        carry_in: Column,
        results: dict[str, Column],
    ) -> Series:
        """Broadcast join a value derived from each key's slice summaries onto its slices."""
        per_slice = summaries.select(*self._slice_keys, carry_in.alias("_carried"))
        joined = rows.join(F.broadcast(per_slice), list(self._slice_keys), "left")
        return replace(
            self, rows=joined.withColumns(results).drop("_carried", "_in_slice")
        )


def apply_with_skew_split(
    rows: DataFrame,
    key: str,
    non_skewed_func: Callable[[DataFrame], DataFrame],
    skewed_func: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Transform skewed and non-skewed keys separately and union the results.

    Use this for whole-group operations that cannot be split across slices. ``non_skewed_func``
    receives the rows of keys that fit in one task. ``skewed_func`` receives the rows of the
    remaining keys (at most ``MAX_CUTS`` keys), materialized so that it can read them repeatedly.
    """
    bounds = _choose_slice_boundaries(
        rows if like is None else like, [key], F.struct(key), F.col(key)
    )
    if not bounds:
        return non_skewed_func(rows)
    is_skewed = F.col(key).isin(sorted({value for value, _ in bounds}))
    non_skewed_result = non_skewed_func(rows.where(~is_skewed | F.col(key).isNull()))
    return non_skewed_result.unionByName(
        skewed_func(materialize(rows.where(is_skewed)))
    )


def _null_safe_add(one: str, other: str) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)


def _rows_per_slice(spark: SparkSession, row_count: int, has_keys: bool = True) -> int:
    # Always slice a series without keys, since it would otherwise run in a single task.
    min_rows = Settings.of(spark).min_slice_rows if has_keys else 1
    return max(
        min_rows,
        row_count // min(get_target_parallelism(spark) * _SLICES_PER_TASK, MAX_CUTS),
    )


def _choose_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    key_id: Column,
    sizes: KeySizes | None = None,
) -> list[tuple[object, str]]:
    """Return evenly spaced boundaries for each skewed key as ascending (key, JSON) pairs."""
    row_count = sizes.total if sizes else rows.count()
    slice_rows = _rows_per_slice(rows.sparkSession, row_count, bool(keys))
    if row_count <= slice_rows:
        return []
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    # Unlike sample(), a filter is applied before the order columns are computed.
    sample = rows.where(F.rand(0) < samples_per_slice / slice_rows)
    for key in keys:
        sample = sample.where(F.col(key).isNotNull())
    sample = sample.select(key_id.alias("key"), sort_key.alias("point"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("point"))
    bounds = sample.withColumn("rank", rank).where(
        F.col("rank") % samples_per_slice == 0
    )
    return (
        bounds.orderBy("point")
        .limit(MAX_CUTS)
        .select("key", F.to_json("point"))
        .collect()
    )


def _with_slice_number(
    rows: DataFrame, sort_key: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add a slice ID: the number of ascending ``bounds`` at or below ``sort_key``, or 0 for null.

    This is a binary search with one projection per step, which Spark compiles. A loop inside a
    higher-order function would be interpreted, at several times the cost of the whole scan.
    """
    fields = rows.select(sort_key).schema[0].dataType
    sort_key_type = StructType(
        [StructField(field.name, field.dataType) for field in fields]
    )
    rows = rows.withColumns({"_point": sort_key.cast(sort_key_type), _SLICE: F.lit(0)})
    for power in reversed(range(len(bounds).bit_length())):
        stride = 1 << power
        pivots_json = ",".join(bounds[stride - 1 :: 2 * stride])
        pivots = F.from_json(F.lit(f"[{pivots_json}]"), ArrayType(sort_key_type))
        next_bit = F.when(F.get(pivots, F.col(_SLICE)) <= F.col("_point"), 1).otherwise(
            0
        )
        rows = rows.withColumn(_SLICE, F.col(_SLICE) * 2 + next_bit)
    return rows.drop("_point")


def _file_row_index(rows: DataFrame) -> list[Column]:
    """A row's number in its Parquet file, if known. It lets a cut fall among identical rows.

    Unlike a random salt it is the same on every read, also after an executor is lost.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        fields = rows.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return []
    return [metadata["row_index"].alias("_position")] if "row_index" in fields else []
