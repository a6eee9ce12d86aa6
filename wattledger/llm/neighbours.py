"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., 2012).

Candidates are mapped onto the unit sphere with an extra coordinate and queries are normalised,
which reduces maximum inner product search to nearest neighbour search. Both are assigned to their
nearest pivot. Per-cell statistics and the triangle inequality bound each query group's search
radius. A candidate is replicated only to groups that may need it, and tasks compute a local top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, with_computed_columns
from wattledger.llm.bounded import sample_by_hash
from wattledger.runtime import materialize, get_target_parallelism

# Slack added to the distance bounds to cover floating-point rounding error.
_TOLERANCE = 1e-5
_MAX_SCORES_PER_BLOCK = 1 << 21
_INT64_INFO = np.iinfo(np.int64)
_TASK_KEYS = ("group", "slice", "shard")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, or a vector containing null or non-finite values.
    """
    values = F.col("embedding").cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return embeddings.where(F.col("vec_id").isNotNull() & all_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda x: F.floor(scale * x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = 512,
    queries_per_task: int = 16_384,
    candidates_per_task: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, without nulls, as produced by
    :func:`quantize`. Self-matches by id are excluded, and ties go to the smaller id. A query with
    fewer than ``k`` candidates returns them all. If either input is empty, the result is empty.

    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the int64 range. Other columns are ignored. Skewed cells are
    salted with a hash of the id, so no task greatly exceeds ``queries_per_task`` or
    ``candidates_per_task``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    space = _SphericalSpace.of(candidates, max_pivots)
    queries = materialize(space.assign(queries, as_queries=True))
    candidates = materialize(space.assign(candidates, as_queries=False))

    min_splits = math.isqrt(get_target_parallelism(spark) - 1) + 1
    query_stats = _CellStats.of(queries, space, 1)
    candidate_stats = _CellStats.of(candidates, space, k + 1)
    groups = max(min_splits, query_stats.rows.sum() // queries_per_task)
    cell_to_group, lower_bounds = _plan(space, query_stats, candidate_stats, groups)
    needs_cell = (lower_bounds <= candidate_stats.radius) & (candidate_stats.rows > 0)
    num_slices = -(
        -np.bincount(cell_to_group, query_stats.rows, len(lower_bounds)).astype(int)
        // queries_per_task
    )
    num_shards = np.maximum(
        -(-(needs_cell @ candidate_stats.rows) // candidates_per_task), min_splits
    )

    def build_routing_table(cell_ids: np.ndarray, group_ids: np.ndarray) -> DataFrame:
        """Build a broadcast cell-to-group lookup table of at most ``max_pivots ** 2`` rows."""
        columns = {
            "cell": cell_ids,
            "group": group_ids,
            "least": lower_bounds[group_ids, cell_ids],
        }
        table = pa.table(
            columns | {"slices": num_slices[group_ids], "shards": num_shards[group_ids]}
        )
        return F.broadcast(spark.createDataFrame(table))

    def assign_to_tasks(
        rows: DataFrame, salt_key: str, replicate_key: str
    ) -> DataFrame:
        return rows.withColumns(
            {
                salt_key: F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_key}s")),
                replicate_key: F.explode(
                    F.sequence(F.lit(0), F.col(f"{replicate_key}s") - 1)
                ),
            }
        ).select(*_TASK_KEYS, "vec_id", "vector")

    def compute_local_top_k(
        task_queries: pa.Table, task_candidates: pa.Table
    ) -> pa.Table:
        matches = np.hstack(
            [np.zeros((3, 0), np.int64), *_iter_top_k(task_queries, task_candidates, k)]
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    routed_queries = queries.join(
        build_routing_table(np.arange(len(cell_to_group)), cell_to_group), "cell"
    )
    routed_candidates = candidates.join(
        build_routing_table(*np.nonzero(needs_cell.T)), "cell"
    )
    routed_candidates = routed_candidates.where(F.col("distance") >= F.col("least"))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        assign_to_tasks(routed_queries, "slice", "shard")
        .groupBy(*_TASK_KEYS)
        .cogroup(
            assign_to_tasks(routed_candidates, "shard", "slice").groupBy(*_TASK_KEYS)
        )
        .applyInArrow(compute_local_top_k, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _SphericalSpace:
    """Unit-sphere embedding used for distances. ``norm`` is an upper bound on candidate norms."""

    size: int
    norm: float
    pivots: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, max_pivots: int) -> _SphericalSpace:
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        agg_exprs = F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
        count, size, norm = candidates.agg(*agg_exprs).first()
        space = cls(size or 0, norm or 1.0, np.zeros((1, (size or 0) + 1)))
        if not count:
            return space
        sample = sample_by_hash(
            candidates, "vec_id", min(max_pivots, math.isqrt(count))
        ).toArrow()
        return replace(space, pivots=space.points(sample["vector"], as_queries=False))

    def points(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        dense = _to_dense_matrix(vectors, self.size).astype(float)
        norms = np.linalg.norm(dense, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([dense / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [dense / self.norm, np.sqrt(np.maximum(1 - (norms / self.norm) ** 2, 0))]
        )

    def assign(self, rows: DataFrame, as_queries: bool) -> DataFrame:
        def find_nearest_pivot(chunk: pa.RecordBatch) -> Columns:
            distances = _pairwise_distances(
                self.points(chunk["vector"], as_queries), self.pivots
            )
            return distances.argmin(axis=1), distances.min(axis=1)

        return with_computed_columns(
            rows, "cell long, distance double", find_nearest_pivot, [F.col("vector")]
        )


@dataclass(frozen=True)
class _CellStats:
    """Per-cell row count, maximum distance to the pivot and smallest distances to the pivot."""

    rows: np.ndarray
    radius: np.ndarray
    nearest: np.ndarray

    @classmethod
    def of(
        cls, assigned_df: DataFrame, space: _SphericalSpace, num_nearest: int
    ) -> _CellStats:
        num_cells = len(space.pivots)
        stats = cls(
            np.zeros(num_cells, int),
            np.zeros(num_cells),
            np.full((num_cells, num_nearest), np.inf),
        )
        summary_df = assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, row_count, radius in summary_df.collect():
            stats.rows[cell], stats.radius[cell] = row_count, radius
        rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
        ranked_df = assigned_df.select("cell", rank.alias("place"), "distance")
        for cell, rank, distance in ranked_df.where(
            F.col("place") <= num_nearest
        ).collect():
            stats.nearest[cell, rank - 1] = distance
        return stats


def _plan(
    space: _SphericalSpace, asking: _CellStats, offered: _CellStats, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query cell's group and, per group and candidate cell, a lower bound on a top-k
    candidate's distance to its pivot. ``asking`` and ``offered`` are query and candidate stats.
    """
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    num_nearest = offered.nearest.shape[1]
    # Bound the distance from any query in a cell to its k-th neighbour, excluding self-matches.
    upper_bounds = (pivot_distances[:, :, None] + offered.nearest).reshape(
        len(pivot_distances), -1
    )
    search_radius = (
        asking.radius
        + np.partition(upper_bounds, num_nearest - 1, axis=1)[:, num_nearest - 1]
    )
    cell_lower_bounds = (
        pivot_distances - (asking.radius + search_radius + _TOLERANCE)[:, None]
    )
    cell_lower_bounds[asking.rows == 0] = np.inf

    seeds = [int(asking.rows.argmax())]
    while len(seeds) < min(groups, np.count_nonzero(asking.rows)):
        seeds.append(
            int((pivot_distances[seeds].min(axis=0) * (asking.rows > 0)).argmax())
        )
    cell_to_group = pivot_distances[seeds].argmin(axis=0)
    lower_bounds = np.full((len(seeds), len(pivot_distances)), np.inf)
    np.minimum.at(lower_bounds, cell_to_group, cell_lower_bounds)
    return cell_to_group, lower_bounds


def _iter_top_k(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield query ids, candidate ids and scores covering the top ``k``, per block of queries."""
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    size = int(np.diff(arrays.from_lists(candidates["vector"])[1]).max())
    query_ids, left = queries["vec_id"].to_numpy(), _to_dense_matrix(
        queries["vector"], size
    )
    candidate_ids, right = candidates["vec_id"].to_numpy(), _to_dense_matrix(
        candidates["vector"], size
    )
    # Doubles represent integers exactly up to 2 ** 53; beyond that, fall back to Python integers.
    max_abs = [np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)]
    dtype = float if size * math.prod(max_abs) < 2**53 else object
    left, right = left.astype(dtype), right.astype(dtype)
    limit = min(k + 1, len(candidate_ids))
    block_size = max(_MAX_SCORES_PER_BLOCK // len(candidate_ids), 1)
    for start in range(0, len(left), block_size):
        scores = (
            (left[start : start + block_size] @ right.T)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        threshold = np.partition(scores, -limit, axis=1)[:, -limit, None]
        is_tied = scores == threshold
        row, column = np.nonzero(
            (scores > threshold) | is_tied & (is_tied.cumsum(axis=1) <= limit)
        )
        matches = np.stack(
            [query_ids[start + row], candidate_ids[column], scores[row, column]]
        )
        yield np.ascontiguousarray(matches[:, matches[0] != matches[1]])


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``size``."""
    values, offsets = arrays.from_lists(vectors)
    dense = np.zeros((len(offsets) - 1, size), np.int64)
    dense[np.arange(size) < np.diff(offsets)[:, None]] = values[
        arrays.segment_positions(offsets) < size
    ]
    return dense


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
