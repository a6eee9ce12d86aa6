"""Exact pairwise comparison of a pool's sets in bounded-size tiles, without emitting the pairs.

A pool that is too large for one task is split into blocks, and each pair of blocks is a tile. For
each set, a tile outputs its link count and a representative of its connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, map_batches
from wattledger.operators.joins import broadcast_if_small
from wattledger.runtime import materialize, get_target_parallelism

_MIN_BLOCK_SETS, _MAX_BLOCK_SETS = 64, 2048
_COLUMN_BATCH_SIZE = 2048
_TILE_KEYS = ("pool", "low", "high")


class _PoolMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    set_id: int
    copies: int
    shingles: np.ndarray
    own_keys: np.ndarray
    earlier_keys: np.ndarray


@dataclass(frozen=True)
class BlockSize:
    """Maximum shingles and sets per block, and whether any pool is too large for one task."""

    shingles: int
    sets: int
    is_crowded: bool = False

    @classmethod
    def of(cls, members: DataFrame, max_shingles: int) -> BlockSize:
        """Choose a block size that limits each tile to one task's share of all comparisons."""
        max_size = cls(max_shingles, _MAX_BLOCK_SETS)
        pool_stats = members.groupBy("pool").agg(
            (F.count("*") ** 2 / 2).alias("pairs"),
            F.sum(max_size.share).alias("blocks"),
        )
        n_pairs, max_blocks = (
            pool_stats.agg(F.sum("pairs"), F.max("blocks")).fillna(0).first()
        )
        target_sets = math.ceil(
            math.sqrt(n_pairs / get_target_parallelism(members.sparkSession))
        )
        return cls(
            max_shingles,
            min(max(target_sets, _MIN_BLOCK_SETS), _MAX_BLOCK_SETS),
            max_blocks > 1,
        )

    @property
    def share(self) -> Column:
        """The fraction of a block's capacity that a member uses."""
        n_values = F.col("n_shingles") + F.size("own_keys") + F.size("earlier_keys")
        return F.least(
            F.greatest(n_values / self.shingles, F.lit(1 / self.sets)), F.lit(1)
        )


def assign_blocks(
    members: DataFrame, block_size: BlockSize, is_connected: Column
) -> DataFrame:
    """Hash-partition each pool's members into blocks of roughly ``block_size``.

    Adds the member's ``block`` index and the pool's number of ``blocks``. ``is_connected`` marks
    members already known to be connected to one another; the first ``open_blocks`` hold the rest.
    """
    flagged = members.withColumn("settled", is_connected)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, block_size.share).otherwise(0)))

    non_default_pools = materialize(
        flagged.groupBy("pool")
        .agg(
            count_blocks(~F.col("settled")).alias("open"),
            count_blocks(F.col("settled")).alias("closed"),
        )
        .where((F.col("open") != 1) | (F.col("closed") != 0))
    )
    n_open = F.coalesce("open", F.lit(1))
    n_closed = F.zeroifnull("closed")
    id_hash = F.xxhash64("set_id")
    block = F.when(F.col("settled"), n_open + F.pmod(id_hash, n_closed)).otherwise(
        F.pmod(id_hash, n_open)
    )
    return flagged.join(
        broadcast_if_small(non_default_pools), "pool", "left"
    ).withColumns({"block": block, "open_blocks": n_open, "blocks": n_open + n_closed})


def compare_blocks(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction, all_tiles: bool
) -> DataFrame:
    """Compare each open block with every block, or only adjacent ones if ``all_tiles`` is false.

    Returns ``set_id``, ``root`` and ``links`` for each tile in which a set has a link. Links are
    weighted by the other set's ``copies``. A pair is counted only in the first pool for which both
    sets share a key, so summing over all tiles counts each pair once.
    """
    block = F.col("block")
    max_partner = (
        F.when(F.col("settled"), F.col("open_blocks")).otherwise(F.col("blocks")) - 1
    )
    adjacent = F.filter(
        F.array(block - 1, block + 1), lambda index: index.between(0, max_partner)
    )
    partner_blocks = F.sequence(F.lit(0), max_partner) if all_tiles else adjacent
    tiled = (
        assignments.where(max_partner >= 0)
        .join(sets, "set_id")
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(*_TILE_KEYS, *_PoolMember._fields[1:])
        .repartition(get_target_parallelism(sets.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block", "set_id")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = [np.zeros((3, 0), np.int64)]
        for (_, low, high), tile in groupby(
            _iter_members(batches), lambda member: member.tile
        ):
            members = list(tile)
            sides = [
                [member for member in members if member.block == side]
                for side in (low, high)
            ]
            if len(members) > 1 and all(sides):
                results.append(_compare_tile(*sides, threshold))
        yield list(np.ascontiguousarray(np.hstack(results)))

    return map_batches(tiled, "set_id long, root long, links long", compare_tiles)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_PoolMember]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        yield from map(_PoolMember, zip(*columns[:3]), *columns[3:])


def _compare_tile(
    left: list[_PoolMember], right: list[_PoolMember], threshold: Fraction
) -> np.ndarray:
    left_cols = _PoolMember(*zip(*left))
    right_cols = _PoolMember(*zip(*right))
    sizes = [
        np.array([len(values) for values in side.shingles])
        for side in (left_cols, right_cols)
    ]
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(np.add.outer(*sizes) * -numerator // (numerator + denominator))
    adjacency = (
        _intersection_sizes(left_cols.shingles, right_cols.shingles) >= min_overlap
    )
    is_self_join = left[0] is right[0]
    if is_self_join:
        np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return np.zeros((3, 0), np.int64)

    count_mask = adjacency & (
        _intersection_sizes(left_cols.own_keys, right_cols.own_keys) > 0
    )
    count_mask &= (
        _intersection_sizes(left_cols.earlier_keys, right_cols.earlier_keys) == 0
    )
    left_roots, right_roots = _find_component_roots(
        adjacency | np.eye(len(left), dtype=bool) if is_self_join else adjacency
    )
    left_ids = np.array(left_cols.set_id)
    left_result = np.stack(
        [left_ids, left_ids[left_roots], count_mask @ np.array(right_cols.copies)]
    )[:, adjacency.any(1)]
    if is_self_join:
        return left_result
    right_result = np.stack(
        [
            right_cols.set_id,
            left_ids[right_roots],
            np.array(left_cols.copies) @ count_mask,
        ]
    )
    return np.hstack([left_result, right_result[:, adjacency.any(0)]])


def _intersection_sizes(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    values = np.concatenate(left + right)
    order = np.argsort(values)
    rows = np.repeat(
        np.arange(len(left + right)), [len(items) for items in left + right]
    )[order]
    values = values[order]
    columns = arrays.lengths_to_offsets(values[1:] != values[:-1])[: len(values)]
    width = int(columns.max(initial=-1)) + 1
    counts = np.zeros((len(left), len(right)), np.int32)
    for offset in range(0, width, _COLUMN_BATCH_SIZE):
        start, end = columns.searchsorted([offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros(
            (len(left + right), min(_COLUMN_BATCH_SIZE, width - offset)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int32)
    return counts


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite graph with its connected component's first row."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(adjacency)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
