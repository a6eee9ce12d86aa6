"""Exact Jaccard similarity self-join of documents on their word shingles.

Identical shingle sets are deduplicated before the join. Candidates come from prefix filtering: with
shingles in a global order, rarest first, two similar sets must share two shingles within short
prefixes. This overlap join is size-aware (Deng, Tao and Li, 2018): small sets enumerate the
two-element subsets of their prefix and join on those, while large sets scan the inverted lists of
their prefix. The size boundary between the two is chosen to minimize the estimated cost.

Both strategies assign sets to inverted lists. Lists with the same minimum set id are merged into
one candidate pool, so a group of near-duplicates is compared in a few pools rather than once per
shingle. Comparisons within a pool are split into tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import tiles
from wattledger.llm.batches import (
    Columns,
    with_computed_columns,
    map_chunks,
    unpack_rows,
    sanitize_text,
)
from wattledger.llm.shingles import (
    find_common_shingles,
    fingerprint,
    compute_shingle_sets,
)
from wattledger.operators.components import connected_components
from wattledger.operators.joins import broadcast_if_small
from wattledger.runtime import materialize, materialize_with_cleanup, run_concurrently

# Each blocking key adds a row to three shuffles, which costs about as much as copying this many
# shingles within an array or comparing against this many inverted-list entries within a tile.
_ITEMS_PER_ROW = 32
_SIZE_CLASSES_PER_OCTAVE = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Match criteria and tuning options for the join. Only the match criteria affect results.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, with A-Z lowercased.
        threshold: Minimum Jaccard similarity for two sets to be linked; compared exactly.
        boundary: Sets smaller than this use subset enumeration. Chosen by cost by default.
        ranked_shingles: Number of most frequent shingles to broadcast and order last.
        block_shingles: Approximate number of shingles per task on each side of a comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    ranked_shingles: int = 1 << 19
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similarity_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows directly linked to it. If ``count_links`` is false, ``n_links`` is omitted
    and very large groups skip comparisons between sets already known to be connected.

    Text shorter than the shingle size forms a single shingle. Text that is null or has no words has
    no shingles and no links. The threshold is inclusive. Duplicate rows are preserved and linked to
    each other. Rows with a null id are linked as usual but never supply a component id. Empty input
    gives empty output, and other columns are ignored. Shingles are compared by 64-bit hash.
    """
    texts = docs.select("doc_id", "text")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_groups(texts, config, count_links)
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the smallest id in each similarity group, preserving all columns.

    Documents are identified by id: rows with a null id are always kept, and rows with the same id
    and text are deduplicated. Text that is null or has no words belongs to no group and is kept.
    """
    duplicates = materialize(
        similarity_groups(docs, config, count_links=False)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .where(~F.col("stays") | (F.col("rows") > 1))
    )
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    retained_df = packed_df.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated_df = (
            packed_df.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
            .withColumn("content", F.sha2("row.text", 256))
            .dropDuplicates(["doc_id", "content"])
        )
        retained_df = retained_df.unionByName(deduplicated_df.drop("content"))
    return unpack_rows(retained_df, docs.columns, {})


def choose_size_boundary(candidates: DataFrame) -> int:
    """Return the set size below which subset enumeration saves the most over inverted-list scans.

    Each subset costs one row, but enumeration avoids replicating a set to pools reached by only one
    of its lists. A subset's list can be as long as the shorter of its two shingles' lists, as it is
    for near-duplicates, so the only guaranteed saving in entries is the difference between the
    longest and second-longest lists.
    """
    num_shared = F.size("shared").cast("long")
    list_lengths = F.sort_array("shared.length", asc=False)
    saved_entries = F.get(list_lengths, 0) - F.zeroifnull(F.get(list_lengths, 1))

    def has_unique_pool(entry: Column, index: Column) -> Column:
        prev_pool, next_pool = (
            F.get("shared", index + offset)["pool"] for offset in (-1, 1)
        )
        return ~entry["pool"].eqNullSafe(prev_pool) & ~entry["pool"].eqNullSafe(
            next_pool
        )

    saved_items = saved_entries + F.size(F.filter("shared", has_unique_pool)) * F.col(
        "n_shingles"
    )
    extra_rows = num_shared * (num_shared - 1) / 2 - (num_shared - 1)
    size_class = F.floor(_SIZE_CLASSES_PER_OCTAVE * F.log2("n_shingles"))
    savings = candidates.groupBy(size_class).agg(
        F.sum(saved_items / _ITEMS_PER_ROW - extra_rows)
    )
    boundary, best_saving, total_saving = 0, 0.0, 0.0
    for size_class, saving in sorted(savings.collect()):
        total_saving += saving
        if total_saving > best_saving:
            boundary = math.ceil(2 ** ((size_class + 1) / _SIZE_CLASSES_PER_OCTAVE))
            best_saving = total_saving
    return boundary


def _compute_groups(
    docs: DataFrame, config: JaccardJoin, count_links: bool
) -> DataFrame:
    doc_prefixes = materialize(_with_prefixes(docs, config))
    distinct_sets = materialize(
        doc_prefixes.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("row").alias("set_id"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    docs_with_set_id = doc_prefixes.drop("prefix").join(
        distinct_sets, ["fingerprint", "n_shingles"], "left"
    )
    duplicate_rows = materialize(
        docs_with_set_id.where(F.col("row") != F.col("set_id")).select("row")
    )
    postings = doc_prefixes.join(
        broadcast_if_small(duplicate_rows), "row", "left_anti"
    ).select(F.col("row").alias("set_id"), F.posexplode("prefix").alias("place", "key"))
    candidates = materialize(_find_shared_prefixes(postings, distinct_sets, config))
    pool_members, shingle_sets = run_concurrently(
        docs.sparkSession,
        lambda: materialize(
            _build_pool_members(
                _generate_blocking_keys(candidates, config), distinct_sets
            )
        ),
        lambda: materialize(_recompute_shingle_sets(docs, candidates, config)),
    )
    edges = _find_links(pool_members, shingle_sets, config, count_links)

    roots = connected_components(edges, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    sets_with_root = distinct_sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    component_ids = materialize(
        sets_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_components = sets_with_root.join(link_counts, "set_id", "left").join(
        component_ids, "root"
    )
    n_links = F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    return doc_prefixes.join(
        set_components, ["fingerprint", "n_shingles"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([n_links] if count_links else []),
    )


def _prefix_margin(size: int | Column) -> int | Column:
    """Return the number of prefix shingles stored beyond those a matching set may be missing."""
    return 2 + (F.shiftright(size, 5) if isinstance(size, Column) else size >> 5)


def _min_overlap(config: JaccardJoin) -> Column:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    numerator, denominator = config.ratio.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _with_prefixes(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    common_shingles, counts = find_common_shingles(
        docs, config.shingle_words, config.ranked_shingles
    )
    # Order shingles by floor(log2(count)), then by hash.
    log_counts = np.append(np.log2(counts), 0).astype(np.uint8)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(common_shingles), log_counts)
    )
    shingle_words = config.shingle_words
    ratio = config.ratio

    def compute_prefixes(chunk: pa.RecordBatch) -> Columns:
        index, rank_lookup = broadcast_ranks.value
        shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
        sizes = [len(shingles) for shingles in shingle_sets]
        ranks = np.split(
            rank_lookup[index.get_indexer(np.concatenate(shingle_sets))],
            np.cumsum(sizes),
        )
        prefixes = [
            shingles[
                rank.argsort(kind="stable")[
                    : size - math.ceil(ratio * size) + _prefix_margin(size)
                ]
            ]
            for shingles, rank, size in zip(shingle_sets, ranks, sizes)
        ]
        return sizes, [fingerprint(shingles) for shingles in shingle_sets], prefixes

    doc_prefixes = with_computed_columns(
        docs,
        "n_shingles long, fingerprint binary, prefix array<long>",
        compute_prefixes,
    )
    return doc_prefixes.drop("text").withColumn("row", F.monotonically_increasing_id())


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``key`` is in multiple sets, adding its list ``length`` and ``pool``."""
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"), F.min("set_id").alias("pool")
    )
    return postings.join(materialize(key_stats.where(F.col("length") > 1)), "key")


def _find_shared_prefixes(
    postings: DataFrame, distinct_sets: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return candidate sets, each with the ``shared`` prefix shingles needed to find its matches.

    The first ``j`` common shingles of two matching sets lie within the first
    ``size - min_overlap + j`` of each, so their prefixes share at least ``margin`` shingles. Sets
    that share fewer cannot match and are pruned. The rest can drop all but two of the margin's
    shingles, in any globally consistent order. Shingles with the lowest pool ids are dropped, which
    removes long inverted lists and chance matches with the pools of unrelated sets.
    """
    min_overlap = _min_overlap(config)
    margin = F.least(_prefix_margin(min_overlap), min_overlap).cast("int")
    entries = F.collect_list(F.struct("pool", "key", "length", "place"))
    last_required_pos = F.get(F.sort_array("shared.place"), margin - 1)
    return (
        _filter_shared_postings(postings)
        .groupBy("set_id")
        .agg(F.sort_array(entries, asc=False).alias("shared"))
        .join(distinct_sets, "set_id")
        .where(last_required_pos < F.col("n_shingles") - min_overlap + margin)
        .withColumn("shared", F.slice("shared", 1, F.size("shared") - margin + 2))
    )


def _generate_blocking_keys(candidates: DataFrame, config: JaccardJoin) -> DataFrame:
    """Generate blocking keys: hashed shingle pairs for small sets, single shingles for large sets.

    A small set also gets single-shingle keys if it could match a large set, or if one common
    shingle could be enough for a match.
    """
    boundary = (
        choose_size_boundary(candidates) if config.boundary is None else config.boundary
    )
    size = F.col("n_shingles")
    min_overlap = _min_overlap(config)
    pair_keys = (
        candidates.where(size < boundary)
        .select("set_id", F.col("shared.key").alias("keys"))
        .select("set_id", "keys", F.posexplode("keys").alias("index", "second"))
        .select(
            "set_id",
            "second",
            F.explode(F.slice("keys", 1, F.col("index"))).alias("first"),
        )
        .select("set_id", F.xxhash64("first", "second").alias("key"))
    )
    probe_shingles = F.slice(
        "shared.key", 1, F.size("shared") - (min_overlap > 1).cast("int")
    )
    probe_sets = candidates.where(
        (size >= math.ceil(config.ratio * boundary)) | (min_overlap < 2)
    )
    shingle_keys = probe_sets.select("set_id", F.explode(probe_shingles).alias("key"))
    return pair_keys.unionByName(shingle_keys)


def _build_pool_members(
    blocking_keys: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return one row per set and pool, with the set's keys in that pool and in earlier pools."""
    pool = F.col("pool")
    return (
        _filter_shared_postings(blocking_keys)
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("pool", "key")).alias("keys"))
        .join(distinct_sets, "set_id")
        .withColumn("pool", F.explode(F.array_distinct("keys.pool")))
        .select(
            "pool",
            "set_id",
            "n_shingles",
            "copies",
            F.filter("keys", lambda entry: entry["pool"] == pool)["key"].alias(
                "own_keys"
            ),
            F.filter("keys", lambda entry: entry["pool"] < pool)["key"].alias(
                "earlier_keys"
            ),
        )
    )


def _recompute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Recompute shingles from one text per candidate set, which is cheaper than storing all sets."""
    shingle_words = config.shingle_words

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
        return [fingerprint(shingles) for shingles in shingle_sets], shingle_sets

    candidate_ids = broadcast_if_small(candidates.select("first_id"))
    texts = docs.join(
        candidate_ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    )
    return (
        map_chunks(
            texts.select(sanitize_text()),
            "fingerprint binary, shingles array<long>",
            compute_shingles,
        )
        .dropDuplicates(["fingerprint"])
        .join(candidates.select("fingerprint", "set_id"), "fingerprint")
        .drop("fingerprint")
    )


def _find_links(
    pool_members: DataFrame,
    shingle_sets: DataFrame,
    config: JaccardJoin,
    count_links: bool,
) -> DataFrame:
    block_size = tiles.BlockSize.of(pool_members, config.block_shingles)
    blocked_df = tiles.assign_blocks(pool_members, block_size, F.lit(False))
    if count_links or not block_size.is_crowded:
        return materialize(
            tiles.compare_blocks(blocked_df, shingle_sets, config.ratio, all_tiles=True)
        )

    # Compare adjacent blocks first, which connects most of a large group at linear cost.
    multi_block_df = blocked_df.where(F.col("blocks") > 1)
    initial_edges = materialize(
        tiles.compare_blocks(
            multi_block_df, shingle_sets, config.ratio, all_tiles=False
        )
    )
    roots = connected_components(initial_edges, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    members_with_root = pool_members.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    largest_components = materialize(
        members_with_root.groupBy("pool", "root")
        .count()
        .where(F.col("count") > 1)
        .groupBy("pool")
        .agg(F.max_by("root", "count").alias("largest"))
    )
    in_largest_component = F.col("root").eqNullSafe(F.col("largest"))
    blocked_df = tiles.assign_blocks(
        members_with_root.join(largest_components, "pool", "left"),
        block_size,
        in_largest_component,
    )
    return initial_edges.unionByName(
        materialize(
            tiles.compare_blocks(blocked_df, shingle_sets, config.ratio, all_tiles=True)
        )
    )
