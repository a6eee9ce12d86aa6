"""Main-text extraction from web pages, using one inferred wrapper (page template) per host."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import (
    Columns,
    with_computed_columns,
    iter_chunks,
    map_batches,
    map_chunks,
    unpack_rows,
    sanitize_text,
)
from wattledger.llm.markup import parse
from wattledger.llm.wrappers import WrapperNode, align, build_page_wrapper, main_text
from wattledger.operators.joins import JoinSalts, broadcast_if_small
from wattledger.runtime import materialize

_SCHEMA = "host string, wrapper string, pattern string"
_MAX_HOSTS_IN_MEMORY = 1024
_NUM_SALT_BUCKETS = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` and a human-readable ``pattern`` for each ``host`` in ``url``.

    Each task incrementally aligns its pages per host, so only partial wrappers are shuffled. These
    are merged in two stages, the first salted, so no single task processes all of a skewed host.
    Every page contributes its terms and votes, with no limit on wrapper size. Pages without a host
    or HTML are skipped.
    """

    def infer_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        stacks_by_host: dict[str, _WrapperMergeStack] = defaultdict(_WrapperMergeStack)
        for chunk in iter_chunks(batches):
            for host, html in zip(*chunk.to_pydict().values()):
                stacks_by_host[host].add(build_page_wrapper(parse(html)))
            if len(stacks_by_host) > _MAX_HOSTS_IN_MEMORY:
                yield from _iter_wrapper_batches(stacks_by_host.items())
                stacks_by_host.clear()
        yield from _iter_wrapper_batches(stacks_by_host.items())

    nonempty_pages = pages.where(F.col("html") != "").select(
        _extract_host(), sanitize_text("html")
    )
    partial_wrappers = map_batches(
        nonempty_pages.where(F.col("host") != ""), _SCHEMA, infer_partial_wrappers
    )
    salted_wrappers = _merge_wrappers(
        partial_wrappers, F.pmod(F.xxhash64("wrapper"), _NUM_SALT_BUCKETS)
    )
    return _merge_wrappers(salted_wrappers, F.lit(0))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each full ``html`` page's main content, as space-joined blocks.

    Each page is aligned with its host's wrapper, which is inferred from ``pages`` by default. The
    wrapper identifies the host's variable content region and its boilerplate text. Blocks marked up
    as menus, adverts, comments and similar are always removed. Page elements missing from the
    wrapper are treated as optional, and pages without a wrapper are processed on their own.

    Null or empty HTML yields an empty string, and a null or unparseable ``url`` has no host. Ties
    between regions go to the first. Duplicate rows are preserved, empty input gives empty output,
    and an existing ``text`` column is replaced.
    """

    def keep_shared_terms(chunk: pa.RecordBatch) -> Columns:
        full_wrappers = map(WrapperNode.from_json, chunk["wrapper"].to_pylist())
        return chunk["host"], [wrapper.shared().to_json() for wrapper in full_wrappers]

    host_wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    if wrappers is None:
        host_wrappers = map_chunks(
            host_wrappers, "host string, wrapper string", keep_shared_terms
        )
    materialized_df = materialize(host_wrappers)
    packed_df = pages.select(F.struct("*").alias("row"), _extract_host())
    lookup_df = broadcast_if_small(materialized_df)
    salts = (
        JoinSalts.of(packed_df, "host")
        if lookup_df is materialized_df
        else JoinSalts("host", {})
    )
    joined_df = salts.join(packed_df, lookup_df, ["host"], "row.url", "left")

    def extract_texts(chunk: pa.RecordBatch) -> Columns:
        htmls, serialized_wrappers = chunk.to_pydict().values()
        parsed_wrappers = {
            wrapper: WrapperNode.from_json(wrapper)
            for wrapper in set(serialized_wrappers)
            if wrapper
        }
        texts = []
        for html, wrapper in zip(htmls, serialized_wrappers):
            page = build_page_wrapper(parse(html))
            texts.append(
                main_text(align(page, parsed_wrappers[wrapper]) if wrapper else page)
            )
        return [texts]

    extracted_df = with_computed_columns(
        joined_df,
        "text string",
        extract_texts,
        [sanitize_text("row.html"), F.col("wrapper")],
    )
    return unpack_rows(extracted_df, pages.columns, {"text": F.col("text")})


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?([^/?#:\s]*)"
    return F.regexp_extract(
        F.lower(F.coalesce("url", F.lit(""))), host_pattern, 1
    ).alias("host")


def _merge_wrappers(wrappers: DataFrame, salt: Column) -> DataFrame:
    """Merge wrappers by host and salt, in an order that is deterministic across task retries."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        yield from _iter_wrapper_batches(
            (
                host,
                _WrapperMergeStack(
                    WrapperNode.from_json(row["wrapper"]) for row in group
                ),
            )
            for (host, _), group in groupby(rows, itemgetter("host", "salt"))
        )

    partitioned_df = wrappers.select("host", salt.alias("salt"), "wrapper").repartition(
        "host", "salt"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*partitioned_df.columns),
        _SCHEMA,
        merge_partition,
    )


class _WrapperMergeStack:
    """Stack of wrappers pending a merge, each more than twice the size of the one above it.

    Merging wrappers of similar size keeps the cost near linear even if every page adds new terms.
    """

    def __init__(self, wrappers: Iterable[WrapperNode] = ()) -> None:
        self._layers: list[tuple[int, WrapperNode]] = []
        for wrapper in wrappers:
            self.add(wrapper)

    def add(self, wrapper: WrapperNode) -> None:
        size = 0
        for size, node in enumerate(wrapper.walk(), 1):
            node.captures = []
        while self._layers and self._layers[-1][0] <= 2 * size:
            wrapper = align(wrapper, self._layers.pop()[1])
            size = sum(1 for _ in wrapper.walk())
        self._layers.append((size, wrapper))

    def aligned(self) -> WrapperNode:
        """Merge all pending wrappers into one, emptying the stack."""
        _, wrapper = self._layers.pop()
        while self._layers:
            wrapper = align(wrapper, self._layers.pop()[1])
        return wrapper


def _iter_wrapper_batches(
    host_stacks: Iterable[tuple[str, _WrapperMergeStack]],
) -> Iterator[Columns]:
    wrappers = ((host, stack.aligned()) for host, stack in host_stacks)
    rows = ((host, wrapper.to_json(), str(wrapper)) for host, wrapper in wrappers)
    while batch := list(islice(rows, _MAX_HOSTS_IN_MEMORY)):
        yield list(zip(*batch))
