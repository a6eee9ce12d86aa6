"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, iter_chunks, map_batches, sanitize_text
from wattledger.llm.bounded import top_k_by_count
from wattledger.llm.words import TokenizedTexts, distinct
from wattledger.runtime import materialize, scratch_scope

_COUNTING_WINDOW = 4_000_000


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = TokenizedTexts.of(texts)
    vocabulary, codes = distinct(words.strings)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that shingles never span two texts and short texts still fill a shingle.
    padded = np.insert(
        word_hashes[codes], np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    shingle_hashes = padded
    for shift in range(1, shingle_size):
        shingle_hashes = arrays.mix64(shingle_hashes[:-1]) + padded[shift:]
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - shingle_size + 1, lengths > 0)
    signed_hashes = shingle_hashes.view(np.int64)
    return [
        arrays.sorted_distinct(signed_hashes[start:end])
        for start, end in zip(starts, ends)
    ]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal shingle sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def find_common_shingles(
    docs: DataFrame, shingle_size: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` frequent shingles and lower bounds on their document frequencies.

    All texts are scanned, but each task emits only the shingles that repeat within a buffer of a
    few million. Most shingles occur only once, so this keeps them out of the shuffle.
    """

    def count_repeated(buffer: list[np.ndarray]) -> Columns:
        values = np.concatenate(buffer)
        values.sort()
        shingles, repeats = np.unique(
            values[1:][values[1:] == values[:-1]], return_counts=True
        )
        return shingles, repeats + 1

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for chunk in iter_chunks(batches):
            buffer.append(
                np.concatenate(compute_shingle_sets(chunk["text"], shingle_size))
            )
            if sum(map(len, buffer)) >= _COUNTING_WINDOW:
                yield count_repeated(buffer)
                buffer = []
        if buffer:
            yield count_repeated(buffer)

    with scratch_scope():
        counts = map_batches(
            docs.select(sanitize_text()), "shingle long, count long", count_shingles
        )
        totals = materialize(
            counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        )
        top_shingles = top_k_by_count(totals, "shingle", limit)
    return top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()
