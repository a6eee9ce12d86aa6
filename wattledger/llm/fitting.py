"""Shared model training utilities: fold assignment, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import sanitize_text
from wattledger.llm.bounded import sample_by_hash
from wattledger.runtime import materialize

# Minimum size counted per row, so the byte budget also caps the rows of a heavily duplicated id.
_MIN_ROW_BYTES = 256


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int, max_bytes: int
) -> DataFrame:
    """Sample whole documents with their ``label``, up to ``max_ids`` ids and ``max_bytes`` of text.

    Ids are sampled by hash. Null ids and labels are dropped, and an id with several labels gets the
    maximum.
    """
    valid_labels = materialize(
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_ids)
    row_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES))
    doc_sizes = (
        docs.select("doc_id", row_bytes.alias("size"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") <= max_bytes)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_ids)
        .toArrow()
    )
    within_budget = doc_sizes.filter(
        pa.array(np.cumsum(doc_sizes["size"].to_numpy()) <= max_bytes)
    )
    selected_labels = docs.sparkSession.createDataFrame(
        within_budget.drop_columns("size"), sampled_labels.schema
    )
    sanitized_docs = docs.drop("label").withColumn("text", sanitize_text())
    return materialize(sanitized_docs.join(F.broadcast(selected_labels), "doc_id"))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clipping parameters at ``lower_bound``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / num_steps) * direction, lower_bound
        )
    return params
