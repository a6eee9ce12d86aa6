"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains. Sampling document ``i`` at rate
``r[i]`` then yields ``sum(r[i] * tokens[i] * posterior[i])`` expected tokens per domain, and the
rates are fitted by nonnegative least squares so that these totals meet the targets.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import (
    Columns,
    with_computed_columns,
    map_batches,
    map_chunks,
    unpack_rows,
    sanitize_text,
)
from wattledger.llm.fitting import sample_labelled_documents, minimize
from wattledger.llm.words import NOT_SPACE, byte_class_mask
from wattledger.runtime import materialize, scratch_scope

_BUCKET_BITS = 9
_NUM_FEATURES = (1 << _BUCKET_BITS) + 1
_SCHEMA = "n_tokens long, posterior map<string, double>, rate double, copies int"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on a text's hashed byte trigrams and its length."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and domain posterior of each text."""
        token_counts, features = _extract_features(texts)
        return token_counts, _softmax(features @ self.weights + self.bias)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as a sequence of gradient steps.

    A document's rate is computed from its posterior by replaying the steps, so the model keeps no
    per-document state and the rates need not be joined back to the corpus.

    Attributes:
        steps: The momentum and per-domain direction of each gradient step.
        targets, expected: Tokens per domain, as requested and as expected under the fitted rates.
    """

    classifier: DomainClassifier
    start: float
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posterior: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posterior), self.start)
        for momentum, direction in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posterior @ direction
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates


@scratch_scope()
def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 64 << 20,
) -> DomainClassifier:
    """Train a classifier on documents that have a ``domain`` in ``labels``, joined on ``doc_id``.

    The sample is bounded by ``max_documents`` and ``max_bytes``, and only its fixed-size feature
    vectors are collected. Null labels are ignored. With no labels, the classifier has no domains.
    """

    def featurize(chunk: pa.RecordBatch) -> Columns:
        return (
            chunk["doc_id"],
            chunk["label"],
            _matrix_to_lists(_extract_features(chunk["text"])[1]),
        )

    labels_df = labels.select("doc_id", F.col("domain").cast("string").alias("label"))
    sample_df = sample_labelled_documents(
        docs.select("doc_id", "text"), labels_df, max_documents, max_bytes
    )
    features_df = map_chunks(
        sample_df, "doc_id long, label string, features array<float>", featurize
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = deduplicated_df.toArrow().sort_by("doc_id")
    if not table.num_rows:
        return DomainClassifier((), np.zeros((_NUM_FEATURES, 0)), np.zeros(0))

    domains, label_ids = np.unique(table["label"].to_numpy(), return_inverse=True)
    features = arrays.from_lists(table["features"])[0].reshape(-1, _NUM_FEATURES)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + np.float32(0.01)
    inputs = np.hstack(
        [(features - mean) / std, np.ones((len(label_ids), 1), np.float32)]
    )
    l2_penalty = np.append(np.full(_NUM_FEATURES, 30), 0.1).astype(np.float32)[:, None]

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = _softmax(inputs @ weights)
        errors[np.arange(len(label_ids)), label_ids] -= 1
        return inputs.T @ errors + l2_penalty * weights

    params = minimize(
        gradient, np.zeros((_NUM_FEATURES + 1, len(domains)), np.float32), 150, 0.03
    )
    weights = (params[:-1] / std[:, None]).astype(np.float64)
    return DomainClassifier(tuple(domains), weights, params[-1] - mean @ weights)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int | None = None,
) -> Mixture:
    """Fit sampling rates that split a token budget across domains in proportion to ``weights``.

    The budget is ``epochs`` times the corpus's token count. Runs accelerated projected gradient
    descent from uniform rates, with one aggregation over all documents per step, until no domain
    misses its target by more than ``tolerance`` times the budget. The residuals are whitened using
    the domain overlap matrix, so a step size of 1 is stable and nearly exact.

    A domain without a weight has a target of 0. Weights for domains unknown to the classifier are
    ignored, and if none remain the domains keep their original proportions. Rates and steps are
    unlimited unless ``max_rate`` or ``max_steps`` is given. Infeasible targets are approximated in
    the least-squares sense until the totals converge; a warning and ``expected`` report how close
    the fit is.
    """
    if min([*weights.values(), epochs, max_rate]) < 0:
        raise ValueError("Weights, epochs and max_rate must not be negative.")
    num_domains = len(classifier.domains)
    mixture = Mixture(
        classifier,
        min(epochs, max_rate),
        max_rate,
        np.zeros(num_domains),
        np.zeros(num_domains),
    )

    def classify(chunk: pa.RecordBatch) -> Columns:
        token_counts, posterior = classifier.classify(chunk["text"])
        return token_counts, _matrix_to_lists(posterior)

    with scratch_scope():
        schema = "tokens long, posterior array<double>"
        posteriors_df = materialize(
            map_chunks(docs.select(sanitize_text()), schema, classify)
        )
        overlap = _compute_overlap_matrix(posteriors_df, replace(mixture, start=1.0))
        domain_tokens = overlap.sum(axis=1)
        total_tokens = overlap.sum()
        if not total_tokens:
            return mixture
        shares = np.array([weights.get(domain, 0.0) for domain in classifier.domains])
        targets = epochs * (
            shares / shares.sum() * total_tokens if shares.any() else domain_tokens
        )
        whitening = np.linalg.inv(overlap + 1e-4 * total_tokens * np.eye(num_domains))
        expected = prev_expected = mixture.start * domain_tokens
        steps_since_restart = 0
        while max_steps is None or len(mixture.steps) < max_steps:
            if np.abs(expected - targets).max() <= tolerance * targets.sum():
                break
            momentum = steps_since_restart / (steps_since_restart + 3)
            direction = whitening @ (
                expected + momentum * (expected - prev_expected) - targets
            )
            mixture = replace(mixture, steps=(*mixture.steps, (momentum, direction)))
            expected, prev_expected = (
                _compute_overlap_matrix(posteriors_df, mixture).sum(axis=1),
                expected,
            )
            if (
                np.abs(expected - prev_expected).max()
                <= tolerance * targets.sum() / 100
            ):
                break
            # Adaptive restart: reset the momentum when the totals move in an ascent direction.
            steps_since_restart = (
                0
                if direction @ (expected - prev_expected) > 0
                else steps_since_restart + 1
            )
    abs_errors = np.abs(expected - targets)
    if abs_errors.max() > tolerance * targets.sum():
        worst_idx = abs_errors.argmax()
        message = "The mixture misses its targets: %s gets %.0f tokens instead of %.0f."
        _log.warning(
            message,
            classifier.domains[worst_idx],
            expected[worst_idx],
            targets[worst_idx],
        )
    return replace(mixture, targets=targets, expected=expected)


def add_mixing_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posterior``, ``rate`` and ``copies`` to every row.

    Tokens are whitespace-delimited and counted over the full text. ``copies`` is the rate
    stochastically rounded using a hash of ``doc_id``, the text and ``seed``, so it equals the rate
    in expectation and is deterministic across task retries.

    A null or empty text has no tokens and a rate of 0. Duplicate rows each count and get the same
    result. Empty input gives empty output, and existing columns with these names are overwritten.
    """
    domains = pa.array(mixture.classifier.domains, pa.string())

    def compute_rates(chunk: pa.RecordBatch) -> Columns:
        token_counts, posterior = mixture.classifier.classify(chunk["text"])
        rates = mixture.rates(posterior) * (token_counts > 0)
        posterior_map = pa.MapArray.from_arrays(
            pa.array(np.arange(len(chunk) + 1) * len(domains), pa.int32()),
            domains.take(np.tile(np.arange(len(domains)), len(chunk))),
            posterior.ravel(),
        )
        return (
            token_counts,
            posterior_map,
            rates,
            (rates + np.asarray(chunk["chance"])).astype(np.int32),
        )

    uniform_draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), 1 << 40) / (
        1 << 40
    )
    return with_computed_columns(
        docs, _SCHEMA, compute_rates, [sanitize_text(), uniform_draw.alias("chance")]
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row, unchanged, ``copies`` times, as computed by :func:`add_mixing_rates`."""
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    repeats = F.explode(F.array_repeat(F.lit(0), "copies"))
    return unpack_rows(
        add_mixing_rates(packed_df, mixture, seed).select("row", repeats),
        docs.columns,
        {},
    )


def _compute_overlap_matrix(posteriors_df: DataFrame, mixture: Mixture) -> np.ndarray:
    """Sum ``rate * tokens * outer(posterior, posterior)``; row sums give the tokens per domain."""
    num_domains = len(mixture.classifier.domains)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((num_domains, num_domains))
        for batch in batches:
            posterior = arrays.from_lists(batch["posterior"])[0].reshape(
                len(batch), num_domains
            )
            weighted_tokens = mixture.rates(posterior) * np.asarray(batch["tokens"])
            total += (posterior.T * weighted_tokens) @ posterior
        yield [[total.ravel()]]

    sum_exprs = [
        F.zeroifnull(F.sum(F.col("part")[i])) for i in range(num_domains * num_domains)
    ]
    partial_sums_df = map_batches(posteriors_df, "part array<double>", sum_partition)
    return np.array(partial_sums_df.agg(F.array(*sum_exprs)).first()[0], float).reshape(
        num_domains, num_domains
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token counts and features: square roots of trigram frequencies, plus log length."""
    data, offsets = arrays.to_bytes(texts)
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    buckets = trigrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS)
    in_token = byte_class_mask(data, NOT_SPACE)
    is_token_start = np.append(in_token, False)
    is_token_start[1:] &= ~in_token
    is_token_start[offsets] = np.append(in_token, False)[offsets]

    token_counts = np.zeros(len(texts), np.int64)
    features = np.zeros((len(texts), _NUM_FEATURES))
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        token_counts[row] = np.count_nonzero(is_token_start[start:end])
        features[row] = np.bincount(
            buckets[start : max(start, end - 2)], minlength=_NUM_FEATURES
        )
    features = np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1))
    features[:, -1] = np.log1p(token_counts)
    return token_counts, features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return arrays.to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
