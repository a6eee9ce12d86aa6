"""Score texts with a hashed maximum-entropy language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end-of-text token.
The most frequent tokens each get their own model outcome. All other tokens are bucketed by the
lexicographic range between two frequent tokens, and additional softmax levels identify them within
the bucket. Every vocabulary token therefore stays distinct, both as context and as target. The
vocabulary can be any size: it remains a DataFrame, and only the most frequent tokens are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import (
    Columns,
    with_computed_columns,
    iter_chunks,
    map_batches,
    map_chunks,
    sanitize_text,
)
from wattledger.llm.bounded import top_k_by_count
from wattledger.llm.lexicon import Lexicon
from wattledger.llm.maxent import (
    FEATURES,
    NUM_OUTCOMES,
    BRANCHING_FACTOR,
    SoftmaxLevel,
    MaxEnt,
    aligned,
    hash_contexts,
)
from wattledger.llm.words import TokenizedTexts, distinct, lookup_indices
from wattledger.runtime import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    short_lived_shuffles,
)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
_UPDATE_BLOCKS = 256
_MAX_BROADCAST_TOKEN_BYTES = 64
_CARRIED_TOKENS = 200_000
# Work on frequent tokens is repeated per chunk, so tokenize each batch of texts as a single chunk.
_TEXT_BYTES = 6 << 20
_ENCODED_COLUMNS = ("codes", "places", "joined")


@dataclass(frozen=True)
class Alphabet:
    """Maps ``common[i]`` to outcome ``2 * i + 1`` and the token range before it to ``2 * i``."""

    common: pa.Array

    def outcomes(self, tokens: pa.Array) -> np.ndarray:
        indices = lookup_indices(tokens, self.common)
        buckets = np.searchsorted(_sort_keys(self.common), _sort_keys(tokens), "right")
        return np.where(indices >= 0, 2 * indices + 1, 2 * buckets).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: The materialized ``count`` and ID (``number``) of every training ``token``.
        n_tokens, n_types: The total and distinct training token counts.
        texts: The materialized ``doc_id`` and encoded tokens of every training text, if retained.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    alphabet: Alphabet
    lexicon: Lexicon
    weights: np.ndarray
    texts: DataFrame | None = None


def train_language_model(
    docs: DataFrame, rounds: int = 3, hash_bits: int = 15, keep_texts: bool = False
) -> LanguageModel:
    """Count the tokens in the ``text`` column, then run one epoch of gradient descent.

    The epoch is split into ``rounds``. In each round, every task trains on its partition starting
    from the current weights, and the updates are averaged, weighted by token count. Each feature
    has ``2 ** hash_bits`` weight rows. Null texts are treated as empty; rows are not deduplicated.

    With ``keep_texts``, ``docs`` must have a ``doc_id`` column, and the encoded texts stay
    materialized so that :func:`score_texts` can score them without a second vocabulary lookup.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        tokens, codes, _ = _tokenize(chunk["text"])
        return tokens, np.bincount(codes)

    with short_lived_shuffles(spark):
        counts = materialize(
            map_chunks(texts, "token string, count long", count_tokens, _TEXT_BYTES)
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        alphabet = Alphabet(
            _most_frequent_tokens(counts, NUM_OUTCOMES // 2 - 1)[0].sort()
        )
        counts, lexicon = _assign_token_ids(counts, alphabet)
        broadcast_tokens, by_code = _build_codebook(counts, lexicon, _CARRIED_TOKENS)

    weights = np.zeros((2 * len(FEATURES) << hash_bits, BRANCHING_FACTOR), np.float32)
    # Each task emits a fixed-size update, so give it a full partition of data to amortize the cost.
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(parallelism, texts.rdd.getNumPartitions() // rounds)
    input_df = docs.select("doc_id", sanitize_text()) if keep_texts else texts
    with nullcontext() if keep_texts else scratch_scope(), short_lived_shuffles(spark):
        sharded_df = input_df.withColumn("turn", F.pmod(F.xxhash64("text"), rounds))
        encoded_df = materialize_with_cleanup(
            spark, lambda: _number_texts(sharded_df, counts, alphabet, broadcast_tokens)
        )
        for round_idx in range(rounds):
            round_df = (
                encoded_df.where(F.col("turn") == round_idx)
                .select(*_ENCODED_COLUMNS)
                .coalesce(num_partitions)
            )
            weights += _mean_update(round_df, by_code, lexicon, weights)
    run_lengths = np.diff(lexicon.runs)
    n_tokens = int(run_lengths @ lexicon.counts)
    n_types = int(run_lengths.sum()) - NUM_OUTCOMES
    training_texts_df = encoded_df.drop("turn") if keep_texts else None
    return LanguageModel(
        counts, n_tokens, n_types, alphabet, lexicon, weights, training_texts_df
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    carried_tokens: int = _CARRIED_TOKENS,
    with_training_texts: bool = False,
) -> DataFrame:
    """Compute the log10 probability of the full text of each row in ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the
    unigram baseline with add-one smoothing) and ``score``. The ``carried_tokens`` most frequent
    tokens are broadcast, which keeps hot keys out of the join that resolves the remaining token
    IDs. This setting does not affect the result. ``with_training_texts`` also scores the model's
    retained training texts, as if they were in ``docs``.

    A null or empty text consists of just the end token. Duplicate rows and rows with null IDs are
    scored individually, empty input gives empty output, and other columns are ignored. A model
    trained on no data has no known tokens, a base score of 0 and a uniform outcome distribution.
    """
    if with_training_texts and model.texts is None:
        raise ValueError(
            "The model has no training texts; train it with keep_texts=True."
        )
    # A smaller codebook is a prefix of a larger one, so the larger one decodes both encodings.
    codebook_limit = max(carried_tokens, _CARRIED_TOKENS if with_training_texts else 0)
    broadcast_tokens, by_code = _build_codebook(
        model.counts, model.lexicon, codebook_limit
    )
    broadcast_tokens = broadcast_tokens[:carried_tokens]
    encoded_df = _number_texts(
        docs.select("doc_id", "text"), model.counts, model.alphabet, broadcast_tokens
    )
    if with_training_texts:
        encoded_df = model.texts.unionByName(encoded_df)
    maxent = MaxEnt(model.lexicon.outcome_mass(), model.weights)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (maxent, model.lexicon, by_code)
    )
    log_normalizer = np.log10(model.n_tokens + model.n_types + 1)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        maxent, lexicon, by_code = model_bc.value
        token_ids, offsets = _decode_token_ids(chunk, by_code)
        counts, log_probs = _score_tokens(maxent, token_ids, offsets, lexicon)
        return (
            np.diff(offsets),
            arrays.segment_sums(counts > 0, offsets),
            arrays.segment_sums(np.log10(counts + 1), offsets)
            - np.diff(offsets) * log_normalizer,
            arrays.segment_sums(log_probs, offsets) / np.log(10),
        )

    schema = "n_tokens long, n_known long, base_score double, score double"
    return with_computed_columns(
        encoded_df, schema, score_chunk, [*map(F.col, _ENCODED_COLUMNS)]
    ).drop(*_ENCODED_COLUMNS)


def _assign_token_ids(
    counts: DataFrame, alphabet: Alphabet
) -> tuple[DataFrame, Lexicon]:
    """Return ``counts`` with a token ID column (``number``), and the lexicon for those IDs."""

    def assign_outcomes(chunk: pa.RecordBatch) -> Columns:
        return chunk["token"], chunk["count"], alphabet.outcomes(chunk["token"])

    outcomes_df = map_chunks(
        counts, "token string, count long, outcome int", assign_outcomes
    )
    runs = (
        outcomes_df.groupBy("outcome", "count")
        .agg(F.count("*").alias("types"))
        .toArrow()
    )
    lexicon = Lexicon.of(*(column.to_numpy() for column in runs.columns))
    starts = F.from_json(F.lit(str(lexicon.starts.tolist())), "array<long>")
    rank = F.row_number().over(
        Window.partitionBy("outcome").orderBy(F.desc("count"), "token")
    )
    token_id = (starts[F.col("outcome")] + rank).alias("number")
    return materialize(outcomes_df.select("token", "count", token_id)), lexicon


def _build_codebook(
    counts: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``limit`` tokens to broadcast, and an array mapping codes to token IDs."""
    broadcast_tokens, token_ids = _most_frequent_tokens(counts, limit, "number")
    return broadcast_tokens, np.append(lexicon.starts[:-1], token_ids)


def _number_texts(
    docs: DataFrame, counts: DataFrame, alphabet: Alphabet, carried: pa.Array
) -> DataFrame:
    """Replace ``text`` with its token ``codes``, using ``carried`` as the broadcast vocabulary.

    Any other token is encoded as the unknown token of its outcome. If the join with ``counts``
    matches it, its position is recorded in ``places`` and its token ID in ``joined``.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(carried)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, codes, offsets = _tokenize(chunk["text"])
        indices = lookup_indices(tokens, vocabulary_bc.value)
        rare_positions = np.flatnonzero((indices < 0)[codes])
        global_codes = indices + NUM_OUTCOMES
        global_codes[indices < 0] = alphabet.outcomes(tokens.filter(indices < 0))
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return (
            arrays.to_lists(global_codes[codes], offsets),
            arrays.to_lists(
                rare_positions - offsets[arrays.segment_ids(rare_offsets)], rare_offsets
            ),
            arrays.to_lists(tokens.take(codes[rare_positions]), rare_offsets),
        )

    schema = "codes array<int>, place array<int>, token array<string>"
    partially_encoded_df = materialize(
        with_computed_columns(docs, schema, encode_chunk, chunk_bytes=_TEXT_BYTES)
        .drop("text")
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    # Encoded rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions()
    )
    rare_tokens_df = (
        partially_encoded_df.select("text_id", F.inline(F.arrays_zip("place", "token")))
        .join(counts, "token")
        .repartition(num_partitions, "text_id")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("place", "number")).alias("found"))
    )
    rare_token_columns = {
        "places": F.coalesce("found.place", F.array()),
        "joined": F.coalesce("found.number", F.array()),
    }
    repartitioned_df = partially_encoded_df.drop("place", "token").repartition(
        num_partitions, "text_id"
    )
    encoded_df = repartitioned_df.join(rare_tokens_df, "text_id", "left").withColumns(
        rare_token_columns
    )
    return encoded_df.drop("text_id", "found")


def _decode_token_ids(
    chunk: pa.RecordBatch, by_code: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a chunk of encoded texts into flattened token IDs and per-text offsets."""
    codes, offsets = arrays.from_lists(chunk["codes"])
    rare_positions, rare_offsets = arrays.from_lists(chunk["places"])
    token_ids = by_code[codes]
    token_ids[offsets[arrays.segment_ids(rare_offsets)] + rare_positions] = (
        arrays.from_lists(chunk["joined"])[0]
    )
    return token_ids, offsets


def _hash_token_contexts(
    token_ids: np.ndarray, outcomes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash the preceding context of each token.

    Each feature is computed over both token IDs and outcomes. The outcome features still provide
    signal for unseen token combinations.
    """
    return np.vstack(
        [hash_contexts(token_ids, offsets), hash_contexts(outcomes, offsets)]
    )


def _build_events(
    token_ids: np.ndarray, offsets: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, Iterator[SoftmaxLevel]]:
    """Return each token's context hashes, its outcome and the softmax levels below that outcome."""
    unique_ids, inverse = arrays.unique_with_inverse(token_ids)
    outcomes = lexicon.outcomes_of(unique_ids)[inverse]
    return (
        _hash_token_contexts(token_ids, outcomes, offsets),
        outcomes,
        lexicon.choices(token_ids, outcomes),
    )


def _score_tokens(
    model: MaxEnt, token_ids: np.ndarray, offsets: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's training count and natural log probability.

    Tokens are processed in ID order for cache locality, since nearby IDs share many weights.
    """
    order = arrays.stable_argsort(token_ids)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    sorted_ids = token_ids[order]
    outcomes = lexicon.outcomes_of(sorted_ids)
    context = (
        _hash_token_contexts(token_ids, outcomes[inverse_order], offsets)
        .T.take(order, axis=0)
        .T
    )
    log_probs = model.log_probabilities(
        context, outcomes, lexicon.choices(sorted_ids, outcomes)
    )
    return lexicon.counts_of(sorted_ids)[inverse_order], log_probs[inverse_order]


def _mean_update(
    texts: DataFrame, by_code: np.ndarray, lexicon: Lexicon, weights: np.ndarray
) -> np.ndarray:
    model_bc = texts.sparkSession.sparkContext.broadcast((weights, lexicon, by_code))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_weights, lexicon, by_code = model_bc.value
        model = MaxEnt(lexicon.outcome_mass(), aligned(initial_weights))
        total_tokens = 0
        for chunk in iter_chunks(batches):
            token_ids, offsets = _decode_token_ids(chunk, by_code)
            model.train(*_build_events(token_ids, offsets, lexicon))
            total_tokens += len(token_ids)
        if total_tokens:
            new_blocks, old_blocks = (
                matrix.reshape(_UPDATE_BLOCKS, -1)
                for matrix in (model.weights, initial_weights)
            )
            for block, (new, old) in enumerate(zip(new_blocks, old_blocks)):
                yield [block], [total_tokens], [
                    (new - old).astype(np.float16).tobytes()
                ]

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for block, n_tokens, payload in zip(*batch.to_pydict().values()):
                total_tokens, weighted_sum = block_totals.get(block, (0, 0.0))
                update = np.frombuffer(payload, np.float16).astype(float)
                block_totals[block] = (
                    total_tokens + n_tokens,
                    weighted_sum + n_tokens * update,
                )
        for block, (total_tokens, weighted_sum) in block_totals.items():
            yield [block], [(weighted_sum / total_tokens).astype(np.float32).tobytes()]

    updates_df = map_batches(
        texts, "block int, tokens long, part binary", train_partition
    )
    mean_updates_df = map_batches(
        updates_df.repartition("block"), "block int, part binary", average_updates
    )
    update = np.zeros_like(weights)
    for block, payload in mean_updates_df.collect():
        update.reshape(_UPDATE_BLOCKS, -1)[block] = np.frombuffer(payload, np.float32)
    model_bc.destroy()
    return update


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the per-text offsets."""
    words = TokenizedTexts.of(texts)
    vocabulary, codes = distinct(words.strings)
    return (
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(codes, words.offsets[1:], len(vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _most_frequent_tokens(
    counts: DataFrame, limit: int, value: str = "count"
) -> tuple[pa.Array, np.ndarray]:
    """Return the top ``limit`` tokens short enough to broadcast, and their ``value`` column."""
    top = top_k_by_count(
        counts.where(F.octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES),
        "token",
        limit,
    )
    return top["token"].combine_chunks(), top[value].to_numpy()


def _sort_keys(tokens: pa.Array) -> np.ndarray:
    """Pack the first eight bytes of each token into an integer sort key."""
    data, offsets = arrays.to_bytes(tokens)
    prefixes = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 8)), 8)[
        offsets[:-1]
    ]
    padding_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).astype(np.uint64)
    return prefixes.view(">u8").ravel() >> padding_bits << padding_bits
