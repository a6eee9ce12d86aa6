"""Toxicity classification with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its words and their stems, and a noisy-or combines the
scores: ``1 - prod(1 - p)``. The loss uses only the combined score, so the model learns to identify
toxic sentences from document-level labels. The implementation uses hazards, ``-log(1 - p)``, which
are additive under the noisy-or.

Without calibration, one ambiguous word would count as much in a long clean text as in a short
insult. All hazards in a document are therefore scaled by a factor that depends on its evidence and
length. The factor is fitted under the same likelihood on out-of-fold predictions. A document never
scores below its highest-scoring sentence, so clean text cannot dilute an insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, with_computed_columns, map_chunks
from wattledger.llm.fitting import sample_labelled_documents, minimize
from wattledger.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_byte_lookup,
    distinct,
    byte_class_mask,
    lookup_indices,
)
from wattledger.runtime import scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_TERMINATORS = build_byte_lookup(rb"[.!?]")
_NUM_FOLDS = 5
# Chi-squared thresholds at which a feature's association with the label is significant (p = 0.001),
# and at which it is equally likely to be real or spurious, given the number of features tested.
_SIGNIFICANT, _CONVINCING = 10.83, 24.0
_LABEL_NOISE_RATE = 0.005
_MAX_HITS = 2_000_000
_NO_SCALING = np.array([0.0, 1.0, 0.0])
_SCHEMA = (
    "score double, predicted int, n_sentences long, "
    "offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the sentence model and the document-level scaling factor.

    ``cues`` holds the features: word stems, or whole words followed by a space. The most predictive
    features come first, and each word takes the weight of the first feature it matches.
    """

    cues: pa.Array
    weights: np.ndarray
    bias: float
    scaling: np.ndarray


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_bytes: int = 96 << 20,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    The sample is bounded by ``max_documents`` and ``max_bytes``. Spark counts its words and stems
    and selects the ``max_cues`` most predictive; only their occurrences are collected to the
    driver. Null labels are ignored, and an ID with conflicting labels is treated as toxic. Without
    toxic training examples, the model classifies every document as non-toxic.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), binary_labels, max_documents, max_bytes
    )
    features = _select_candidate_features(sample, max_cues)
    bags = _SentenceBags.of(sample, features)
    fold_ids = np.arange(len(bags.toxic)) % _NUM_FOLDS
    evidence = np.zeros(len(fold_ids))
    for fold in range(_NUM_FOLDS):
        held_out = fold_ids == fold
        evidence[held_out] = bags.evidence(*bags.fit(~held_out))[held_out]
    context = _build_context_features(evidence, bags.sentences)

    def compute_gradient(scaling: np.ndarray) -> np.ndarray:
        hazard = _scaled_hazard(context, scaling)
        hazard_grad = _loss_gradient(hazard, bags.toxic, _LABEL_NOISE_RATE)
        return context.T @ (hazard_grad * hazard) + (scaling - _NO_SCALING)

    scaling = minimize(
        compute_gradient, _NO_SCALING, 600, 0.1, np.array([-np.inf, 1.0, -np.inf])
    )
    ranking, weights, bias = bags.fit(fold_ids >= 0)
    return ToxicityModel(features.take(ranking), weights, bias, scaling)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score every sentence in each document's full ``text``; no other column affects the score.

    Adds ``score`` (the noisy-or of the sentence scores), ``predicted`` (1 if ``score`` is at least
    ``threshold``), ``n_sentences`` and ``offending``. For toxic documents, ``offending`` lists the
    sentences that reach either the threshold or half the highest sentence score, each with its
    ``score`` and its zero-based ``start`` and ``end`` offsets in code points. Ties are all listed.
    The document ``score`` is never below the sentence model's highest unscaled sentence score.

    Null or empty text, or text without words, scores 0. Duplicate rows are preserved and get equal
    scores, empty input gives empty output, and existing columns with these names are replaced.
    """
    weights = np.append(model.weights, 0.0)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        sentences, offsets = _split_sentences(chunk["text"])
        words = TokenizedTexts.of(sentences, ALPHANUMERIC)
        vocabulary, codes = distinct(words.strings)
        word_weights = weights[
            _lookup_feature_indices(vocabulary, model.cues).min(axis=1)
        ]
        has_words = np.diff(words.offsets) > 0
        logits = model.bias + arrays.segment_sums(word_weights[codes], words.offsets)
        hazards = np.logaddexp(0, logits) * has_words
        n_sentences = arrays.segment_sums(has_words, offsets)
        total_hazard = arrays.segment_sums(hazards, offsets)
        context = _build_context_features(
            total_hazard - n_sentences * np.logaddexp(0, model.bias), n_sentences
        )
        doc_idx = arrays.segment_ids(offsets)
        max_hazard = np.zeros(len(chunk))
        np.maximum.at(max_hazard, doc_idx, hazards)
        doc_hazard = np.maximum(
            _scaled_hazard(context, model.scaling) * (n_sentences > 0), max_hazard
        )
        doc_scores = -np.expm1(-doc_hazard)

        sentence_scores = -np.expm1(
            -hazards * (doc_hazard / np.maximum(total_hazard, 1e-300))[doc_idx]
        )
        max_score = np.zeros(len(chunk))
        np.maximum.at(max_score, doc_idx, sentence_scores)
        is_toxic = doc_scores >= threshold
        is_offending = (
            has_words
            & is_toxic[doc_idx]
            & (sentence_scores >= np.minimum(threshold, max_score / 2)[doc_idx])
        )
        bounds = arrays.lengths_to_offsets(np.asarray(pc.utf8_length(sentences)))
        doc_start = bounds[offsets[doc_idx]]
        fields = {
            "start": bounds[:-1] - doc_start,
            "end": bounds[1:] - doc_start,
            "score": sentence_scores,
        }
        spans = pa.record_batch(fields).filter(is_offending).to_struct_array()
        offending = arrays.to_lists(
            spans, arrays.lengths_to_offsets(is_offending)[offsets]
        )
        return doc_scores, is_toxic.astype(np.int32), n_sentences, offending

    return with_computed_columns(docs, _SCHEMA, score_chunk)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each newline and after each space that follows a sentence terminator.

    Returns the sentences and each text's offsets into them.
    """
    data, text_offsets = arrays.to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= byte_class_mask(data[:-1], _SENTENCE_TERMINATORS) & (
        data[1:] == ord(" ")
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_strings(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _build_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the whole-word features and the stems of each length (null if the word is shorter)."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), "¡¿«»‹›‘’‚“”„…–—\u00a0").cast(
        pa.string()
    )
    length = np.asarray(pc.utf8_length(normalized))
    stems = [
        pc.if_else(length >= size, pc.utf8_slice_codeunits(normalized, 0, size), None)
        for size in _STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(normalized, "", " "), *stems]


def _lookup_feature_indices(vocabulary: pa.Array, features: pa.Array) -> np.ndarray:
    """Return the feature index of each form of each word, or ``len(features)`` if it has none."""
    indices = np.stack(
        [lookup_indices(form, features) for form in _build_word_forms(vocabulary)],
        axis=1,
    )
    return indices % (len(features) + 1)


def _select_candidate_features(sample: DataFrame, limit: int) -> pa.Array:
    """Select the features most associated with toxicity, counting each word once per document."""

    def count_features(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(chunk["text"], ALPHANUMERIC)
        vocabulary, codes = distinct(words.strings)
        pairs = arrays.sorted_distinct(arrays.segment_ids(words.offsets) << 32 | codes)
        doc_idx, word_idx = np.divmod(pairs, 1 << 32)
        is_toxic = np.asarray(chunk["label"])[doc_idx]
        forms = _build_word_forms(vocabulary)
        counts = (
            np.bincount(idx, minlength=len(vocabulary))
            for idx in (word_idx[is_toxic], word_idx, codes)
        )
        return pa.concat_arrays(forms), *(
            np.tile(count, len(forms)) for count in counts
        )

    toxic_rate = sample.agg(F.avg(F.col("label").cast("int"))).first()[0] or 1.0
    n_toxic = F.col("toxic")
    n_clean = F.col("all") - F.col("toxic")
    top_features = (
        map_chunks(
            sample, "cue string, toxic long, all long, hits long", count_features
        )
        .dropna()
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "all", "hits")))
        .where((n_toxic >= 2) & (n_toxic * (1 - toxic_rate) > 3 * n_clean * toxic_rate))
        # Break ties by length so that a stem cannot displace an equally predictive whole word.
        .orderBy(
            -n_toxic * F.log(n_toxic / F.col("all") / toxic_rate),
            -F.length("cue"),
            "cue",
        )
        .limit(limit)
        .toArrow()
    )
    cutoff = np.searchsorted(np.cumsum(top_features["hits"].to_numpy()), _MAX_HITS)
    return top_features["cue"].slice(0, cutoff + 1).combine_chunks()


@dataclass(frozen=True)
class _SentenceBags:
    """Labelled documents as bags of sentences, storing only the words that match a feature (hits).

    Each hit has a sentence key and a word key, both packed as ``document << 32 | index``, and a row
    of feature indices.
    """

    n_cues: int
    toxic: np.ndarray
    sentences: np.ndarray
    hit_sentence: np.ndarray
    hit_word: np.ndarray
    hit_cues: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, features: pa.Array) -> _SentenceBags:
        n_forms = len(_STEM_LENGTHS) + 1

        def find_hits(chunk: pa.RecordBatch) -> Columns:
            sentences, offsets = _split_sentences(chunk["text"])
            words = TokenizedTexts.of(sentences, ALPHANUMERIC)
            vocabulary, codes = distinct(words.strings)
            matches = _lookup_feature_indices(vocabulary, features)
            hits = np.flatnonzero((matches.min(axis=1) < len(features))[codes])
            hit_offsets = np.searchsorted(hits, words.offsets[offsets])
            return (
                chunk["doc_id"],
                chunk["label"],
                arrays.segment_sums(np.diff(words.offsets) > 0, offsets),
                arrays.to_lists(arrays.segment_ids(words.offsets)[hits], hit_offsets),
                arrays.to_lists(codes[hits], hit_offsets),
                arrays.to_lists(matches[codes[hits]].ravel(), hit_offsets * n_forms),
            )

        hit_schema = "sentence array<int>, word array<int>, cues array<int>"
        doc_hits = map_chunks(
            sample,
            f"doc_id long, toxic boolean, sentences long, {hit_schema}",
            find_hits,
        )
        table = doc_hits.where(F.col("sentences") > 0).toArrow().sort_by("doc_id")
        sentence_idx, offsets = arrays.from_lists(table["sentence"])
        doc_prefix = arrays.segment_ids(offsets) << 32
        return cls(
            len(features),
            table["toxic"].to_numpy(),
            table["sentences"].to_numpy(),
            doc_prefix | sentence_idx,
            doc_prefix | arrays.from_lists(table["word"])[0],
            arrays.from_lists(table["cues"])[0].reshape(-1, n_forms),
        )

    def fit(self, train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit on ``train_mask`` and return the ranked significant features, weights and bias.

        Insults tend to co-occur, so maximum likelihood alone would learn a few and explain away the
        rest. Each weight is therefore regularized towards its feature's univariate estimate.
        """
        statistic, precision = self._associations(train_mask)
        ranking = np.argsort(-statistic, kind="stable")[
            : np.count_nonzero(statistic >= _SIGNIFICANT)
        ]
        doc_idx, sentence_idx, feature_idx = self._hits(ranking)
        n_unmatched = self.sentences - np.bincount(doc_idx, minlength=len(train_mask))
        prior = precision[ranking] ** 4 / (
            1 + np.exp((_CONVINCING - statistic[ranking]) / 2)
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            weights, bias = params[:-1], params[-1]
            hazards = np.logaddexp(
                0, bias + np.bincount(sentence_idx, weights[feature_idx])
            )
            base_hazard = np.logaddexp(0, bias)
            total_hazard = n_unmatched * base_hazard + np.bincount(
                doc_idx, hazards, len(train_mask)
            )
            hazard_grad = _loss_gradient(total_hazard, self.toxic) * train_mask
            logit_grad = -hazard_grad[doc_idx] * np.expm1(-hazards)
            prior_grad = bias + weights - np.log(prior + 1e-12)
            weight_grad = (
                np.bincount(feature_idx, logit_grad[sentence_idx], len(ranking))
                + prior_grad
            )
            bias_grad = (
                logit_grad.sum()
                + prior_grad[weights > 0].sum()
                - n_unmatched @ hazard_grad * np.expm1(-base_hazard)
            )
            return np.append(weight_grad, bias_grad)

        initial_bias = np.log(
            (self.toxic[train_mask].sum() + 0.01)
            / (self.sentences[train_mask].sum() + 1)
        )
        zeros = np.zeros(len(ranking))
        params = minimize(
            compute_gradient,
            np.append(zeros, initial_bias),
            200,
            0.3,
            np.append(zeros, initial_bias - 4),
        )
        return ranking, params[:-1], float(params[-1])

    def evidence(
        self, ranking: np.ndarray, weights: np.ndarray, bias: float
    ) -> np.ndarray:
        """Return the hazard that the features add to each document's baseline."""
        doc_idx, sentence_idx, feature_idx = self._hits(ranking)
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx])
        )
        return np.bincount(doc_idx, hazards - np.logaddexp(0, bias), len(self.toxic))

    def _hits(self, ranking: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the hits that match a feature in ``ranking``.

        Returns each matching sentence's document index, and each hit's sentence and feature index.
        """
        ranks = np.full(self.n_cues + 1, len(ranking), np.int32)
        ranks[ranking] = np.arange(len(ranking))
        feature_idx = ranks[self.hit_cues].min(axis=1)
        keys, sentence_idx = np.unique(
            self.hit_sentence[feature_idx < len(ranking)], return_inverse=True
        )
        return keys >> 32, sentence_idx, feature_idx[feature_idx < len(ranking)]

    def _associations(self, train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's likelihood-ratio statistic and precision for the toxic class.

        The statistic is 0 unless the feature is positively associated with toxicity and appears in
        at least two toxic documents.
        """
        word_keys, first_idx = np.unique(self.hit_word, return_index=True)
        doc_idx = word_keys >> 32
        features = self.hit_cues[first_idx]
        is_toxic = train_mask & self.toxic
        is_clean = train_mask & ~self.toxic

        def count_features(indices: np.ndarray) -> np.ndarray:
            return np.bincount(indices.ravel(), minlength=self.n_cues + 1)[:-1]

        observed = (
            np.stack(
                [
                    count_features(features[mask[doc_idx]])
                    for mask in (is_toxic, is_clean)
                ]
            )
            + 1e-9
        )
        class_sizes = np.array(
            [self.sentences[mask].sum() + 1e-9 for mask in (is_toxic, is_clean)]
        )
        expected = np.outer(class_sizes / class_sizes.sum(), observed.sum(axis=0))
        statistic = 2 * (observed * np.log(observed / expected)).sum(axis=0)
        doc_feature_pairs = arrays.sorted_distinct(
            (doc_idx[:, None] << 32 | features)[is_toxic[doc_idx]].ravel()
        )
        is_eligible = (count_features(doc_feature_pairs % (1 << 32)) >= 2) & (
            observed[0] > expected[0]
        )
        return statistic * is_eligible, observed[0] / (observed.sum(axis=0) + 1)


def _loss_gradient(
    hazard: np.ndarray, is_toxic: np.ndarray, noise_rate: float = 1e-12
) -> np.ndarray:
    """Return the gradient of the noisy-or negative log-likelihood with respect to each document's
    hazard, assuming a label noise rate of about ``noise_rate``."""
    p_clean = np.exp(-np.minimum(hazard, 20))
    return p_clean / np.where(is_toxic, p_clean - 1 - noise_rate, p_clean + noise_rate)


def _build_context_features(
    evidence: np.ndarray, n_sentences: np.ndarray
) -> np.ndarray:
    log_length = np.log((n_sentences + 1) / 32)
    return np.stack(
        [np.ones(len(evidence)), np.log(np.maximum(evidence, 0) + 0.02), log_length], 1
    )


def _scaled_hazard(context: np.ndarray, scaling: np.ndarray) -> np.ndarray:
    return np.exp(np.clip((context * scaling).sum(axis=1), -25, 3.5))
