"""Tests that the language model is normalized and outperforms a unigram baseline."""

import math
import pickle
import random
import time
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import collect_sorted, create_documents_df
from wattledger.llm import arrays, language_model, maxent, queries
from wattledger.llm.language_model import score_texts, train_language_model
from wattledger.llm.lexicon import Lexicon


def generate_sentence(rng):
    """Generate four-word groups where a colour determines words 2 and 4, and word 3 is random."""
    words = []
    for _ in range(12):
        colour = rng.choice(["red", "green", "blue", "black"])
        words += [
            colour,
            f"{colour}-thing",
            f"free{rng.randrange(900)}",
            f"Was-{colour}",
        ]
    return words


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    return train_language_model(
        create_documents_df(
            spark, [" ".join(generate_sentence(rng)) for _ in range(2000)]
        )
    )


def test_outcome_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(
        size=(len(maxent.FEATURES) * 64, maxent.BRANCHING_FACTOR)
    ).astype(np.float32)
    context = maxent.hash_contexts(np.array([5, 900, 17, 3]), np.array([0, 4]))[
        :, [3] * maxent.NUM_OUTCOMES
    ]
    log_probs = maxent.MaxEnt(
        rng.random(maxent.NUM_OUTCOMES), weights
    ).log_probabilities(context, np.arange(maxent.NUM_OUTCOMES))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_word_order_affects_model_score_but_not_baseline(spark, model):
    rng = random.Random(7)
    words = generate_sentence(rng)
    wrong_skipgrams = [
        word if n % 4 < 3 else words[n - 4] for n, word in enumerate(words)
    ]
    texts = [
        " ".join(text)
        for text in (words, wrong_skipgrams, rng.sample(words, len(words)))
    ]
    original, perturbed, shuffled = collect_sorted(
        score_texts(create_documents_df(spark, texts), model)
    )
    assert original["base_score"] == pytest.approx(shuffled["base_score"])
    assert original["score"] > original["base_score"] + 25
    assert original["score"] > perturbed["score"] + 5 > shuffled["score"] + 10


def test_distinguishes_rare_words_in_same_range_as_target_and_context(spark):
    rng = random.Random(8)
    common_texts = [
        " ".join(f"a{rng.randrange(600)}" for _ in range(100)) for _ in range(600)
    ]
    singleton_words = " ".join(f"zz{i}" for i in range(2000))
    texts = [
        *common_texts,
        singleton_words,
        *["zzsalt zzpepper", "zzbread zzbutter"] * 40,
    ]
    trained_model = train_language_model(create_documents_df(spark, texts))
    pairs = create_documents_df(
        spark, ["zzsalt zzpepper", "zzsalt zzbutter", "zzbread zzpepper"]
    )
    correct, wrong_target, wrong_context = collect_sorted(
        score_texts(pairs, trained_model, carried_tokens=2)
    )
    assert (
        correct["base_score"]
        == wrong_target["base_score"]
        == wrong_context["base_score"]
    )
    assert correct["score"] > max(wrong_target["score"], wrong_context["score"]) + 0.3


def test_token_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    lexicon = Lexicon.of(
        *np.array([(0, 9, 5), (0, 1, 1500), (1, 70, 1), (6, 2, 31), (8, 3, 32)]).T
    )
    token_ids = np.arange(lexicon.starts[-1])
    outcomes = lexicon.outcomes_of(token_ids)
    weights = rng.normal(
        size=(len(maxent.FEATURES) * 64, maxent.BRANCHING_FACTOR)
    ).astype(np.float32)
    context = maxent.hash_contexts(np.array([5, 900, 17, 3]), np.array([0, 4]))[
        :, [3] * len(token_ids)
    ]
    log_probs = maxent.MaxEnt(lexicon.outcome_mass(), weights).log_probabilities(
        context, outcomes, lexicon.choices(token_ids, outcomes)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_scores_are_independent_of_partitioning_and_broadcast_size(spark, model):
    texts = [
        "red free7 unheard FREE7",
        None,
        "free8 " * 5000,
        "",
        "red free7 unheard FREE7",
    ]
    broadcast_rows = collect_sorted(
        score_texts(create_documents_df(spark, texts).coalesce(1), model)
    )
    joined_rows = collect_sorted(
        score_texts(
            create_documents_df(spark, texts).repartition(5), model, carried_tokens=2
        )
    )
    assert joined_rows == [pytest.approx(row) for row in broadcast_rows]
    counts = [(row["n_tokens"], row["n_known"]) for row in broadcast_rows[:3]]
    assert counts == [(5, 4), (1, 1), (5001, 5001)]
    assert broadcast_rows[0]["score"] == pytest.approx(broadcast_rows[4]["score"])


def test_model_trained_on_empty_corpus_scores_uniformly(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    (row,) = collect_sorted(
        score_texts(create_documents_df(spark, ["a b"]), empty_model)
    )
    assert (row["n_known"], row["base_score"]) == (0, 0)
    assert row["score"] == pytest.approx(-3 * math.log10(maxent.NUM_OUTCOMES))


def test_model_outperforms_baseline_on_held_out_documents(spark, fleet_source):
    rows = collect_sorted(
        queries.language_model_scores(spark, fleet_source).where("held_out")
    )
    assert np.mean([row["base_score"] < row["score"] < 0 for row in rows]) > 0.95


def test_training_limits_arrow_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    model = train_language_model(
        create_documents_df(spark, ["a b", "b"]), rounds=1, hash_bits=8
    )
    assert model.n_tokens == 5
    assert spark.conf.get(conf_key) == str(4 << 20)


def test_training_cleans_up_checkpoints_and_shuffle_files(spark, tmp_path, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    checkpoint_counts = []
    original_mean_update = language_model._mean_update

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def mean_update_spy(*args):
        checkpoint_counts.append(len(list(tmp_path.iterdir())))
        return original_mean_update(*args)

    monkeypatch.setattr("wattledger.runtime._checkpoint_root", lambda _: str(tmp_path))
    monkeypatch.setattr(language_model, "_mean_update", mean_update_spy)
    existing_files = list_shuffle_files()
    docs = spark.range(60, numPartitions=2).selectExpr("concat('a b', id) AS text")
    assert train_language_model(docs, rounds=2, hash_bits=8).n_tokens == 180
    # Each round sees three checkpoints: token counts, counts with token IDs, and encoded texts.
    assert checkpoint_counts == [3, 3]
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )


def test_corpus_scoring_looks_up_token_ids_once_per_document(
    spark, odd_corpus, monkeypatch
):
    doc_counts = []
    original_number_texts = language_model._number_texts

    def number_texts_spy(docs, *args):
        doc_counts.append(docs.count())
        return original_number_texts(docs, *args)

    monkeypatch.setattr(language_model, "_number_texts", number_texts_spy)
    scored = queries.language_model_scores(spark, odd_corpus).collect()
    assert (
        sum(doc_counts) == len(scored) == queries.read_corpus(spark, odd_corpus).count()
    )


def test_scores_for_retained_training_texts_match_direct_scoring(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_CARRIED_TOKENS", 3)
    docs = create_documents_df(
        spark, ["a b c d e", None, "A b a b c", "e unheard a b c d"]
    )
    trained_model = train_language_model(
        docs.where("doc_id < 3"), 1, 8, keep_texts=True
    )
    expected = [
        pytest.approx(row) for row in collect_sorted(score_texts(docs, trained_model))
    ]
    for broadcast_tokens in (1, 50):
        scored = score_texts(
            docs.where("doc_id >= 3"),
            trained_model,
            broadcast_tokens,
            with_training_texts=True,
        )
        assert collect_sorted(scored) == expected


def test_scoring_training_texts_requires_keep_texts(spark, model):
    with pytest.raises(ValueError, match="keep_texts"):
        score_texts(create_documents_df(spark, []), model, with_training_texts=True)


def test_training_and_scoring_match_reference_implementation():
    rng = np.random.default_rng(1)
    lexicon = Lexicon.of(
        *np.array([(0, 9, 5), (0, 1, 1500), (1, 70, 1), (6, 2, 8), (70, 3, 7)]).T
    )
    token_ids = np.append(
        rng.integers(lexicon.starts[-1], size=5000), rng.integers(1500, 1600, 900)
    )
    offsets = np.array([0, 1, 3, 4000, len(token_ids)])
    context, outcomes, extra_choices = language_model._build_events(
        token_ids, offsets, lexicon
    )
    weights, extra_choices = np.zeros(
        (8 * 64, maxent.BRANCHING_FACTOR), np.float32
    ), list(extra_choices)
    model = maxent.MaxEnt(lexicon.outcome_mass(), maxent.aligned(weights))
    model.train(context, outcomes, extra_choices)

    def iter_batches():
        for choice in [*model._choices(outcomes), *extra_choices]:
            keys = (arrays.mix64(choice.names.astype(np.uint64)) >> 32).astype(
                np.uint32
            )
            priors = (choice.mass / choice.mass.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
            num_batches = math.ceil(len(choice.tokens) / 4096)
            for start in range(num_batches):
                tokens = choice.tokens[start::num_batches]
                nodes = choice.nodes[start::num_batches]
                hashed = (context[:, tokens] ^ keys[nodes]) * np.uint32(2654435761)
                rows = (hashed * np.int64(64) >> 32) + 64 * np.arange(8)[:, None]
                with np.errstate(divide="ignore"):
                    exp_logits = np.exp(sum(weights[rows], np.log(priors[nodes])))
                yield tokens, rows, exp_logits, choice.taken[start::num_batches]

    sampling_rng = np.random.default_rng(int(outcomes.sum()))
    visits = np.full_like(weights, 4)
    for _, rows, exp_logits, targets in iter_batches():
        cumulative = exp_logits.cumsum(axis=1)
        sampled = (
            cumulative
            < cumulative[:, -1:] * sampling_rng.random((len(targets), 1), np.float32)
        ).sum(axis=1)
        for branches in (targets, sampled):
            np.add.at(visits, (rows, branches), 1)
        for sign, branches in ((1, targets), (-1, sampled)):
            np.add.at(weights, (rows, branches), sign / visits[rows, branches])
    assert np.array_equal(model.weights, weights)

    expected = np.zeros(len(token_ids))
    for tokens, _, exp_logits, targets in iter_batches():
        expected[tokens] += np.log(
            exp_logits[np.arange(len(targets)), targets] / exp_logits.sum(axis=1)
        )
    counts, log_probs = language_model._score_tokens(model, token_ids, offsets, lexicon)
    assert np.array_equal(counts, lexicon.counts_of(token_ids))
    assert log_probs == pytest.approx(expected, abs=1e-5)


def test_visit_counts_do_not_overflow_at_16_bits():
    visits = maxent.VisitCounts(64)
    indices = np.array([3] * 8191 + [9])
    for step in range(1, 30):
        assert visits.add(indices)[-2:].tolist() == [4 + 8191 * step, 4 + step]


def test_unpickled_model_has_memory_aligned_weights():
    weights = np.arange(64 * maxent.BRANCHING_FACTOR, dtype=np.float32).reshape(64, -1)
    unpickled = pickle.loads(
        pickle.dumps(maxent.MaxEnt(np.ones(maxent.NUM_OUTCOMES), weights))
    )
    assert np.array_equal(unpickled.weights, weights)
    assert unpickled.weights.ctypes.data % 128 == 0


@pytest.mark.parametrize(
    "numbers", [[], [0, 0, 4], [7, 0, 7, 3], [1 << 62, 5, 1 << 62, 0]]
)
def test_unique_with_inverse_handles_small_and_large_integers(numbers):
    unique, inverse = arrays.unique_with_inverse(np.array(numbers, np.int64))
    assert (unique.tolist(), unique[inverse].tolist()) == (
        sorted(set(numbers)),
        numbers,
    )
