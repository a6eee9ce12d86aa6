"""Tests that fitted sampling rates meet domain targets, including with multi-domain documents."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    generate_text,
    read_rows,
)
from wattledger.llm import mixing, queries

DOMAIN_WORDS = {
    "sea": ["wave", "kelp", "tide", "gull"],
    "sky": ["cirrus", "zephyr", "comet", "orbit"],
}


@pytest.fixture(scope="module")
def docs(spark):
    """Create 200 single-domain documents (every fourth is "sky"), 60 mixed and two without words."""
    rng = random.Random(5)
    single_domain = [
        generate_text(
            rng, rng.randrange(5, 90), DOMAIN_WORDS["sea" if n % 4 else "sky"]
        )
        for n in range(200)
    ]
    multi_domain = [
        generate_text(rng, 40, DOMAIN_WORDS["sea"] + DOMAIN_WORDS["sky"])
        for _ in range(60)
    ]
    return create_documents_df(spark, [*single_domain, *multi_domain, None, " "])


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, "sea" if doc_id % 4 else "sky") for doc_id in range(100)]
    return mixing.fit_domain_classifier(
        docs, spark.createDataFrame(labels, ["doc_id", "domain"])
    )


def compute_domain_shares(rows, weight_col="rate"):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row[weight_col] * row["n_tokens"] * p
                for domain, p in row["posterior"]
            }
        )
    return {
        domain: total / sum(row["n_tokens"] for row in rows)
        for domain, total in totals.items()
    }


def test_expected_token_counts_match_targets(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"sea": 1, "sky": 3, "land": 9}, epochs=2
    )
    rows = collect_sorted(mixing.add_mixing_rates(docs, mixture))
    assert compute_domain_shares(rows) == pytest.approx(
        {"sea": 0.5, "sky": 1.5}, abs=1e-3
    )
    assert compute_domain_shares(rows, "copies") == pytest.approx(
        {"sea": 0.5, "sky": 1.5}, abs=0.1
    )
    assert [row["n_tokens"] for row in rows] == [
        len((row["text"] or "").split()) for row in rows
    ]

    sky_probs = [dict(row["posterior"])["sky"] for row in rows]
    assert all(
        (sky_probs[doc_id] > 0.5) == (doc_id % 4 == 0) for doc_id in range(100, 200)
    )
    assert 0.2 < np.median(sky_probs[200:260]) < 0.8

    resampled = mixing.resample(docs.repartition(3), mixture)
    assert resampled.columns == docs.columns
    copy_counts = Counter(row["doc_id"] for row in collect_sorted(resampled))
    assert copy_counts == Counter({row["doc_id"]: row["copies"] for row in rows})


def test_rates_are_non_negative_and_meet_skewed_targets(docs, classifier):
    mixture = mixing.fit_mixture(docs, classifier, {"sea": 0.12, "sky": 0.88})
    rows = collect_sorted(mixing.add_mixing_rates(docs, mixture))[:260]
    assert len(mixture.steps) > 1 and 0 <= min(row["rate"] for row in rows) < 0.001
    assert compute_domain_shares(rows) == pytest.approx(
        {"sea": 0.12, "sky": 0.88}, abs=1e-3
    )


def test_infeasible_target_is_approximated_and_reported(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"sky": 1}, max_rate=1.5, max_steps=5
    )
    rows = collect_sorted(mixing.add_mixing_rates(docs, mixture))
    assert max(row["rate"] for row in rows) == 1.5
    assert mixture.expected / mixture.targets.sum() == pytest.approx(
        [*compute_domain_shares(rows).values()]
    )
    assert compute_domain_shares(rows)["sea"] < compute_domain_shares(rows)["sky"] < 1


def test_upsamples_underrepresented_domain_to_target_share(docs, classifier, caplog):
    imbalanced_docs = docs.where("doc_id < 200 AND (doc_id % 4 > 0 OR doc_id < 12)")
    mixture = mixing.fit_mixture(imbalanced_docs, classifier, {"sea": 1, "sky": 1})
    rows = collect_sorted(mixing.add_mixing_rates(imbalanced_docs, mixture))
    assert compute_domain_shares(rows) == pytest.approx(
        {"sea": 0.5, "sky": 0.5}, abs=1e-3
    )
    assert "misses its targets" not in caplog.text


def test_logs_missed_target(docs, classifier, caplog):
    mixing.fit_mixture(docs, classifier, {"sky": 1}, max_rate=1.5, max_steps=1)
    assert "misses its targets" in caplog.text


def test_rates_are_uniform_without_labels(spark, docs):
    empty_classifier = mixing.fit_domain_classifier(
        docs, spark.createDataFrame([], "doc_id long, domain int")
    )
    rows = collect_sorted(
        mixing.add_mixing_rates(
            docs, mixing.fit_mixture(docs, empty_classifier, {"sky": 1})
        )
    )
    assert [row["copies"] for row in rows] == [1] * 260 + [0, 0]


def test_sample_corpus_rates_meet_domain_weights(spark, fleet_source):
    rows = collect_sorted(queries.document_rates(spark, fleet_source))
    assert compute_domain_shares(rows) == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=1e-3
    )
    labelled_ids = {row["doc_id"] for row in read_rows(fleet_source, "labels")}
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_rows(fleet_source, "documents")
    }
    is_correct = [
        max(("de", "en", "es", "fr"), key=dict(row["posterior"]).get)
        == lang_by_id[row["doc_id"]]
        for row in rows
        if row["doc_id"] not in labelled_ids
        and dict(row["posterior"])[queries.NOISY_DOMAIN] < 0.5
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.98
