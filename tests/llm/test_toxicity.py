"""Tests for sentence-level toxicity scoring trained on document labels. Insults are synthetic."""

import random

import pytest

from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    generate_text,
    read_rows,
)
from wattledger.llm import queries
from wattledger.llm.fitting import sample_labelled_documents
from wattledger.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["You Snarfler!", "What a grobnik.", "Ébrutz, go away."]


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    non_toxic = ["You friend!", "What a day.", "Come, go away."]
    sentences = [
        rng.choice(non_toxic if doc_id % 5 else INSULTS) for doc_id in range(300)
    ]
    texts = [
        f"{generate_text(rng, 30)} {sentence} {generate_text(rng, 10 * rng.randrange(9))}"
        for sentence in sentences
    ]
    labels_df = create_labels_df(
        spark, [int(sentence in INSULTS) for sentence in sentences]
    )
    return fit_toxicity(create_documents_df(spark, texts), labels_df)


def test_returns_spans_of_toxic_sentences(spark, model):
    filler = generate_text(random.Random(3), 20)
    texts = [f"Süß 😀 {filler}\n{insult} {filler}" for insult in INSULTS]
    texts += [f"{INSULTS[0]} {filler} {INSULTS[0]}", "You snarflers all."]
    rows = collect_sorted(score_toxicity(create_documents_df(spark, texts), model))
    actual = [
        [row["text"][s["start"] : s["end"]].strip() for s in row["offending"]]
        for row in rows
    ]
    assert actual == [*([insult] for insult in INSULTS), [INSULTS[0]] * 2, [texts[-1]]]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = collect_sorted(
        score_toxicity(
            create_documents_df(spark, ["Quite calm. " * 4]), model, threshold=0
        )
    )
    assert row["n_sentences"] == len(row["offending"]) == 4
    assert row["score"] == pytest.approx(1 - (1 - row["offending"][0]["score"]) ** 4)


def test_scores_long_texts_without_truncation_or_false_positives(spark, model):
    clean_text = generate_text(random.Random(4), 20_000)
    texts = [clean_text, f"{clean_text} {' '.join(INSULTS)}", None, "", "?! ..."]
    rows = collect_sorted(score_toxicity(create_documents_df(spark, texts), model))
    assert [row["predicted"] for row in rows] == [0, 1, 0, 0, 0]
    assert [row["score"] for row in rows[2:]] == [0, 0, 0]


@pytest.mark.parametrize("known", [[], [0, 0, None]])
def test_predicts_non_toxic_without_positive_labels(spark, known):
    docs_df = create_documents_df(spark, ["One sentence.", "Another. " * 500, "Third."])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, known))
    )
    assert not any(row["predicted"] for row in collect_sorted(scored_df))


def test_held_out_recall_and_precision_exceed_threshold(spark, sample_tables):
    source = str(sample_tables / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(source, "labels")}
    rows = collect_sorted(queries.toxicity_scores(spark, source).where("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.93
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.93


def test_detects_single_insult_in_long_text(spark, sample_tables):
    source = str(sample_tables / "sf0.1")
    fitted_model = fit_toxicity(
        queries.read_corpus(spark, source), queries.read_labels(spark, source)
    )
    # Use a fixed vocabulary because random letters would match some learned stems by chance.
    clean_text = generate_text(
        random.Random(4), 20_000, "the river and a garden in calm morning light".split()
    )
    # The insult is synthetic test data.
    insult = "You are an idiot."
    clean_row, toxic_row = collect_sorted(
        score_toxicity(
            create_documents_df(spark, [clean_text, f"{clean_text} {insult}"]),
            fitted_model,
        )
    )
    assert (clean_row["predicted"], toxic_row["predicted"]) == (0, 1)
    assert [
        toxic_row["text"][s["start"] : s["end"]] for s in toxic_row["offending"]
    ] == [insult]


def test_training_sample_respects_id_and_byte_limits(spark):
    docs_df = create_documents_df(spark, ["x" * 1000] * 50)
    labels_df = create_labels_df(spark, [1] * 80).withColumnRenamed("toxic", "label")
    assert (
        sample_labelled_documents(
            docs_df, labels_df, max_ids=7, max_bytes=10**6
        ).count()
        == 7
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, max_ids=40, max_bytes=5500
        ).count()
        == 5
    )
