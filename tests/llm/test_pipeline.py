"""End-to-end tests that each pipeline stage's output carries through to the next stage."""

import random

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_sorted,
    generate_text,
    write_corpus,
)
from wattledger.runtime import materialize


def test_handles_toxicity_duplicates_and_pii_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    german_words = [f"zü{'ßäö'[n % 3]}{n}keit" for n in range(300)]
    texts = [
        generate_text(rng, 100, german_words if doc_id % 7 == 0 else ())
        for doc_id in range(200)
    ]
    toxic_ids = set(range(5, 200, 10))
    # The insult and the email address are synthetic test data.
    texts = [
        text + " You grobnik." * (doc_id in toxic_ids)
        for doc_id, text in enumerate(texts)
    ]
    texts[2] += " Ask ann.lee@example.org"
    texts += [texts[1], f"{texts[3]} and more"]
    rows = [
        (n, text, "de" if n % 7 == 0 else "en", "s", len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(150)]
    source = write_corpus(tmp_path, documents=rows, labels=labels)

    docs_df = input_df = spark.read.parquet(f"{source}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, source))
        stage_outputs.append(collect_sorted(docs_df))
    non_toxic, deduplicated, pseudonymized, resampled, tokenized = stage_outputs

    assert [row["doc_id"] for row in non_toxic] == sorted(set(range(202)) - toxic_ids)
    assert deduplicated == non_toxic[:-2]
    assert [
        old["doc_id"]
        for old, new in zip(deduplicated, pseudonymized, strict=True)
        if old != new
    ] == [2]
    assert all(row in pseudonymized for row in resampled)
    assert 0.25 < sum(row["lang"] == "de" for row in resampled) / len(resampled) < 0.36
    assert [row["doc_id"] for row in tokenized] == [row["doc_id"] for row in resampled]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in tokenized
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, odd_corpus):
    rows = collect_sorted(corpus_pipeline.run(spark, odd_corpus))
    assert rows and not {8, 9, 10} & {row["doc_id"] for row in rows}
    assert all(
        row[name] == "x"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - {"ids", "n_tokens"}
    )


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
