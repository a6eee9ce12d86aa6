"""Tests for every corpus query on sample, edge-case and empty tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from html import unescape
from pathlib import Path

import pytest
import sentencepiece

from tests.llm.support import assert_matches_sql, read_rows
from tests.support import assert_rows_equal
from wattledger.llm import queries, statements
from wattledger.llm.__main__ import main

QUERY_SQL_PAIRS = [
    (queries.language_model_scores, statements.UNIGRAM_SCORES_SQL),
    (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    (queries.license_notices, statements.EXACT_NOTICES_SQL),
    (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    (queries.quality_verdicts, statements.TEXT_SIGNALS_SQL),
]


def check_one_row_per_document(result_df, corpus):
    rows = result_df.toArrow().to_pylist()
    docs = read_rows(corpus, "documents")
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc["doc_id"] for doc in docs
    )
    return rows


def get_blank_doc_ids(corpus):
    docs = read_rows(corpus, "documents")
    return {doc["doc_id"] for doc in docs if not (doc["text"] or "").strip()} - {None}


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS],
)
def test_exact_columns_match_reference_sql(spark, corpus, query, statement):
    assert_matches_sql(query(spark, corpus), corpus, statement)


def test_pseudonymization_only_changes_texts_with_pii(spark, corpus):
    originals = {(doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")}
    emails = {
        email for _, text in originals for email in re.findall(r" \S+@\S+", text or "")
    }
    for row in check_one_row_per_document(
        queries.pseudonymized_documents(spark, corpus), corpus
    ):
        assert ((row["doc_id"], row["text"]) in originals) == (row["n_replaced"] == 0)
        assert not any(email in (row["text"] or "") for email in emails)


def test_every_document_has_toxicity_score(spark, corpus):
    blank_ids = get_blank_doc_ids(corpus)
    for row in check_one_row_per_document(
        queries.toxicity_scores(spark, corpus), corpus
    ):
        fold = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 4
        assert row["held_out"] == (fold == 2)
        assert 0 <= row["score"] <= (row["doc_id"] not in blank_ids)
        assert row["predicted"] == (row["score"] >= 0.3) == bool(row["offending"])


def test_every_document_has_sampling_rate(spark, corpus):
    blank_ids = get_blank_doc_ids(corpus)
    for row in check_one_row_per_document(
        queries.document_rates(spark, corpus), corpus
    ):
        assert sum(probability for _, probability in row["posterior"]) == pytest.approx(
            1
        )
        assert 0 <= math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        assert row["rate"] == 0 or row["doc_id"] not in blank_ids


def test_page_texts_extracts_article_content(spark, corpus):
    expected = []
    for page in read_rows(corpus, "pages"):
        article = (
            (page["html"] or "").rpartition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, corpus), expected)


def test_piece_digests_match_sentencepiece(spark, corpus):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    model_path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    docs = read_rows(corpus, "documents")
    encoded = [(doc["doc_id"], tokenizer.encode(doc["text"] or "")) for doc in docs]
    assert_rows_equal(
        queries.piece_digests(spark, corpus),
        [
            (
                doc_id,
                len(ids),
                hash_text(",".join(map(str, ids))),
                hash_text(tokenizer.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )


def test_query_runs_from_cli(spark, small_source, target):
    main(["license_notices", "--source", small_source, "--output", target])
    assert_matches_sql(
        spark.read.parquet(target), small_source, statements.EXACT_NOTICES_SQL
    )
