"""Tests comparing encoding and decoding with the SentencePiece library."""

import random
from dataclasses import replace

import pytest
import sentencepiece
from pyspark.errors import PythonException

from tests.llm.support import collect_sorted, create_documents_df
from wattledger.llm import pieces, queries

FRAGMENTS = [
    *"aaeeinost   \n\r\t.;1=-é梦😀𒀀▁\x00�",
    "the",
    "ing",
    " " * 9,
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_piece_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.mark.parametrize("within_words", [True, False])
def test_encode_matches_sentencepiece(spark, vocabulary, library, within_words):
    rng = random.Random(11)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        fragment * count
        for fragment in (" ", "a", "=", "in")
        for count in (*range(70), 9001)
    ]
    vocabulary = replace(vocabulary, within_words=within_words)
    rows = collect_sorted(
        pieces.encode(create_documents_df(spark, texts), vocabulary, with_decoded=True)
    )
    assert [row["ids"] for row in rows] == library.encode(texts)
    assert [row["decoded"] for row in rows] == [
        library.decode(row["ids"]) for row in rows
    ]
    assert [row["decoded"] for row in rows] == [
        text.replace("▁", " ") for text in texts
    ]


def test_decode_matches_sentencepiece(spark, vocabulary, library):
    rng = random.Random(12)
    id_limits = [4, 270, 32_000]
    id_lists = [
        [rng.randrange(rng.choice(id_limits)) for _ in range(n % 6)] for n in range(900)
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None]]), "doc_id long, ids array<int>"
    )
    decoded = [row["decoded"] for row in collect_sorted(pieces.decode(df, vocabulary))]
    assert decoded == [*map(library.decode, id_lists), "", ""]


def test_encode_raises_on_sentencepiece_mismatch(spark, vocabulary):
    # Deliberately corrupt the merge ranks so that no pair is ever merged.
    corrupt_vocabulary = replace(
        vocabulary, ranks=vocabulary.ranks * 0 + vocabulary.ranks[-1]
    )
    with pytest.raises(PythonException, match="encodes a word differently"):
        pieces.encode(
            create_documents_df(spark, ["", "some words"]).coalesce(1),
            corrupt_vocabulary,
        ).collect()
