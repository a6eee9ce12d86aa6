"""Tests comparing the seeded license search with brute-force edit distance over all word spans."""

import random

import pytest

from tests.llm.support import collect_sorted, create_documents_df, generate_text
from wattledger.llm.licenses import Notice, find_notices


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]


def test_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(9)
    phrase = "gnu général public license"
    texts = []
    # The notices are deliberately corrupted for the test.
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", " ", "😀", "l"]
            )
        prefix, suffix = (generate_text(rng, rng.randrange(3)) for _ in range(2))
        texts.append(f"{prefix} {''.join(chars)} {suffix}")
    for row in collect_sorted(
        find_notices(create_documents_df(spark, texts), [Notice("gpl", phrase, 3)])
    ):
        words = row["text"].split()
        spans = [" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j)]
        min_edits = min(edit_distance(span, phrase) for span in spans)
        assert [hit["edits"] for hit in row["notices"]] == [min_edits] * (
            min_edits <= 3
        ), row["text"]


def test_matches_include_label_position_and_span(spark):
    texts = [
        "Ünï 😀: Released UNDER the\nMIT-Licence. All rihgts reserved",
        "under the mpl license, Apache License Version 1, cc by nd",
        "word " * 200_000 + "(CC BY-NC)",
        "ends in under the",
        "mit license begins this one",
    ]
    rows = collect_sorted(find_notices(create_documents_df(spark, texts).coalesce(1)))
    actual = [
        (
            row["doc_id"],
            h["label"],
            h["word"],
            h["edits"],
            row["text"][h["start"] : h["end"]],
        )
        for row in rows
        for h in row["notices"]
    ]
    assert actual == [
        (0, "mit", 3, 1, "UNDER the\nMIT-Licence"),
        (0, "all-rights-reserved", 7, 2, "All rihgts reserved"),
        (1, "cc-by-nd", 8, 0, "cc by nd"),
        (2, "cc-by-nc", 200_000, 0, "CC BY-NC"),
    ]


@pytest.mark.parametrize(
    ("phrase", "edits"), [("MIT", 0), ("two  spaces", 0), ("short", 2)]
)
def test_rejects_invalid_notices(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)
