"""Tests for text quality signals and boilerplate removal against hand-computed results."""

import random
import re

import pytest

from tests.llm.support import collect_sorted, create_documents_df, generate_text
from tests.support import assert_rows_equal
from wattledger.llm import queries
from wattledger.llm.quality import remove_frequent_lines, add_text_signals


def test_computes_text_signals(spark):
    eight_words = "a b c d e f g h"
    repeated_text = f"{eight_words}\n\n{eight_words} i\n \n{eight_words}"
    texts = [
        repeated_text,
        "a " * 9,
        f"{eight_words} {eight_words.upper()}",
        "😀# <|",
        None,
    ]
    assert_rows_equal(
        add_text_signals(create_documents_df(spark, texts), min_words=10).drop("text"),
        [
            (0, 25, 25, 0, 1, 24, True),
            (1, 9, 9, 0, 0, 9, True),
            (2, 16, 16, 0, 0, 0, False),
            (3, 2, 4, 3, 0, 0, True),
            (4, 0, 0, 0, 0, 0, True),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_lines_above_thresholds_and_flags_depleted_documents(
    spark, configure, broadcast_bytes
):
    configure("spark.wattledger.max_broadcast_bytes", broadcast_bytes)
    cases = [
        # Three variants of the same footer, on a null host.
        (None, "first own story\n\n© 2023 The Shop", "first own story\n", 1, False),
        (
            None,
            "(C)\n2024, THE  SHOP!\nsecond story\n7 the shop",
            "(C)\nsecond story",
            2,
            False,
        ),
        (None, "stub\n1999 the shop", "stub", 1, True),
        (None, None, "", 0, False),
        # Here the footer is in two distinct documents, exactly at the limit; duplicates count once.
        ("b", "third\n2023 the shop", "third\n2023 the shop", 0, False),
        *[
            (
                "b",
                "2023 the shop\n2023 the shop",
                "2023 the shop\n2023 the shop",
                0,
                False,
            )
        ]
        * 4,
        # The line is in three of this host's seven documents, which is below max_share.
        *(
            ("c", text, text, 0, False)
            for text in ["a\nshop", "b\nshop", "c\nshop", *"defg"]
        ),
    ]
    rows = [(doc_id, host, text) for doc_id, (host, text, *_) in enumerate(cases)]
    docs_df = spark.createDataFrame(
        rows + rows[1:2], "doc_id long, site string, text string"
    )
    actual = collect_sorted(
        remove_frequent_lines(
            docs_df, "site", max_documents=2, max_share=0.5, min_words=3
        )
    )
    assert actual.pop(1) == actual[1]
    assert [
        (row["clean_text"], row["n_removed_lines"], row["depleted"]) for row in actual
    ] == [case[2:] for case in cases]


def test_removes_long_lines_by_count_and_short_lines_by_share_on_large_host(spark):
    rng = random.Random(9)
    notice = generate_text(rng, 30)
    quote = generate_text(rng, 30)
    shared_lines = (
        [notice] * 5
        + ["Read more"] * 21
        + [quote] * 4
        + ["Oh, yes."] * 19
        + [""] * 1951
    )
    rows = [
        (doc_id, "hot", f"{generate_text(rng, 5)}\n{line}")
        for doc_id, line in enumerate(shared_lines)
    ]
    actual = collect_sorted(
        remove_frequent_lines(spark.createDataFrame(rows, ["doc_id", "source", "text"]))
    )
    assert [row["doc_id"] for row in actual if row["n_removed_lines"]] == list(
        range(26)
    )
    assert [row["doc_id"] for row in actual if row["depleted"]] == list(range(26))


def test_query_plan_has_no_python_operators(spark, small_source, capsys):
    queries.quality_verdicts(spark, small_source).explain("formatted")
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
