from __future__ import annotations

import math
import random

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with nulls, empty and very long texts, ties, duplicates and column conflicts."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 120)
    # The email address and card number are synthetic test data.
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "ONE",
            "two words",
            "Ünï ÜNÏ çödé 😀\x00 ▁",
        ),
        *(
            duplicate_text,
            duplicate_text,
            duplicate_text.upper(),
            f"{duplicate_text} more",
            "a " * 40,
            "x" * 50_000,
        ),
        generate_text(rng, 60_000),
        "same line\nsame line\n \nsame line\r\n#*$%&|<> cc by nc CC-BY-NC\nunder the MIT license",
        "write to ann.lee@example.org or pay with 4111111111111111",
        *(generate_text(rng, 40) + " you scum." * (i % 4 == 0) for i in range(40)),
    ]
    docs = [
        (
            doc_id,
            text,
            ("en", "de", None)[doc_id % 3],
            (None, "a")[doc_id % 2],
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[7], docs[20], docs[20], (21, "same id, other text", None, None, None)]
    docs += [(None, duplicate_text, "en", "a", 1), (None, None, None, None, None)]
    labels = [
        (n, int(n % 5 > 0), int("scum" in (text or ""))) for n, text in enumerate(texts)
    ]
    labels += [labels[20], (None, 1, 1), (3, None, None), (999, 1, 0)]
    html = "<nav>menu</nav><article><p>story</p></article>"
    pages = [
        *[(0, "http://a.example/0", html)] * 2,
        *((1, None, html), (2, "not a url", html), (None, "http://a.example/1", html)),
        *((3, "http://a.example/3", None), (4, "", "")),
        (5, "http://b.example", "<p>word" * 20_000),
    ]
    vectors = [
        (vec_id, rng.choices([-0.5, 0.0, 0.25], k=3)) for vec_id in range(1, 140)
    ]
    vectors += [
        (0, [0.0] * 3),
        (150, None),
        (200, [math.nan, 0, 0]),
        (250, [None, 1, 1]),
    ]
    vectors += [
        (300, [math.inf, 0, 0]),
        (None, [9.0, 9.0, 9.0]),
        (-50, [-0.001, 3.0, 1.0]),
    ]
    tables = {
        "documents": docs,
        "labels": labels,
        "pages": pages,
        "embeddings": vectors,
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), [*CONFLICTING_COLUMNS, "text"], **tables
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_source", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
