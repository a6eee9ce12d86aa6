"""Tests for format-preserving, consistent and reversible pseudonymization. All PII is synthetic."""

import re
from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.llm.support import collect_sorted, create_documents_df
from wattledger.llm import pseudonyms
from wattledger.llm.pseudonyms import FeistelCipher, pseudonymize

PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (136) 555-7479": "phone",
    "+49 30 1234567": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "1987-03-14": "date",
    "04.03.1987": "date",
    "Ann.Lée42@example.org": "email",
}


def shape(text):
    for char_class in ("[A-Z]", "[a-z]", "[à-þ]", "[0-9]"):
        text = re.sub(char_class, char_class[1], text)
    return text


def pseudonymize_texts(spark, texts, key="key"):
    return collect_sorted(pseudonymize(create_documents_df(spark, texts), key))


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1009])
def test_cipher_is_invertible_permutation(size):
    permuted = [FeistelCipher(b"k").permute(rank, size, "t") for rank in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(b"k", True).permute(value, size, "t") for value in permuted
    ] == list(range(size))


def test_pseudonyms_preserve_format_and_validity_and_are_reversible(spark):
    texts = [f"é😀 {value}!! and ({value})." for value in PII_SAMPLES]
    rows = pseudonymize_texts(spark, texts)
    for (value, kind), text, row in zip(PII_SAMPLES.items(), texts, rows):
        replacements = [
            row["text"][span["start"] : span["end"]] for span in row["pseudonyms"]
        ]
        assert [span["kind"] for span in row["pseudonyms"]] == [kind, kind]
        assert replacements[0] == replacements[1] != value
        assert (
            shape(row["text"]) == shape(text)
            and row["text"].replace(replacements[0], value) == text
        )
    pseudonymized_df = create_documents_df(spark, [row["text"] for row in rows])
    assert [
        row["text"]
        for row in collect_sorted(pseudonymize(pseudonymized_df, "key", inverse=True))
    ] == texts


def test_pseudonyms_are_consistent_across_formats(spark):
    date_formats = {
        "1987-03-14": "%Y-%m-%d",
        "14.3.1987": "%d.%m.%Y",
        "03/14/1987": "%m/%d/%Y",
        "March 14, 1987": "%B %d, %Y",
    }
    numbers = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "202-555-0143",
    ]
    texts = [
        row["text"] for row in pseudonymize_texts(spark, [*date_formats, *numbers])
    ]
    assert (
        len({datetime.strptime(*pair) for pair in zip(texts, date_formats.values())})
        == 1
    )
    card, spaced_card, intl_phone, national_phone = (
        re.sub(r"\D", "", text) for text in texts[4:]
    )
    assert card == spaced_card and intl_phone == f"1{national_phone}"
    assert pseudonymize_texts(spark, numbers[:1], "another key")[0]["text"] != card


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112 DE00370400440532013000 666-12-3456 300.1.1.1 1.2.3.4.5 2023-02-30",
        "version 2.0 of 1999, commit 0123456789abcdef0123456789abcdef01234567, @home",
        "",
        None,
    ]
    assert [
        (row["text"], row["pseudonyms"]) for row in pseudonymize_texts(spark, texts)
    ] == [(text, []) for text in texts]


def test_detects_adjacent_values_at_end_of_long_text(spark):
    pii_suffix = (
        "+1 (843) 555-7672 170.106.47.218 4111 1111 1111 1111 123 2020-01-02T10:00 "
        'api_token = "ab59b03a9d0189cc1ff5513a5b496212436c9831"'
    )
    (row,) = pseudonymize_texts(spark, ["word " * 100_000 + pii_suffix])
    kinds = [span["kind"] for span in row["pseudonyms"]]
    assert kinds == ["phone", "ipv4", "card", "date", "secret"]


def test_texts_round_trip_in_multi_chunk_batch(spark):
    texts = [f"{'é' * index} {'word ' * 20_000}192.0.2.{index}" for index in range(70)]
    pseudonymized_df = pseudonymize(
        create_documents_df(spark, texts).coalesce(1), "key"
    )
    assert [
        row["text"]
        for row in collect_sorted(pseudonymize(pseudonymized_df, "key", inverse=True))
    ] == texts


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(create_documents_df(spark, []), "")


def test_skips_regex_search_of_long_prose_without_missing_pii(monkeypatch):
    samples = PII_SAMPLES | {
        "a" * 64 + "@example.org": "email",
        "api_key = " + "abcdef" * 6: "secret",
    }
    prose = " plain words: 1 or 2 of them" * 500 + ", "
    pattern_spy = Mock(wraps=pseudonyms._CANDIDATE)
    monkeypatch.setattr(pseudonyms, "_CANDIDATE", pattern_spy)
    _, spans = pseudonyms._replace_all(prose + prose.join(samples), FeistelCipher(b"k"))
    assert [kind for kind, _, _ in spans] == list(samples.values())
    assert not pattern_spy.search.called
    assert pattern_spy.match.call_count <= 2 * len(samples)
