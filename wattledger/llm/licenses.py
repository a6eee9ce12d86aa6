"""Detect short license notices, using fuzzy matching to tolerate misspellings.

If a phrase is split into ``k + 1`` parts, any match within ``k`` edits contains at least one part
unchanged. A single Aho-Corasick pass finds these seeds, and only the few words around each seed are
passed to the ``regex`` library for fuzzy matching.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, with_computed_columns
from wattledger.llm.words import ALPHANUMERIC, TokenizedTexts

_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, word: long, "
    "start: long, end: long, edits: int, score: double>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license.

    Attributes:
        phrase: Lowercase alphanumeric words separated by single spaces.
        max_edits: The maximum number of character insertions, deletions and substitutions.
        exact: Words that must match exactly, because a near miss indicates a different license.
    """

    label: str
    phrase: str
    max_edits: int = 0
    exact: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        word_pattern = r"[0-9a-z\x80-\U0010FFFF]+"
        if not regex.fullmatch(f"{word_pattern}( {word_pattern})*", self.phrase):
            raise ValueError(
                f"Not lower-case words joined by single spaces: {self.phrase!r}"
            )
        if not 0 <= 3 * self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot bear {self.max_edits} edits.")


# Labels and notice phrases for common licenses.
NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("apache-2", "spdx license identifier apache 2", 2, ("2",)),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("public-domain", "into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class _NoticeMatch(NamedTuple):
    edits: int
    first_word: int
    last_word: int
    notice: int


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find all exact and fuzzy matches of ``notices`` anywhere in each ``text``.

    Matching ignores ASCII case, punctuation and whitespace. Adds ``n_words`` and ``notices``, an
    array of matches in text order. Each match has a ``label``, ``phrase``, ``word`` (zero-based
    index of its first word), ``start`` and ``end`` (code point offsets), ``edits`` and ``score``
    (``1 - edits / len(phrase)``). All exact matches are reported. Overlapping fuzzy matches of the
    same notice are deduplicated, preferring the fewest edits and then the earliest position.

    Null or empty texts have no words and no matches. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    if not notices:
        raise ValueError("There is no notice to search for.")

    def search_chunk(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(chunk["text"], ALPHANUMERIC)
        # Concatenate all words into one buffer, each followed by a space.
        padded_words = pc.binary_join_element_wise(
            words.strings.cast(pa.string()), "", " "
        )
        data, starts = arrays.to_bytes(padded_words)
        buffer = data.tobytes()
        offsets = words.offsets.tolist()
        match_cache: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}
        matches_by_row = defaultdict(set)
        for notice_idx, seed_end, begin, end in _find_candidates(buffer, notices):
            row = bisect_right(offsets, starts.searchsorted(seed_end, "right") - 1) - 1
            first = max(int(starts.searchsorted(begin)), offsets[row])
            stop = min(int(starts.searchsorted(end + 1, "right")) - 1, offsets[row + 1])
            window = buffer[starts[first] : starts[stop]] if first < stop else b""
            if (notice_idx, window) not in match_cache:
                match_cache[notice_idx, window] = _match_notice(
                    notices[notice_idx], window.decode().split(" ")[:-1]
                )
            for edits, rel_first, rel_last in match_cache[notice_idx, window]:
                matches_by_row[row].add(
                    _NoticeMatch(edits, first + rel_first, first + rel_last, notice_idx)
                )

        text_bytes, text_offsets = arrays.to_bytes(chunk["text"])
        continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)

        def to_char_offset(byte_offset: int) -> int:
            return byte_offset - bisect_left(continuation_offsets, byte_offset)

        results: list[list[tuple]] = [[] for _ in range(len(chunk))]
        for row, candidates in matches_by_row.items():
            text_start = to_char_offset(text_offsets[row])
            for edits, first, last, notice_idx in _remove_overlaps(candidates):
                label = notices[notice_idx].label
                phrase = notices[notice_idx].phrase
                end = words.starts[last] + starts[last + 1] - starts[last] - 1
                span = (
                    to_char_offset(words.starts[first]) - text_start,
                    to_char_offset(end) - text_start,
                )
                score = 1 - edits / len(phrase)
                results[row].append(
                    (label, phrase, first - offsets[row], *span, edits, score)
                )
        return np.diff(words.offsets), results

    return with_computed_columns(docs, _SCHEMA, search_chunk)


def _find_candidates(
    buffer: bytes, notices: Sequence[Notice]
) -> Iterable[tuple[int, int, int, int]]:
    """Yield the notice index, last byte offset and candidate byte range for each seed match."""
    seeds = defaultdict(list)
    for notice_idx, notice in enumerate(notices):
        phrase = notice.phrase
        num_seeds = notice.max_edits + 1
        # Each edit shifts the match boundaries by at most one character (four bytes in UTF-8).
        margin = 4 * notice.max_edits
        for seed_idx in range(num_seeds):
            start = len(phrase) * seed_idx // num_seeds
            end = len(phrase) * (seed_idx + 1) // num_seeds
            extents = (
                len(phrase[:end].encode()) + margin,
                len(phrase[end:].encode()) + margin,
            )
            seeds[phrase[start:end].encode().decode("latin-1")].append(
                (notice_idx, *extents)
            )
    automaton = ahocorasick.Automaton()
    for seed, entries in seeds.items():
        automaton.add_word(seed, entries)
    automaton.make_automaton()
    for seed_end, entries in automaton.iter(buffer.decode("latin-1")):
        for notice_idx, lookbehind, lookahead in entries:
            yield notice_idx, seed_end, seed_end + 1 - lookbehind, seed_end + 1 + lookahead


def _match_notice(notice: Notice, words: list[str]) -> list[tuple[int, int, int]]:
    """Return the edit count and first and last word index of each span matching the notice."""
    pattern = f"(?b)(?:{notice.phrase}){{e<={notice.max_edits}}}"
    matches = []
    for first in range(len(words)):
        for last in range(first, len(words)):
            span_words = words[first : last + 1]
            text = " ".join(span_words)
            if len(text) > len(notice.phrase) + notice.max_edits:
                break
            long_enough = len(text) >= len(notice.phrase) - notice.max_edits
            if long_enough and all(word in span_words for word in notice.exact):
                if match := regex.fullmatch(pattern, text):
                    matches.append((sum(match.fuzzy_counts), first, last))
    return matches


def _remove_overlaps(matches: Iterable[_NoticeMatch]) -> list[_NoticeMatch]:
    covered_words: set[tuple[int, int]] = set()
    selected = []
    for match in sorted(matches):
        match_words = {
            (match.notice, word)
            for word in range(match.first_word, match.last_word + 1)
        }
        if match.edits == 0 or covered_words.isdisjoint(match_words):
            covered_words |= match_words
            selected.append(match)
    return sorted(selected, key=lambda match: (match.first_word, match.notice))
