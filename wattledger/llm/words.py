"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import to_bytes, to_strings


def build_byte_lookup(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches a character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_lookup(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_lookup(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings, returning the distinct values and each string's index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices)


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocabulary``, or -1 if it is missing."""
    return np.asarray(pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1))


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, flattened into one array and ASCII-lowercased.

    Attributes:
        strings: The tokens.
        offsets: The tokens of text ``i`` are ``strings[offsets[i]:offsets[i + 1]]``.
        starts: The byte offset of each token in the concatenated texts.
    """

    strings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_class: bytes = NOT_SPACE) -> TokenizedTexts:
        """Tokenize the texts into maximal runs of bytes in ``byte_class``."""
        data, text_offsets = to_bytes(pc.ascii_lower(texts))
        token_mask = byte_class_mask(data, byte_class)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = token_mask[1:] != token_mask[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(token_mask[boundaries[:-1]])
        starts = boundaries[token_indices]
        return cls(
            to_strings(data, boundaries).take(token_indices),
            np.searchsorted(starts, text_offsets),
            starts,
        )
