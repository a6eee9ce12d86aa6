"""Encoding and decoding with SentencePiece byte-pair encoding (BPE) vocabularies.

A text starts as single characters. A priority queue holds every pair of adjacent symbols that forms
a piece, and the highest-scoring pair is merged, leftmost first on ties, until none remain.

Pieces do not cross word boundaries, so each distinct word in a batch is encoded only once.
Merges are vectorised across short words with NumPy; each long word uses its own heap.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import arrays
from wattledger.llm.batches import Columns, with_computed_columns
from wattledger.llm.words import distinct

_SPACE_MARKER = "▁"
_MAX_SIDE_BY_SIDE = 32
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 3 << 20


class TokenizerMismatch(RuntimeError):
    """Raised when output differs from the sentencepiece library, meaning the model is unsupported."""


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. Symbols are the token ids, then characters that only occur inside pieces.

    Attributes:
        model: The serialised model, used by sentencepiece for normalisation and validation.
        symbols: The symbol for each code point; the last entry is the unknown symbol.
        pairs: ``left << 32 | right`` for each pair of symbols that merges into a piece.
        ranks, merged: Each merged piece's rank by score and its id, then a sentinel for no match.
        byte_ids: The byte fallback ids used to encode unknown characters.
        surfaces: The bytes that each id decodes to.
        plain: True for normal pieces and bytes, false for special tokens.
        opens_word: Whether an id begins with a space that is dropped at the start of a text.
        within_words: True if no piece crosses a word boundary.
    """

    model: bytes
    symbols: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    plain: np.ndarray
    opens_word: np.ndarray
    within_words: bool

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a BPE model with byte fallback. The file only needs to exist on the driver."""
        model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        is_byte = np.array(processor.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(f"{path} has no byte fallback.")
        is_regular = ~(
            np.array(processor.is_control(ids)) | np.array(processor.is_unknown(ids))
        )
        piece_to_id = {
            pieces[id_]: id_ for id_ in np.flatnonzero(is_regular & ~is_byte).tolist()
        }
        extra_chars = sorted(set("".join(piece_to_id)) - set(piece_to_id))
        symbol_ids = piece_to_id | {
            char: symbol for symbol, char in enumerate(extra_chars, len(ids))
        }
        char_symbols = {
            ord(char): symbol for char, symbol in symbol_ids.items() if len(char) == 1
        }
        symbols = np.full(max(char_symbols) + 2, len(ids) + len(extra_chars), np.int32)
        symbols[list(char_symbols)] = list(char_symbols.values())
        merges = {
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: id_
            for piece, id_ in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        merged_ids = np.array(list(merges.values()), np.int32)
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte_piece
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece, is_byte_piece in zip(pieces, is_byte)
        ]
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        return cls(
            model,
            symbols,
            pd.Index(list(merges), dtype=np.int64),
            np.append(
                np.unique(-scores[merged_ids], return_inverse=True)[1], _NO_MERGE
            ).astype("i4"),
            np.append(merged_ids, np.int32(0)),
            np.array(
                processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]),
                np.int32,
            ),
            pa.array(surfaces, pa.large_binary()),
            is_regular,
            np.array(
                [
                    adds_dummy_prefix and piece.startswith(_SPACE_MARKER)
                    for piece in pieces
                ]
            ),
            not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in piece_to_id
            ),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` without BOS or EOS tokens.

    ``with_decoded`` also adds ``decoded``, the output of :func:`decode`, in the same pass.
    In each batch, every distinct word and one full text are validated against the
    sentencepiece library; a difference raises :class:`TokenizerMismatch`.

    A null or empty text has no ids. On tied scores, the leftmost pair merges first. Duplicate rows
    are kept, empty input gives empty output, and existing columns with these names are overwritten.
    """
    codec = _Codec(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = codec.encode(chunk["text"])
        return [ids, codec.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>" + ", decoded string" * with_decoded
    return with_computed_columns(docs, schema, encode_chunk, chunk_bytes=_CHUNK_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, matching the sentencepiece library.

    Null ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 bytes become
    U+FFFD. An out-of-vocabulary id raises an error. An existing ``decoded`` column is overwritten.
    """
    codec = _Codec(vocabulary)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return with_computed_columns(
        df, "decoded string", lambda chunk: [codec.decode(chunk["ids"])], [ids]
    )


class _Codec:
    """Executor-side encoder and decoder that lazily loads the SentencePiece processor."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._library = None

    @property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        if self._library is None:
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary.model
            )
        return self._library

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            self.library.normalize(texts.to_pylist()), pa.large_string()
        )
        words, word_offsets = self._split(normalized)
        unique_words, word_indices = distinct(words)
        encoded = self._encode_words(unique_words)
        self._check_words(unique_words, encoded)
        values, token_offsets = arrays.from_lists(encoded.take(word_indices))
        ids = arrays.to_lists(values, token_offsets[word_offsets])
        if ids[0].as_py() != self.library.encode(texts[0].as_py()):
            raise TokenizerMismatch("The library encodes a text differently.")
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        vocabulary = self.vocabulary
        values, offsets = arrays.from_lists(ids)
        data, byte_offsets = arrays.to_bytes(vocabulary.surfaces.take(values))
        special_counts = arrays.segment_sums(~vocabulary.plain[values], offsets)
        texts = []
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            skip_space = start < end and vocabulary.opens_word[values[start]]
            text = (
                data[byte_offsets[start] + skip_space : byte_offsets[end]]
                .tobytes()
                .decode(errors="replace")
            )
            # Fall back to sentencepiece, which defines how special tokens and invalid UTF-8 decode.
            needs_fallback = special_counts[row] or "\ufffd" in text
            texts.append(
                self.library.decode(values[start:end].tolist())
                if needs_fallback
                else text
            )
        if offsets[1] and texts[0] != self.library.decode(ids[0].as_py()):
            raise TokenizerMismatch("The library decodes a text differently.")
        return pa.array(texts, pa.string())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts before each run of spaces."""
        data, offsets = arrays.to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.vocabulary.within_words:
            first, second, third = _SPACE_MARKER.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_strings(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        vocabulary = self.vocabulary
        data, byte_offsets = arrays.to_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        symbols = vocabulary.symbols.take(code_points, mode="clip")
        lengths = np.asarray(pc.utf8_length(words))
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        # A merged symbol is stored at its first character's position; the others are set to -1.
        for length in range(2, min(lengths.max(initial=0), _MAX_SIDE_BY_SIDE) + 1):
            positions = starts[lengths == length, None] + np.arange(length)
            symbols[positions] = self._merge_side_by_side(symbols[positions])
        for word_idx in np.flatnonzero(lengths > _MAX_SIDE_BY_SIDE):
            span = slice(starts[word_idx], starts[word_idx] + lengths[word_idx])
            symbols[span] = self._merge_by_heap(symbols[span])

        is_lead_byte = data & 0xC0 != 0x80
        byte_symbols = symbols[np.cumsum(is_lead_byte) - 1]
        is_byte_fallback = byte_symbols >= len(vocabulary.plain)
        token_starts = np.flatnonzero(
            is_byte_fallback | is_lead_byte & (byte_symbols >= 0)
        )
        ids = np.where(
            is_byte_fallback[token_starts],
            vocabulary.byte_ids[data[token_starts]],
            byte_symbols[token_starts],
        )
        return arrays.to_lists(ids, np.searchsorted(token_starts, byte_offsets))

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.vocabulary.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_side_by_side(self, words: np.ndarray) -> np.ndarray:
        """Run vectorised BPE with one word per row, merging each word's best pair per iteration."""
        ranks = self.vocabulary.ranks
        merged_ids = self.vocabulary.merged
        num_words, width = len(words), words.shape[1] + 1
        # Pad each word with a -1 sentinel, which never merges with either neighbour.
        symbols = np.pad(words, ((0, 0), (0, 1)), constant_values=-1).ravel()
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        pair_ranks = ranks[pairs]
        active = np.arange(num_words)
        while len(active):
            best = active * width + pair_ranks.reshape(num_words, width)[active].argmin(
                axis=1
            )
            mergeable = pair_ranks[best] != _NO_MERGE
            active, best = active[mergeable], best[mergeable]
            removed = next_pos[best]
            symbols[best], symbols[removed], pair_ranks[removed] = (
                merged_ids[pairs[best]],
                -1,
                _NO_MERGE,
            )
            next_pos[best] = next_pos[removed]
            prev_pos[next_pos[best]] = best
            left = np.append(prev_pos[best], best)
            right = np.append(best, next_pos[best])
            pairs[left] = self._find_pairs(symbols[left], symbols[right])
            pair_ranks[left] = ranks[pairs[left]]
        return symbols.reshape(num_words, width)[:, :-1]

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        vocabulary = self.vocabulary
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(symbols) + 1))
        pairs = np.append(self._find_pairs(word[:-1], word[1:]), -1)
        positions = np.flatnonzero(pairs >= 0)
        # Each entry packs rank and position into one integer; a sorted list is a valid heap.
        heap = np.sort(
            vocabulary.ranks[pairs[positions]].astype(np.int64) << 32 | positions
        ).tolist()
        while heap:
            rank, best = divmod(heapq.heappop(heap), 1 << 32)
            if vocabulary.ranks[pairs[best]] != rank:
                continue
            removed = next_pos[best]
            symbols[best], symbols[removed], pairs[removed] = (
                int(vocabulary.merged[pairs[best]]),
                -1,
                -1,
            )
            next_pos[best] = next_pos[removed]
            prev_pos[next_pos[best]] = best
            for left, right in ((prev_pos[best], best), (best, next_pos[best])):
                key = symbols[left] << 32 | symbols[right]
                pairs[left] = (
                    vocabulary.pairs.get_loc(key) if key in vocabulary.pairs else -1
                )
                if pairs[left] >= 0:
                    heapq.heappush(
                        heap, int(vocabulary.ranks[pairs[left]]) << 32 | left
                    )
        return symbols[:-1]

    def _check_words(self, words: pa.Array, encoded: pa.Array) -> None:
        """Validate word encodings against sentencepiece, which is fastest with a few words per line."""
        is_checkable = pc.and_(
            pc.starts_with(words, _SPACE_MARKER),
            pc.invert(pc.ends_with(words, _SPACE_MARKER)),
        )
        data, offsets = arrays.to_bytes(words.filter(is_checkable))
        words_per_line = 16 if self.vocabulary.within_words else 1
        lines = arrays.to_strings(
            data, np.append(offsets[:-1:words_per_line], offsets[-1])
        )
        prefix_length = int(self.vocabulary.opens_word.any())
        texts = [
            line[prefix_length:].replace(_SPACE_MARKER, " ")
            for line in lines.to_pylist()
        ]
        expected = pa.array(self.library.encode(texts, num_threads=1), encoded.type)
        if not expected.flatten().equals(encoded.filter(is_checkable).flatten()):
            raise TokenizerMismatch("The library encodes a word differently.")
