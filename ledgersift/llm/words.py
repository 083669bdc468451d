"""Vectorized hashing of words and word n-grams in a batch of texts, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.batches import counts_to_offsets, concat_ranges, find_run_starts

_IS_NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_INVERSE_STEP = pow(_STEP, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to signed 64-bit integers with the bijective SplitMix64 mixer."""
    mixed = values.view(np.uint64) + np.uint64(_STEP)
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


class RaggedHashes(NamedTuple):
    """Ragged array of 64-bit hashes, where ``values[bounds[r]:bounds[r + 1]]`` belongs to text ``r``."""

    values: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def locate(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat hash indexes to row indexes and positions within those rows."""
        rows = np.searchsorted(self.bounds, indexes, "right") - 1
        return rows, indexes - self.bounds[rows]

    def distinct(self) -> RaggedHashes:
        """Deduplicate the hashes within each text."""
        salted = self.values + np.repeat(mix64(self.bounds[:-1]), self.counts())
        order = np.argsort(salted)
        keep_mask = np.zeros(len(order), bool)
        keep_mask[order[find_run_starts(salted[order])]] = True
        return RaggedHashes(
            self.values[keep_mask], counts_to_offsets(keep_mask)[self.bounds]
        )

    def ngrams(self, length: int, keep_short: bool = False) -> RaggedHashes:
        """Hash each n-gram of ``length`` values. With ``keep_short``, a shorter non-empty text yields one n-gram."""
        token_counts = self.counts()
        ngram_counts = np.maximum(
            token_counts - length + 1, np.minimum(token_counts, 1) if keep_short else 0
        )
        starts = concat_ranges(self.bounds[:-1], ngram_counts)
        ends = np.minimum(starts + length, np.repeat(self.bounds[1:], ngram_counts))
        # Polynomial hash modulo 2 ** 64: prefix sums give any window, and inverse powers make it position-independent.
        powers, inverses = (
            np.full(len(self.values), base, np.uint64).cumprod()
            for base in (_STEP, _INVERSE_STEP)
        )
        sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(self.values.view(np.uint64) * powers, out=sums[1:])
        return RaggedHashes(
            mix64((sums[ends] - sums[starts]) * inverses[starts]),
            counts_to_offsets(ngram_counts),
        )


class TokenizedTexts:
    """Tokenize non-null texts into words and expose the word hashes as ``hashes``.

    By default, words are case-insensitive runs of letters and digits. With ``symbols``, standalone
    symbols surrounded by whitespace, such as ``|`` menu separators, also count as words. With ``spaced``,
    texts are instead split on ASCII whitespace, and only A to Z are lowercased.
    """

    def __init__(
        self, texts: pa.Array, spaced: bool = False, symbols: bool = False
    ) -> None:
        if spaced:
            normalized = pc.ascii_lower(texts)
        else:
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, "."
            )
        encoded = normalized.cast(pa.large_binary()).to_pylist()
        # Separate texts with a space, and pad the buffer so the last word can be read eight bytes at a time.
        self._bytes = b" ".join([*encoded, b" " * 8])
        self._text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded])
        )
        in_word = np.frombuffer(
            self._bytes.translate(_IS_NOT_WHITESPACE if spaced else _IS_ALPHANUMERIC),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        if symbols:
            symbol_boundaries = self._lone_symbols(in_word)
            boundaries = np.insert(
                boundaries,
                np.searchsorted(boundaries, symbol_boundaries),
                symbol_boundaries,
            )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.hashes = RaggedHashes(
            self._hash(), np.searchsorted(self._starts, self._text_starts)
        )

    def stems(self, size: int) -> RaggedHashes:
        """Hash the first ``size`` bytes (at most eight) of each word. These differ from whole-word hashes."""
        prefixes = self._read(self._starts, np.minimum(self._ends - self._starts, size))
        return RaggedHashes(mix64(prefixes), self.hashes.bounds)

    def start_chars(self, indexes: np.ndarray) -> np.ndarray:
        """Return the start offsets of the given words within their texts, in code points."""
        return self._chars(self._starts[indexes])

    def end_chars(self, indexes: np.ndarray) -> np.ndarray:
        """Return the end offsets of the given words within their texts, in code points."""
        return self._chars(self._ends[indexes])

    def _lone_symbols(self, in_word: np.ndarray) -> np.ndarray:
        """Return interleaved start and end offsets of whitespace-delimited tokens with no word characters."""
        is_non_whitespace = np.frombuffer(
            self._bytes.translate(_IS_NOT_WHITESPACE), bool
        )
        spans = np.flatnonzero(np.diff(is_non_whitespace, prepend=False)).reshape(-1, 2)
        return spans[~np.logical_or.reduceat(in_word, spans[:, 0])].ravel()

    def _chars(self, offsets: np.ndarray) -> np.ndarray:
        starts = self._text_starts[
            np.searchsorted(self._text_starts, offsets, "right") - 1
        ]
        continuations = np.flatnonzero(np.frombuffer(self._bytes, np.uint8) >> 6 == 2)
        return (
            offsets
            - starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, starts)
        )

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def _hash(self) -> np.ndarray:
        """Hash the first eight bytes of every word, then mix in the remaining eight-byte chunks of longer words."""
        lengths = self._ends - self._starts
        hashes = mix64(self._read(self._starts, lengths)) + lengths
        if len(long_words := np.flatnonzero(lengths > 8)):
            counts = (lengths[long_words] - 1) >> 3
            chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
            word_indexes = np.repeat(long_words, counts)
            chunks = self._read(
                self._starts[word_indexes] + chunk_offsets,
                lengths[word_indexes] - chunk_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(chunks) + chunk_offsets), counts_to_offsets(counts)[:-1]
            )
        return mix64(hashes)
