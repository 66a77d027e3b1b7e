"""Vectorised word tokenisation and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    pack_binary,
    ranges,
    to_struct_array,
)

ASCII_WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class TokenisationRule:
    """Tokeniser settings. Words are delimited by the ASCII `separators`, and `fold_case` lowercases A-Z only."""

    separators: bytes = ASCII_WHITESPACE
    fold_case: bool = False


VERBATIM = TokenisationRule()
CASELESS = TokenisationRule(fold_case=True)
NORMALISED = TokenisationRule(ASCII_NON_ALPHANUMERICS, fold_case=True)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words in the JVM, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that the low bits are as well distributed as the high bits."""
    values = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


class TokenisedBatch:
    """A batch of texts split into words, with word indices spanning the whole batch. Null texts have no words.

    `starts` and `ends` are each word's byte offsets in `raw`. Text `i` covers bytes
    `text_bounds[i]:text_bounds[i + 1]` and words `first[i]:first[i + 1]`.
    """

    def __init__(self, texts: ArrowColumn, rule: TokenisationRule) -> None:
        self.texts, self.rule = texts, rule
        self.raw, self.text_bounds = flatten_bytes(texts)
        in_word = np.frombuffer(
            self.raw.translate(
                bytes(code not in rule.separators for code in range(256))
            ),
            bool,
        )
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = self.raw.translate(
            _LOWER_CASE if self.rule.fold_case else None, self.rule.separators
        )
        return np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(
            self.ends - self.starts
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Each distinct word is hashed once."""
        encoded = pack_binary(*self._letters).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    @cached_property
    def gaps(self) -> np.ndarray:
        """The offsets in `spaced` of the space before each word and of the trailing space."""
        return self._letters[1] + np.arange(len(self) + 1)

    @cached_property
    def spaced(self) -> str:
        """All words joined and surrounded by single spaces. Decoded as Latin-1 so byte and character offsets match."""
        buffer = np.full(self.gaps[-1] + 1, ord(" "), np.uint8)
        in_word = np.ones(len(buffer), bool)
        in_word[self.gaps] = False
        buffer[in_word] = self._letters[0]
        return buffer.tobytes().decode("latin-1")

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Return the slice of `spaced` for each word range. Slices are equal if and only if their words are equal."""
        bounds = zip(self.gaps[starts].tolist(), self.gaps[ends].tolist())
        return [self.spaced[start : end + 1] for start, end in bounds]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `size` words. N-grams never cross text boundaries."""
        starts = ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))
        sums = np.zeros(max(len(self) - size + 1, 0), np.uint64)
        for offset, multiplier in enumerate(hash_multipliers(size, seed=0)):
            sums += self.hashes[offset : offset + len(sums)] * multiplier
        return starts, scramble(sums[starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams from `windows`, plus one shingle for each text with 1 to `size - 1` words."""
        starts, hashes = self.windows(size)
        short_rows = np.flatnonzero((self.counts > 0) & (self.counts < size))
        sums = np.zeros(len(short_rows), np.uint64)
        for offset, multiplier in enumerate(hash_multipliers(size, seed=0)):
            has_word = self.counts[short_rows] > offset
            sums[has_word] += (
                self.hashes[self.first[short_rows[has_word]] + offset] * multiplier
            )
        insert_at = np.searchsorted(starts, self.first[short_rows])
        return np.insert(starts, insert_at, self.first[short_rows]), np.insert(
            hashes, insert_at, scramble(sums)
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the ranges."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            ends, minlength=len(self) + 1
        )
        return np.cumsum(deltas)[:-1] > 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.first))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by `mask` as zero-based `start` and exclusive `end` indices."""
        starts, ends = self._runs(mask)
        base = self.first[self.row[starts]]
        return to_list_array(
            to_struct_array(start=starts - base, end=ends - base),
            np.searchsorted(starts, self.first),
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove the words selected by `mask` and their trailing separators, preserving nulls and all other text."""
        starts, ends = self._runs(mask)
        drop_starts = self.starts[starts]
        drop_ends = np.minimum(
            np.append(self.starts, len(self.raw))[ends],
            self.text_bounds[self.row[starts] + 1],
        )
        retained_ranges = zip(
            [0, *drop_ends.tolist()], [*drop_starts.tolist(), len(self.raw)]
        )
        retained_bytes = np.frombuffer(
            b"".join(self.raw[start:end] for start, end in retained_ranges), np.uint8
        )
        offset_shifts = lengths_to_offsets(drop_ends - drop_starts)[
            np.searchsorted(starts, self.first)
        ]
        row_indices = pa.array(
            np.arange(len(self.texts)), mask=np.asarray(self.texts.is_null())
        )
        return (
            pack_binary(retained_bytes, self.text_bounds - offset_shifts)
            .take(row_indices)
            .view(pa.string())
        )

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_continuation = np.zeros(len(self) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.first] = False
        return (
            np.flatnonzero(mask & ~is_continuation[:-1]),
            np.flatnonzero(mask & ~is_continuation[1:]) + 1,
        )
