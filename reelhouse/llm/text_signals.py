"""Text quality signals that distinguish prose from spam, menus and repetition in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np

from reelhouse.llm.arrays import ArrowColumn, text_slices
from reelhouse.llm.words import CASELESS, TokenisedBatch

SIGNALS = (
    "log_words",
    "word_length",
    "short_words",
    "shouted_words",
    "words_opening_with_symbol",
    "words_closing_with_symbol",
    "words_closing_a_clause",
    "digits_per_word",
    "lines_per_word",
    "stuttered_words",
    "repeated_triples",
)

_CLAUSE_MARKS = ".,;:?"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _CLAUSE_MARKS)


def text_signals(texts: ArrowColumn) -> np.ndarray:
    """Compute one row of `SIGNALS` per text. All signals are 0 for a text with no words."""
    return np.concatenate(
        [
            _compute_signals(TokenisedBatch(chunk, CASELESS))
            for chunk in text_slices(texts)
        ]
    ).astype(np.float32)


def _compute_signals(words: TokenisedBatch) -> np.ndarray:
    def build_byte_mask(characters: str) -> np.ndarray:
        return np.frombuffer(
            words.raw.translate(bytes(chr(code) in characters for code in range(256))),
            bool,
        )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    lengths = words.ends - words.starts
    last_byte_idx = words.ends - 1
    is_symbol = build_byte_mask(_SYMBOLS)
    is_uppercase = build_byte_mask(string.ascii_uppercase)
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.row) == 0)
    totals = {
        "word_length": np.bincount(words.row, lengths, len(words.counts)),
        "short_words": words.count(lengths <= 3),
        "shouted_words": words.count(
            (lengths > 1) & is_uppercase[np.minimum(words.starts + 1, last_byte_idx)]
        ),
        "words_opening_with_symbol": words.count(is_symbol[words.starts]),
        "words_closing_with_symbol": words.count(is_symbol[last_byte_idx]),
        "words_closing_a_clause": words.count(
            build_byte_mask(_CLAUSE_MARKS)[last_byte_idx]
        ),
        "digits_per_word": count_bytes(build_byte_mask(string.digits)),
        "lines_per_word": count_bytes(build_byte_mask("\n")),
        "stuttered_words": words.count(repeats_previous),
        "repeated_triples": _count_repeated_windows(words, 3),
    }
    per_word_scale = (words.counts > 0) / np.maximum(words.counts, 1)
    signals = {"log_words": np.log1p(words.counts)} | {
        name: total * per_word_scale for name, total in totals.items()
    }
    return np.column_stack([signals[name] for name in SIGNALS])


def _count_repeated_windows(words: TokenisedBatch, window_words: int) -> np.ndarray:
    """Count duplicate windows in each text. Hashes are prefixed with the row index so one sort covers all texts."""
    starts, hashes = words.windows(window_words)
    row_bits = len(words.counts).bit_length() + 1
    keys = np.sort(
        (words.row[starts].astype(np.uint64) << (64 - row_bits)) | (hashes >> row_bits)
    )
    row_idx = keys[1:][np.diff(keys) == 0] >> (64 - row_bits)
    return np.bincount(row_idx.astype(np.int64), minlength=len(words.counts))
