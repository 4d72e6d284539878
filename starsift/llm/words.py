"""Tokenize a batch of texts into words and word shingles, stored as arrays of 64-bit hashes."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

from starsift.llm.batches import SLICE_BYTES, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def non_spaces() -> np.ndarray:
    """Return a code point mask that is true for everything except ASCII whitespace."""
    return ~np.isin(np.arange(sys.maxunicode + 1), list(b" \t\n\v\f\r"))


@cache
def letters() -> np.ndarray:
    """Return a code point mask that is true for Unicode letters."""
    return np.strings.isalpha(_all_characters())


@cache
def letters_and_digits() -> np.ndarray:
    """Return a code point mask that is true for Unicode letters and digits."""
    return np.strings.isalnum(_all_characters())


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with each text between newlines, and the per-text offsets."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= np.uint64(_BASE)
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. Text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], word_char_mask: np.ndarray) -> "Words":
        """Split texts into runs of word characters and compute a polynomial hash of each run."""
        codes, text_offsets = code_points(texts)
        is_word_char = word_char_mask.take(codes)
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        before_starts = boundaries[0::2]
        ends = boundaries[1::2]
        num_powers = max(len(codes), SLICE_BYTES)
        prefix_sums = np.cumsum(codes * _powers(_BASE, num_powers)[: len(codes)])
        hashes = (prefix_sums[ends] - prefix_sums[before_starts]) * _powers(
            pow(_BASE, -1, 1 << 64), num_powers
        )[before_starts]
        return cls(
            mix64(hashes),
            ends - before_starts,
            np.searchsorted(before_starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles and the per-text offsets.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        word_counts = self.counts
        padded = np.zeros(len(self.hashes) + length * len(word_counts), np.uint64)
        padded[np.arange(len(self.hashes)) + length * self.owners] = self.hashes
        starts = self.bounds[:-1] + length * np.arange(len(word_counts))
        shingle_counts = np.maximum(
            word_counts - length + 1, np.minimum(word_counts, 1)
        )
        return rolling_hashes(padded, length)[
            concat_ranges(starts, shingle_counts)
        ], lengths_to_offsets(shingle_counts)
