"""Vectorised tokenisation and token hashing for batches of texts.

Tokens and their character n-grams are identified by 64-bit polynomial rolling hashes, computed from one prefix sum.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache

import numpy as np
import pandas as pd

from stridelake.llm.arrays import sizes_to_bounds, concat_ranges, mix_bits

_HASH_BASE = 0x9E3779B97F4A7C15
_ASCII_SPACES = " \t\n\v\f\r"
# Kana and Han ideographs are written without spaces, so each character is treated as a token.
_UNSPACED_SCRIPTS = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_MAX_LETTER_CODE_POINT = 0x323AF


@cache
def _build_char_table(categories: str) -> np.ndarray:
    """Map each code point to its lower case plus 1, or to 0 if its major Unicode category is not in `categories`."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(_MAX_LETTER_CODE_POINT + 1):
        if unicodedata.category(chr(code))[0] in categories:
            table[code] = ord(chr(code).lower()[0]) + 1
    return table


@cache
def _build_non_space_table() -> np.ndarray:
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[[ord(space) for space in _ASCII_SPACES]] = 0
    return table


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def _find_space_insertions(codes: np.ndarray) -> np.ndarray:
    """Return the indices at which to insert spaces so that each character of an unspaced script becomes a token."""
    if codes.max() <= _UNSPACED_SCRIPTS[0][0]:
        return np.empty(0, np.int64)
    is_unspaced = np.logical_or.reduce(
        [(codes > first) & (codes <= last + 1) for first, last in _UNSPACED_SCRIPTS]
    )
    return np.flatnonzero(is_unspaced[1:] | is_unspaced[:-1]) + 1


class TokenizedTexts:
    """The tokens of a batch of texts, indexed in order. Text i has the tokens `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, texts: Sequence[str], char_table: np.ndarray, split_unspaced: bool
    ):
        joined = " ".join(["", *texts, ""])
        codes = char_table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        insertions = (
            _find_space_insertions(codes) if split_unspaced else np.empty(0, np.int64)
        )
        self._codes = np.insert(codes, insertions, 0) if len(insertions) else codes
        self._added_spaces = insertions + np.arange(len(insertions))
        self._origins = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        in_token = self._codes != 0
        self._starts, self._ends = (
            np.ascontiguousarray(
                np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2).T
            )
            + 1
        )
        self.bounds = np.searchsorted(
            self._starts, self._origins + np.searchsorted(insertions, self._origins)
        )

    @classmethod
    def between_spaces(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenise on ASCII whitespace, lower-casing only A to Z."""
        return cls(texts, _build_non_space_table(), split_unspaced=False)

    @classmethod
    def of_letters(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenise into lower-cased runs of letters and combining marks."""
        return cls(texts, _build_char_table("LM"), split_unspaced=True)

    @classmethod
    def of_letters_and_digits(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenise into lower-cased runs of letters, marks and digits, ignoring whitespace and punctuation."""
        return cls(texts, _build_char_table("LMN"), split_unspaced=True)

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = _hash_powers(2**20 * (len(self._codes) // 2**20 + 1))
        terms = self._codes * powers[: len(self._codes)]
        sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        return sums, inverses

    def _span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int
    ) -> np.ndarray:
        sums, inverses = self._prefix_sums
        return mix_bits(
            (sums.take(ends) - sums.take(starts)) * inverses.take(starts)
            + np.uint64(seed << 48)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._span_hashes(self._starts, self._ends, seed=0)

    def endings(self, n: int) -> np.ndarray:
        """Return the hash of each token's last n characters."""
        return self._span_hashes(
            np.maximum(self._ends - n, self._starts), self._ends, seed=n
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct token, and every token's index into that array."""
        inverse_indices, unique_hashes = pd.factorize(self.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse_indices] = np.arange(len(inverse_indices))
        return unique_indices, inverse_indices

    def character_grams(
        self, indices: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return character n-gram hashes and per-token counts for the given tokens, space-padded at both ends."""
        ngram_counts = np.maximum(
            self._ends[indices] - self._starts[indices] + 3 - n, 0
        )
        starts = concat_ranges(self._starts[indices] - 1, ngram_counts)
        return self._span_hashes(starts, starts + n, seed=n), ngram_counts

    def word_grams(self, n: int) -> np.ndarray:
        """Return the hash of the word n-gram starting at each token. N-grams may cross text boundaries."""
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= np.uint64(_HASH_BASE)
            ngram_hashes += padded[offset : offset + len(ngram_hashes)]
        return mix_bits(ngram_hashes)

    def spelled(self, indices: np.ndarray) -> list[str]:
        codes = self._codes[
            concat_ranges(
                self._starts[indices], self._ends[indices] - self._starts[indices] + 1
            )
        ]
        return (
            np.where(codes == 0, np.uint32(ord(" ")), codes - 1)
            .tobytes()
            .decode("utf-32-le")
            .split(" ")[:-1]
        )

    def span(self, text_index: int, first_token: int, last_token: int) -> list[int]:
        """Return the start and end offsets of an inclusive token range within its text, in code points."""
        positions = np.array([self._starts[first_token], self._ends[last_token]])
        return (
            positions
            - np.searchsorted(self._added_spaces, positions)
            - self._origins[text_index]
        ).tolist()
