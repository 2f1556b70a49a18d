"""Approximate search for passages within a small word-level edit distance of any item in a set.

The CGK embedding (Chakraborty, Goldenberg and Koucký 2016) is a random walk over a passage. Each step emits the
current word, then advances or stays based on a random bit derived from the word and step. Walks over similar
passages realign after an edit, so a small edit distance maps to a small Hamming distance. Hashing sampled
coordinates of the embeddings then makes similar passages collide (Zhang and Zhang, EmbedJoin, 2017), and every
collision is verified exactly.

A window starts at every word. Windows that share too few word bigrams with the items to match any of them
(Ukkonen's q-gram bound) are pruned before embedding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd

from stridelake.llm.arrays import sizes_to_bounds, concat_ranges, run_bounds
from stridelake.llm.words import TokenizedTexts

_SIZE_RATIO = 1.25
_TABLES_PER_WALK, _COORDINATES_PER_TABLE = 6, 3
_WALK_COUNTS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_SYMBOLS_PER_BATCH = 2**21
_SENTENCE_BREAK = re.compile(r"[\n\r。！？：]|[.!?:][^\s.!?:]*\s")


@dataclass(frozen=True)
class SearchSettings:
    """Matching thresholds. A passage matches an n-word item if it is within `floor(edit_rate * n)` word edits.

    `recall` is the fraction of passages with that many random edits that must be found. Exact matches are
    always found. To detect partial quotes, overlapping excerpts of `excerpt_words` words are also searched for,
    unless it is None.

    Short phrases are common in ordinary prose, so items shorter than `min_words` must match exactly and span
    complete sentences or lines. Items that are also shorter than `min_sentence_words` must match the entire text.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    min_sentence_words: int = 4
    excerpt_words: int | None = 15
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_rate must be below 0.5, recall between 0 and 1, and min_words positive"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.min_words:
            raise ValueError("excerpt_words must be min_words at least")

    def max_edits(self, n_words: int) -> int:
        return (
            math.floor(self.edit_rate * n_words + 1e-9)
            if n_words >= self.min_words
            else 0
        )

    def parts_of(self, n_words: int) -> list[tuple[int, int]]:
        """Return the (start, length) of each search pattern for an item: the full item first, then its excerpts."""
        size = self.excerpt_words or n_words
        starts = (
            [*range(0, n_words - size, max(size // 4, 1)), n_words - size]
            if n_words > size
            else []
        )
        return [(0, n_words), *((start, size) for start in starts)] if n_words else []


def find_closest_passage_end(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a passage of `words`, and the first such passage's end.

    Uses the bit-parallel algorithm of Myers (1999), encoding each edit matrix column as integer bit vectors.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    edits = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(words, start=1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        edits += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if edits < best[0]:
            best = (edits, end)
            if not edits:
                break
    return best


class _CGKSampler:
    """Locality-sensitive hashing over CGK walks of `n_steps`. Each table samples coordinates of one embedding."""

    def __init__(self, n_walks: int, n_steps: int, rng: np.random.Generator):
        self._coins = (
            rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        )
        shape = (_COORDINATES_PER_TABLE, n_walks * _TABLES_PER_WALK)
        # Sample one coordinate per segment of the walk, since adjacent coordinates tend to hold the same word.
        stratified_samples = np.arange(_COORDINATES_PER_TABLE)[:, None] + rng.random(
            shape
        )
        self._steps = (stratified_samples * n_steps / _COORDINATES_PER_TABLE).astype(
            int
        )
        # A walk can't leave the window in the first half of its steps, so the first table finds every exact match.
        self._steps[:, 0] //= 2
        self._walks = np.arange(shape[1]) % n_walks
        self._factors = rng.integers(2**64, size=(*shape, 1), dtype=np.uint64) | 1
        self.n_tables = shape[1]

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the CGK embeddings as an array of emitted words, indexed by (step, walk, window)."""
        positions = np.tile(starts, (self._coins.shape[1], 1))
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint32)
        for multipliers, emitted in zip(self._coins, embeddings):
            symbols.take(positions, mode="clip", out=emitted)
            positions += emitted * multipliers >> 31
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of `starts` with their hash keys, indexed by (window, table)."""
        batch_size = max(
            _SYMBOLS_PER_BATCH // (self._coins.size + 4 * self._steps.size), 1
        )
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            yield batch, (
                self.embed(symbols, batch)[self._steps, self._walks] * self._factors
            ).sum(axis=0).T

    def passage_keys(self, passages: Sequence[np.ndarray], padding: int) -> np.ndarray:
        padded = [
            np.pad(
                words.astype(np.uint32), (0, len(self._coins)), constant_values=padding
            )
            for words in passages
        ]
        starts = sizes_to_bounds([len(words) for words in padded])[:-1]
        return np.vstack(
            [keys for _, keys in self.keys(np.concatenate(padded), starts)]
        )


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `words` with `n_edits` random deletions, substitutions or insertions."""
    positions = rng.permutation(len(words))[:n_edits]
    repeats = np.ones(len(words), int)
    repeats[positions] = rng.integers(3, size=n_edits)
    edited = np.repeat(words, repeats)
    new_positions = np.cumsum(repeats)[positions[repeats[positions] > 0]] - 1
    edited[new_positions] = rng.integers(
        2**64, size=len(new_positions), dtype=np.uint64
    )
    return edited


class _LengthBucketIndex:
    """Hash tables for a bucket of patterns of similar length."""

    def __init__(
        self,
        pattern_ids: np.ndarray,
        patterns: list[np.ndarray],
        settings: SearchSettings,
    ):
        lengths = [len(pattern) for pattern in patterns]
        self._pairs_needed = min(n - 1 - 2 * settings.max_edits(n) for n in lengths)
        self._longest_match = max(n + settings.max_edits(n) for n in lengths)
        self._sampler = self._calibrate(patterns, settings)
        keys = self._sampler.passage_keys(patterns, padding=0).ravel()
        order = np.argsort(keys)
        self._bounds = run_bounds(keys[order])
        self._keys = pd.Index(keys[order[self._bounds[:-1]]])
        self._patterns = pattern_ids.astype(np.int32)[order // self._sampler.n_tables]

    @staticmethod
    def _calibrate(patterns: list[np.ndarray], settings: SearchSettings) -> _CGKSampler:
        """Return the sampler with the fewest walks that meets the target recall at the maximum allowed edits."""
        rng = np.random.default_rng(settings.seed)
        # A walk advances every other step on average, so it needs twice the pattern length to cover a window.
        n_steps = 2 * min(map(len, patterns))
        n_trials = math.ceil(8 / (1 - settings.recall))
        originals = [patterns[i] for i in rng.integers(len(patterns), size=n_trials)]
        edited = [
            _apply_random_edits(pattern, settings.max_edits(len(pattern)), rng)
            for pattern in originals
        ]
        for n_walks in _WALK_COUNTS:
            sampler = _CGKSampler(n_walks, n_steps, rng)
            collides = sampler.passage_keys(
                originals, padding=0
            ) == sampler.passage_keys(edited, padding=1)
            # Target half the allowed miss rate to leave a margin for sampling error.
            if collides.any(axis=1).mean() >= (1 + settings.recall) / 2:
                return sampler
        raise ValueError(
            f"{n_walks} walks don't reach a recall of {settings.recall}; lower that or the edit rate"
        )

    def possible_starts(self, bigram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start offsets of windows that contain enough of the bigrams at `bigram_positions`."""
        if self._pairs_needed < 1:
            return np.arange(n_words)
        last_bigrams = bigram_positions[self._pairs_needed - 1 :]
        lows = np.maximum(last_bigrams + 2 - self._longest_match, 0)
        highs = bigram_positions[: len(last_bigrams)] + 1
        lows, highs = lows[lows < highs], highs[lows < highs]
        lows[1:] = np.maximum(lows[1:], highs[:-1])
        return concat_ranges(lows, highs - lows)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of collisions, with the pattern id in the upper 32 bits and the window start in the lower."""
        for batch, keys in self._sampler.keys(symbols, starts):
            key_ids = self._keys.get_indexer(keys.ravel())
            window_starts = batch[np.flatnonzero(key_ids >= 0) // keys.shape[1]]
            key_ids = key_ids[key_ids >= 0]
            sizes = self._bounds[key_ids + 1] - self._bounds[key_ids]
            pattern_ids = self._patterns[
                concat_ranges(self._bounds[key_ids], sizes)
            ].astype(np.int64)
            yield pd.unique(pattern_ids << 32 | np.repeat(window_starts, sizes))


@dataclass(frozen=True)
class Match:
    """The code point range in the text at index `text` that best matches the item at index `item`.

    `edits` is the edit distance to the full item if `whole` is true, otherwise to one of its excerpts.
    """

    text: int
    item: int
    whole: bool
    edits: int
    start: int
    end: int


def _begins_sentence(
    words: TokenizedTexts, text_id: int, text: str, position: int
) -> bool:
    """Check whether the word at `position` starts a sentence or line. Also true just past the text's last word."""
    if position in (words.bounds[text_id], words.bounds[text_id + 1]):
        return True
    return bool(
        _SENTENCE_BREAK.search(text, *words.span(text_id, position - 1, position))
    )


class ItemIndex:
    """Index for finding approximate matches of items in texts. Ignores case, punctuation and whitespace."""

    def __init__(self, items: Sequence[str], settings: SearchSettings):
        words = TokenizedTexts.of_letters_and_digits(items)
        self._settings = settings
        self._item_lengths = np.diff(words.bounds)
        spans = [
            (i, *span)
            for i, n in enumerate(self._item_lengths.tolist())
            for span in settings.parts_of(n)
        ]
        # Each full item and each excerpt is indexed as a separate pattern.
        self._item_of, offsets, lengths = np.array(spans, np.int64).reshape(-1, 3).T
        starts = words.bounds[self._item_of] + offsets
        bigrams = words.word_grams(2)
        self._patterns = [
            words.hashes[start : start + length]
            for start, length in zip(starts, lengths)
        ]
        requires_full_text = lengths < min(
            settings.min_words, settings.min_sentence_words
        )
        self._max_text_words = np.where(
            requires_full_text, lengths, np.iinfo(np.int64).max
        )
        bucket_ids = (np.log(lengths) / math.log(_SIZE_RATIO)).astype(int)
        # Map each bigram hash to a bitmask of the length buckets that contain it.
        self._shift = 64 - (16 * len(bigrams) + 1).bit_length()
        self._pair_classes = np.zeros(2 ** (64 - self._shift), np.uint16)
        self._classes: list[tuple[int, _LengthBucketIndex]] = []
        for bucket_id in np.unique(bucket_ids).tolist():
            pattern_ids, bit = (
                np.flatnonzero(bucket_ids == bucket_id),
                1 << bucket_id % 16,
            )
            self._pair_classes[
                bigrams[concat_ranges(starts[pattern_ids], lengths[pattern_ids] - 1)]
                >> self._shift
            ] |= bit
            self._classes.append(
                (
                    bit,
                    _LengthBucketIndex(
                        pattern_ids, [self._patterns[i] for i in pattern_ids], settings
                    ),
                )
            )

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield merged spans around collisions as (pattern_id, text_id, start, end), sorted by pattern and position."""
        bucket_masks = self._pair_classes.take(
            (words.word_grams(2) >> self._shift).view(np.int64)
        )
        positions = np.flatnonzero(bucket_masks)
        symbols = words.hashes.astype(np.uint32)
        collisions = [np.empty(0, np.int64)]
        for bit, bucket in self._classes:
            starts = bucket.possible_starts(
                positions[bucket_masks[positions] & bit > 0], len(symbols)
            )
            collisions += bucket.collisions(symbols, starts)
        pattern_ids, starts = np.divmod(np.sort(np.concatenate(collisions)), 2**32)
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        eligible = np.diff(words.bounds)[text_ids] <= self._max_text_words[pattern_ids]
        candidate = None
        for pattern_id, text_id, start in zip(
            pattern_ids[eligible].tolist(),
            text_ids[eligible].tolist(),
            starts[eligible].tolist(),
        ):
            # Walks that start at a small offset also realign, so the match may begin before or after the window start.
            length = len(self._patterns[pattern_id])
            first = max(start - length, words.bounds[text_id])
            end = min(start + 2 * length, words.bounds[text_id + 1])
            if (
                candidate
                and candidate[:2] == (pattern_id, text_id)
                and first <= candidate[3]
            ):
                first = candidate[2]
            elif candidate:
                yield candidate
            candidate = (pattern_id, text_id, first, end)
        if candidate:
            yield candidate

    def _verify(
        self,
        words: TokenizedTexts,
        texts: Sequence[str],
        candidate: tuple[int, int, int, int],
    ) -> Match | None:
        pattern_id, text_id, first, end = candidate
        pattern = self._patterns[pattern_id].tolist()
        passage = words.hashes[first:end].tolist()
        item_index = int(self._item_of[pattern_id])
        if len(pattern) < self._settings.min_words:
            for start in (
                first + i
                for i in range(len(passage))
                if passage[i : i + len(pattern)] == pattern
            ):
                if all(
                    _begins_sentence(words, text_id, texts[text_id], pos)
                    for pos in (start, start + len(pattern))
                ):
                    return Match(
                        text_id,
                        item_index,
                        True,
                        0,
                        *words.span(text_id, start, start + len(pattern) - 1),
                    )
            return None
        edits, stop = find_closest_passage_end(pattern, passage)
        if edits > self._settings.max_edits(len(pattern)):
            return None
        _, length = find_closest_passage_end(pattern[::-1], passage[:stop][::-1])
        span = words.span(text_id, first + stop - length, first + stop - 1)
        return Match(
            text_id,
            item_index,
            len(pattern) == int(self._item_lengths[item_index]),
            edits,
            *span,
        )

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield the best match per text and item, preferring full matches, then fewest edits, then earliest start."""
        words = TokenizedTexts.of_letters_and_digits(texts)
        verified = filter(
            None,
            (
                self._verify(words, texts, candidate)
                for candidate in self._candidates(words)
            ),
        )
        ranked = sorted(
            verified,
            key=lambda match: (
                match.text,
                match.item,
                not match.whole,
                match.edits,
                match.start,
            ),
        )
        for _, matches in groupby(ranked, key=lambda match: (match.text, match.item)):
            yield next(matches)
