"""Toxicity model: word and character features, sliding windows, and training on labelled texts.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so that an unseen
inflection resembles the known word. A text's score is the maximum over its windows. Labels apply to whole
texts, so training backpropagates through each text's highest-scoring window (multiple-instance learning).

With few labels, a network with randomly initialized embeddings overfits to rare words in its toxic examples. Each
embedding is therefore a count-based target encoding plus a learned component. Training uses out-of-fold encodings,
so the network learns how reliable they are on unseen text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np

from stridelake.llm import attention_gru as gru
from stridelake.llm.arrays import (
    sizes_to_bounds,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_bounds,
    iter_batch_slices,
)
from stridelake.llm.words import TokenizedTexts

_WINDOWS_AT_ONCE, _CHARACTERS_AT_ONCE = 384, 2**17
_CLEAN_PER_STEP, _TOXIC_PER_STEP = 20, 6
_LEARNING_RATE, _VECTOR_LEARNING_RATE = 0.02, 0.05
_NUM_FOLDS = 6
# Assumed fraction of texts labelled toxic without any toxic window. These should not influence training.
_LABEL_NOISE_RATE = 0.03
# Confidence levels as z-scores. An embedding has one dimension for each.
_CONFIDENCES = np.array([2, 3, 4, 6], np.float32)


@dataclass(frozen=True)
class NetworkSettings:
    """Windows are `window` words long and start every `stride` words. Words and n-grams are hashed to `slots`."""

    window: int = 48
    stride: int = 36
    units: int = 12
    gram_lengths: tuple[int, ...] = (4, 5, 6)
    slots: int = 2**20
    steps: int = 240
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to window, or some words would go unread"
            )


class _NetworkInputs:
    """Network inputs for a batch of texts. Word and character n-gram features are stored once per distinct word."""

    def __init__(self, texts: Sequence[str], settings: NetworkSettings):
        words = TokenizedTexts.of_letters_and_digits(texts)
        distinct_positions, word_indices = words.distinct()
        # Collapse consecutive duplicate words so that repetition alone does not inflate the score.
        keep_mask = np.append(np.diff(word_indices, prepend=-1) != 0, True)
        keep_mask[words.bounds] = True
        self.places = word_indices[keep_mask[:-1]]
        bounds = np.cumsum(keep_mask)[words.bounds] - 1
        word_features = words.hashes[distinct_positions], np.ones_like(
            distinct_positions
        )
        features = [
            word_features,
            *(
                words.character_grams(distinct_positions, n)
                for n in settings.gram_lengths
            ),
        ]
        # One (slots, slot count per word) pair for whole words and one for each n-gram length.
        self.features = [
            ((hashes % np.uint64(settings.slots)).view(np.int64), sizes)
            for hashes, sizes in features
        ]
        self.n_words = np.diff(bounds)

        # Align the last window with the end of the text. Short texts, including empty ones, get one padded window.
        last_start = np.maximum(self.n_words - settings.window, 0)
        n_windows = -(-last_start // settings.stride) + 1
        text_indices = sizes_to_segment_ids(n_windows)
        self.window_bounds = sizes_to_bounds(n_windows)
        self._starts = bounds[text_indices] + np.minimum(
            concat_ranges(0, n_windows) * settings.stride, last_start[text_indices]
        )
        self._text_ends = bounds[text_indices + 1]
        self._steps = np.arange(settings.window)[:, None]
        self._padded_places = np.append(self.places, len(distinct_positions))

    def windows(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct-word indices and a non-padding mask, both shaped (step, window). Padding comes last."""
        positions = self._starts[window_indices] + self._steps
        mask = positions < self._text_ends[window_indices]
        return self._padded_places[np.where(mask, positions, -1)], mask

    def features_of(
        self, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `features` for the given word occurrences."""
        for slots, sizes in self.features:
            yield slots[
                concat_ranges(sizes_to_bounds(sizes)[word_indices], sizes[word_indices])
            ], sizes[word_indices]

    def vectors(
        self, embedding_lookup: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum-pool and concatenate embeddings by feature type, with one row per distinct word and a final padding row."""
        pooled = [
            segment_sums(embedding_lookup(slots), sizes_to_bounds(sizes), np.float32)
            for slots, sizes in self.features
        ]
        return np.pad(np.hstack(pooled), ((0, 1), (0, 0)))

    def window_logits(self, weights: gru.Weights, projected: np.ndarray) -> np.ndarray:
        batch_starts = range(0, self.window_bounds[-1], _WINDOWS_AT_ONCE)
        batches = (
            self.windows(slice(start, start + _WINDOWS_AT_ONCE))
            for start in batch_starts
        )
        return np.concatenate(
            [gru.forward(weights, projected, *windows) for windows in batches]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size depends only on the settings: 16 MB by default."""

    settings: NetworkSettings
    weights: gru.Weights
    vectors: np.ndarray

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum toxicity probability over all its windows."""
        inputs = _NetworkInputs(texts, self.settings)
        projected = gru.project(
            self.weights, inputs.vectors(partial(self.vectors.take, axis=0))
        )
        logits = np.maximum.reduceat(
            inputs.window_logits(self.weights, projected), inputs.window_bounds[:-1]
        )
        return np.where(inputs.n_words > 0, gru.sigmoid(logits.astype(np.float64)), 0.0)


def _drop_near_duplicates(
    texts: Sequence[str], labels: Sequence[int]
) -> Iterator[tuple[str, int]]:
    """Skip texts that share many trigrams with earlier texts of the same label, to avoid overcounting one example."""
    seen = set()
    for text, label in zip(texts, labels):
        trigrams = np.sort(TokenizedTexts.of_letters_and_digits([text]).word_grams(3))
        sketch = {(label, trigram) for trigram in trigrams[:16].tolist()}
        if 3 * len(sketch & seen) <= len(sketch):
            yield text, label
        seen |= sketch


class _SlotClassCounts:
    """Document frequency of each hash slot, by fold and class (clean or toxic)."""

    def __init__(
        self,
        texts: Sequence[str],
        labels: np.ndarray,
        folds: np.ndarray,
        settings: NetworkSettings,
    ):
        self._counts = np.zeros(
            (_NUM_FOLDS, 2, settings.slots), np.min_scalar_type(len(texts))
        )
        for batch_slice in iter_batch_slices(
            [len(text) for text in texts], _CHARACTERS_AT_ONCE
        ):
            inputs = _NetworkInputs(texts[batch_slice], settings)
            text_keys = sizes_to_segment_ids(inputs.n_words) * settings.slots
            pairs_by_feature = [
                np.repeat(text_keys, sizes) + slots
                for slots, sizes in inputs.features_of(inputs.places)
            ]
            pairs = np.sort(np.concatenate(pairs_by_feature))
            text_keys, slots = np.divmod(pairs[run_bounds(pairs)[:-1]], settings.slots)
            flat_indices = (2 * folds[batch_slice] + labels[batch_slice])[
                text_keys
            ] * settings.slots + slots
            np.add.at(self._counts.ravel(), flat_indices, self._counts.dtype.type(1))
        self._totals = self._counts.sum(axis=0, dtype=np.float32)
        self._usual = self._totals[1].sum() / (self._totals.sum() + 1)

    def of(self, slots: np.ndarray, without_fold: int | None = None) -> np.ndarray:
        """Return each slot's target encoding: how strongly it indicates toxicity, from 0 to 1.

        This is the Wilson lower bound on the toxic fraction of the slot's texts, minus the base rate, clipped at 0.
        """
        held_out = (
            0
            if without_fold is None
            else self._counts[without_fold].take(slots, axis=1)
        )
        clean, toxic = self._totals.take(slots, axis=1) - held_out
        z = _CONFIDENCES[:, None]
        n = np.maximum(clean + toxic, 1)
        lower_bound = (
            toxic + z**2 / 2 - z * np.sqrt(toxic * clean / n + z**2 / 4)
        ) / (n + z**2)
        return np.maximum(lower_bound - self._usual, 0).T


def _sample_training_batches(
    labels: np.ndarray, folds: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Cycle through the folds indefinitely, yielding each with the indices of a sample of its clean and toxic texts."""
    for fold in cycle(np.unique(folds)):
        class_indices = [
            np.flatnonzero((folds == fold) & (labels == label)) for label in (0, 1)
        ]
        class_quotas = zip(class_indices, (_CLEAN_PER_STEP, _TOXIC_PER_STEP))
        yield fold, np.concatenate(
            [rng.permutation(indices)[:count] for indices, count in class_quotas]
        )


def train_model(
    texts: Sequence[str], labels: Sequence[int], settings: NetworkSettings
) -> ToxicityModel:
    """Fit a model to texts labelled 0 or 1. With no training data, it predicts nothing as toxic."""
    texts, labels = zip(*_drop_near_duplicates(texts or [""], labels or [0]))
    rng = np.random.default_rng(settings.seed)
    labels = np.array(labels)
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    target_encoding = _SlotClassCounts(texts, labels, folds, settings)
    embeddings = np.zeros((settings.slots, len(_CONFIDENCES)), np.float32)
    weights = gru.init_weights(
        len(_CONFIDENCES) * (1 + len(settings.gram_lengths)), settings.units, rng
    )
    optimizer = gru.Adam(weights)
    for step, (fold, batch) in zip(
        range(settings.steps), _sample_training_batches(labels, folds, rng)
    ):
        inputs = _NetworkInputs([texts[i] for i in batch], settings)
        vectors = inputs.vectors(
            lambda slots: embeddings.take(slots, axis=0)
            + target_encoding.of(slots, without_fold=fold)
        )
        projected = gru.project(weights, vectors)
        logits_by_text = np.split(
            inputs.window_logits(weights, projected), inputs.window_bounds[1:-1]
        )
        word_indices, mask = inputs.windows(
            inputs.window_bounds[:-1] + [logits.argmax() for logits in logits_by_text]
        )

        probs = gru.sigmoid(
            gru.forward(
                weights, projected, word_indices, mask, cache := gru.ForwardCache()
            )
        )
        soft_targets = (
            labels[batch].astype(np.float32)
            * probs
            / (probs + (1 - probs) * _LABEL_NOISE_RATE)
        )
        gradients, d_vectors = gru.backward(
            weights, vectors[word_indices], cache, (probs - soft_targets) / len(batch)
        )
        lr_scale = 1 - step / settings.steps
        optimizer.step(gradients, _LEARNING_RATE * lr_scale)
        # Use plain SGD for embeddings: an adaptive rate would update a word seen once as much as an informative one.
        updates = np.hsplit(
            -_VECTOR_LEARNING_RATE * lr_scale * d_vectors[mask], len(inputs.features)
        )
        for (slots, sizes), update in zip(
            inputs.features_of(word_indices[mask]), updates
        ):
            np.add.at(embeddings, slots, np.repeat(update, sizes, axis=0))
    for slots in np.array_split(np.arange(settings.slots), 16):
        embeddings[slots] += target_encoding.of(slots)
    return ToxicityModel(settings, weights, embeddings)
