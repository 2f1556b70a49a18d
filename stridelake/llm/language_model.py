"""Score texts with a hidden Markov language model trained on the full corpus.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text. The
states emit symbols. Each frequent token has a dedicated symbol. Any other token is emitted as its suffix
symbol, and then drawn from that symbol's tokens in proportion to its count plus 1; all unseen tokens with the same
suffix count as one additional token. This bounds the number of HMM parameters, while the vocabulary
grows with the corpus and stays in a DataFrame. Its most frequent tokens are broadcast and the rest are joined.

Each Baum-Welch iteration reads all training texts and sums the tasks' expected counts in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    sizes_to_bounds,
    byte_lengths,
    from_blobs,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
    iter_batch_slices,
    to_blobs,
    to_lists,
)
from stridelake.llm.frames import (
    keeps_only_its_result,
    select_most_frequent,
    materialise,
)
from stridelake.llm.hidden_markov import (
    HiddenMarkovModel,
    init_model,
    model_from_counts,
)
from stridelake.llm.tasks import (
    rechunk_batches,
    decode_texts,
    map_batches,
    preaggregate_counts,
)
from stridelake.llm.words import TokenizedTexts
from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import temporary_scratch

N_SUFFIX_SYMBOLS = 256
_END_TOKEN = 0
_SYMBOL_DTYPE = np.dtype("<u2")
_TRAINING_TOKENS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ModelSettings:
    """Training settings: `own_symbols` tokens get a dedicated symbol and `broadcast_tokens` are looked up in memory.

    Training splits long texts into consecutive segments of `segment_tokens` to limit the memory used by the
    backward recursion. Scoring always processes a text as a single sequence.
    """

    n_states: int = 12
    passes: int = 5
    own_symbols: int = 20_000
    broadcast_tokens: int = 750_000
    segment_tokens: int = 256
    seed: int = 0

    def __post_init__(self):
        if N_SUFFIX_SYMBOLS + self.own_symbols > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                f"own_symbols must be {np.iinfo(_SYMBOL_DTYPE).max - N_SUFFIX_SYMBOLS} at most"
            )


class Tokens:
    """A tokenised batch of texts: token `hashes`, suffix symbols (`endings`), and the `bounds` of each text."""

    def __init__(self, texts: Sequence[str]):
        words = TokenizedTexts.between_spaces(texts)
        self.hashes = np.insert(
            words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN
        )
        self.endings = np.insert(
            words.endings(3).astype(np.int16) & (N_SUFFIX_SYMBOLS - 1),
            words.bounds[1:],
            0,
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))


class Vocabulary:
    """Lookup table of frequent tokens. `masses` holds the sum of add-one smoothed token counts for each symbol."""

    def __init__(self, frequent: pa.Table, suffix_masses: np.ndarray, own_symbols: int):
        frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
        self._tokens = pd.Index(frequent["token"].to_numpy())
        counts = frequent["n"].to_numpy()
        # Tokens seen only once or twice keep their suffix symbols, so those symbols learn to model unseen tokens.
        n_dedicated = min(own_symbols, int((counts > 2).sum()))
        dedicated_masses = counts[:n_dedicated] + 1.0
        shared_masses = (
            suffix_masses
            + 1
            - np.bincount(
                frequent["ending"].to_numpy()[:n_dedicated],
                dedicated_masses,
                N_SUFFIX_SYMBOLS,
            )
        )
        self.masses = np.concatenate([shared_masses, dedicated_masses])
        self._counts = np.append(counts, 0)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the frequent set."""
        ranks = self._tokens.get_indexer(tokens.hashes)
        is_dedicated = (ranks >= 0) & (ranks < len(self.masses) - N_SUFFIX_SYMBOLS)
        return (
            np.where(is_dedicated, N_SUFFIX_SYMBOLS + ranks, tokens.endings).astype(
                _SYMBOL_DTYPE
            ),
            self._counts[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds each training token's count `n`: `n_distinct` rows that sum to `n_tokens`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Broadcast
    states: HiddenMarkovModel


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in rechunk_batches(batches):
        tokens = Tokens(decode_texts(chunk["text"]))
        token_ids, unique_hashes = pd.factorize(tokens.hashes)
        suffixes = np.empty(len(unique_hashes), np.int16)
        suffixes[token_ids] = tokens.endings
        yield pa.table(
            {"token": unique_hashes, "ending": suffixes, "n": np.bincount(token_ids)}
        )


def _encode_segments(
    texts: DataFrame, vocabulary_bc: Broadcast, segment_tokens: int
) -> DataFrame:
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            tokens = Tokens(decode_texts(chunk["text"]))
            symbols, _ = vocabulary_bc.value.look_up(tokens)
            n_segments = -(-np.diff(tokens.bounds) // segment_tokens)
            starts = (
                tokens.bounds[sizes_to_segment_ids(n_segments)]
                + concat_ranges(0, n_segments) * segment_tokens
            )
            yield pa.record_batch(
                {"symbols": to_blobs(symbols, np.append(starts, len(symbols)))}
            )

    return map_batches(texts, encode_batches, "symbols binary")


def _compute_expected_counts(
    segments: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    model_bc = segments.sparkSession.sparkContext.broadcast(model.in_single_precision())
    state_cols = [f"state_{index}" for index in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["symbols"]) // _SYMBOL_DTYPE.itemsize,
                _TRAINING_TOKENS_PER_BATCH,
            ):
                counts += model_bc.value.expected_counts(
                    *from_blobs(batch["symbols"][batch_slice], _SYMBOL_DTYPE)
                )
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"row": row_indices, **dict(zip(state_cols, counts[row_indices].T))}
        )

    partial_counts = map_batches(
        segments,
        accumulate_counts,
        ", ".join(["row bigint", *(f"{name} double" for name in state_cols)]),
    )
    row_indices, *sums = (
        partial_counts.groupBy("row").sum(*state_cols).toArrow().columns
    )
    model_bc.unpersist()
    total_counts = np.zeros(shape)
    total_counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total_counts


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates.

    Null text is treated as empty. Empty input gives a uniform model.
    """
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = map_batches(
        texts,
        lambda batches: preaggregate_counts(_count_tokens(batches)),
        "token bigint, ending smallint, n bigint",
    )
    counts = materialise(
        partial_counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        ),
        "vocabulary",
    )
    suffix_totals = np.zeros((N_SUFFIX_SYMBOLS, 2), np.int64)
    for suffix, n_tokens, n_distinct in (
        counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        suffix_totals[suffix] = n_tokens, n_distinct
    frequent = select_most_frequent(counts, settings.broadcast_tokens).toArrow()
    vocabulary = Vocabulary(frequent, suffix_totals.sum(axis=1), settings.own_symbols)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    hmm = init_model(vocabulary.masses, settings.n_states, settings.seed)
    with temporary_scratch():
        segments = materialise(
            _encode_segments(texts, vocabulary_bc, settings.segment_tokens), "segments"
        )
        for _ in range(settings.passes):
            hmm = model_from_counts(
                _compute_expected_counts(segments, hmm), vocabulary.masses
            )
    return LanguageModel(
        counts.select("token", "n"),
        *suffix_totals.sum(axis=0).tolist(),
        vocabulary_bc,
        hmm,
    )


def _score_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, hmm: HiddenMarkovModel
) -> pa.RecordBatch:
    """Compute the score components that do not require the counts of the `rare` tokens."""
    scored_chunks, symbol_chunks = [], []
    for chunk in rechunk_batches([batch]):
        tokens = Tokens(decode_texts(chunk["text"]))
        symbols, counts = vocabulary.look_up(tokens)
        symbol_chunks.append(symbols)
        n_tokens = np.diff(tokens.bounds)
        n_known = segment_sums(counts > 0, tokens.bounds, np.int64)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "n_known": n_known,
            "log_counts": segment_sums(np.log10(counts + 1), tokens.bounds),
            "log_masses": segment_sums(
                np.log10(vocabulary.masses).take(symbols), tokens.bounds
            ),
            "rare": to_lists(
                tokens.hashes[counts == 0], sizes_to_bounds(n_tokens - n_known)
            ),
        }
        scored_chunks.append(pa.record_batch(columns))
    scored = pa.concat_batches(scored_chunks)
    log_likelihoods = hmm.log10_likelihoods(
        np.concatenate(symbol_chunks), sizes_to_bounds(scored["n_tokens"].to_numpy())
    )
    return scored.append_column("log_symbols", pa.array(log_likelihoods))


@keeps_only_its_result
def score_texts(docs: DataFrame, /, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row of `docs`.

    `score` is the model's log10 probability of the full text, regardless of length. `base_score` is the same under a
    unigram model with add-one smoothing. `n_known` counts the tokens seen in training. Null or empty text is scored
    as just the end token. Rows with a null or duplicate `doc_id` are scored independently. Other columns are ignored.
    """
    vocabulary_bc = model.vocabulary
    hmm_bc = docs.sparkSession.sparkContext.broadcast(model.states)
    partial_scores = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")),
        lambda batches: (
            _score_batch(batch, vocabulary_bc.value, hmm_bc.value)
            for batch in batches
            if len(batch)
        ),
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_masses double, "
        "rare array<bigint>, log_symbols double",
    )
    scored = materialise(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("token")), model.counts, "token"
    )
    rare_totals = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_counts - F.col("log_masses") + F.col("log_symbols")).alias("score"),
    )
