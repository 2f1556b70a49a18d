"""Word-based language identification with backoff to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method" (2016). A word known in any
language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean log
frequency of its longest known n-grams. Features missing from a language default to `MIN_FREQUENCY`.

Words are counted over all training texts. N-grams are then counted from the vocabulary, which is far
smaller than the corpus and gives the same totals.

Only the most frequent entries are broadcast. They are sufficient for nearly every text, because the rare entries
provably cannot change its result. The remaining texts are joined with their rare entries and rescored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    sizes_to_bounds,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_bounds,
    to_lists,
)
from stridelake.llm.frames import (
    keeps_only_its_result,
    select_most_frequent,
    materialise,
)
from stridelake.llm.tasks import (
    rechunk_batches,
    decode_texts,
    apply_text_udf,
    map_batches,
    preaggregate_counts,
)
from stridelake.llm.words import TokenizedTexts
from stridelake.operators.joins import lookup_join

UNDETERMINED = "und"
MIN_FREQUENCY = 1e-7
GRAM_LENGTHS = (5, 4, 3, 2, 1)
# Length 0 denotes the whole word.
_FEATURE_LENGTHS = (0, *GRAM_LENGTHS)
# A language that leads by this log10 margin has probability 1 in double precision.
_CONFIDENT_MARGIN = 20


def _features(
    words: TokenizedTexts, indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    return (
        words.character_grams(indices, length)
        if length
        else (words.hashes[indices], np.ones_like(indices))
    )


def _pick_top_language(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return scores.argmax(axis=0), 1 / (10 ** (scores - scores.max(axis=0))).sum(axis=0)


def _sum_gains_by_text(
    gains: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return np.array(
        [segment_sums(lang_gains.take(word_ids), bounds) for lang_gains in gains]
    )


class LanguageProfiles:
    """The gain, log10(frequency / `MIN_FREQUENCY`), of each word and n-gram in each language that contains it."""

    def __init__(self, entries: pa.Table, languages: list[str]):
        entries = entries.sort_by("feature")
        self.languages = languages
        self._language = pd.Index(languages).get_indexer(entries["lang"].to_pandas())
        self._gain = entries["gain"].to_numpy()
        features = entries["feature"].to_numpy().view(np.uint64)
        self._bounds = run_bounds(features)
        self._features = pd.Index(features[self._bounds[:-1]])

    def _summed_gains(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gain of known features per language and word, and the number of known features per word."""
        feature_ids = self._features.get_indexer(features)
        word_ids = sizes_to_segment_ids(sizes)[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_entries = self._bounds[feature_ids + 1] - self._bounds[feature_ids]
        entry_indices = concat_ranges(self._bounds[feature_ids], n_entries)
        flat_indices = self._language[entry_indices] * len(sizes) + np.repeat(
            word_ids, n_entries
        )
        sums = np.bincount(
            flat_indices, self._gain[entry_indices], len(self.languages) * len(sizes)
        )
        return sums.reshape(len(self.languages), len(sizes)), np.bincount(
            word_ids, minlength=len(sizes)
        )

    def _word_gains(
        self,
        words: TokenizedTexts,
        indices: np.ndarray,
        *extra_profiles: LanguageProfiles,
    ) -> np.ndarray:
        """Return the gain per language and selected word, backing off to the mean gain of its longest known n-grams."""
        gains = np.zeros((len(self.languages), len(indices)))
        unscored = np.arange(len(indices))
        for length in _FEATURE_LENGTHS:
            features = _features(words, indices[unscored], length)
            sums, n_known = map(
                sum,
                zip(
                    *(
                        profiles._summed_gains(*features)
                        for profiles in (self, *extra_profiles)
                    )
                ),
            )
            gains[:, unscored] = sums / np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return gains

    def _lacks(self, features: np.ndarray) -> np.ndarray:
        return self._features.get_indexer(features) < 0

    def identify(
        self, texts: Sequence[str], *extra_profiles: LanguageProfiles
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and probability of each text's most likely language. `extra_profiles` add other features."""
        words = TokenizedTexts.of_letters(texts)
        unique_indices, word_ids = words.distinct()
        return _pick_top_language(
            _sum_gains_by_text(
                self._word_gains(words, unique_indices, *extra_profiles),
                word_ids,
                words.bounds,
            )
        )

    def estimate(
        self, texts: Sequence[str], rare_gain: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `identify`, but also flag results that additional entries with gains up to `rare_gain` cannot change."""
        words = TokenizedTexts.of_letters(texts)
        unique_indices, word_ids = words.distinct()
        gains = self._word_gains(words, unique_indices)
        is_unknown = self._lacks(words.hashes[unique_indices])
        lang_ids, probabilities = _pick_top_language(
            _sum_gains_by_text(gains, word_ids, words.bounds)
        )
        # Additional entries can only move an unknown word's gain towards their own, which lies in [0, `rare_gain`].
        min_scores, max_scores = (
            _sum_gains_by_text(
                np.where(is_unknown, bound, gains), word_ids, words.bounds
            )
            for bound in (0, np.maximum(gains, rare_gain))
        )
        top_indices = lang_ids, np.arange(len(texts))
        max_scores[top_indices] = -np.inf
        all_known = segment_sums(is_unknown.take(word_ids), words.bounds) == 0
        return (
            lang_ids,
            probabilities,
            all_known
            | (min_scores[top_indices] - max_scores.max(axis=0) >= _CONFIDENT_MARGIN),
        )

    def lacking(self, texts: Sequence[str]) -> pa.Array:
        """Return each text's distinct features that could affect its score but are missing from these profiles."""
        words = TokenizedTexts.of_letters(texts)
        missing_pairs = []
        unknown_indices = np.flatnonzero(self._lacks(words.hashes))
        text_ids = sizes_to_segment_ids(np.diff(words.bounds))[unknown_indices]
        for length in _FEATURE_LENGTHS:
            features, sizes = _features(words, unknown_indices, length)
            pairs = pd.DataFrame(
                {"text": np.repeat(text_ids, sizes), "feature": features.view(np.int64)}
            )
            missing_pairs.append(pairs[self._lacks(features)].drop_duplicates())
        pairs = pd.concat(missing_pairs).sort_values("text")
        return to_lists(
            pairs["feature"].to_numpy(),
            sizes_to_bounds(np.bincount(pairs["text"], minlength=len(texts))),
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """Broadcast `LanguageProfiles` of the `frequent` entries, a DataFrame of `rare` ones, and the maximum rare gain."""

    languages: list[str]
    frequent: Broadcast
    rare: DataFrame
    rare_gain: float


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in rechunk_batches(batches):
        words = TokenizedTexts.of_letters(decode_texts(chunk["text"]))
        languages = chunk["lang"].dictionary_encode()
        unique_indices, word_ids = words.distinct()
        lang_ids = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))
        pair_keys, counts = np.unique(
            word_ids * len(languages.dictionary) + lang_ids, return_counts=True
        )
        pair_word_ids, lang_ids = np.divmod(pair_keys, len(languages.dictionary))
        word_strings = pa.array(
            words.spelled(unique_indices[pair_word_ids]), pa.string()
        )
        yield pa.table(
            {
                "lang": languages.dictionary.take(lang_ids),
                "text": word_strings,
                "n": counts,
            }
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Expand each word count row into counts for the whole word (length 0) and its n-grams."""
    for chunk in rechunk_batches(batches):
        words = TokenizedTexts.of_letters(decode_texts(chunk["text"]))
        all_indices = np.arange(len(chunk))
        for length in _FEATURE_LENGTHS:
            features, sizes = _features(words, all_indices, length)
            word_ids = sizes_to_segment_ids(sizes)
            yield pa.table(
                {
                    "lang": chunk["lang"].take(word_ids),
                    "length": np.full(len(word_ids), length, np.int8),
                    "feature": features.view(np.int64),
                    "n": chunk["n"].take(word_ids),
                }
            )


@keeps_only_its_result
def _compute_feature_gains(docs: DataFrame) -> DataFrame:
    """Compute the `gain` per `feature` and `lang`. `n` ranks a feature by its highest frequency in any language."""
    total = F.sum("n").alias("n")
    texts = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).where("lang IS NOT NULL")
    words = map_batches(
        texts,
        lambda batches: preaggregate_counts(_count_words(batches)),
        "lang string, text string, n bigint",
    )
    features = map_batches(
        words.groupBy("lang", "text").agg(total),
        lambda batches: preaggregate_counts(_count_features(batches)),
        "lang string, length tinyint, feature bigint, n bigint",
    )
    aggregated = features.groupBy("lang", "length", "feature").agg(total)
    counts = materialise(
        aggregated.withColumn("profile", F.xxhash64("lang", "length")), "features"
    )
    totals = counts.groupBy("profile").agg(F.sum("n").alias("total"))
    frequency_ratio = F.col("n") / F.col("total") / MIN_FREQUENCY
    entries = lookup_join(counts, totals, "profile").where(frequency_ratio > 1)
    rank = F.max(F.floor(frequency_ratio)).over(Window.partitionBy("feature"))
    return entries.select(
        "feature", "lang", F.log10(frequency_ratio).alias("gain"), rank.alias("n")
    )


def train_language_id(
    docs: DataFrame, broadcast_entries: int = 1_000_000
) -> LanguageIdModel:
    """Train on the `text` and `lang` of all rows. Rows with no language or no letters are ignored.

    `broadcast_entries` limits how much of the model tasks hold in memory. It does not affect predictions.
    """
    entries = _compute_feature_gains(docs)
    frequent = select_most_frequent(entries, broadcast_entries).toArrow()
    is_rare = F.col("n") < int(
        frequent["n"].to_numpy().min(initial=np.iinfo(np.int64).max)
    )
    rare_gains = dict(
        entries.groupBy("lang")
        .agg(F.max(F.when(is_rare, F.col("gain")).otherwise(0)))
        .collect()
    )
    languages = sorted(rare_gains)
    profiles_bc = docs.sparkSession.sparkContext.broadcast(
        LanguageProfiles(frequent, languages)
    )
    return LanguageIdModel(
        languages,
        profiles_bc,
        entries.where(is_rare).drop("n"),
        max(rare_gains.values(), default=0.0),
    )


def _predict_from_frequent_entries(docs: DataFrame, model: LanguageIdModel) -> Column:
    """Predict `lang` and its probability `p` from the frequent entries only. `settled` marks final predictions."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"),
        F.lit(0.0).alias("p"),
        F.lit(True).alias("settled"),
    )
    if not model.languages:
        return undetermined
    profiles_bc = model.frequent
    rare_gain = model.rare_gain
    languages = pa.array(model.languages)

    def estimate_languages(texts: list[str]) -> pa.Array:
        lang_ids, *rest = profiles_bc.value.estimate(texts, rare_gain)
        return pa.StructArray.from_arrays(
            [languages.take(lang_ids), *rest], ["lang", "p", "settled"]
        )

    prediction = apply_text_udf(
        docs, estimate_languages, "lang string, p double, settled boolean"
    )
    return F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)


def _with_rare_entries(texts: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add each text's rare `entries`. A text has at most a few per letter and language."""
    profiles_bc = model.frequent
    missing_features = apply_text_udf(
        texts, lambda batch: profiles_bc.value.lacking(batch), "array<bigint>"
    ).alias("features")
    lookup_keys = texts.select("text_hash", missing_features).select(
        "text_hash", F.explode("features").alias("feature")
    )
    matches_by_text = lookup_join(
        materialise(lookup_keys, "rare-features"), model.rare, "feature"
    ).groupBy("text_hash")
    entries = matches_by_text.agg(
        F.collect_list(F.struct("feature", "lang", "gain")).alias("entries")
    )
    return texts.join(entries, "text_hash", "left")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


@keeps_only_its_result
def _predict_with_full_model(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return the full model's `prediction` (lang, p) for each distinct `text_hash`."""
    profiles_bc = model.frequent
    languages = model.languages

    def rescore_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            entries = pa.Table.from_struct_array(chunk["entries"].flatten())
            rare_profiles = LanguageProfiles(
                entries.group_by(entries.column_names, use_threads=False).aggregate([]),
                languages,
            )
            lang_ids, p = profiles_bc.value.identify(
                decode_texts(chunk["text"]), rare_profiles
            )
            yield pa.record_batch(
                {
                    "text_hash": chunk["text_hash"],
                    "lang": pa.array(languages).take(lang_ids),
                    "p": p,
                }
            )

    with_estimates = docs.select(
        "text", _predict_from_frequent_entries(docs, model).alias("estimate")
    )
    unresolved_text = F.when(
        ~F.col("estimate.settled"), F.col("text").cast("string")
    ).alias("text")
    estimates = materialise(
        with_estimates.select(_text_hash(), "estimate.*", unresolved_text), "estimates"
    )
    texts_to_rescore = (
        estimates.where("NOT settled")
        .select("text_hash", "text")
        .dropDuplicates(["text_hash"])
    )
    with_entries = _with_rare_entries(
        materialise(texts_to_rescore, "open-texts"), model
    )
    rescored = map_batches(
        with_entries, rescore_batches, "text_hash bigint, lang string, p double"
    )
    resolved = estimates.where("settled").select("text_hash", "lang", "p").distinct()
    return resolved.union(rescored).select(
        "text_hash", F.struct("lang", "p").alias("prediction")
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` to every row, replacing any existing columns with those names.

    Both depend only on the full `text`, so duplicate rows get the same result. Text that is null or has no letters
    gets 'und' with score 0, as does all text if the model has no languages. Ties go to the language whose name
    sorts first. Empty input gives empty output.
    """
    row_struct = F.struct("*").alias("row")
    if model.rare_gain:
        rows = lookup_join(
            docs.select(row_struct, _text_hash()),
            _predict_with_full_model(docs, model),
            "text_hash",
            "left",
        )
    else:
        rows = docs.select(
            row_struct, _predict_from_frequent_entries(docs, model).alias("prediction")
        )
    row = (
        F.col("row")
        .withField("lang_pred", F.col("prediction.lang"))
        .withField("score", F.col("prediction.p"))
    )
    return rows.select(row.alias("row")).select("row.*")
