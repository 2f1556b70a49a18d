"""Tests for language identification against a reference implementation, using synthetic languages."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from stridelake.llm.language_id import (
    GRAM_LENGTHS,
    MIN_FREQUENCY,
    identify_languages,
    train_language_id,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.tables import create_df

SYLLABLES = {
    "aa": "ba ke li mo nu ra".split(),
    "bb": "ba ke ghö wy ex qua".split(),
    "cc": "да не ли мо li".split(),
}
MIXTURES = [(1, 0), (1, 1), (6, 1), (12, 10), (40, 5), (60, 60)]
WORD_PATTERN = regex.compile(r"\p{Han}|[[\p{L}\p{M}]--\p{Han}]+", regex.V1)


def train(spark, rows, **options):
    return train_language_id(
        with_clashing_columns(create_df(spark, "lang string, text string", rows)),
        **options,
    )


@pytest.fixture(scope="module")
def training():
    generators = {
        lang: ZipfTextGenerator(0, syllables, 200)
        for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (lang, prose.text(60).title())
        for lang, prose in generators.items()
        for _ in range(10)
    ]
    return [
        *rows,
        rows[0],
        (None, "unlabelled words"),
        ("aa", None),
        ("bb", "中文 é"),
        ("dd", "123"),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train(spark, training)


@pytest.fixture(scope="module")
def profiles(model):
    return model.frequent.value


def features(word, length):
    return (
        [f" {word} "[start : start + length] for start in range(len(word) + 3 - length)]
        if length
        else [word]
    )


def split_words(text):
    return WORD_PATTERN.findall("".join(char.lower()[0] for char in text or ""))


def train_reference_identifier(training):
    counts = defaultdict(Counter)
    for lang, text in training:
        for word in split_words(text) if lang else []:
            for length in (0, *GRAM_LENGTHS):
                counts[lang, length].update(features(word, length))
    languages = sorted({lang for lang, _ in counts})

    def score_word(word, lang):
        for length in (0, *GRAM_LENGTHS):
            if known := [
                f
                for f in features(word, length)
                if any(f in counts[other, length] for other in languages)
            ]:
                lang_counts = counts[lang, length]
                return sum(
                    math.log10(lang_counts[f] / lang_counts.total() or MIN_FREQUENCY)
                    for f in known
                ) / len(known)

    def identify(text):
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0.0
        scores = {
            lang: sum(score_word(word, lang) for word in split_words(text))
            for lang in languages
        }
        best_lang = max(languages, key=scores.get)
        return best_lang, 1 / sum(
            10 ** (score - scores[best_lang]) for score in scores.values()
        )

    return identify


@pytest.mark.parametrize("broadcast_entries", [1_000_000, 1_500, 0])
def test_predictions_match_reference_for_any_broadcast_size(
    spark, training, broadcast_entries
):
    texts = [
        ZipfTextGenerator(7, syllables).text(count)
        for syllables in SYLLABLES.values()
        for count in (1, 1, 2, 5)
    ]
    texts += [
        " ".join(text.split()[:count])
        for _, text in training[:30:3]
        for count in (1, 3, 8, 60)
    ]
    rows = [*enumerate([*texts, "bake", "lili, ли", "́"]), *edge_case_rows(50)]
    identify = train_reference_identifier(training)
    result_df = identify_languages(
        documents(spark, rows),
        train(spark, training, broadcast_entries=broadcast_entries),
    )
    assert_rows(
        result_df.select("doc_id", "text", "lang_pred", "score"),
        [(*row, *identify(row[1])) for row in rows],
    )


def test_predictions_resolved_from_frequent_entries_match_full_model(
    spark, training, profiles
):
    small_model = train(spark, training, broadcast_entries=1_500)
    words = [text.split() for _, text in training[:30]]
    mixed = [
        " ".join(words[n][:n_main] + words[n - 10][:n_other])
        for n in range(30)
        for n_main, n_other in MIXTURES
    ]
    texts = [*map(" ".join, words), *mixed]
    predictions, probabilities, is_resolved = small_model.frequent.value.estimate(
        texts, small_model.rare_gain
    )
    exact_predictions, exact_probabilities = profiles.identify(texts)
    assert small_model.rare_gain and is_resolved[:30].any() and not is_resolved.all()
    assert (predictions == exact_predictions)[is_resolved].all()
    assert probabilities[is_resolved] == pytest.approx(
        exact_probabilities[is_resolved], abs=1e-12
    )


def test_unseen_words_fall_back_to_character_ngrams(profiles, training):
    seen = {word for _, text in training for word in split_words(text)}
    for lang, syllables in SYLLABLES.items():
        unseen = [
            word
            for word in ZipfTextGenerator(9, syllables).words(3_000)
            if word not in seen
        ]
        predictions, _ = profiles.identify(
            [" ".join(unseen[start : start + 6]) for start in range(0, 600, 6)]
        )
        assert (predictions == profiles.languages.index(lang)).mean() >= 0.99


def test_long_text_is_not_truncated(profiles):
    text = f"{ZipfTextGenerator(0, SYLLABLES['aa']).text(100_000)} {ZipfTextGenerator(0, SYLLABLES['cc']).text(300_000)}"
    assert profiles.languages[profiles.identify([text])[0][0]] == "cc"


def test_ties_break_alphabetically_and_small_profiles_retain_rare_language(spark):
    rows = [("y", "same " * 999), ("x", "same " * 999), ("rare", "oo")]
    result_df = identify_languages(
        documents(spark, ["same", "oo"]), train(spark, rows, broadcast_entries=14)
    )
    assert [
        (lang, round(p, 2))
        for lang, p in collect_rows(result_df.select("lang_pred", "score"))
    ] == [("x", 0.5), ("rare", 1)]


def test_handles_empty_tables(spark, model):
    untrained_result_df = identify_languages(documents(spark, ["a"]), train(spark, []))
    assert_rows(untrained_result_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert identify_languages(
        documents(spark, []), train(spark, [("aa", "a")], broadcast_entries=0)
    ).isEmpty()
