"""Tests for the hidden Markov language model against brute-force path enumeration and reference token counts."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from stridelake.llm.hidden_markov import HiddenMarkovModel
from stridelake.llm.language_model import (
    ModelSettings,
    Tokens,
    score_texts,
    train_language_model,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import ZipfTextGenerator, documents, edge_case_rows

# Low limits force most token counts to come from the join and split long training texts into segments.
SMALL_MODEL_SETTINGS = ModelSettings(
    n_states=4, passes=4, own_symbols=80, broadcast_tokens=120, segment_tokens=50
)
SEQUENCES = [[0, 2], [1], [2, 2, 0, 1], [1, 0, 0]]
SEQUENCE_OFFSETS = np.cumsum([0, *map(len, SEQUENCES)])


@pytest.fixture(scope="module")
def tiny():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2).T
    )


@pytest.fixture(scope="module")
def dialects():
    return ZipfTextGenerator(1, n_words=300), ZipfTextGenerator(
        2, "gho wy ex qua ich".split(), n_words=300
    )


@pytest.fixture(scope="module")
def training(dialects):
    return [
        *enumerate(prose.text(120) for prose in dialects * 40),
        *edge_case_rows(100),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(spark, training), SMALL_MODEL_SETTINGS)


def enumerate_state_paths(hmm, symbols):
    for states in product(range(2), repeat=len(symbols)):
        transition_prob = (
            hmm.transitions[states[:-1], states[1:]].prod() if len(states) > 1 else 1
        )
        yield states, hmm.start[states[0]] * transition_prob * hmm.emissions[
            symbols, states
        ].prod()


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def test_likelihood_matches_path_enumeration(tiny):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(tiny, symbols)))
        for symbols in SEQUENCES
    ]
    assert tiny.log10_likelihoods(
        np.concatenate(SEQUENCES), SEQUENCE_OFFSETS
    ) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(tiny):
    expected = np.zeros((6, 2))
    for symbols in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(tiny, symbols))
        for states, p in enumerate_state_paths(tiny, symbols):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(3 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, [*states, *states]), p / likelihood)
    assert tiny.expected_counts(
        np.concatenate(SEQUENCES), SEQUENCE_OFFSETS
    ) == pytest.approx(expected)


def test_all_output_columns_match_reference(spark, model, training, dialects):
    counts = Counter(token for _, text in training for token in tokenize(text))
    vocabulary = model.vocabulary.value
    hmm = model.states

    def compute_reference_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        state_probs, score = hmm.start, 0.0
        for c, symbol in zip(token_counts, vocabulary.look_up(Tokens([text or ""]))[0]):
            joint = (
                state_probs
                * hmm.emissions[symbol]
                * (c + 1)
                / vocabulary.masses[symbol]
            )
            state_probs = joint / joint.sum() @ hmm.transitions
            score = score + math.log10(joint.sum())
        return (
            doc_id,
            len(token_counts),
            sum(c > 0 for c in token_counts),
            counts.total(),
            base_score,
            score,
        )

    rows = [
        *training[::7],
        *edge_case_rows(200),
        (300, "Never SEEN " + dialects[0].text(20_000).upper()),
    ]
    assert_rows(
        score_texts(documents(spark, rows), model),
        [compute_reference_row(*row) for row in rows],
    )


def test_symbol_masses_cover_all_tokens_and_probabilities_sum_to_one(model):
    masses = model.vocabulary.value.masses
    assert masses.min() >= 1 and masses.sum() == model.n_tokens + model.n_distinct + 256
    assert model.states.emissions.sum(axis=0) == pytest.approx(1)
    assert model.states.transitions.sum(axis=1) == pytest.approx(1)


def test_hmm_outperforms_unigrams_on_held_out_text_and_is_order_sensitive(
    spark, model, dialects
):
    first, second = (prose.words(100) for prose in dialects)
    texts = [
        " ".join(first),
        " ".join(second),
        " ".join(first + second),
        " ".join(map(" ".join, zip(first, second))),
    ]
    scores = sorted(
        collect_rows(
            score_texts(documents(spark, texts), model).select(
                "doc_id", "base_score", "score"
            )
        )
    )
    assert all(score > base_score + 10 for _, base_score, score in scores[:3])
    assert (
        scores[2][1] == pytest.approx(scores[3][1]) and scores[2][2] > scores[3][2] + 50
    )


def test_handles_empty_tables(spark):
    uniform_model = train_language_model(documents(spark, []), ModelSettings(passes=1))
    assert_rows(
        score_texts(documents(spark, ["a"]), uniform_model),
        [(0, 2, 0, 0, 0.0, 2 * math.log10(1 / 256))],
    )
    assert score_texts(documents(spark, []), uniform_model).isEmpty()
