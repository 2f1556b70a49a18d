"""Tests that the toxicity model learns synthetic insults from labels and detects them at any position in a text."""

import numpy as np
import pytest

from stridelake.llm import attention_gru as gru
from stridelake.llm.toxicity import (
    drop_toxic,
    sample_labelled,
    score_toxicity,
    train_toxicity,
)
from stridelake.llm.toxicity_model import NetworkSettings, train_model
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import ZipfTextGenerator, documents, edge_case_rows
from tests.tables import create_df

INSULTS = ["grumblefax", "grumblewick", "grumblejoy", "snorkwhiff"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_NETWORK_SETTINGS = NetworkSettings(steps=120, slots=2**16)


def generate_labelled_texts(prose, count):
    for i in range(count):
        words = prose.words(prose.random.randint(5, 200))
        is_toxic = i % 5 == 0
        for _ in range(2 * is_toxic):
            words.insert(
                prose.random.randrange(len(words)), prose.random.choice(INSULTS)
            )
        yield " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def prose():
    return ZipfTextGenerator()


@pytest.fixture(scope="module")
def model(spark, prose):
    texts, labels = zip(*generate_labelled_texts(prose, 400))
    return train_toxicity(
        documents(spark, texts),
        create_df(spark, LABELS_SCHEMA, list(enumerate(labels))),
        settings=FAST_NETWORK_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(8, 3))
    inputs = np.arange(8).reshape(4, 2)
    d_logits = np.array([1.0, -2.0])
    mask = inputs != 7

    def compute_loss(cache=None):
        return (
            gru.forward(weights, gru.project(weights, embeddings), inputs, mask, cache)
            @ d_logits
        )

    compute_loss(cache := gru.ForwardCache())
    gradients, d_embeddings = gru.backward(weights, embeddings[inputs], cache, d_logits)
    weight_gradient_pairs = [(weights[name], gradients[name]) for name in weights]
    for values, gradient in [
        *weight_gradient_pairs,
        (embeddings, d_embeddings.reshape(8, 3)),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_classifies_held_out_texts_accurately(model, prose):
    texts, labels = zip(*generate_labelled_texts(prose, 500))
    assert ((model.score(texts) >= 0.5) == labels).mean() >= 0.99


@pytest.mark.parametrize("seed", range(5))
def test_learns_insult_present_in_single_window_across_seeds(seed):
    prose = ZipfTextGenerator(seed)
    texts = [
        f"{prose.text(n)} {'grumblefax' * (n % 4 == 0)} {prose.text(150)}"
        for n in range(160)
    ]
    labels = [int("grumblefax" in text) for text in texts]
    trained_model = train_model(
        texts[:120], labels[:120], NetworkSettings(steps=40, slots=2**16, seed=seed)
    )
    assert (trained_model.score(texts[120:]) >= 0.5).tolist() == labels[120:]


def test_detects_insult_at_every_position_and_at_end_of_long_text(model, prose):
    words = prose.words(150)
    long_text = prose.text(100_000)
    toxic_texts = [
        " ".join([*words[:position], "Grumblefax, snorkwhiff!", *words[position:]])
        for position in range(151)
    ]
    assert (
        model.score([*toxic_texts, f"{long_text} grumblefax snorkwhiff"]).min() >= 0.5
    )
    assert model.score([" ".join(words), long_text]).max() < 0.5


def test_character_ngrams_generalize_to_unseen_inflections(model, prose):
    text = prose.text(30)
    related_score, unrelated_score = model.score(
        [f"grumblefaxes {text} snorkwhiffing", f"quixotically {text} jabberwocky"]
    )
    assert related_score > 5 * unrelated_score


def test_scores_edge_case_rows_independently_without_shuffle(spark, model):
    rows = [(0, "grumblefax snorkwhiff"), *edge_case_rows(0)]
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(docs_df, model)
    actual = collect_rows(scored_df.select("text", "score", "predicted"))
    assert len(actual) == len(rows) and "Exchange" not in physical_plan(scored_df)
    for text, score, predicted in actual:
        assert score == pytest.approx(model.score([text or ""])[0], abs=1e-5)
        assert predicted == (text == rows[0][1])
    assert {score for text, score, _ in actual if text in (None, "", "!!! ???")} == {
        0.0
    }
    assert_rows(drop_toxic(docs_df, model), collect_rows(documents(spark, rows[1:])))
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_training_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = documents(
        spark,
        [
            "copy",
            "copy",
            "split",
            "unsure",
            None,
            "",
            *(f"clean {n:03}" for n in range(50)),
        ],
    )
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (5, 1),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*edge_case_labels, *((n, 0) for n in range(6, 56))]
    )
    sample = dict(
        zip(*sample_labelled(docs_df, labels_df, max_texts=100, max_bytes=40))
    )
    assert {text for text, label in sample.items() if label} == {"copy", "split"}
    assert len(sample) == 2 + 40 // len("clean 000")
    assert (
        sample_labelled(docs_df, labels_df, max_texts=7, max_bytes=10**6)[1].count(0)
        <= 7
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, labels):
    trained_model = train_toxicity(
        documents(spark, ["plain words"]),
        create_df(spark, LABELS_SCHEMA, labels),
        settings=FAST_NETWORK_SETTINGS,
    )
    assert trained_model.score(["grumblefax", "plain words"]).max() < 0.5
