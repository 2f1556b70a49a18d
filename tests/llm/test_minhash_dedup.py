"""Tests for MinHash near-duplicate clustering against a brute-force all-pairs reference."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stridelake.llm import minhash_dedup
from stridelake.llm.frames import materialise
from stridelake.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
    compute_weighted_minhash,
)
from stridelake.llm.shingle_weights import compute_shingle_weights
from stridelake.session import configured
from tests.cluster import NO_BROADCAST_CONF, shuffle_write_bytes
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import ZipfTextGenerator, documents


def compute_tf_idf(texts):
    bags = []
    for words in (re.findall(r"\w+", text.lower()) for text in texts):
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: 2 - math.log(count + 1, len(texts) + 1)
        for shingle, count in doc_freq.items()
    }
    return [
        {shingle: count * idf[shingle] for shingle, count in bag.items()}
        for bag in bags
    ], doc_freq


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def compute_reference_clusters(texts):
    vectors, labels = compute_tf_idf(texts)[0], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(vectors[a], vectors[b]) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate variants around the threshold, a chain of edits, duplicates, a shared passage and repeated phrases."""
    prose = ZipfTextGenerator()
    originals = [prose.text(200) for _ in range(12)]
    passage = prose.text(60)
    chain = [prose.text(300)]
    for _ in range(25):
        chain.append(prose.edited(chain[-1], 2))
    variants = [
        prose.edited(text, n_edits) for text in originals for n_edits in (1, 3, 4, 5, 9)
    ]
    large_cluster = [prose.edited(originals[0], n % 4) for n in range(60)]
    overlapping = [f"{passage} {prose.text(40)}" for _ in range(20)] + [
        f"{passage} " * n for n in (9, 10, 20)
    ]
    return prose.random.sample(
        corpus := originals + chain + variants + large_cluster + overlapping,
        len(corpus),
    )


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**48, size=30, dtype=np.uint64)
    weights = rng.uniform(0.2, 9, (2, 30))
    signatures = compute_weighted_minhash(
        np.tile(keys, 2), weights.ravel(), np.array([0, 30, 60]), 4_000
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[:, 0] == signatures[:, 1]).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_shingle_weights_match_corpus_tf_idf(spark, texts):
    vectors, doc_freq = compute_tf_idf(texts)
    expected = [
        (
            doc_id,
            sum(vector.values()),
            sum((w for shingle, w in vector.items() if doc_freq[shingle] > 1), 0.0),
        )
        for doc_id, vector in enumerate(vectors)
    ]
    # The Arrow batch size caps the block size, so each task produces multiple blocks.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        weights_df = compute_shingle_weights(documents(spark, texts), 5, 0.8)
        assert_rows(weights_df.select("doc_id", "weight", "shared_weight"), expected)


def test_clusters_match_brute_force(spark, texts):
    expected = compute_reference_clusters(texts)
    assert (
        10 < len({row[1] for row in expected if row[2] > 1})
        and max(row[2] for row in expected) > 25
    )
    assert_rows(
        near_duplicate_classes(documents(spark, texts)).drop("text_hash"), expected
    )


def test_splitting_candidate_groups_into_blocks_preserves_clusters(
    spark, texts, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(minhash_dedup, "BLOCK_COST", 3 * minhash_dedup.NODE_COST)
    # Single-hash bands put dissimilar variants in one candidate group, so few of them match its representative.
    clusters_df = near_duplicate_classes(
        documents(spark, texts), MinHashSettings(bands=8, band_size=1)
    )
    assert_rows(clusters_df.drop("text_hash"), compute_reference_clusters(texts))


def test_finds_near_duplicates_with_skewed_cluster_sizes(spark):
    prose = ZipfTextGenerator()
    original = prose.text(150)
    texts = [
        original,
        *(
            prose.text(30) if n % 3 else prose.edited(original, 1)
            for n in range(1, 4_500)
        ),
    ]
    clusters_df = near_duplicate_classes(documents(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows(clusters_df, [(n, n if n % 3 else 0) for n in range(4_500)])


def test_handles_edge_case_rows(spark):
    prose = ZipfTextGenerator()
    long_text = prose.text(60_000)
    clusters = [
        [(1, None), (2, None)],
        [(3, ""), (4, "")],
        [(5, "!!!")],
        [(6, "???")],
        [(7, "Two words"), (8, "two, WORDS!"), (None, "two words")],
        [(9, "words two")],
        [(10, "said twice"), (10, "said twice")],
        [(10, "another text under the same id")],
        [(None, "no id at all")],
        [(11, long_text), (12, prose.edited(long_text, 300))],
        [(13, long_text[: len(long_text) // 2] + prose.text(30_000))],
    ]
    docs_df = documents(spark, [row for members in clusters for row in members])
    expected = [
        (row[0], members[0][0], len(members), row == members[0])
        for members in clusters
        for row in members
    ]
    assert_rows(near_duplicate_classes(docs_df).drop("text_hash"), expected)
    assert_rows(
        drop_near_duplicates(docs_df),
        collect_rows(documents(spark, [members[0] for members in clusters])),
    )


def test_unique_texts_are_not_shuffled(spark):
    prose = ZipfTextGenerator()
    rows = [(n, prose.text(1_000)) for n in range(300)]
    duplicates = [rows[0], (None, rows[1][1]), (300, prose.edited(rows[2][1], 1))]
    docs_df = materialise(documents(spark, rows + duplicates), "documents")
    with configured(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
        bytes_before = shuffle_write_bytes(spark)
        assert_rows(deduplicated_df, rows)
    assert (
        0
        < shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text in rows) / 5
    )
