"""Tests for embedding deduplication against a brute-force all-pairs reference."""

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm import embedding_dedup
from stridelake.llm.embedding_dedup import CellSettings, near_duplicate_vectors
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_clashing_columns
from tests.tables import INFINITY, NAN

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table))


def make_clustered_embeddings(n_clusters, dim):
    """Generate small clusters near the cosine threshold, one large cluster, and many duplicates of one vector."""
    rng = np.random.default_rng(0)
    cluster_ids = np.concatenate(
        [np.arange(n_clusters).repeat(3), np.zeros(n_clusters, int)]
    )
    vectors = rng.normal(size=(n_clusters, dim))[cluster_ids] + rng.normal(
        0, 0.135, (len(cluster_ids), dim)
    )
    vectors[-n_clusters // 4 :] = vectors[0]
    return [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


def plain(rows):
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, components = (vectors @ vectors.T >= 0.98) & (
        labels[:, None] == labels
    ), np.arange(len(rows))
    while not np.array_equal(
        components, updated := np.where(adjacency, components, len(rows)).min(axis=1)
    ):
        components = updated
    return [
        (n, int(adjacency[n].sum()) - 1, int(components[n]), bool(components[n] == n))
        for n in range(len(rows))
    ]


def test_matches_brute_force_with_enough_probes(spark, as_on_a_cluster):
    rows = make_clustered_embeddings(120, 8)
    settings = CellSettings(cell_rows=30, probes=100, block_rows=25)
    assert_rows(near_duplicate_vectors(embeddings(spark, rows), settings), plain(rows))


def test_default_probes_give_high_recall_without_false_positives(spark):
    rows = make_clustered_embeddings(600, 64)
    actual = sorted(
        collect_rows(
            near_duplicate_vectors(embeddings(spark, rows), CellSettings(cell_rows=12))
        )
    )
    degree_pairs = [
        (row[1], expected[1]) for row, expected in zip(actual, plain(rows), strict=True)
    ]
    assert all(n_found <= n_expected for n_found, n_expected in degree_pairs)
    n_found, n_expected = np.sum(
        [pair for pair in degree_pairs if pair[1] <= 2], axis=0
    )
    assert n_expected > 1_000 and n_found / n_expected >= 0.98


@pytest.mark.parametrize(
    "settings",
    [
        CellSettings(cell_rows=12),
        CellSettings(cell_rows=12, sample_values=8 * 16 * 64, crowded_rows=100),
    ],
    ids=["one level", "two levels"],
)
def test_recall_stays_high_with_skewed_cluster_sizes(spark, settings):
    rows = make_clustered_embeddings(600, 64)
    actual = np.array(
        sorted(collect_rows(near_duplicate_vectors(embeddings(spark, rows), settings)))
    )[:, 1]
    expected = np.array(plain(rows))[:, 1]
    assert (actual <= expected).all()
    assert actual[expected > 2].sum() >= 0.999 * expected[expected > 2].sum() > 90_000
    assert actual[expected <= 2].sum() >= 0.98 * expected[expected <= 2].sum()


def test_splits_oversized_cells_regardless_of_vector_dimension(spark, monkeypatch):
    cell_sizes = []
    original_tiled = embedding_dedup.tiled

    def tiled_spy(assignments_df, *args):
        cell_sizes.extend(
            count for _, count in collect_rows(assignments_df.groupBy("place").count())
        )
        return original_tiled(assignments_df, *args)

    monkeypatch.setattr(embedding_dedup, "tiled", tiled_spy)
    rng = np.random.default_rng(0)
    rows = [(n, rng.normal(size=16 + (n >= 2_100)).tolist(), 0) for n in range(4_000)]
    settings = CellSettings(cell_rows=20, sample_values=8 * 16 * 17, crowded_rows=100)
    assert near_duplicate_vectors(embeddings(spark, rows), settings).filter(
        "kept"
    ).count() == len(rows)
    assert len(cell_sizes) > 60 and max(cell_sizes) < 800


@pytest.mark.parametrize(
    "keep", [slice(None), slice(0, 7), slice(0)], ids=["all", "only unusable", "none"]
)
def test_handles_edge_case_rows(spark, keep):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INFINITY, 1.0]]
    cases = [
        *(
            ((n, vector, 1), (n, 0, n, True))
            for n, vector in enumerate(invalid_vectors * 2)
        ),
        *(((n, [1.0, 0.0], None), (n, 0, n, True)) for n in (20, 21)),
        ((30, [1e200, 0.0], 1), (30, 3, 30, True)),
        ((31, [1e-200, 1e-201], 1), (31, 3, 30, False)),
        ((31, [1e-200, 1e-201], 1), (31, 3, 30, False)),
        ((None, [2.0, 0.0], 1), (None, 3, 30, False)),
        ((32, [1.0, 0.0], 2), (32, 0, 32, True)),
        ((33, [-1.0, 0.0], 1), (33, 0, 33, True)),
        ((40, [1.0, 0.0, 0.0], 1), (40, 1, 40, True)),
        ((41, [1.0, 0.0, 0.1], 1), (41, 1, 40, False)),
        ((None, [1.0] * 50_000, 1), (None, 0, None, True)),
    ][keep]
    assert_rows(
        near_duplicate_vectors(embeddings(spark, [row for row, _ in cases])),
        [result for _, result in cases],
    )
