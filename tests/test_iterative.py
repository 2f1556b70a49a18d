"""Tests that compare the iterative operators against Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.operators.clipping import sigma_clip
from stridelake.operators.components import connected_components
from stridelake.operators.kmeans import fit_kmeans
from tests.compare import assert_rows, collect_rows
from tests.tables import create_df


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(2_000), 2_000)
    star = range(3_000, 3_500)
    pair = (5_000, 5_001)
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair, pair]
    edges_df = create_df(spark, "a int, b int", edges).select(
        F.array("a", "b").alias("nodes")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        list(star),
        list(pair),
    ]


def compute_clipped_stats(key: str, values: list[float]) -> tuple:
    inliers, iterations = np.array(values), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 0.001
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        key,
        len(values),
        iterations,
        len(inliers),
        float(inliers.mean()),
        float(inliers.min()),
        float(inliers.max()),
    )


@pytest.mark.parametrize(
    "max_values", [50_000, 10, 0], ids=["in rows", "mixed", "across tasks"]
)
def test_sigma_clipping(spark, max_values):
    rng = random.Random(0)
    values = {
        "single": [3.0],
        "constant": [0.1] * 30,
        "within slack": [5.0] * 50 + [5.0009],
        "one pass each": [1.0] * 15
        + [2.0] * 15
        + [10.0**power for power in range(1, 6)],
        "noisy": [rng.gauss(260, 5) for _ in range(300)] + [0.0, 900.0, 4000.0],
    }
    input_df = create_df(
        spark,
        "key string, v double",
        [(key, value) for key in values for value in values[key]],
    )
    actual_df = sigma_clip(
        input_df, "key", "v", sigmas=3, slack=0.001, max_values=max_values
    )
    assert_rows(actual_df, [compute_clipped_stats(*entry) for entry in values.items()])


def fit_centroids(spark, points, k):
    return fit_kmeans(create_df(spark, "x double, y double", points), ["x", "y"], k)


def sum_squared_errors(points: np.ndarray, centroids: np.ndarray) -> float:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("seed", range(3))
def test_kmeans_matches_brute_force_optimum_on_small_input(spark, seed):
    points = np.random.default_rng(seed).normal(size=(8, 2))
    assignments = map(np.array, product(range(3), repeat=len(points)))
    min_sse = min(
        sum_squared_errors(
            points, np.array([points[labels == c].mean(axis=0) for c in set(labels)])
        )
        for labels in assignments
    )
    assert sum_squared_errors(
        points, fit_centroids(spark, points.tolist(), 3)
    ) == pytest.approx(min_sse)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], 0),
        ([(1.0, 1.0)] * 3, 1),
        ([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], 2),
        ([(0.0, 0.0), (1e-4, 0.0), (0.0, 1e-4), (16.0, 16.0)], 4),
    ],
)
def test_kmeans_cluster_count_is_capped_by_distinct_points(spark, points, clusters):
    assert len(fit_centroids(spark, points, 4)) == clusters
