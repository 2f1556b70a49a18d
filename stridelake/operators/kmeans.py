"""K-means clustering for 2D and 3D points.

A single random initialisation can converge to a poor local optimum, and restarts on the full dataset
are expensive. Spark therefore first aggregates the points into a grid of bounded size. The restarts run
on the weighted grid cells, and the best result is refined with Lloyd's algorithm on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are 1/8 of the overall standard deviation wide near the mean and get wider further out. There
# are at most 49 cells per axis, so at most 117,649 in total.
_CELLS_PER_SPREAD = 8
_MAX_CELL_INDEX = 24
_MAX_DIMENSIONS = 3
_NUM_RESTARTS = 24
_SAME_POINT_TOLERANCE = 1e-12


def _squared_distance(columns: Sequence[str], centre: np.ndarray) -> Column:
    offsets = [F.col(name) - float(value) for name, value in zip(columns, centre)]
    return sum((offset * offset for offset in offsets[1:]), offsets[0] * offsets[0])


def _nearest_candidate(columns: Sequence[str], centres: np.ndarray) -> Column:
    candidates = [
        F.struct(
            _squared_distance(columns, centre).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest cluster centre for each row."""
    return (
        _nearest_candidate(columns, centres)["cluster"]
        if len(centres)
        else F.lit(None).cast("int")
    )


def _aggregate_to_grid(points: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return one row per non-empty grid cell: the point count followed by the mean coordinates."""
    *means, variance = points.agg(
        *map(F.avg, columns), sum(map(F.var_pop, columns))
    ).first()
    if variance is None:
        return np.empty((0, len(columns) + 1))
    stddev = variance**0.5 or 1.0

    def cell_index(name: str, mean: float) -> Column:
        index = F.round(F.asinh((F.col(name) - mean) / stddev) * _CELLS_PER_SPREAD)
        return F.greatest(
            F.least(index, F.lit(_MAX_CELL_INDEX)), F.lit(-_MAX_CELL_INDEX)
        ).cast("int")

    cells_df = points.groupBy(*map(cell_index, columns, means)).agg(
        F.count("*"), *map(F.avg, columns)
    )
    return np.array(sorted(cells_df.collect()), dtype=float)[:, len(columns) :]


def _init_centres(weights: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on the grid cells and return the best centres across restarts."""
    rng = np.random.default_rng(0)
    axes = np.ascontiguousarray(cells.T)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (axis - centre_coords[:, None]) ** 2
            for axis, centre_coords in zip(axes, centres.T)
        )

    def fit_once() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while (
            len(centres) < k
            and (costs := weights * squared_distances(centres).min(axis=0)).any()
        ):
            centres = np.vstack(
                [centres, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        for _ in range(50):
            labels = squared_distances(centres).argmin(axis=0)
            sizes = np.bincount(labels, weights)
            sums = [np.bincount(labels, weights * axis) for axis in axes]
            means = np.column_stack(sums)[sizes > 0] / sizes[sizes > 0, None]
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    best = min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=0),
    )
    return best[np.lexsort(best.T)]


def _split_worst_cluster(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Add a centre at the farthest point of the highest-error cluster, skipping clusters of identical points."""
    nearest = _nearest_candidate(columns, centres)
    worst_cluster = (
        points.groupBy(nearest["cluster"])
        .agg(
            F.sum(nearest["distance"]).alias("error"),
            sum(F.max(name) - F.min(name) for name in columns).alias("extent"),
            F.max(F.array(nearest["distance"], *columns)).alias("farthest"),
        )
        .filter(F.col("extent") > _SAME_POINT_TOLERANCE)
        .orderBy(F.desc("error"))
        .first()
    )
    return (
        np.vstack([centres, worst_cluster.farthest[1:]]) if worst_cluster else centres
    )


def fit_kmeans(
    points: DataFrame, columns: Sequence[str], k: int, tolerance: float = 0.002
) -> np.ndarray:
    """Fit `k` cluster centres, or fewer if there are fewer distinct points. Scans `points` multiple times.

    On convergence, with points assigned by `nearest_centre`, at most a `tolerance` fraction of them
    are closer to another cluster's mean than to their own.
    """
    if len(columns) > _MAX_DIMENSIONS:
        raise ValueError(
            f"The grid is only bounded for up to {_MAX_DIMENSIONS} dimensions"
        )
    grid = _aggregate_to_grid(points, columns)
    if not len(grid):
        return grid[:, 1:]
    centres = _init_centres(grid[:, 0], grid[:, 1:], k)
    prev_centres = None
    while True:
        cluster_id = nearest_centre(columns, centres)
        is_reassigned = (
            F.lit(True)
            if prev_centres is None
            else cluster_id != nearest_centre(columns, prev_centres)
        )
        stats_df = points.groupBy(cluster_id).agg(
            F.count("*"), F.count_if(is_reassigned), *map(F.avg, columns)
        )
        stats = np.array(sorted(stats_df.collect()), dtype=float)
        sizes = stats[:, 1]
        reassigned_counts = stats[:, 2]
        means = stats[:, 3:]
        if reassigned_counts.sum() > tolerance * sizes.sum():
            centres, prev_centres = means, (
                centres if len(means) == len(centres) else None
            )
            continue
        centres = (
            prev_centres
            if len(prev_centres) == k
            else _split_worst_cluster(points, columns, prev_centres)
        )
        if len(centres) == len(prev_centres):
            return centres
        prev_centres = None
