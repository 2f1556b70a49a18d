"""Near-duplicate embedding detection within spherical k-means cells (as in Abbas et al., SemDeDup, 2023).

Identical vectors are first deduplicated into one node. Each node is assigned to its nearest cell, and also to
neighbouring cells if it is close to their boundary, so that few pairs are missed. Oversized cells are split by a
second-level k-means, so the cell count keeps growing with the data after the sample size limit is reached. Cosine
similarities within a cell are computed by matrix multiplication, tiled for large cells. Each tile emits edge counts
and one edge per node instead of all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import sizes_to_bounds, to_lists
from stridelake.llm.frames import keeps_only_its_result, materialise
from stridelake.llm.groups import (
    TILE,
    find_components,
    label_components,
    tiled,
    with_group_summary,
)
from stridelake.llm.tasks import make_arrow_udf, map_cogroups, map_groups
from stridelake.operators.joins import lookup_join

_SCORES_PER_BATCH = 2**21
_SAMPLE_ROWS_PER_CELL, _MIN_SAMPLE_ROWS = 16, 64


@dataclass(frozen=True)
class CellSettings:
    """Clustering settings: one cell per `cell_rows` distinct vectors, limited by a sample of `sample_values` floats.

    A cell with more than `crowded_rows` vectors of the same label and dimension is split once more in the same way.
    At each level a vector is assigned to at most `probes` cells. With as many probes as cells, no pair is missed.
    """

    threshold: float = 0.98
    cell_rows: int = 256
    probes: int = 4
    sample_values: int = 2**24
    iterations: int = 8
    block_rows: int = 1024
    crowded_rows: int = 8192


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Rescale first so that squaring very large or very small values does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of the `n` nearest centroids for each point, nearest first."""
    nearest = np.empty((len(points), n), np.int32)
    batch_size = max(_SCORES_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ centroids.T
        for indices in nearest[start : start + batch_size].T:
            indices[:] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), indices] = -np.inf
    return nearest


def spherical_kmeans(points: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Fit unit centroids to unit `points`, seeded with the first `n_cells`. Empty clusters keep their centroid."""
    centroids = points[:n_cells].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 1e-6)
    return centroids


def _fit_distinct_centroids(
    sample: pa.Table, n_cells: int, settings: CellSettings
) -> np.ndarray:
    """Fit up to `n_cells` centroids, dropping any that is a near duplicate of a larger cluster's centroid.

    A large group of near duplicates attracts many centroids. Their cell boundaries would cut through the group and
    separate more pairs than a few probes can recover.
    """
    points = _to_unit_vectors(sample.sort_by("node")["vector"]).astype(np.float32)
    centroids = spherical_kmeans(points, n_cells, settings.iterations)
    cluster_sizes = np.bincount(
        _find_nearest_centroids(points, centroids, 1)[:, 0], minlength=len(centroids)
    )
    centroids, keep_mask = centroids[
        np.argsort(-cluster_sizes, kind="stable")
    ], np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < settings.threshold
    return centroids[keep_mask]


def _fit_centroids(nodes: DataFrame, settings: CellSettings) -> np.ndarray:
    """Fit centroids on a hash-based sample of the vectors with the most common dimension."""
    top_dim_row = (
        nodes.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if top_dim_row is None:
        return np.empty((0, 0), np.float32)
    dim, n_vectors = top_dim_row
    max_cells = max(settings.sample_values // (dim * _SAMPLE_ROWS_PER_CELL), 1)
    n_cells = min(math.ceil(n_vectors / settings.cell_rows), max_cells)
    sample_size = max(n_cells * _SAMPLE_ROWS_PER_CELL, _MIN_SAMPLE_ROWS)
    sample = nodes.filter(
        (F.size("vector") == dim) & (F.pmod("node", F.lit(n_vectors)) < sample_size)
    )
    return _fit_distinct_centroids(
        sample.select("node", "vector").toArrow(), n_cells, settings
    )


def _assign_cells(
    vectors: pa.Array, centroids: np.ndarray, settings: CellSettings
) -> pa.Array:
    """Return the cell ids for each vector. Vectors whose dimension differs from the centroids' go to cell 0."""
    n_probes = min(settings.probes, len(centroids))
    cells = np.zeros((len(vectors), n_probes), np.int64)
    assigned = np.zeros((len(vectors), n_probes), bool)
    same_dim = pc.list_value_length(vectors).to_numpy() == centroids.shape[1]
    if same_dim.any():
        points = _to_unit_vectors(vectors.filter(same_dim)).astype(np.float32)
        cells[same_dim] = nearest = _find_nearest_centroids(points, centroids, n_probes)
        # Both vectors of a pair are within half the pair's angle of the cell that contains their midpoint.
        margin = math.sin(math.acos(settings.threshold) / 2)
        for probe in range(1, n_probes):
            normal = centroids[nearest[:, 0]] - centroids[nearest[:, probe]]
            assigned[same_dim, probe] = (points * normal).sum(
                axis=1
            ) <= margin * np.linalg.norm(normal, axis=1) + 1e-6
    assigned[:, 0] = True
    return to_lists(cells[assigned], sizes_to_bounds(assigned.sum(axis=1)))


def _explode_cells(indexed: DataFrame) -> DataFrame:
    """Return one row per node and `cell`, with a `place` grouping key hashed from `kind` and `cell`."""
    return indexed.withColumn("cell", F.explode("cells")).withColumn(
        "place", F.xxhash64("kind", "cell")
    )


def _fit_subcell_centroids(members: DataFrame, settings: CellSettings) -> DataFrame:
    """Fit the centroids (`centres`) of each oversized `place` in one task, on a bounded sample of its members."""

    def fit_group(sample: pa.Table) -> pa.Table:
        centroids = _fit_distinct_centroids(
            sample, sample["n_cells"][0].as_py(), settings
        )
        return sample.select(["place", "n_blocks"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    max_cells = F.greatest(
        F.floor(settings.sample_values / (F.size("vector") * _SAMPLE_ROWS_PER_CELL)),
        F.lit(1),
    )
    with_n_cells = members.withColumn(
        "n_cells", F.least(F.ceil(F.col("n_rows") / settings.cell_rows), max_cells)
    )
    sample_size = F.greatest(
        F.col("n_cells") * _SAMPLE_ROWS_PER_CELL, F.lit(_MIN_SAMPLE_ROWS)
    )
    sample = with_n_cells.filter(
        F.pmod(F.xxhash64("node", "place"), "n_rows") < sample_size
    )
    return materialise(
        map_groups(
            sample,
            ["place"],
            fit_group,
            "place bigint, n_blocks bigint, centres binary",
        ),
        "centres",
    )


def _assign_subcells(members: DataFrame, settings: CellSettings) -> DataFrame:
    """Assign the members of oversized cells to subcells, returning one (`node`, `cell`) row per assignment."""

    def assign_block(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        nodes = block.select(["node", "place"])
        if not len(block):
            return nodes.append_column("cells", pa.array([], pa.list_(pa.int64())))
        vectors = block["vector"].combine_chunks()
        centroids = np.frombuffer(
            centroid_table["centres"][0].as_py(), np.float32
        ).reshape(-1, len(vectors[0]))
        return nodes.append_column("cells", _assign_cells(vectors, centroids, settings))

    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    centroids = _fit_subcell_centroids(members, settings).select(
        "place", block_ids, "centres"
    )
    blocks = members.select(
        "place", F.pmod("node", "n_blocks").alias("block"), "node", "vector"
    )
    schema = "node bigint, place bigint, cells array<bigint>"
    assignments = map_cogroups(
        blocks, centroids, ["place", "block"], assign_block, schema
    ).withColumn("cell", F.explode("cells"))
    return assignments.select("node", F.xxhash64("place", "cell").alias("cell"))


def _with_cells(nodes: DataFrame, settings: CellSettings) -> DataFrame:
    """Add a `cells` column with each node's cell ids, replacing oversized cells with their subcells."""
    spark = nodes.sparkSession
    centroids = spark.sparkContext.broadcast(_fit_centroids(nodes, settings))
    cells_udf = make_arrow_udf(
        spark,
        lambda vectors: _assign_cells(vectors, centroids.value, settings),
        "array<bigint>",
    )
    indexed = materialise(nodes.withColumn("cells", cells_udf("vector")), "cells")
    assignments = _explode_cells(indexed).select("node", "place", "cell", "vector")
    cell_sizes = assignments.groupBy("place").agg(F.count("*").alias("n_rows"))
    block_counts = cell_sizes.withColumn(
        "n_blocks", F.ceil(F.col("n_rows") / settings.crowded_rows)
    )
    oversized_cells = materialise(block_counts.filter("n_blocks > 1"), "crowded-cells")
    if oversized_cells.isEmpty():
        return indexed
    unsplit = lookup_join(assignments, oversized_cells, "place", "left_anti").select(
        "node", "cell"
    )
    combined = unsplit.union(
        _assign_subcells(lookup_join(assignments, oversized_cells, "place"), settings)
    )
    return materialise(
        nodes.join(
            combined.groupBy("node").agg(F.collect_list("cell").alias("cells")), "node"
        ),
        "cells",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """For each node with matches in the tile, return the number of matching vectors and its local component root."""
    cell, first_block, second_block = (
        tile[name][0].as_py() for name in ("cell", *TILE)
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    first_indices = np.flatnonzero(blocks == first_block)
    second_indices = np.flatnonzero(blocks == second_block)
    points = _to_unit_vectors(tile["vector"])
    is_match = points[first_indices] @ points[second_indices].T >= threshold
    if first_block == second_block:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        # Count a pair that shares several cells only in the cell with the lowest id.
        cells = pc.list_flatten(tile["cells"]).to_numpy()
        row_indices = pc.list_parent_indices(tile["cells"]).to_numpy()
        lower_cells, col_indices = np.unique(cells[cells < cell], return_inverse=True)
        membership = np.zeros((len(tile), len(lower_cells)), np.float32)
        membership[row_indices[cells < cell], col_indices] = 1
        is_match &= membership[first_indices] @ membership[second_indices].T == 0
    left, right = np.nonzero(is_match)
    left = first_indices[left]
    right = second_indices[right]
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = nodes[label_components(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def _compare_within_cells(nodes: DataFrame, settings: CellSettings) -> DataFrame:
    assignments = _explode_cells(_with_cells(nodes, settings))
    block_counts = assignments.groupBy("place").agg(
        F.ceil(F.count("*") / settings.block_rows).alias("n_blocks")
    )
    with_n_blocks = lookup_join(
        assignments, block_counts.filter("n_blocks > 1"), "place", "left"
    ).fillna(1, "n_blocks")
    tiles = tiled(
        with_n_blocks.withColumn("block", F.pmod("node", "n_blocks")),
        F.col("n_blocks"),
        F.col("n_blocks"),
    )
    compare = partial(_compare_tile, threshold=settings.threshold)
    return map_groups(
        tiles,
        ["kind", "cell", *TILE],
        compare,
        "node bigint, n_links bigint, root bigint",
    )


@keeps_only_its_result
def near_duplicate_vectors(
    embeddings: DataFrame, /, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Match rows with the same `label` whose `embedding` cosine similarity (float64) is at least the threshold.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the smallest id in its connected component,
    including its own) and `kept` (whether that is its own id). Vectors of different dimensions are not compared. A row
    has no matches if its label is null, or its vector is null, empty, zero, or contains a null or non-finite value.
    Duplicate rows match each other. A row with a null id is kept only if all ids in its component are null.
    Empty input returns an empty result; other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    blocking_key = F.xxhash64("label", F.size(vector))
    keyed = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.xxhash64(blocking_key, vector)).alias("node"),
        blocking_key.alias("kind"),
        F.col("embedding").alias("vector"),
    )
    grouped = keyed.filter("node IS NOT NULL").groupBy("node", "kind")
    nodes = materialise(
        grouped.agg(F.first("vector").alias("vector"), F.count("*").alias("copies")),
        "vectors",
    )

    matches = materialise(_compare_within_cells(nodes, settings), "links")
    components = find_components(
        matches.filter("node != root").selectExpr("node AS left", "root AS right")
    )
    duplicate_counts = nodes.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS n_links"
    )
    match_counts = (
        matches.drop("root")
        .union(duplicate_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_counts = lookup_join(
        keyed.select("vec_id", "node"), match_counts, "node", "left"
    ).fillna(0, "n_links")
    component_id = F.coalesce("smallest", "vec_id")
    return with_group_summary(
        with_counts, components, F.min("vec_id").alias("smallest")
    ).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
