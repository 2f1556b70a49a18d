"""Cluster similar pairs into duplicate groups without collecting a large group in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.frames import materialise
from stridelake.llm.tasks import map_batches
from stridelake.operators.components import connected_components
from stridelake.operators.joins import lookup_join

LINKS_PER_TASK = 1_000_000
TILE = ("first_block", "second_block")


def tiled(rows: DataFrame, n_blocks: Column, n_open: Column) -> DataFrame:
    """Replicate each row to every `TILE` (block pair) that pairs its `block` with itself or another in its group.

    The first `n_open` blocks are paired with all `n_blocks`; the remaining blocks are not paired with each other.
    """
    block = F.col("block")
    partner_blocks = F.sequence(
        F.lit(0), F.when(block < n_open, n_blocks).otherwise(n_open) - 1
    )
    paired = rows.withColumn("partner", F.explode(partner_blocks))
    return paired.withColumns(
        dict(zip(TILE, (F.least(block, "partner"), F.greatest(block, "partner"))))
    ).drop("partner")


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _find_components_in_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]:
        nodes, indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )


def find_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the materialised `edges` (left, right) to a `component`, identified by a representative node.

    Up to `LINKS_PER_TASK` edges are processed in a single task; larger graphs use distributed graph contraction.
    """
    if edges.count() > LINKS_PER_TASK:
        return connected_components(
            edges.select(F.array("left", "right").alias("nodes"))
        )
    return materialise(
        map_batches(
            edges.coalesce(1),
            _find_components_in_memory,
            "node bigint, component bigint",
        ),
        "components",
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return lookup_join(rows, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_group_summary(
    rows: DataFrame, components: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per component and join them back to each row. They are null where `node` is null."""
    members = materialise(with_component(rows, components), "members")
    return lookup_join(
        members, members.groupBy("component").agg(*aggregates), "component", "left"
    )
