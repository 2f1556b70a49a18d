"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In every
iteration, each node merges into the neighbour ranked first by a newly seeded hash. The graph shrinks
by a constant factor each time, so a chain of any length takes a logarithmic number of iterations and
the total work is linear. A component is never collected into a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import materialise


def _choose_parents(edges_df: DataFrame, seed: int) -> DataFrame:
    def with_rank(node: Column) -> Column:
        return F.struct(F.xxhash64(node, F.lit(seed)).alias("rank"), node.alias("node"))

    candidate = F.array_min(F.transform("nodes", with_rank)).alias("offer")
    candidates_df = edges_df.select(candidate, "nodes").select(
        "offer", F.explode("nodes").alias("node")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("parent"))


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    members_df = edges_df.select(
        F.col("nodes").alias("link"), F.explode("nodes").alias("node")
    )
    contracted_df = (
        lookup_join(members_df, parents_df, "node")
        .groupBy("link")
        .agg(F.collect_set("parent").alias("nodes"))
    )
    return contracted_df.filter(F.size("nodes") > 1).select(
        F.sort_array("nodes").alias("nodes")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by a representative node.

    Each row of `edges_df` is a hyperedge: a short array `nodes` of distinct nodes that are connected.
    """
    edges_df = materialise(
        edges_df.filter(F.size("nodes") > 1).select("nodes"), "links"
    )
    parent_levels = []
    for seed in count():
        parent_levels.append(materialise(_choose_parents(edges_df, seed), "parents"))
        edges_df = materialise(_contract_edges(edges_df, parent_levels[-1]), "links")
        if edges_df.isEmpty():
            break
    # Resolve roots from the last (smallest) level back to the first, which keeps all but one join small.
    roots_df = parent_levels.pop()
    for parents_df in reversed(parent_levels):
        resolved_df = lookup_join(
            parents_df, roots_df.toDF("parent", "root"), "parent", "left"
        )
        roots_df = materialise(
            resolved_df.select("node", F.coalesce("root", "parent").alias("parent")),
            "roots",
        )
    return roots_df.toDF("node", "component")
