"""Detect near-duplicate documents using weighted MinHash over TF-IDF word shingles.

Two documents share an edge if their weighted Jaccard similarity (the sum of element-wise minimum weights over
the sum of maximums) meets a threshold. A duplicate class is a connected component of this graph.

Exact duplicates are first collapsed into one node. Nodes are sketched with improved consistent weighted sampling
(Ioffe 2010), and those that match on a band of samples share an LSH bucket. A bucket's leader is its most typical
node, and buckets with the same leader form a candidate group. Similarities are computed within these groups, in
blocks of bounded size, and only between nodes not yet known to be connected, so a large class takes linear work.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    sizes_to_bounds,
    byte_lengths,
    from_blobs,
    segment_sums,
    concat_ranges,
    mix_bits,
    iter_batch_slices,
    to_lists,
)
from stridelake.llm.frames import (
    document_key,
    keeps_only_its_result,
    key_by_document,
    materialise,
)
from stridelake.llm.groups import (
    TILE,
    find_components,
    tiled,
    with_component,
    with_group_summary,
)
from stridelake.llm.shingle_weights import (
    SHINGLE_TYPE,
    WEIGHT_TYPE,
    compute_shingle_weights,
)
from stridelake.llm.tasks import make_arrow_udf, map_groups
from stridelake.operators.joins import lookup_join, sample_for_skew
from stridelake.operators.screening import split_by_prefilter

# A node's cost is its shingle count plus a fixed overhead, which bounds both memory and pair count per block.
BLOCK_COST, NODE_COST = 1_000_000, 10_000
_SHINGLES_PER_BATCH = 24_000
# Weights are stored in single precision; a pair exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair with similarity s is compared with probability 1 - (1 - s**band_size)**bands. With the defaults, this is
    0.9996 at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_size: int = 5


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a MinHash signature matrix with one row per sample and one column per weighted set.

    The probability that two sets match on a sample equals their weighted Jaccard similarity.
    """
    log_weights = np.log(weights, dtype=np.float32)
    indices = np.arange(len(keys), dtype=np.uint64)
    samples = np.empty((n_samples, len(bounds) - 1), np.uint64)
    for sample, salt in zip(
        samples, mix_bits(np.arange(1, n_samples + 1, dtype=np.uint64))
    ):
        # Derive each key's random numbers from its hash so they are consistent across sets.
        hash1 = mix_bits(keys ^ salt)
        hash2 = hash1 * np.uint64(0x9E3779B97F4A7C15)
        *u, beta = (
            (bits.astype(np.float32) + 0.5) / 2**16
            for bits in (
                *hash1.view(np.uint16).reshape(-1, 4).T,
                hash2.view(np.uint16)[3::4],
            )
        )
        r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
        level = np.floor(log_weights / r + beta)
        a = c * np.exp(r * (beta - level - 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum and its index.
        min_indices = (
            np.minimum.reduceat(
                a.view(np.uint32).astype(np.uint64) << 32 | indices, bounds[:-1]
            )
            & 0xFFFFFFFF
        )
        sample[:] = mix_bits(
            hash1[min_indices] + level[min_indices].astype(np.int64).view(np.uint64)
        )
    return samples


def _compute_band_keys(
    settings: MinHashSettings,
    nodes: pa.Array,
    own_weights: pa.Array,
    shingles: pa.Array,
    weights: pa.Array,
) -> pa.Array:
    bands = np.empty((len(nodes), settings.bands), np.uint64)
    for batch in iter_batch_slices(
        byte_lengths(shingles) // SHINGLE_TYPE.itemsize + 1, _SHINGLES_PER_BATCH
    ):
        (keys, bounds), (values, _) = from_blobs(
            shingles[batch], SHINGLE_TYPE
        ), from_blobs(weights[batch], WEIGHT_TYPE)
        # Represent the shingles unique to a document as a single element with their total weight.
        keys = np.insert(keys, bounds[1:], nodes[batch].to_numpy().view(np.uint64))
        values = np.insert(
            values, bounds[1:], np.maximum(own_weights[batch].to_numpy(), 1e-9)
        )
        samples = compute_weighted_minhash(
            keys,
            values,
            bounds + np.arange(len(bounds)),
            settings.bands * settings.band_size,
        )
        bands[batch] = (
            samples.reshape(settings.bands, settings.band_size, -1).sum(axis=1).T
        )
    return to_lists(
        bands.view(np.int64).ravel(), np.arange(len(nodes) + 1) * settings.bands
    )


def _build_sketched_nodes(
    weighted_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build one node, with band keys and cost, per distinct text with enough shared weight to match another."""
    first_values = [
        F.first(name).alias(name)
        for name in ("n_shingles", "weight", "shared_weight", "shingles", "weights")
    ]
    nodes = (
        weighted_docs.where(F.length("shingles") > 0).groupBy("node").agg(*first_values)
    )
    band_keys_udf = make_arrow_udf(
        weighted_docs.sparkSession,
        partial(_compute_band_keys, settings),
        "array<bigint>",
    )
    return nodes.withColumns(
        {
            "bands": band_keys_udf(
                "node", F.col("weight") - F.col("shared_weight"), "shingles", "weights"
            ),
            "cost": F.length("shingles") / SHINGLE_TYPE.itemsize + NODE_COST,
        }
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each `leader` with every `node` in its buckets, including itself."""
    # Among variants of a text, the one with the most common shingles is most likely to be similar to all the others.
    rarity = (F.col("weight") / F.col("n_shingles")).alias("rarity")
    entries = nodes.select("node", "cost", rarity, F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min(F.struct("rarity", "node")).alias("best"), F.count("*").alias("n")
    )
    leaders = buckets.where("n > 1").select("band", F.col("best.node").alias("leader"))
    return (
        lookup_join(entries, leaders, "band")
        .select("leader", "node", "cost")
        .distinct()
    )


def _find_spanning_links(block: pa.Table, threshold: float) -> pa.Table:
    """Return the edges of a spanning forest that connects components containing similar nodes."""
    keys, bounds = from_blobs(block["shingles"], SHINGLE_TYPE)
    weights, _ = from_blobs(block["weights"], WEIGHT_TYPE)
    total_weights, shared_weights, labels = (
        block[name].to_numpy().copy()
        for name in ("weight", "shared_weight", "component")
    )
    key_codes, unique_keys = pd.factorize(keys)
    sizes = np.diff(bounds)
    node_weights = np.zeros(len(unique_keys), WEIGHT_TYPE)
    edges = []
    for node in range(len(block) - 1):
        candidates = node + np.flatnonzero(labels[node:] != labels[node])
        min_overlap = (
            (total_weights[candidates] + total_weights[node])
            * threshold
            / (1 + threshold)
        )
        can_match = (
            np.minimum(shared_weights[candidates], shared_weights[node]) >= min_overlap
        )
        if not can_match.any():
            continue
        candidates = candidates[can_match]
        node_slice = slice(bounds[node], bounds[node + 1])
        entries = concat_ranges(bounds[candidates], sizes[candidates])
        node_weights[key_codes[node_slice]] = weights[node_slice]
        overlap = segment_sums(
            np.minimum(node_weights[key_codes[entries]], weights[entries]),
            sizes_to_bounds(sizes[candidates]),
        )
        node_weights[key_codes[node_slice]] = 0
        matched_labels = np.unique(
            labels[candidates[overlap >= min_overlap[can_match]]]
        )
        edges += [(labels[node], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[node]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])


def _verify(
    members: DataFrame, keys: list[str], nodes: DataFrame, threshold: float
) -> DataFrame:
    with_shingles = lookup_join(
        members,
        nodes.select("node", "weight", "shared_weight", "shingles", "weights"),
        "node",
    )
    edges = map_groups(
        with_shingles,
        keys,
        partial(_find_spanning_links, threshold=threshold),
        "left bigint, right bigint",
    )
    return materialise(edges, "links")


def _required_block_count(cost: Column) -> Column:
    return F.least(
        F.ceil(F.coalesce(F.sum(cost), F.lit(0)) / BLOCK_COST), F.count(cost)
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every node pair in a candidate group, except pairs within its largest component."""
    sizes = members.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = lookup_join(members, largest, "leader").withColumn(
        "open", F.col("component") != F.col("largest")
    )
    block_counts = flagged.groupBy("leader").agg(
        _required_block_count(F.when(F.col("open"), F.col("cost"))).alias("n_open"),
        _required_block_count(F.when(~F.col("open"), F.col("cost"))).alias("n_settled"),
    )
    n_unresolved = F.col("n_open")
    n_resolved = F.col("n_settled")
    block = F.when(F.col("open"), F.pmod("node", n_unresolved)).otherwise(
        n_unresolved + F.pmod("node", n_resolved)
    )
    assignments = lookup_join(
        flagged, block_counts.where(n_unresolved > 0), "leader"
    ).withColumn("block", block)
    return tiled(assignments, n_unresolved + n_resolved, n_unresolved)


def _cluster_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    groups = materialise(_build_candidate_groups(nodes), "circles")
    block_counts = groups.groupBy("leader").agg(
        _required_block_count(F.col("cost")).alias("n_blocks")
    )
    large_groups = materialise(block_counts.where("n_blocks > 1"), "large-circles")
    with_block_count = lookup_join(groups, large_groups, "leader", "left").fillna(
        1, "n_blocks"
    )
    assignments = with_block_count.select(
        "leader", F.pmod("node", "n_blocks").alias("block"), "node"
    )
    # Replicate the leader to every block of its group, which usually connects them all.
    with_leader = assignments.withColumn(
        "node", F.explode(F.array("node", "leader"))
    ).distinct()
    members = materialise(
        with_leader.select("block", "leader", "node", F.col("node").alias("component")),
        "blocks",
    )
    edges = _verify(members, ["leader", "block"], nodes, threshold)
    components = find_components(edges)
    if large_groups.isEmpty():
        return components
    # In multi-block groups, compare nodes that are still disconnected across blocks.
    large_group_members = materialise(
        with_component(
            lookup_join(groups, large_groups, "leader", "left_semi"), components
        ),
        "divided",
    )
    cross_block_edges = _verify(
        _build_unresolved_tiles(large_group_members),
        ["leader", *TILE],
        nodes,
        threshold,
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else find_components(edges.union(cross_block_edges))
    )


@keeps_only_its_result
def near_duplicate_classes(
    docs: DataFrame, /, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each row to a duplicate class, returning `doc_id`, `class_id`, `class_size`, `kept` and `text_hash`.

    `class_id` is the smallest id in the class, and that document is marked `kept`; ties go to the smaller
    `text_hash` and null ids sort last. Texts are compared in full, ignoring case, punctuation and whitespace. A text
    shorter than a shingle matches only texts with the same words. Texts without words match only on null-safe
    equality. Duplicate rows are preserved and get the same result. Empty input returns an empty DataFrame.
    Other columns are ignored.
    """
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    weighted_docs = compute_shingle_weights(
        docs, settings.shingle_words, min_shared=threshold
    )
    weighted_docs = materialise(
        weighted_docs.withColumnRenamed("fingerprint", "node"), "shingles"
    )
    components = _cluster_nodes(
        materialise(_build_sketched_nodes(weighted_docs, settings), "sketches"),
        threshold,
    )
    doc_nodes = weighted_docs.select(
        "node", document_key(F.col("doc_id"), F.col("text_hash")).alias("document")
    )
    return with_group_summary(
        doc_nodes,
        components,
        F.min("document").alias("first"),
        F.count("*").alias("size"),
    ).select(
        "document.doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (F.col("document") == F.col("first")).alias("kept"),
        "document.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per class from `near_duplicate_classes`, preserving all input columns."""
    duplicates = near_duplicate_classes(docs, settings).where("class_size > 1")
    key = document_key(F.col("doc_id"), F.col("text_hash")).alias("document")
    keep_flags = materialise(
        duplicates.groupBy(key, "kept")
        .count()
        .where("count > 1 OR NOT kept")
        .drop("count"),
        "copies",
    )
    candidates, passthrough = split_by_prefilter(
        key_by_document(docs), keep_flags, "document"
    )
    retained = lookup_join(
        candidates,
        keep_flags.where("NOT kept"),
        "document",
        "left_anti",
        sample_for_skew(duplicates.select(key)),
    )
    return passthrough.union(retained.dropDuplicates(["document"])).select("row.*")
