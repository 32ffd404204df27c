"""Build connected components of verified near duplicates from LSH buckets, without enumerating candidate pairs.

Buckets that share their best-connected document, the *leader*, are merged into a *neighborhood*, so a pair that
collides in many bands is compared only once. Documents are compared in *tiles* of bounded size, and each tile
emits only the edges that merge two components.

A typical neighborhood fits in one tile. An oversized one is first split into blocks with the leader replicated to
each, which links a large cluster of near duplicates in linear time. Only the *outsiders*, the documents still not
in the leader's component, are then compared with the rest, block by block. Bucket size is not capped, so any two
documents that share a bucket either end up in the same component or have been compared.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from legwork.operators.graphs import connected_components
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.scratch import materialize

# Takes a probe row index and candidate row indices in a tile, and returns a boolean mask of matching candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

TILE_KEY = ["leader", "probe_block", "target_block"]


@dataclass(frozen=True)
class BlockSize:
    """Approximate document and byte limits for each of a tile's two blocks. These do not affect results."""

    documents: int = 256
    evidence_bytes: int = 16 << 20


@dataclass(frozen=True)
class Verifier:
    """Callbacks for verifying candidate pairs.

    ``evidence`` extracts the features to compare from the texts, and ``matcher`` compares them within one tile.
    The optional ``screen`` takes the members of oversized neighborhoods and the evidence, and prunes members that
    cannot have a match in their neighborhood.
    """

    evidence: Callable[[DataFrame], DataFrame]
    matcher: Callable[[pa.Table], Matcher]
    screen: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def with_component_ids(
    sketches: DataFrame, texts: DataFrame, verifier: Verifier, block: BlockSize
) -> DataFrame:
    """Add ``component_id``, the minimum id in each row's connected component, to materialized sketches.

    A sketch has a ``doc_id``, a ``buckets`` array, its evidence size as ``evidence_bytes``, and a ``digest``. Rows
    with the same digest are treated as exact duplicates, so only one of them is banded. A row with a null digest
    is never linked. Evidence is computed only for the ``texts`` that share a bucket.
    """
    duplicates = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    duplicates = materialize(duplicates.where("copies > 1").drop("copies"))
    df = sketches.join(prepare_join_side(duplicates), "digest", "left").withColumn(
        "node", coalesce("node", "doc_id")
    )
    components = _find_verified_components(
        df.where("doc_id = node AND digest IS NOT NULL"), texts, verifier, block
    )
    return df.join(prepare_join_side(components), "node", "left").withColumn(
        "component_id", coalesce("component", "node")
    )


def _find_verified_components(
    sketches: DataFrame, texts: DataFrame, verifier: Verifier, block: BlockSize
) -> DataFrame:
    load = greatest(
        lit(1 / block.documents), col("evidence_bytes") / block.evidence_bytes
    )
    members = materialize(
        _build_neighborhoods(sketches.select("doc_id", load.alias("load"), "buckets"))
    )
    candidates = texts.join(
        prepare_join_side(members.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    evidence = materialize(verifier.evidence(candidates))
    block_counts = materialize(
        members.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    )
    edges = _links(
        _build_leader_tiles(members, block_counts), evidence, verifier.matcher
    )
    components = connected_components(edges)

    oversized = block_counts.where("blocks > 1").select("leader")
    if oversized.isEmpty():
        return components
    components = materialize(components)
    unresolved = materialize(_find_unresolved_members(members, oversized, components))
    if verifier.screen:
        unresolved = materialize(verifier.screen(unresolved, evidence))
    new_edges = materialize(
        _links(_build_probe_tiles(unresolved), evidence, verifier.matcher)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _build_neighborhoods(sketches: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``load`` rows such that documents sharing a bucket have a common leader."""
    entries = sketches.select("doc_id", "load", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().where("count > 1"))
    entries = materialize(entries.join(prepare_join_side(shared_buckets), "bucket"))
    # The original of a near-duplicate cluster is in the largest bucket of every band, so it ranks highest.
    ranks = entries.groupBy("doc_id").agg(
        struct(F.sum("count").alias("reach"), "doc_id").alias("rank")
    )
    ranked = entries.join(prepare_join_side(materialize(ranks)), "doc_id")
    bucket_heads = ranked.groupBy("bucket").agg(F.max("rank").alias("head"))
    members = materialize(
        entries.join(prepare_join_side(bucket_heads), "bucket")
        .select("head", "doc_id", "load")
        .distinct()
    )
    # Follow one more hop to merge buckets that contain only part of a cluster.
    leaders = (
        members.groupBy("doc_id").agg(F.max("head")["doc_id"]).toDF("head_id", "leader")
    )
    members = members.withColumn("head_id", col("head.doc_id")).join(
        prepare_join_side(leaders), "head_id"
    )
    return members.select("leader", "doc_id", "load").distinct()


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _explode_blocks(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))


def _build_leader_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one all-pairs comparison tile for each block of a neighborhood."""
    non_leaders = members.where("doc_id != leader").join(
        prepare_join_side(block_counts), "leader"
    )
    tiles = non_leaders.select(
        "leader", "doc_id", _assign_block("blocks").alias("probe_block")
    )
    tiles = tiles.union(
        block_counts.select("leader", "leader", _explode_blocks("blocks"))
    )
    role_flags = dict.fromkeys(("is_probe", "is_target", "is_outsider"), lit(True))
    return tiles.withColumns(
        {"target_block": col("probe_block"), "class_id": col("doc_id"), **role_flags}
    )


def _find_unresolved_members(
    members: DataFrame, oversized: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members, with ``class_id``, of oversized neighborhoods that still span multiple components."""

    def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        return df.join(
            prepare_join_side(components.toDF(node_col, output_col)), node_col, "left"
        ).withColumn(output_col, coalesce(output_col, node_col))

    # Spark cannot split a skewed leader key across consecutive joins, so the doc_id join goes between them.
    leaders = materialize(with_component(oversized, "leader", "leader_class"))
    members = with_component(
        members.join(prepare_join_side(leaders), "leader"), "doc_id", "class_id"
    )
    members = members.selectExpr(
        "leader",
        "doc_id",
        "load",
        "class_id",
        "class_id != leader_class AS is_outsider",
    )
    return members.join(
        prepare_join_side(members.where("is_outsider").select("leader").distinct()),
        "leader",
        "left_semi",
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of outsiders (probes) with each block of their neighborhood (targets)."""
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum(when(col("is_outsider"), col("load")))).alias("probe_blocks"),
        ceil(F.sum("load")).alias("target_blocks"),
    )
    members = members.join(
        prepare_join_side(materialize(block_counts.dropna())), "leader"
    )
    member_cols = ["leader", "doc_id", "class_id", "is_outsider"]
    probes = members.where("is_outsider").select(
        *member_cols, _assign_block("probe_blocks"), _explode_blocks("target_blocks")
    )
    targets = members.select(
        *member_cols, _explode_blocks("probe_blocks"), _assign_block("target_blocks")
    )
    tiles = probes.select("*", lit(True), lit(False)).union(
        targets.select("*", lit(False), lit(True))
    )
    return tiles.toDF(
        *member_cols, "probe_block", "target_block", "is_probe", "is_target"
    )


def _links(
    tiles: DataFrame, evidence: DataFrame, matcher: Callable[[pa.Table], Matcher]
) -> DataFrame:
    """Return the edges that merge components within each tile. A tile emits fewer edges than it has rows."""

    def find_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        components = tile["class_id"].to_numpy().copy()
        is_probe, is_target, is_outsider = (
            tile[role].to_numpy() for role in ("is_probe", "is_target", "is_outsider")
        )
        matches = matcher(tile.combine_chunks())
        edges = []
        for probe in np.flatnonzero(is_probe):
            # A pair of outsiders occurs twice, once with each as the probe, so compare it in one direction only.
            candidates = np.flatnonzero(
                is_target
                & (components != components[probe])
                & ((ids > ids[probe]) | ~is_outsider)
            )
            if len(candidates):
                matched_components = np.unique(
                    components[candidates[matches(probe, candidates)]]
                )
                edges += [
                    (components[probe], component) for component in matched_components
                ]
                components[np.isin(components, matched_components)] = components[probe]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    tile_evidence = tiles.join(evidence, "doc_id").repartition(
        get_shuffle_partitions(tiles.sparkSession), *TILE_KEY
    )
    return tile_evidence.groupBy(*TILE_KEY).applyInArrow(find_edges, "a long, b long")
