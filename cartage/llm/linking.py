"""Find connected components within groups without materializing a row for every pair of members.

Each task compares the members of a tile pairwise and keeps only one tree per component. A large group is first
hash-partitioned into blocks, with a few anchor members replicated to every block. If the group is one large cluster,
this resolves nearly all of it in linear time. Unresolved members are then compared against every block, so no
connection is missed.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartage.llm.scratch import Store
from cartage.llm.tokens import rebatch_by_key
from cartage.operators.components import connected_components
from cartage.operators.joins import bloom_filter_matches

# Maps the payloads of a tile's members to a symmetric adjacency matrix.
Comparison = Callable[[pa.Array], np.ndarray]

_ANCHORS = 8
_ROWS_PER_BATCH = 4096
_EDGES_PER_TASK = 2**20


def find_edges_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison, store: Store
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as an all-pairs comparison within each group.

    ``members`` is a materialized table of ``group``, ``node`` and ``load``, the fraction of a block's capacity that
    the node uses. ``payloads`` has ``node`` and ``payload``.
    """
    sizes = store(
        members.groupBy("group").agg(
            F.count("*").alias("size"), _block_count(F.lit(True)).alias("blocks")
        )
    )
    is_anchor = F.pmod(F.xxhash64("node"), "size") < _ANCHORS
    block_ids = F.when(is_anchor, _index_range(F.col("blocks"))).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    tiles = members.join(sizes, "group").withColumn("block", F.explode(block_ids))
    tiles = tiles.withColumns(
        {"tile": F.xxhash64("group", "block"), "is_follower": ~is_anchor}
    )
    tile_roots = store(_with_roots(tiles.drop("size", "block"), payloads, compare))

    node_roots = (
        tile_roots.where(F.col("blocks") > 1)
        .groupBy("group", "node", "load")
        .agg(F.min("root").alias("root"))
    )
    cluster_sizes = node_roots.groupBy("group", "root").count().groupBy("group")
    largest_clusters = cluster_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("settled_root"),
        F.count("*").alias("clusters"),
    )
    largest_clusters = store(largest_clusters.where(F.col("clusters") > 1))
    edges = tile_roots.select("node", "root")
    if not largest_clusters.isEmpty():
        flagged_members = store(
            node_roots.join(largest_clusters, "group").withColumn(
                "is_open", F.col("root") != F.col("settled_root")
            )
        )
        remaining_edges = _with_roots(
            _build_unresolved_tiles(flagged_members, store), payloads, compare
        ).select("node", "root")
        edges = edges.unionByName(
            store(remaining_edges.where(F.col("node") != F.col("root")))
        )
    return edges.where(F.col("node") != F.col("root")).toDF("a", "b")


def find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on integer nodes after a local union-find on bounded partitions of the edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        nodes, endpoints = np.unique(
            np.concatenate([np.zeros((0, 2), np.int64), *pairs]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while len(endpoints := roots[endpoints[endpoints[:, 0] != endpoints[:, 1]]]):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})

    num_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            find_local_roots, "a bigint, b bigint"
        )
    )


def _build_unresolved_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Build one tile per pairing of an unresolved block with any block in its group, skipping resolved-only pairs."""
    is_unresolved = F.col("is_open")
    unresolved_blocks = F.col("open_blocks")
    resolved_blocks = F.col("settled_blocks")
    block_counts = members.groupBy("group").agg(
        _block_count(is_unresolved).alias("open_blocks"),
        _block_count(~is_unresolved).alias("settled_blocks"),
    )
    block_id = F.when(is_unresolved, _assign_block(unresolved_blocks)).otherwise(
        unresolved_blocks + _assign_block(resolved_blocks)
    )
    other_block_ids = _index_range(
        unresolved_blocks + F.when(is_unresolved, resolved_blocks).otherwise(0)
    )
    paired_df = (
        members.join(store(block_counts), "group")
        .withColumn("own", block_id)
        .withColumn("partner", F.explode(other_block_ids))
    )
    tile_id = F.xxhash64(
        "group", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return paired_df.select(
        tile_id.alias("tile"), "node", is_unresolved.alias("is_follower")
    )


def _with_roots(
    tiles: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Add ``root``: the first node of the row's connected component within its tile. ``is_follower`` rows sort last."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            payload, tile_ranges = batch["payload"], zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
            )
            roots = [
                start + _find_component_roots(compare(payload[start:end]))
                for start, end in tile_ranges
            ]
            yield batch.drop_columns(["payload"]).append_column(
                "root", batch["node"].take(np.concatenate(roots))
            )

    joined_df = tiles.join(bloom_filter_matches(payloads, tiles, "node"), "node")
    schema = joined_df.drop("payload").withColumn("root", F.col("node")).schema
    roots_df = (
        joined_df.repartition("tile")
        .sortWithinPartitions("tile", "is_follower", "node")
        .mapInArrow(assign_roots, schema)
    )
    return roots_df.drop("tile", "is_follower")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the group members matching ``condition``.

    The count is capped so that, for large members, replicating the anchors does not outweigh the benefit of splitting.
    """
    num_blocks = F.least(
        F.sum(F.when(condition, F.col("load"))), F.count_if(condition) / _ANCHORS
    )
    return F.greatest(F.ceil(num_blocks), F.lit(1))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "group"), num_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
