"""Compute exact connectivity within large buckets without materializing a row for every pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.operators.joins import skew_aware_join, get_shuffle_partitions

TileEdgeFunction = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def build_large_bucket_edges(
    members: DataFrame,
    large_buckets: DataFrame,
    edge_fn: TileEdgeFunction,
    block_size: int,
) -> DataFrame:
    """Build edges (a, b) that give the same connected components as all similar pairs in each bucket.

    ``members`` has a ``bucket``, a ``member`` struct with a long ``node``, and an ``is_settled`` flag
    for members already known to be connected to each other; the rest are "open". ``large_buckets``
    lists the buckets to process, with their ``n_open`` and ``n_settled`` counts. ``edge_fn`` returns
    the edges between two sets of members as a (2, n) array.

    Each bucket is hash-partitioned into blocks of about ``block_size`` members. Each open block is
    joined with itself and every later block. These block pairs (tiles) are distributed across tasks,
    and each yields fewer edges than it has members.
    """
    block_counts = large_buckets.select(
        "bucket",
        *(
            F.ceil(F.col(f"n_{state}") / block_size).alias(f"{state}_blocks")
            for state in ("open", "settled")
        ),
    )
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    block = F.col("block")
    node_hash = F.xxhash64("member.node")
    block_id = F.when(
        F.col("is_settled"), n_open + F.pmod(node_hash, n_settled)
    ).otherwise(F.pmod(node_hash, n_open))
    blocks_df = (
        skew_aware_join(members, block_counts, "bucket", "inner")
        .withColumn("block", block_id)
        .groupBy("bucket", "block", n_open, n_settled)
        .agg(F.collect_list("member").alias("members"))
    )
    left_df = blocks_df.filter(block < n_open).select(
        "bucket",
        block.alias("first"),
        F.explode(F.sequence(block, n_open + n_settled - 1)).alias("second"),
        F.col("members").alias("left"),
    )
    right_df = blocks_df.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.least(block, n_open - 1))).alias("first"),
        block.alias("second"),
        F.col("members").alias("right"),
    )

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["left"], batch["right"], strict=True)
            edges = [edge_fn(left.values, right.values) for left, right in tiles]
            yield pa.record_batch(
                list(np.unique(np.concatenate(edges, axis=1), axis=1)), names=["a", "b"]
            )

    join_keys = ["bucket", "first", "second"]
    left_df, right_df = (
        df.repartition(get_shuffle_partitions(members), *join_keys)
        for df in (left_df, right_df)
    )
    # Spark's size estimates ignore block replication, so neither side is safe to broadcast.
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .select("left", "right")
        .mapInArrow(compute_edges, "a long, b long")
    )


def build_spanning_edges(
    left: pa.StructArray, right: pa.StructArray, is_similar: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root node to the smallest node in its similarity component."""
    nodes, node_indices = np.unique(
        np.concatenate([left.field("node"), right.field("node")]), return_inverse=True
    )
    rows, columns = np.nonzero(is_similar)
    union_find = UnionFind(nodes)
    union_find.join(node_indices[rows], node_indices[len(left) + columns])
    return union_find.links()


class UnionFind:
    """Disjoint-set structure that tracks the connected components of a sorted array of ``nodes``."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union the nodes at indices ``a`` pairwise with those at indices ``b``."""
        roots = self._roots
        while (is_disjoint := roots[a] != roots[b]).any():
            a = roots[a[is_disjoint]]
            b = roots[b[is_disjoint]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        self._roots = roots

    def links(self) -> np.ndarray:
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._nodes)))
        return np.stack([self._nodes[non_roots], self._nodes[self._roots[non_roots]]])
