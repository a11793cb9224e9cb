"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from tickloom.functions.joins import lookup
from tickloom.llm.batches import rebatch_by_key
from tickloom.session import materialize

EDGE_SCHEMA = "node long, parent long"

# Number of edges a task contracts at a time.
_MAX_EDGES_IN_MEMORY = 1_000_000


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (node, parent) edges from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where `root` is the smallest node in its component.

    Alternates between per-task edge contraction and pointer jumping, which redirects each edge to the
    node's grandparent (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Edges are
    partitioned by their larger endpoint, so a very large component does not cause skew on its root.
    Each iteration is materialized to shared storage.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        grandparents = edges.groupBy(col("node").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        joined = lookup(
            edges.withColumnRenamed("parent", "via"), grandparents, ["via"], "left"
        )
        edges = _contract_edges(
            joined.select("node", coalesce("grandparent", "via").alias("parent"))
        )
    return edges.distinct().withColumnRenamed("parent", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", _MAX_EDGES_IN_MEMORY):
            forest = build_star_forest(
                table["node"].to_numpy(), table["parent"].to_numpy()
            )
            yield pa.record_batch(list(forest), ["node", "parent"])

    partitioned = (
        edges.select("node", "parent").repartition("node").sortWithinPartitions("node")
    )
    return materialize(partitioned.mapInArrow(contract_partition, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one parent, treating each parent node as its own parent."""
    endpoints = edges.select(explode(array("node", "parent")).alias("end"), "parent")
    return (
        endpoints.groupBy("end")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
