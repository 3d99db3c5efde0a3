"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from wagemill.llm import batches
from wagemill.llm.cluster import CheckpointFn
from wagemill.operators.joins import lookup_join

EDGE_SCHEMA = "node bigint, parent bigint"
_CONTRACTION_BATCH_EDGES = 1 << 19


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity as the input, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parent[has_parent]]}
    )


def contract_edges(edge_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, in batches of bounded size. The edge count never increases."""
    for batch in batches.coalesce_batches(edge_batches, _CONTRACTION_BATCH_EDGES):
        yield build_star_edges(*batches.to_numpy_columns(batch, "node", "parent"))


def connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return one row per non-root ``node``, with the root (smallest node) of its component as ``parent``.

    Iterates until the graph is a star forest, which takes a logarithmic number of rounds in practice. The edge count
    never increases. To avoid skew, the edges of a high-degree node are aggregated before the shuffle and stay
    distributed across the cluster.
    """
    edges = checkpoint(
        edges.repartition("node").mapInArrow(contract_edges, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(
                checkpoint(_large_star(edges, checkpoint)), checkpoint
            ).mapInArrow(contract_edges, EDGE_SCHEMA)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias("node", "is_child")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return degrees.filter(col("is_child") & (col("n_links") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    return checkpoint(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_grandparents = _get_min_parents(edges, checkpoint).withColumnRenamed(
        "node", "parent"
    )
    joined = lookup_join(edges, min_grandparents, ["parent"], ["node"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        edges, _get_min_parents(edges, checkpoint), ["node"], ["parent"]
    )
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("least").alias("parent")).distinct()
