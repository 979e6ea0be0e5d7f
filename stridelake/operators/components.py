"""Connected components of a graph with bigint nodes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from stridelake.operators.keyed import lookup
from stridelake.session import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in a two-column edge table with its ``component``, the smallest node connected to it.

    Root nodes are omitted from the result; see :func:`with_component`. Uses the star contraction algorithm
    of Kiveris et al. (2014), which converges in few iterations even for long chains. Its small-star step is extended
    to fully contract each chunk of ``chunk_size`` edges. A task holds only one chunk in memory at a time.
    """
    pointers = edges.toDF("node", "parent")
    while True:
        # Map-side contraction leaves each node at most one edge per chunk, which avoids hot keys in the shuffle.
        contracted = pointers.mapInArrow(
            partial(_contract_chunks, chunk_size, False), EDGE_SCHEMA
        )
        sorted_edges = contracted.repartition("node").sortWithinPartitions("node")
        pointers = materialize(
            sorted_edges.mapInArrow(
                partial(_contract_chunks, chunk_size, True), EDGE_SCHEMA
            )
        )
        if _is_star_forest(pointers):
            return pointers.withColumnRenamed("parent", "component")
        pointers = _skip_to_grandparent(pointers)


def with_component(
    df: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the smallest node connected to each row's node, which may be the node itself."""
    labels = connected_components(edges).toDF(node_column, output_column)
    return lookup(df, labels, [node_column], "left").withColumn(
        output_column, coalesce(output_column, node_column)
    )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[root[is_child]]])


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def _is_star_forest(pointers: DataFrame) -> bool:
    endpoints = pointers.selectExpr("stack(2, node, 1, parent, 0) AS (node, as_child)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("as_child").alias("is_child"), count("*").alias("degree")
    )
    return not node_stats.filter("is_child = 1 AND degree > 1").count()


def _skip_to_grandparent(pointers: DataFrame) -> DataFrame:
    grandparents = (
        pointers.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup(pointers, grandparents, ["parent"], "left").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _contract_chunks(
    size: int, by_node: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition in chunks. If it is sorted ``by_node``, each node's edges stay in the same chunk."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        while buffer.shape[1] > size:
            split_index = (
                np.searchsorted(buffer[0], buffer[0, size - 1], side="right")
                if by_node
                else size
            )
            if split_index == buffer.shape[1]:
                break
            yield to_edge_batch(contract_to_stars(buffer[:, :split_index]))
            buffer = buffer[:, split_index:]
    yield to_edge_batch(contract_to_stars(buffer))
