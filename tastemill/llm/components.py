"""Connected components of a document graph, using partition-local edge contraction to reduce shuffles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.functions.arrays import to_numpy, rebatch_by_key
from tastemill.operators.components import large_star, is_star_forest
from tastemill.sources.scratch import materialize

EDGE_SCHEMA = "high LONG, low LONG"
# Number of edges a task contracts per batch.
CONTRACTION_BATCH_SIZE = 1 << 20


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a star forest with one edge (high, low) from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def component_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges (high, low), with high > low, to one edge from each node to its component's smallest node.

    Alternates large-star steps (Kiveris et al., 2014) with partition-local contraction. Edges are
    partitioned by ``high`` so that the hub of a large component does not cause data skew.
    """
    edges = materialize(edges)
    while not is_star_forest(edges):
        repartitioned = (
            large_star(edges).repartition("high").sortWithinPartitions("high")
        )
        edges = materialize(repartitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["high"], CONTRACTION_BATCH_SIZE):
        yield pa.record_batch(
            list(star_edges(to_numpy(edges["high"]), to_numpy(edges["low"]))),
            ["high", "low"],
        )
