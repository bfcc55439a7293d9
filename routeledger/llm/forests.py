"""Connected components over dense adjacency lists, without materializing the full edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators.components import connected_components
from routeledger.session import materialize

_EDGES_PER_BATCH = 1_000_000
_EDGE_SCHEMA = "node long, root long"


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x N edge array to one edge from each node to its component's smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )


def _contract_partitions(adjacency: DataFrame, links_at_once: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, n_edges = [], 0
        for batch in batches:
            nodes, neighbours = batch.columns
            sources = nodes.take(pc.list_parent_indices(neighbours))
            edge_buffer.append(
                np.stack([sources.to_numpy(), neighbours.flatten().to_numpy()])
            )
            n_edges += len(sources)
            if n_edges >= links_at_once:
                yield _contract_to_stars(np.hstack(edge_buffer))
                edge_buffer, n_edges = [], 0
        if edge_buffer:
            yield _contract_to_stars(np.hstack(edge_buffer))

    return adjacency.mapInArrow(contract_batches, _EDGE_SCHEMA)


def component_roots(
    adjacency: DataFrame, links_at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    Each input row holds a node (a long) and an array of its neighbours. Each task contracts its
    edges to a spanning forest in batches of `links_at_once`. The forests are coalesced into
    partitions of that size and contracted again, so the distributed algorithm needs few iterations.
    """
    forests = materialize(_contract_partitions(adjacency, links_at_once), "forests")
    n_partitions = max(math.ceil(forests.count() / links_at_once), 1)
    coalesced = forests.select("node", F.array("root")).coalesce(n_partitions)
    return connected_components(_contract_partitions(coalesced, links_at_once))
