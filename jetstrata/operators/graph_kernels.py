"""NumPy implementations of the algorithms in `graphs`, for a graph known to fit in a single task.

Nodes are indexed from 0 in sorted code order; `src` and `dst` hold the endpoints of each edge.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNREACHED = np.iinfo(np.int64).max
STEPS_PER_CHECK = 8


class Graph:
    """An in-memory graph stored as an edge list."""

    def __init__(self, edges: pa.Table):
        self.edges = edges
        self.codes = (
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks).unique().sort()
        )
        self.size = len(self.codes)
        self.src = pc.index_in(edges["src"], self.codes).to_numpy()
        self.dst = pc.index_in(edges["dst"], self.codes).to_numpy()


# A kernel returns (node codes, values) for the nodes that have a result.
Kernel = Callable[[Graph], tuple[pa.Array, pa.Array | np.ndarray]]


def make_arrow_group_func(
    kernel: Kernel, key: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    """Adapt a kernel to `applyInArrow` over edges grouped by `key`."""

    def apply_kernel(edges: pa.Table) -> pa.Table:
        nodes, values = kernel(Graph(edges))
        key_arrays = {name: pa.repeat(edges[name][0], len(nodes)) for name in key}
        return pa.table({**key_arrays, "node": nodes, "value": values})

    return apply_kernel


def pagerank(
    network: Graph, damping: float, tolerance: float
) -> tuple[pa.Array, np.ndarray]:
    """Compute weighted PageRank. See `graphs.pagerank`."""
    weight = network.edges["weight"].to_numpy()
    transition_prob = damping * weight / np.bincount(network.src, weight)[network.src]
    visits = residual = np.ones(network.size)
    while True:
        for _ in range(STEPS_PER_CHECK):
            residual = np.bincount(
                network.dst, residual[network.src] * transition_prob, network.size
            )
            visits = visits + residual
        if residual.max() <= tolerance:
            return network.codes, visits / visits.sum()


def components(network: Graph) -> tuple[pa.Array, pa.Array]:
    """Compute weakly connected components. See `graphs.connected_components`."""
    labels = np.arange(network.size)
    while not np.array_equal(
        src_labels := labels[network.src], dst_labels := labels[network.dst]
    ):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return network.codes, network.codes.take(labels)


def least_costs(network: Graph, source: str, start: int) -> tuple[pa.Array, np.ndarray]:
    """Compute single-source shortest path costs. See `graphs.shortest_path_costs`."""
    opens, closes, cost = (
        network.edges[name].to_numpy() for name in ("opens", "closes", "cost")
    )
    improved = pc.equal(network.codes, source).to_numpy(zero_copy_only=False)
    min_costs = np.where(improved, start, UNREACHED)
    while improved.any():
        prev_costs = min_costs.copy()
        active_edges = np.flatnonzero(
            improved[network.src] & (prev_costs[network.src] <= closes)
        )
        candidate_costs = (
            np.maximum(prev_costs[network.src[active_edges]], opens[active_edges])
            + cost[active_edges]
        )
        np.minimum.at(min_costs, network.dst[active_edges], candidate_costs)
        improved = min_costs < prev_costs
    reachable = min_costs != UNREACHED
    return network.codes.filter(reachable), min_costs[reachable]
