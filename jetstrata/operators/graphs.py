"""Run graph algorithms on many independent graphs at once, such as one per year or per day.

Edges have the columns that identify their graph (`key`), plus `src` and `dst`. Results have `key`,
`node` and `value`. Edges are counted per graph first. A graph with at most `max_task_edges` edges
runs in a single task, while larger graphs are processed together with iterative distributed joins.
This only affects the execution plan: both strategies use the same convergence criterion and return
the same values. The limit defaults to the session's `MAX_TASK_EDGES_SETTING`.

Edges are scanned more than once, so pass a stored or materialised DataFrame.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, lit

from jetstrata.operators import graph_kernels
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.sources.scratch import materialise, working_folder

MAX_TASK_EDGES = 1_000_000
MAX_TASK_EDGES_SETTING = "spark.jetstrata.maxTaskEdges"
MIN_TIME = -(2**62)
MAX_TIME = 2**62


def pagerank(
    edges: DataFrame,
    key: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_task_edges: int | None = None,
) -> DataFrame:
    """Compute PageRank weighted by the `weight` column. Ranks sum to 1 within each graph.

    A random walk starts at every node and continues with probability `damping`; a node's rank is
    its fraction of all visits. Once no node's residual mass exceeds `tolerance`, the remaining
    visits are at most that fraction of any node's total, which bounds the relative error even for
    small ranks. Convergence is checked per graph every eight iterations.
    """
    kernel = partial(graph_kernels.pagerank, damping=damping, tolerance=tolerance)
    distributed_func = partial(_pagerank_by_joins, damping=damping, tolerance=tolerance)
    return _run_graph_algorithm(
        edges, key, "double", kernel, distributed_func, max_task_edges
    )


def connected_components(
    edges: DataFrame, key: Sequence[str], max_task_edges: int | None = None
) -> DataFrame:
    """Label each node with the smallest node in its weakly connected component."""
    kernel = graph_kernels.components
    return _run_graph_algorithm(
        edges, key, "string", kernel, _components_by_joins, max_task_edges
    )


def shortest_path_costs(
    edges: DataFrame,
    key: Sequence[str],
    source: str,
    start: int = 0,
    max_task_edges: int | None = None,
) -> DataFrame:
    """Compute the minimum cost from `source` to each reachable node, with initial cost `start`.

    Each edge adds its positive `cost`. If edges have `opens` and `closes` columns, the results are
    earliest arrival times: an edge cannot be used after `closes`, and arriving early means waiting
    until `opens`.
    """
    if "opens" not in edges.columns:
        edges = edges.withColumns({"opens": lit(MIN_TIME), "closes": lit(MAX_TIME)})
    kernel = partial(graph_kernels.least_costs, source=source, start=start)
    distributed_func = partial(
        _shortest_path_costs_by_joins, source=source, start=start
    )
    return _run_graph_algorithm(
        edges, key, "bigint", kernel, distributed_func, max_task_edges
    )


def resolve_roots(parents: DataFrame, key: Sequence[str], folder: str) -> DataFrame:
    """Replace each `node`'s `parent` in a forest with the root of its tree. Roots have no row.

    Pointer jumping doubles the distance covered in each iteration. Intermediate tables are written
    to the scratch `folder`.
    """
    parents = materialise(parents.withColumn("moved", lit(True)), folder)
    while not parents.filter("moved").isEmpty():
        grandparents = parents.select(
            *key, col("node").alias("parent"), col("parent").alias("above")
        )
        updated_df = parents.join(grandparents, [*key, "parent"], "left").withColumns(
            {"parent": coalesce("above", "parent"), "moved": col("above").isNotNull()}
        )
        parents = materialise(updated_df.select(*parents.columns), folder)
    return parents.drop("moved")


def _run_graph_algorithm(
    edges: DataFrame,
    key: Sequence[str],
    value_type: str,
    kernel: graph_kernels.Kernel,
    distributed_func: Callable[[DataFrame, list[str], str], DataFrame],
    max_task_edges: int | None,
) -> DataFrame:
    if max_task_edges is None:
        setting = edges.sparkSession.conf.get(
            MAX_TASK_EDGES_SETTING, str(MAX_TASK_EDGES)
        )
        max_task_edges = int(setting)
    key = list(key)
    value = lit(None).cast(value_type).alias("value")
    schema = edges.select(*key, col("src").alias("node"), value).schema

    def run_kernel(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).applyInArrow(
            graph_kernels.make_arrow_group_func(kernel, key), schema
        )

    large_graph_keys = (
        edges.groupBy(*key).count().filter(col("count") > max_task_edges).select(*key)
    )
    if large_graph_keys.isEmpty():
        return run_kernel(edges)
    large_graph_keys = broadcast_if_small(materialise(large_graph_keys))
    with working_folder(edges.sparkSession) as folder:
        large_graph_edges = materialise(
            edges.join(large_graph_keys, key, "left_semi"), folder
        )
        large_graph_results = materialise(
            distributed_func(large_graph_edges, key, folder)
        )
    return run_kernel(edges.join(large_graph_keys, key, "left_anti")).unionByName(
        large_graph_results
    )


def _distinct_nodes(edges: DataFrame, key: list[str]) -> DataFrame:
    return edges.select(*key, explode(array("src", "dst")).alias("node")).distinct()


@contextmanager
def _prepartition_for_joins(stored: DataFrame, by: list[str]) -> Iterator[DataFrame]:
    """Repartition, sort and cache a stored table for repeated joins.

    Lost partitions are recomputed from storage.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        stored.repartition(num_partitions, *by).sortWithinPartitions(*by).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _pagerank_by_joins(
    edges: DataFrame, key: list[str], folder: str, damping: float, tolerance: float
) -> DataFrame:
    out_weights = edges.groupBy(*key, "src").agg(F.sum("weight").alias("leaving"))
    transition_prob = damping * col("weight") / col("leaving")
    transitions = edges.join(out_weights, [*key, "src"]).select(
        *key,
        col("src").alias("node"),
        "dst",
        transition_prob.alias("share"),
        lit(0.0).alias("keeps"),
    )
    # Self-loops carry accumulated visits forward, so each iteration needs only one join.
    nodes = materialise(_distinct_nodes(edges, key), folder)
    self_loops = nodes.withColumns(
        {"dst": col("node"), "share": lit(0.0), "keeps": lit(1.0)}
    )
    residual = F.sum(col("walking") * col("share"))
    visits = F.sum(col("visits") * col("keeps")) + residual

    active_df = nodes.withColumns({"walking": lit(1.0), "visits": lit(1.0)})
    converged_dfs = []
    with _prepartition_for_joins(
        materialise(transitions.unionByName(self_loops), folder), [*key, "node"]
    ) as transitions:
        while not active_df.isEmpty():
            for _ in range(graph_kernels.STEPS_PER_CHECK):
                active_df = (
                    active_df.join(transitions, [*key, "node"])
                    .groupBy(*key, col("dst").alias("node"))
                    .agg(residual.alias("walking"), visits.alias("visits"))
                )
            state = materialise(active_df, folder)
            unconverged_keys = (
                state.filter(col("walking") > tolerance).select(*key).distinct()
            )
            converged_dfs.append(state.join(unconverged_keys, key, "left_anti"))
            active_df = state.join(unconverged_keys, key, "left_semi")
    state = reduce(DataFrame.unionByName, converged_dfs)
    totals = state.groupBy(*key).agg(F.sum("visits").alias("total"))
    rank = col("visits") / col("total")
    return state.join(totals, key).select(*key, "node", rank.alias("value"))


def _components_by_joins(edges: DataFrame, key: list[str], folder: str) -> DataFrame:
    """Find connected components by repeatedly contracting each node into its smallest neighbour."""

    def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined_df = df.join(
            roots.withColumnRenamed("node", column), [*key, column], "left"
        )
        return joined_df.withColumn(column, coalesce("parent", column)).drop("parent")

    labels = _distinct_nodes(edges, key).withColumn("value", col("node"))
    active_edges = edges.filter(col("src") != col("dst")).select(*key, "src", "dst")
    while not active_edges.isEmpty():
        parents = active_edges.groupBy(*key, greatest("src", "dst").alias("node")).agg(
            F.min(least("src", "dst")).alias("parent")
        )
        roots = resolve_roots(parents, key, folder)
        labels = materialise(map_to_roots(labels, "value", roots), folder)
        contracted_edges = map_to_roots(
            map_to_roots(active_edges, "src", roots), "dst", roots
        )
        active_edges = materialise(
            contracted_edges.filter(col("src") != col("dst")).distinct(), folder
        )
    return labels


def _shortest_path_costs_by_joins(
    edges: DataFrame, key: list[str], folder: str, source: str, start: int
) -> DataFrame:
    """Relax outgoing edges of nodes that improved in the previous iteration until convergence."""
    source_nodes = _distinct_nodes(edges, key).filter(col("node") == source)
    min_costs = materialise(
        source_nodes.withColumns(
            {"value": lit(start).cast("bigint"), "improved": lit(True)}
        ),
        folder,
    )
    while not (frontier := min_costs.filter("improved")).isEmpty():
        candidate_costs = (
            edges.join(
                broadcast_if_small(frontier.withColumnRenamed("node", "src")),
                [*key, "src"],
            )
            .filter(col("value") <= col("closes"))
            .groupBy(*key, col("dst").alias("node"))
            .agg(F.min(greatest("value", "opens") + col("cost")).alias("offer"))
        )
        new_cost = least("value", "offer")
        updated_df = min_costs.join(
            candidate_costs, [*key, "node"], "full"
        ).withColumns(
            {"value": new_cost, "improved": ~new_cost.eqNullSafe(col("value"))}
        )
        min_costs = materialise(updated_df.drop("offer"), folder)
    return min_costs.drop("improved")
