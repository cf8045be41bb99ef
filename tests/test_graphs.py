"""Test single-task and join-based graph algorithms against brute-force implementations."""

import random

import numpy as np
import pytest

from jetstrata.operators import graphs
from jetstrata.plans import network
from jetstrata.session import (
    create_local_dataframe,
    run_concurrently,
    temporary_settings,
)
from tests.compare import run_reference_sql, rows

EDGE_SCHEMA = (
    "net int, src string, dst string, cost bigint, opens bigint, closes bigint"
)

# At the lower limit, the first two networks use joins while the third still runs in a single task.
parametrize_strategies = pytest.mark.parametrize(
    "limit", [graphs.MAX_TASK_EDGES, 3], ids=["tasks", "joins"]
)


def generate_networks():
    rng = random.Random(1)
    chain = "adgbfce"
    endpoints = {
        0: list(zip(chain, chain[1:])),
        1: [rng.choices("aaabcdefgh", k=2) for _ in range(25)]
        + [("Ａ", "😀"), ("z", "z")],
        2: [("x", "y"), ("x", "y")],
    }

    def make_edge(src, dst):
        cost = rng.randint(1, 9)
        opens = rng.randint(0, 20)
        return src, dst, cost, opens, opens + rng.randint(0, 30)

    return {
        net: [make_edge(*pair) for pair in pairs] for net, pairs in endpoints.items()
    }


NETWORKS = generate_networks()


@pytest.fixture
def edges(spark):
    return create_local_dataframe(
        spark, [(net, *edge) for net in NETWORKS for edge in NETWORKS[net]], EDGE_SCHEMA
    )


def collect_node_values(df):
    values = {(net, node): value for net, node, value in rows(df)}
    assert len(values) == df.count()
    return values


def compute_expected_values(solver, networks=NETWORKS):
    return {
        (net, node): value
        for net in networks
        for node, value in solver(networks[net]).items()
    }


def exact_pagerank(edges, damping=0.85):
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight, *_ in edges:
        transitions[node_index[dst], node_index[src]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * transitions / transitions.sum(
        axis=0
    )
    ranks = np.linalg.solve(
        coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
    )
    return dict(zip(node_index, ranks, strict=True))


def smallest_joined(edges):
    labels = {node: node for edge in edges for node in edge[:2]}
    for src, dst, *_ in edges * len(labels):
        labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def reference_shortest_paths(edges, use_time_windows):
    min_costs = {"a": 0} if any("a" in edge[:2] for edge in edges) else {}
    for src, dst, cost, opens, closes in edges * len(edges):
        if src in min_costs and (not use_time_windows or min_costs[src] <= closes):
            candidate_cost = (
                max(min_costs[src], opens if use_time_windows else 0) + cost
            )
            min_costs[dst] = min(candidate_cost, min_costs.get(dst, candidate_cost))
    return min_costs


@parametrize_strategies
def test_pagerank(edges, limit):
    weighted_df = edges.withColumnRenamed("cost", "weight")
    result_df = graphs.pagerank(weighted_df, ["net"], damping=0.5, max_task_edges=limit)
    expected = compute_expected_values(
        lambda net_edges: exact_pagerank(net_edges, damping=0.5)
    )
    assert collect_node_values(result_df) == pytest.approx(expected, rel=2e-4)


@parametrize_strategies
def test_connected_components(edges, limit):
    result_df = graphs.connected_components(edges, ["net"], max_task_edges=limit)
    assert collect_node_values(result_df) == compute_expected_values(smallest_joined)


@parametrize_strategies
@pytest.mark.parametrize("timed", [False, True])
def test_shortest_path_costs(edges, limit, timed):
    edges = edges if timed else edges.drop("opens", "closes")
    result_df = graphs.shortest_path_costs(edges, ["net"], "a", max_task_edges=limit)
    assert collect_node_values(result_df) == compute_expected_values(
        lambda net_edges: reference_shortest_paths(net_edges, timed)
    )


def test_resolves_root_of_long_chain(spark, tmp_path):
    links_df = create_local_dataframe(
        spark, [(node, node - 1) for node in range(1, 40)], "node int, parent int"
    )
    roots_df = graphs.resolve_roots(links_df, [], str(tmp_path))
    assert rows(roots_df) == [(node, 0) for node in range(1, 40)]


def test_airport_pagerank_matches_exact_solution_within_tolerance(spark, any_dir):
    flights_pdf = run_reference_sql(
        any_dir, "SELECT aeroporto_origem, aeroporto_destino, 1, ano FROM clean"
    )
    edges_by_year = {
        year: group.to_numpy().tolist() for year, group in flights_pdf.groupby("ano")
    }
    result_df = network.airport_rank_by_year(spark, any_dir)
    assert collect_node_values(result_df) == pytest.approx(
        compute_expected_values(exact_pagerank, edges_by_year), rel=1e-3
    )


def test_join_and_single_task_strategies_give_same_results(spark, awkward_dir):
    jobs = (
        network.airport_rank_by_year,
        network.carrier_network_components,
        network.hub_earliest_arrivals,
        network.hub_shortest_routes,
    )

    def run_jobs():
        return run_concurrently(spark, lambda job: rows(job(spark, awkward_dir)), jobs)

    with temporary_settings(spark, {graphs.MAX_TASK_EDGES_SETTING: "0"}):
        ranks, *other_results = run_jobs()
    expected_ranks, *expected_other_results = run_jobs()
    assert all(expected_other_results) and other_results == expected_other_results
    assert ranks == [
        (*key, pytest.approx(score, rel=1e-12)) for *key, score in expected_ranks
    ]
