"""Tests comparing graph algorithms with reference solutions."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from logspike.graphs.communities import find_communities
from logspike.graphs.components import connected_components
from logspike.graphs.paths import find_nearest_sources
from logspike.graphs.rank import page_rank
from tests.builders import make_df
from tests.compare import (
    assert_rows,
    fetch_sql_rows,
    parametrize_queries,
    collect_sorted_rows,
)

TRANSITIONS_SQL = (
    "-- uses: reader_moves\nSELECT src, dst, count(*) FROM reader_moves GROUP BY ALL"
)


def make_edges_df(spark, edges):
    return make_df(
        spark, [(*edge, 1)[:3] for edge in edges], "src long, dst long, weight long"
    )


def reference_pagerank(edges) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(edges, labels: dict[int, int]) -> float:
    volumes, internal_weight = Counter(), 0
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
        internal_weight += 2 * weight * (labels[src] == labels[dst])
    return (
        internal_weight - sum(v**2 for v in volumes.values()) / volumes.total()
    ) / volumes.total()


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    nodes = Random(3).sample(range(-200, 200), 300)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[200:290])]
    labels = reference_connected_components(nodes, edges)
    sizes = Counter(labels.values())
    nodes_df = make_df(spark, zip(nodes), "node long")
    components_df = connected_components(nodes_df, make_edges_df(spark, edges))
    expected = [(node, labels[node], sizes[labels[node]]) for node in nodes]
    assert_rows(components_df.select("node", "component", "size"), expected)


def test_nearest_sources_follows_long_paths_and_breaks_ties_by_lowest_id(spark):
    edges = [*pairwise(range(1, 21)), (20, 5), (50, 2), (60, 1)]
    sources_df = make_df(spark, zip([1, 50, 50, 99]), "node long")
    expected = [
        *((node, node - 1, 1) for node in range(1, 21)),
        (50, 0, 50),
        (99, 0, 99),
    ]
    assert_rows(find_nearest_sources(sources_df, make_edges_df(spark, edges)), expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (1, 3, 1), (2, 1, 1), (4, 1, 2), (2, 5, 1), (5, 6, 1), (6, 5, 1)],
        [(1, 2, 1), (2, 1, 5)],
        [*((leaf, 0, 1) for leaf in range(1, 200)), (0, 1, 1)],
    ],
    ids=["dead end and trap", "balanced", "hub"],
)
def test_page_rank_matches_reference(spark, edges):
    scores = dict(
        collect_sorted_rows(page_rank(make_edges_df(spark, edges)), "node", "score")
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-8)


@parametrize_queries("attention_rank")
def test_attention_rank_matches_pagerank_of_reader_transitions(result, folder):
    transitions = fetch_sql_rows(folder, TRANSITIONS_SQL)
    rank_rows = collect_sorted_rows(result)
    assert {row[0]: row[3] for row in rank_rows} == pytest.approx(
        reference_pagerank(transitions), rel=2e-8
    )
    for cik, in_weight, out_weight, _ in rank_rows:
        assert in_weight == sum(weight for _, dst, weight in transitions if dst == cik)
        assert out_weight == sum(weight for src, _, weight in transitions if src == cik)


def test_cliques_joined_by_bridge_edges_are_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [
        *(pair for clique in cliques for pair in combinations(clique, 2)),
        (1, 11),
        (12, 22),
    ]
    communities_df = find_communities(make_edges_df(spark, edges)).select(
        "node", "component", "size"
    )
    assert_rows(
        communities_df, [(node, clique[0], 6) for clique in cliques for node in clique]
    )


def test_finds_dense_communities_despite_negligible_initial_modularity_gain(spark):
    groups = [range(start, start + 300) for start in range(0, 1200, 300)]
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    weights = np.random.default_rng(0).poisson(3, len(pairs)).tolist()
    edges = [(*pair, weight) for pair, weight in zip(pairs, weights) if weight]
    edges += [(node, node + 300, 1) for node in range(0, 900, 7)]
    labels = dict(
        collect_sorted_rows(
            find_communities(make_edges_df(spark, edges)), "node", "component"
        )
    )
    planted_modularity = modularity(edges, {node: node // 300 for node in range(1200)})
    assert modularity(edges, labels) >= 0.98 * planted_modularity > 0.73


@pytest.mark.parametrize("leaves", [1, 2, 40])
def test_star_graph_is_single_community(spark, leaves):
    communities_df = find_communities(
        make_edges_df(spark, [(0, leaf + 1) for leaf in range(leaves)])
    )
    assert collect_sorted_rows(communities_df, "component") == [(0,)] * (leaves + 1)


@parametrize_queries("peer_communities")
@pytest.mark.parametrize("tables, least_modularity", [("odd", 0), ("sample", 0.2)])
def test_peer_communities_are_connected_and_meet_minimum_modularity(
    result, folder, least_modularity
):
    transitions = fetch_sql_rows(folder, TRANSITIONS_SQL)
    members = collect_sorted_rows(result)
    labels = {cik: label for cik, _, label, _ in members}
    internal_edges = [
        edge for edge in transitions if labels[edge[0]] == labels[edge[1]]
    ]
    assert labels == reference_connected_components(
        labels, [edge[:2] for edge in internal_edges]
    )

    sizes = Counter(labels.values())
    for cik, degree, label, size in members:
        assert degree == sum(
            weight for *endpoints, weight in transitions if cik in endpoints
        )
        assert size == sizes[label]
    assert modularity(transitions, labels) >= least_modularity
