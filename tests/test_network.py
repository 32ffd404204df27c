"""Tests comparing iterative algorithms with brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from legwork.operators.geography import cluster_metro_areas
from legwork.operators.graphs import connected_components, pagerank
from legwork.operators.masters import Airports
from legwork.plans.markets import od_matrix_balancing
from legwork.plans.network import airport_pagerank, market_shortest_routing
from legwork.sources.schemas import LOCATION_MASTER
from tests.support import make_df, collect_sorted_rows, sql_rows, table, write_dataset


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_pagerank(edges) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, scores))


def reference_shortest_paths(edges) -> dict:
    """Compute all-pairs shortest path costs with the Floyd-Warshall algorithm."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    costs = np.full((len(node_index), len(node_index)), np.inf)
    for source, target, cost in edges:
        costs[node_index[source], node_index[target]] = cost
    for via in range(len(node_index)):
        np.minimum(costs, costs[:, [via]] + costs[[via], :], out=costs)
    nodes = list(node_index)
    return {
        (nodes[i], nodes[j]): costs[i, j]
        for i, j in np.argwhere(np.isfinite(costs)).tolist()
    }


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(400, 500)),
        (700, 701),
        (701, 700),
    ]
    assert collect_sorted_rows(
        connected_components(table(spark, "a int, b int", edges))
    ) == sorted(reference_components(edges).items())


def test_clusters_metro_areas_near_pole_and_across_antimeridian(spark, tmp_path):
    rng = random.Random(0)

    def make_random_dms(degrees: int, hemispheres: str) -> str:
        return f"{degrees}.{rng.randrange(60)}.{rng.randrange(60)}{rng.choice(hemispheres)}"

    locations = [
        (
            f"P{n}",
            make_random_dms(rng.randrange(85, 90), "N"),
            make_random_dms(rng.randrange(180), "EW"),
        )
        for n in range(120)
    ]
    locations += [
        (
            f"M{n}",
            make_random_dms(rng.randrange(4), "NS"),
            make_random_dms(rng.randrange(176, 180), "EW"),
        )
        for n in range(120)
    ]
    data_dir = write_dataset(tmp_path, {"location_master": locations})
    expected = reference_components(
        sql_rows("SELECT orig, dest FROM great_circles WHERE km <= 80", data_dir)
    )
    assert 10 < len(set(expected.values())) < 120
    assert collect_sorted_rows(
        cluster_metro_areas(Airports(make_df(spark, LOCATION_MASTER, locations)))
    ) == sorted(expected.items())


def test_pagerank_handles_dangling_nodes_rank_sinks_and_skewed_weights(either_plan):
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 1), (2, 3, 10**6), (4, 2, 5), (4, 10, 1)]
    edges += [(node, 10 + (node - 9) % 7, 1) for node in range(10, 17)]
    scores = dict(
        pagerank(
            table(either_plan, "source int, target int, weight int", edges)
        ).collect()
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)


def test_airport_pagerank_matches_exact_solution_within_tolerance(spark, either_dir):
    edges = sql_rows(
        "SELECT orig_ap_cd, destn_ap_cd, count(DISTINCT pnrhash) FROM pnr_segments"
        " WHERE orig_ap_cd <> destn_ap_cd GROUP BY ALL",
        either_dir,
    )
    scores = dict(airport_pagerank(spark, either_dir).collect())
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def assert_shortest_routings(spark, data_dir: str) -> None:
    edges = sql_rows(
        "SELECT DISTINCT orig, dest, km FROM pnr_segments JOIN pair_km ON orig = orig_ap_cd AND dest = destn_ap_cd"
        " WHERE orig <> dest AND km > 0 AND isfinite(km)",
        data_dir,
    )
    min_km = reference_shortest_paths(edges)
    min_legs = reference_shortest_paths([(orig, dest, 1) for orig, dest, _ in edges])
    assert collect_sorted_rows(market_shortest_routing(spark, data_dir)) == [
        (
            orig,
            dest,
            n_journeys,
            pytest.approx(min_km.get((orig, dest))),
            min_legs.get((orig, dest)),
        )
        for orig, dest, n_journeys in sorted(sql_rows("FROM markets", data_dir))
    ]


def test_shortest_routings_on_typical_data(spark, small_dir):
    assert_shortest_routings(spark, small_dir)


def test_shortest_routings_on_messy_data(either_plan, messy_dir):
    assert_shortest_routings(either_plan, messy_dir)


def test_od_matrix_matches_twenty_rounds_of_iterative_proportional_fitting(
    spark, either_dir
):
    markets = sql_rows(
        "SELECT od_orig, od_dest, count(*) FILTER (year(first_day) = 2023), count(*) FILTER (year(first_day) = 2024)"
        " FROM delivered_journeys WHERE od_orig <> od_dest GROUP BY ALL",
        either_dir,
    )
    projected = {market: float(market[2]) for market in markets if market[2]}
    for axis in [0, 1] * 20:
        target_totals, current_totals = Counter(), Counter()
        for market in markets:
            target_totals[market[axis]] += market[3]
            current_totals[market[axis]] += projected.get(market, 0)
        projected = {
            m: value and value * target_totals[m[axis]] / current_totals[m[axis]]
            for m, value in projected.items()
        }
    expected = [
        (*market, pytest.approx(value, rel=1e-9))
        for market, value in sorted(projected.items())
    ]
    assert collect_sorted_rows(od_matrix_balancing(spark, either_dir)) == expected
