"""Compare connected components, PageRank, community detection and DBSCAN with reference solutions."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from skirmish import schemas
from skirmish.analytics import queries
from skirmish.analytics.networks import play_communities
from skirmish.operators.components import connected_components
from skirmish.operators.density import dense_clusters
from skirmish.operators.pagerank import pagerank
from tests.made_up import TOWNS, alert
from tests.support import (
    assert_same_rows,
    offset_coordinates,
    make_df,
    find_connected_components,
    great_circle_distance_m,
    collect_rows,
    select,
)


def make_mixed_graph_edges() -> list[tuple[str, str]]:
    """Build a long chain, a star, a clique and random edges, including duplicates, reversed edges and self-loops."""
    rng = random.Random(5)
    edges = list(itertools.pairwise(f"chain {i}" for i in range(300)))
    edges += [("", f"leaf {i}") for i in range(200)]
    edges += itertools.combinations(("～", "\U0001f600", "a", "A", "a "), 2)
    edges += [
        (f"stray {rng.randrange(150)}", f"stray {rng.randrange(150)}")
        for _ in range(90)
    ]
    return edges + [(b, a) for a, b in edges[::7]] + [("lonely", "lonely")]


def partition(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize("max_links_in_memory", [0, 40, 10_000])
def test_connected_components_are_independent_of_in_memory_threshold(
    spark, max_links_in_memory
):
    edges = make_mixed_graph_edges()
    result = collect_rows(
        connected_components(
            make_df(spark, "a STRING, b STRING", edges), (), max_links_in_memory
        )
    )
    expected = find_connected_components(edge for edge in edges if edge[0] != edge[1])
    assert partition(result) == expected
    assert len(result) == sum(map(len, expected))


def test_connected_components_are_computed_per_scope(spark):
    edges = [
        (scope, node, node + scope) for scope in (1, 2, 3) for node in range(40 * scope)
    ]
    result = collect_rows(
        connected_components(
            make_df(spark, "scope INT, a LONG, b LONG", edges), ["scope"], 30
        )
    )
    expected = find_connected_components(
        ((scope, a), (scope, b)) for scope, a, b in edges
    )
    assert (
        partition(((scope, node), (scope, label)) for scope, node, label in result)
        == expected
    )


def assert_matches_exact_pagerank(rank_rows: list[tuple], edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges if edge[0] != edge[1] for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        if a != b:
            adjacency[nodes.index(a), nodes.index(b)] = adjacency[
                nodes.index(b), nodes.index(a)
            ] = 1
    degrees = adjacency.sum(axis=0)
    exact_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / degrees, np.full(len(nodes), 0.15)
    )
    assert [row[:2] for row in sorted(rank_rows)] == list(
        zip(nodes, degrees, strict=True)
    )
    assert [row[2] for row in sorted(rank_rows)] == pytest.approx(
        exact_ranks, rel=0.005
    )


def test_pagerank_matches_exact_solution_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("skirmish.scratch.BROADCAST_LIMIT_BYTES", 0)
    assert_matches_exact_pagerank(
        collect_rows(
            pagerank(make_df(spark, "a STRING, b STRING", make_mixed_graph_edges()))
        ),
        make_mixed_graph_edges(),
    )


def test_player_influence_matches_exact_pagerank(spark, snapshots):
    edges = select(
        snapshots["awkward"], "SELECT device_a, device_b FROM archived_alerts"
    )
    assert_matches_exact_pagerank(
        collect_rows(queries.player_influence(spark, snapshots["awkward"])), edges
    )


@pytest.mark.parametrize("nb_towns", [5, 500])
def test_cross_town_edges_and_shared_device_id_do_not_merge_communities(
    spark, nb_towns
):
    rng = random.Random(9)
    towns = [[f"town {town} player {i}" for i in range(14)] for town in range(nb_towns)]
    encounters = [
        pair
        for town in towns
        for pair in itertools.combinations(town, 2)
        if rng.random() < 0.6
    ] * 2
    encounters += [
        (town[0], next_town[1]) for town, next_town in itertools.pairwise(towns)
    ]
    encounters += [("factory", player) for town in towns for player in town] * 5
    alerts = [
        alert(i, i, device_a=a, device_b=b) for i, (a, b) in enumerate(encounters)
    ]

    result = collect_rows(play_communities(make_df(spark, schemas.ALERTS, alerts)))

    expected = [
        (player, min(town), len(town), False) for town in towns for player in town
    ]
    assert_same_rows(
        [(*row[:3], row[4]) for row in result],
        [*expected, ("factory", "factory", 1, True)],
    )
    label_by_player = {player: label for player, label, *_ in result}
    neighbor_labels = defaultdict(list)
    for a, b in encounters:
        neighbor_labels[a].append(label_by_player[b])
        neighbor_labels[b].append(label_by_player[a])
    expected_shares = [
        (player, labels.count(label_by_player[player]) / len(labels))
        for player, labels in neighbor_labels.items()
    ]
    assert_same_rows([(row[0], row[3]) for row in result], expected_shares)


def test_disconnected_players_do_not_affect_existing_communities(spark, snapshots):
    def detect_communities(encounters: list[tuple]) -> list[tuple]:
        alerts = [
            alert(i, i, device_a=a, device_b=b) for i, (a, b) in enumerate(encounters)
        ]
        return collect_rows(play_communities(make_df(spark, schemas.ALERTS, alerts)))

    encounters = select(
        snapshots["sample"], "SELECT device_a, device_b FROM silver_alerts"
    )
    encounters += [("host", f"guest {i}") for i in range(40)]
    baseline = detect_communities(encounters)
    assert {row[2] for row in baseline if row[0].startswith(("host", "guest"))} == {41}
    assert set(baseline) <= set(
        detect_communities(
            encounters + [(f"left {n}", f"right {n}") for n in range(1000)]
        )
    )


def dbscan_by_brute_force(
    points: list[tuple], radius_m: float, min_points: int
) -> list[tuple]:
    neighbors = {
        a[0]: {
            b[0] for b in points if great_circle_distance_m(*a[1:], *b[1:]) < radius_m
        }
        for a in points
    }
    core_points = {
        point
        for point, neighbor_ids in neighbors.items()
        if len(neighbor_ids) >= min_points
    }
    components = find_connected_components(
        (point, neighbor)
        for point in core_points
        for neighbor in neighbors[point] & core_points
    )
    cluster_by_point = {
        point: cluster_id
        for component in components
        for cluster_id in [min(component)]
        for point in component
    }
    return [
        (
            point,
            point in core_points,
            min(
                map(cluster_by_point.get, neighbors[point] & core_points), default=None
            ),
        )
        for point in neighbors
    ]


def test_dense_clusters_match_brute_force_dbscan(spark):
    rng = random.Random(11)
    positions = [
        offset_coordinates(*town, rng.gauss(0, 110), rng.gauss(0, 110))
        for town in TOWNS
        for _ in range(220)
    ]
    positions += [
        offset_coordinates(10.0, 179.999, 0, 9.0 * step) for step in range(120)
    ]
    # Groups of coincident points, spaced just inside and just outside the clustering radius.
    positions += [
        offset_coordinates(20.0, 20.0, north_m, 0)
        for north_m in (0, 49.99, 100.0)
        for _ in range(10)
    ]
    points = [(-i, *position) for i, position in enumerate(positions)]
    clusters_df = dense_clusters(
        make_df(spark, "id LONG, latitude DOUBLE, longitude DOUBLE", points), 50.0, 10
    )
    assert_same_rows(clusters_df, dbscan_by_brute_force(points, 50.0, 10))


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_battle_zones_match_brute_force_dbscan(spark, snapshots, snapshot):
    valid_positions_sql = "SELECT id, latitude, longitude FROM silver_combats WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
    expected = dbscan_by_brute_force(
        select(snapshots[snapshot], valid_positions_sql), 50.0, 10
    )
    assert_same_rows(queries.battle_zones(spark, snapshots[snapshot]), expected)
