"""Tests for grid-based spatial joins and connected components against brute-force references."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from lotwise.analytics import places
from lotwise.operators import spatial
from lotwise.operators.components import with_component
from tests.support import assert_rows, make_df, time

SLOT = time("2019-12-25 03:00")


def generate_sites(seed, count, prefix):
    """Generate grid-aligned, densely clustered and sparse sites, plus two extreme outliers."""
    rng = Random(seed)
    samplers = [
        lambda: (rng.randrange(-6, 6) * 300.0, rng.randrange(-6, 6) * 180.0),
        lambda: (rng.gauss(200, 0.5), rng.gauss(-200, 0.5)),
        lambda: (rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)),
    ]
    positions = [
        *(rng.choice(samplers)() for _ in range(count)),
        (5e6, 1.0),
        (-1e19 * seed, 1e19),
    ]
    return [(f"{prefix}{index}", *position) for index, position in enumerate(positions)]


def distance(a, b):
    delta_north, delta_east = a[1] - b[1], a[2] - b[2]
    return math.sqrt(delta_north * delta_north + delta_east * delta_east)


def find_reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_sites(spark, id_column, rows):
    return make_df(spark, f"{id_column} string, north double, east double", rows)


@pytest.mark.parametrize("stations", [0, 120])
def test_knn_join_matches_brute_force(spark, stations):
    origins = generate_sites(1, 150, "c")
    targets = generate_sites(2, stations, "s")
    result_df = spatial.knn_join(
        make_sites(spark, "c", origins), make_sites(spark, "s", targets), "s", 3
    )
    expected = [
        (origin[0], rank, *neighbour)
        for origin in origins
        for rank, neighbour in enumerate(
            sorted((distance(origin, t), t[0]) for t in targets)[:3], 1
        )
    ]
    assert_rows(result_df.select("c", "place", "distance_m", "s"), expected)


def test_knn_search_between_distant_regions_avoids_all_pairs_comparison(spark):
    rng = Random(1)
    origins, targets = (
        [
            ("x", rng.uniform(0, 2e4), east_offset + rng.uniform(0, 2e4))
            for _ in range(2000)
        ]
        for east_offset in (0, 7e4)
    )
    origins_df = make_sites(spark, "c", origins).drop("c")
    assert (
        spatial.find_knn_candidates(
            origins_df, make_sites(spark, "s", targets), 3
        ).count()
        <= 2000 * 100
    )


def test_radius_join_matches_brute_force(spark):
    origins = generate_sites(3, 150, "c")
    targets = generate_sites(4, 150, "s")
    result_df = spatial.radius_join(
        make_sites(spark, "c", origins), make_sites(spark, "s", targets), 300
    )
    expected = [(a[0], b[0]) for a in origins for b in targets if distance(a, b) <= 300]
    assert_rows(result_df.select("c", "s"), expected)


def test_parking_zones_match_brute_force(spark):
    carparks = generate_sites(5, 400, "c")
    edges = [
        (a[0], b[0])
        for a in carparks
        for b in carparks
        if a != b and distance(a, b) <= 300
    ]
    zones = find_reference_components(
        [carpark_id for carpark_id, *_ in carparks], edges
    )
    register_rows = [
        (carpark_id, None, north, east, SLOT) for carpark_id, north, east in carparks
    ]
    assert_rows(
        places.cluster_parking_zones(make_df(spark, "staged_carparks", register_rows)),
        [
            (c, min(zone), len(zone), sum(a == c for a, _ in edges))
            for c, zone in zones.items()
        ],
    )


def test_clustering_dense_carparks_avoids_all_pairs_comparison(spark):
    size = 100_000
    register_df = spark.range(size).selectExpr(
        "string(id) AS carpark_id",
        "id / 1000 - 50 AS carpark_latitude",
        "double(id % 100 - 50) AS carpark_longitude",
        f"TIMESTAMP_NTZ'{SLOT}' AS slot",
    )
    zones_df = (
        places.cluster_parking_zones(register_df)
        .groupBy("zone_id", "zone_size", "neighbours")
        .count()
    )
    assert_rows(zones_df, [("0", size, size - 1, size)])


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1000, 1050)),
        (2000, 2000),
    ]
    nodes = [*range(300), *range(1000, 1050), 2000, 3000]
    labelled_df = with_component(
        make_df(spark, "id bigint", [(node,) for node in nodes]),
        "id",
        make_df(spark, "a bigint, b bigint", edges),
    )
    nodes_by_component = defaultdict(set)
    for node, component in labelled_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        find_reference_components(nodes, edges).values()
    )
