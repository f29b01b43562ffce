"""Tests for nearest neighbour search and graph algorithms, using brute force as the reference."""

import random

import numpy as np
import pytest

from gustline.models.bias import TOLERANCE_F, estimate_thermometer_bias
from gustline.operators.components import connected_components
from gustline.operators.neighbours import nearest_neighbours, find_neighbour_candidates
from gustline.schema import BIGINT, DOUBLE, STATIONS, STRING, build_schema
from tests.support import make_dataframe, rows


def register(spark, points):
    records = [
        {"station_id": f"{i:05d}", "latitude": latitude, "longitude": longitude}
        for i, (latitude, longitude) in enumerate(points)
    ]
    return make_dataframe(spark, records, STATIONS)


def generate_clustered_points(rng, latitude, longitude, stddev_deg, count):
    return [
        (rng.gauss(latitude, stddev_deg), rng.gauss(longitude, stddev_deg))
        for _ in range(count)
    ]


def brute_force_neighbours(points, k, radius_km):
    latitudes, longitudes = np.array(points).T
    valid_indices = np.flatnonzero((abs(latitudes) <= 90) & (abs(longitudes) <= 180))
    pairs = []
    for i in valid_indices:
        lat_term = np.sin(np.radians(latitudes - latitudes[i]) / 2) ** 2
        lon_term = np.sin(np.radians(longitudes - longitudes[i]) / 2) ** 2
        cosines = np.cos(np.radians(latitudes[i])) * np.cos(np.radians(latitudes))
        distances_km = (
            2 * 6371 * np.arcsin(np.sqrt(np.clip(lat_term + cosines * lon_term, 0, 1)))
        )
        nearest = sorted((distances_km[j], j) for j in valid_indices if j != i)[:k]
        pairs += [
            (f"{i:05d}", f"{j:05d}") for distance, j in nearest if distance <= radius_km
        ]
    return sorted(pairs)


@pytest.mark.parametrize("k, radius_km", [(5, 25.0), (2, 3.0)])
def test_neighbours_match_brute_force_across_densities_and_locations(
    spark, k, radius_km
):
    rng = random.Random(k)
    stddevs = (1, 0.1, 1e-3, 1e-7)
    points = [
        point
        for stddev in stddevs
        for point in generate_clustered_points(rng, 45, -122, stddev, 120)
    ]
    points += (
        [(0.0, 0.0)] * 40
        + generate_clustered_points(rng, 0, 0, 0.1, 30)
        + [(-122.0, 45.0)]
    )
    points += [(90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(40)]
    points += generate_clustered_points(
        rng, 10, 180, 0.1, 40
    ) + generate_clustered_points(rng, 10, -180, 0.1, 40)
    rng.shuffle(points)
    result_df = nearest_neighbours(register(spark, points), k, radius_km)
    assert rows(result_df, "station_id", "neighbour_id") == brute_force_neighbours(
        points, k, radius_km
    )


def test_dense_cluster_avoids_quadratic_candidate_pairs(spark):
    points = (
        generate_clustered_points(random.Random(0), 45, -122, 0.01, 6000)
        + [(45.0, -122.0)] * 3000
    )
    assert find_neighbour_candidates(register(spark, points)).count() < 100 * len(
        points
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(3000), 3000)
    chain_edges = list(zip(nodes[:1000], nodes[1:1001]))
    hub_edges = [(nodes[1001], dst) for dst in nodes[1002:2000]]
    random_edges = [tuple(rng.choices(nodes[2000:], k=2)) for _ in range(500)]
    edges = (
        chain_edges
        + hub_edges
        + random_edges
        + chain_edges[:5]
        + [(nodes[0], nodes[0])]
    )

    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low

    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=BIGINT, b=BIGINT)
    )
    assert rows(connected_components(edges_df, "a", "b"), "node", "root") == [
        (node, find_root(node)) for node in sorted(nodes) if find_root(node) != node
    ]


def test_biases_match_least_squares_solution_on_chains_and_hubs(spark):
    rng = random.Random(0)
    chain_edges = [(i, i + 1, 3.0) for i in range(99)]
    hub_edges = [
        (hub, spoke, rng.gauss(2, 5))
        for hub in range(100, 105)
        for spoke in range(105, 400)
    ]
    edges = chain_edges + hub_edges

    incidence = np.zeros((len(edges), 400))
    for row, (src, dst, _) in zip(incidence, edges):
        row[[src, dst]] = 1, -1
    offsets = np.array([offset for *_, offset in edges])
    expected = np.linalg.solve(
        incidence.T @ incidence + np.eye(400), incidence.T @ offsets
    )

    schema = build_schema(station_id=STRING, neighbour_id=STRING, offset_f=DOUBLE)
    records = [
        dict(zip(schema.names, (f"{a:03d}", f"{b:03d}", offset)))
        for a, b, offset in edges
    ]
    _, n_links, biases = zip(
        *rows(estimate_thermometer_bias(make_dataframe(spark, records, schema)))
    )
    assert list(n_links) == list(abs(incidence).sum(axis=0))
    assert abs(biases - expected).max() <= TOLERANCE_F
