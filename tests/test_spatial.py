"""Tests proximity search and connected components against brute force on dense synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.proximity import assign_proximity_tiles, nearest_locations
from skyledger.spatial.places import location_clusters
from tests.support import make_locations_df, collect_sorted_rows


def places(seed: int) -> list[tuple[float, float]]:
    """Generate spatially skewed (latitude, longitude) pairs.

    About a third form one dense cluster. The rest include clusters on the antimeridian
    and at the North Pole, plus scattered outliers.
    """
    rng = random.Random(seed)

    def generate_cluster(latitude, longitude, stddev, count):
        return [
            (
                min(rng.gauss(latitude, stddev), 89.9999),
                (rng.gauss(longitude, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    outliers = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    dense_cluster = generate_cluster(50, 4, 0.001, 250)
    nearby_cluster = generate_cluster(50.049, 4, 0.001, 100)
    boundary_clusters = generate_cluster(-10, 180, 0.2, 200) + generate_cluster(
        89.9, 0, 0.04, 60
    )
    return (
        dense_cluster
        + nearby_cluster
        + boundary_clusters
        + outliers
        + [dense_cluster[0]] * 80
    )


def haversine_km(origins, destinations) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(origins).T[:, :, None],
        np.radians(destinations).T[:, None],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))


def find_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_finds_nearest(spark, count: int, within_km: float) -> None:
    targets = places(1)
    query_positions = sorted(set(places(2) + targets[:5]))
    expected = sorted(
        (*position, rank_no, int(index) + 1)
        for position, distances in zip(
            query_positions, haversine_km(query_positions, targets), strict=True
        )
        for rank_no, index in enumerate(np.argsort(distances, kind="stable")[:count], 1)
        if distances[index] <= within_km
    )

    positions_df = make_locations_df(spark, query_positions)
    locations_df = make_locations_df(spark, targets)
    nearest_df = nearest_locations(positions_df, locations_df, count, within_km)

    assert (
        collect_sorted_rows(
            nearest_df, "latitude", "longitude", "rank_no", "location_id"
        )
        == expected
    )


@pytest.mark.parametrize(("count", "within_km"), [(1, float("inf")), (5, 25.0)])
def test_nearest_locations_match_brute_force(spark, count, within_km):
    assert_finds_nearest(spark, count, within_km)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_nearest_locations_match_brute_force_without_broadcast(spark):
    assert_finds_nearest(spark, 3, 50.0)


def test_tiling_joins_each_nearby_pair_once_and_bounds_tile_size(spark):
    positions = places(3)
    nearby_pairs = np.argwhere(haversine_km(positions, positions) <= 5) + 1

    members_df, probes_df = assign_proximity_tiles(
        make_locations_df(spark, positions), 5.0
    )
    members_df = members_df.select("tile", members_df.location_id.alias("member"))
    pair_counts = Counter(
        collect_sorted_rows(probes_df.join(members_df, "tile"), "location_id", "member")
    )

    assert {pair_counts[a, b] for a, b in nearby_pairs.tolist()} == {1}
    assert max(collect_sorted_rows(members_df.groupBy("tile").count(), "count")) < (
        128,
    )


def test_clusters_match_brute_force(spark):
    positions = places(4)
    expected_labels = find_connected_components(
        (np.argwhere(haversine_km(positions, positions) <= 5) + 1).tolist()
    )
    cluster_sizes = Counter(expected_labels.values())

    clusters_df = location_clusters(
        make_locations_df(spark, [*positions, (None, 1.0), (91.0, 0.0)])
    )

    assert collect_sorted_rows(clusters_df) == sorted(
        (node, label, cluster_sizes[label]) for node, label in expected_labels.items()
    )


@pytest.mark.parametrize("batch_edges", [20, 500_000])
def test_chain_and_star_components_are_merged_across_tasks_and_batches(
    spark, batch_edges
):
    chain = random.Random(5).sample(range(-(2**61), 2**61), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((0, n) for n in range(1, 300)),
        (500, 500),
        (600, 601),
    ]

    edges_df = spark.createDataFrame(edges, "source long, target long")
    actual_labels = dict(
        collect_sorted_rows(connected_components(edges_df, batch_edges))
    )

    expected_labels = find_connected_components(edges)
    assert actual_labels.keys() == expected_labels.keys()
    assert (
        len({(actual_labels[n], expected_labels[n]) for n in expected_labels})
        == len(set(actual_labels.values()))
        == 4
    )
