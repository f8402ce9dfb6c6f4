"""Tests for connected components and proximity searches against brute-force references."""

import math
import random
from itertools import combinations, pairwise

import pytest

from propstar.operators.components import connected_components
from propstar.operators.proximity import nearest, proximity_links
from tests.support import assert_rows, logged_events, rows, settings, create_df

POINTS_SCHEMA = "id STRING, kind INT, latitude DOUBLE, longitude DOUBLE"


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component, omitting nodes that map to themselves."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def haversine_metres(a, b) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:], *b[2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return math.floor(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
        + 0.5
    )


def generate_clustered_points(seed: int, clusters) -> list[tuple]:
    """Generate random points for clusters given as (count, latitude, longitude, spread in degrees)."""
    rng = random.Random(seed)
    coordinates = [
        (
            min(lat + rng.uniform(-spread, spread), 90.0),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for count, lat, lon, spread in clusters
        for _ in range(count)
    ]
    rng.shuffle(coordinates)
    return [
        (str(point_id), rng.choice((1, 1, 1, 2)), *lat_lon)
        for point_id, lat_lon in enumerate(coordinates)
    ]


def brute_force_nearest(origins, targets, k, max_metres):
    for origin in origins:
        candidates = sorted(
            (haversine_metres(origin, target), target[0])
            for target in targets
            if target[1] == origin[1] and target is not origin
        )
        for rank, (distance, target_id) in enumerate(candidates[:k], start=1):
            if distance <= max_metres:
                yield origin[0], target_id, distance, rank


def test_components_handle_long_chains_and_hubs_across_tasks(spark, as_if_large):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(400), 400)))
    hub_edges = [(2_000, spoke) for spoke in range(1_000, 1_300)]
    sparse_edges = [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ]
    edges = [*chain_edges, *hub_edges, *hub_edges, *sparse_edges, (5_000, 5_000)]
    components_df = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", [*edges, (None, 1)]), edges_per_chunk=20
    )
    assert_rows(components_df, find_connected_components(edges).items())


def test_components_order_string_ids_by_code_point(spark):
    edges = [("é", "z"), ("z", "Z"), ("10", "9"), ("\U0001f3e0", "\N{FULLWIDTH TILDE}")]
    assert_rows(
        connected_components(create_df(spark, "a STRING, b STRING", edges)),
        find_connected_components(edges).items(),
    )


def test_nearest_self_join_is_exact_when_cells_are_split(spark):
    dense_cluster = (400, 17.4, 78.5, 0.004)
    colocated_cluster = (60, 17.4, 78.5, 0)
    date_line_cluster = (80, 5, 180, 0.002)
    polar_cluster = (40, 90, 0, 0.001)
    points = generate_clustered_points(
        1,
        [
            dense_cluster,
            colocated_cluster,
            date_line_cluster,
            polar_cluster,
            (60, 17.4, 78.5, 0.03),
        ],
    )
    points_df = create_df(spark, POINTS_SCHEMA, points)
    nearest_df = nearest(
        points_df, points_df, "kind", 5, 500, exclude_self=True, budget=0
    )
    assert_rows(nearest_df, brute_force_nearest(points, points, 5, 500))


def test_nearest_breaks_rounded_distance_ties_by_id_in_dense_clusters(spark):
    origins = generate_clustered_points(2, [(150, 17.40005, 78.5, 1e-5)])
    targets = generate_clustered_points(3, [(250, 17.4, 78.5, 4e-6)])
    nearest_df = nearest(
        create_df(spark, POINTS_SCHEMA, origins),
        create_df(spark, POINTS_SCHEMA, targets),
        "kind",
        2,
        6,
        budget=0,
    )
    assert_rows(nearest_df, brute_force_nearest(origins, targets, 2, 6))


@pytest.mark.parametrize(
    ("spread", "within_one_table"), [(0, True), (0, False), (1e-5, False)]
)
def test_nearest_distributes_skewed_origins_across_tasks(
    spark, as_if_large, tmp_path, spread, within_one_table
):
    hotspot_size = 20_000
    origins_df = spark.range(3 * hotspot_size, numPartitions=16).selectExpr(
        "string(id)",
        "1 AS kind",
        f"if(id % 3 = 0, 16 + id * {spread / hotspot_size}, 17 + id DIV 250 / 1e3) AS latitude",
        "if(id % 3 = 0, 78, 78 + id % 250 / 1e3) AS longitude",
    )
    targets_df = (
        origins_df if within_one_table else origins_df.filter("id = 0 OR id % 30 = 1")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }
    with settings(spark, skew_join_conf), logged_events(
        spark, tmp_path / "events"
    ) as events:
        nearest_df = nearest(
            origins_df, targets_df, "kind", 1, 20, exclude_self=within_one_table
        )
        assert (
            nearest_df.filter("target_id = 0").count()
            == hotspot_size - within_one_table
        )
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    assert (
        0
        < max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < hotspot_size / 2
    )


def test_proximity_links_match_all_pairs_connectivity_with_fewer_edges(spark):
    # A line of dense clusters, with some just inside the next cluster's link radius and some just outside it.
    dense_clusters = [
        (120, lat, 78.5, 1e-4) for lat in (17.4, 17.40197, 17.40398, 17.4045)
    ]
    points = generate_clustered_points(
        4, [*dense_clusters, (200, 17.5, 78.5, 0.015), (30, -3, 180, 0.002)]
    )
    edges = set(
        rows(
            proximity_links(
                create_df(spark, POINTS_SCHEMA, points), "kind", 200, budget=0
            )
        )
    )
    all_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and haversine_metres(a, b) <= 200
    ]
    assert find_connected_components(edges) == find_connected_components(all_pairs)
    assert len(edges) < 2 * len(points) < len(all_pairs) / 10
