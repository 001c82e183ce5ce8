import math

import numpy as np
import pytest

from dwellmark.operators.nearest_points import nearest_points
from dwellmark.operators.nearest_polygon import locate_by_joins, build_polygon_locator
from dwellmark.queries.places import nearest_parcel
from dwellmark.sources import parcels
from dwellmark.sources.landing import Landing
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    source,
    table,
    collect_sorted_tuples,
)

LAYER_SCHEMA = "shape_id bigint, shape_name string, rings array<array<array<double>>>"
PARAMETRIZE_LOCATORS = pytest.mark.parametrize(
    "locate",
    [lambda df, layer_df: build_polygon_locator(layer_df)(df), locate_by_joins],
    ids=["broadcast", "joins"],
)


def make_box_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def locate_by_brute_force(points, shapes):
    """Return the nearest shape ID and distance for each point by checking every edge.

    The point-in-polygon test uses winding angles instead of ray casting.
    """
    z = np.array([complex(*point) for point in points])[:, None]
    shapes = sorted(shapes, key=lambda shape: shape[0])
    distances = []
    for _, _, rings in shapes:
        boundary_distance = np.full(len(z), np.inf)
        inside_ring = []
        for ring in rings:
            vertices = np.array([complex(*vertex) for vertex in ring])
            a, b = vertices[:-1] - z, vertices[1:] - z
            edge_fraction = np.clip(
                (-a * np.conj(b - a)).real / np.maximum(abs(b - a) ** 2, 1e-300), 0, 1
            )
            boundary_distance = np.minimum(
                boundary_distance, abs(a + edge_fraction * (b - a)).min(axis=1)
            )
            inside_ring.append(abs(np.angle(b * np.conj(a)).sum(axis=1)) > math.pi)
        distances.append(
            np.where(
                inside_ring[0] & (np.sum(inside_ring, axis=0) == 1),
                0,
                boundary_distance,
            )
        )
    min_distances = np.min(distances, axis=0)
    nearest_indices = (np.array(distances) <= min_distances + 1e-12).argmax(axis=0)
    return [
        (shapes[i][0], distance)
        for i, distance in zip(nearest_indices, min_distances.tolist(), strict=True)
    ]


@PARAMETRIZE_LOCATORS
def test_handles_boundaries_holes_multipolygons_and_invalid_coordinates(spark, locate):
    concave_ring = [[20, 0], [26, 0], [26, 0], [26, 6], [23, 1], [20, 6], [20, 0]]
    shapes = [
        (7, "frame", [make_box_ring(0, 0, 10, 10), make_box_ring(2, 2, 8, 8)]),
        (9, "enclave", [make_box_ring(4, 4, 6, 6)]),
        (3, "east", [make_box_ring(10, 0, 12, 10)]),
        (3, "east", [make_box_ring(40, 40, 41, 41)]),
        (5, None, [concave_ring]),
        (6, "copy", [concave_ring]),
    ]
    no_match = (None, None, None)
    cases = {
        "inside": (1, 1, 7, "frame", 0.0),
        "shared edge": (10, 5, 3, "east", 0.0),
        "within the tie of the edge": (10 - 5e-13, 5, 3, "east", 0.0),
        "in the hole": (2.5, 5, 7, "frame", 0.5),
        "tied in the hole": (3, 5, 7, "frame", 1.0),
        "enclave": (5, 5, 9, "enclave", 0.0),
        "island": (40.5, 40.5, 3, "east", 0.0),
        "far away": (44, 45, 3, "east", 5.0),
        "level with a vertex": (21, 1, 5, None, 0.0),
        "above the notch": (23, 10, 5, None, 5.0),
        "null": (None, 1, *no_match),
        "nan": (1, math.nan, *no_match),
        "infinite": (math.inf, 1, *no_match),
    }
    points_df = table(
        spark,
        "id string, longitude double, latitude double",
        [(k, *v[:2]) for k, v in cases.items()] * 2,
    )
    actual_df = locate(points_df, table(spark, LAYER_SCHEMA, shapes)).drop(
        "longitude", "latitude"
    )
    assert_rows_equal(
        actual_df, [(name, *case[2:]) for name, case in cases.items()] * 2
    )


@PARAMETRIZE_LOCATORS
def test_edge_points_are_inside_and_ties_report_distance_to_selected_polygon(
    spark, locate
):
    ring = np.array(
        [[2.1701234, 41.3801234], [2.1702345, 41.3801234], [2.1702345, 41.3802111]]
    )[[0, 1, 2, 0]]
    edge_points = [
        (ring[i] + (ring[i + 1] - ring[i]) * step / 100).tolist()
        for i in range(3)
        for step in range(100)
    ]
    shapes = [
        (1, None, [ring.tolist()]),
        (2, None, [make_box_ring(-1, 0, 0, 1)]),
        (3, None, [make_box_ring(0, 0, 1, 1)]),
    ]
    points_df = table(
        spark, "longitude double, latitude double", [*edge_points, (5e-13, 0.5)]
    )
    actual_df = (
        locate(points_df, table(spark, LAYER_SCHEMA, shapes))
        .select("shape_id", "shape_distance")
        .distinct()
    )
    assert_rows_equal(actual_df, [(1, 0.0), (2, 5e-13)], tolerance=0)


@PARAMETRIZE_LOCATORS
def test_empty_layer_preserves_input_rows(spark, locate):
    points_df = table(spark, "longitude double, latitude double", [(1, 2)])
    assert_rows_equal(
        locate(points_df, table(spark, LAYER_SCHEMA, [])), [(1, 2, None, None, None)]
    )


@PARAMETRIZE_LOCATORS
def test_locator_matches_brute_force_on_skewed_layer(spark, locate):
    rng = np.random.default_rng(3)
    centers = np.concatenate(
        [rng.normal(0, stddev, (200, 2)) for stddev in (0.001, 0.1, 30)]
    )
    shapes = []
    for shape_id, center in enumerate(centers):
        angles = np.sort(rng.uniform(0, 2 * math.pi, 7))
        radius = rng.uniform(0.02, 0.1) * np.abs(center).max()
        ring = (
            center + radius * np.column_stack([np.cos(angles), np.sin(angles)])
        ).tolist()
        shapes.append((shape_id, None, [ring + ring[:1]]))
    points = np.concatenate(
        [rng.normal(0, stddev, (300, 2)) for stddev in (0.001, 0.1, 30, 500)]
    ).tolist()
    actual_df = locate(
        table(spark, "longitude double, latitude double", points),
        table(spark, LAYER_SCHEMA, shapes),
    )
    expected = [
        (*point, *match)
        for point, match in zip(
            points, locate_by_brute_force(points, shapes), strict=True
        )
    ]
    assert_rows_equal(actual_df.drop("shape_name"), expected)


def test_small_layer_uses_single_udf_pass_without_shuffle(spark):
    locate = build_polygon_locator(
        table(spark, LAYER_SCHEMA, [(1, "only", [make_box_ring(0, 0, 1, 1)])])
    )
    points_df = spark.range(9).selectExpr("double(id) AS longitude", "0D AS latitude")
    plan = get_physical_plan(locate(points_df).filter("shape_name = 'only'"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_nearest_parcel_matches_brute_force(spark, rough_dir):
    landing = Landing(spark, rough_dir)
    listings_df = landing.read("listings").select(
        "property_code", "longitude", "latitude"
    )
    positions = list(
        {
            row
            for row in collect_sorted_tuples(listings_df)
            if None not in row and math.isfinite(sum(row))
        }
    )
    matches = locate_by_brute_force(
        [row[1:] for row in positions],
        collect_sorted_tuples(parcels.build_parcel_layer(landing.read("parcels"))),
    )
    expected = [
        (*row, parcel_id, distance == 0, distance)
        for row, (parcel_id, distance) in zip(positions, matches, strict=True)
    ]
    assert_rows_equal(nearest_parcel(spark, rough_dir), expected)


def test_invalid_parcels_yield_no_vertices_and_are_reported(spark):
    ring = [[500000.0, 0.0, 12.0]]
    cases = [
        (25831, [ring]),
        (4326, [[], [[2.5, 41.5]]]),
        (None, [ring]),
        (25839, [ring]),
        (4326, None),
    ]
    cases += [
        (4326, []),
        (4326, [ring, None]),
        (4326, [[[1.0]]]),
        (25830, [ring, [[math.nan, 1.0]]]),
    ]
    parcels_df = source(
        spark,
        "parcels",
        [{"parcel_id": i, "epsg": e, "rings": r} for i, (e, r) in enumerate(cases)],
    )
    assert_rows_equal(
        parcels.parcel_vertices(parcels_df), [(0, 0, 0, 3.0, 0.0), (1, 1, 0, 2.5, 41.5)]
    )
    reasons = [
        (2, "coordinate_system"),
        (3, "coordinate_system"),
        *((i, "rings") for i in range(4, 9)),
    ]
    assert_rows_equal(
        parcels.find_invalid_parcels(parcels_df).select("parcel_id", "reason"), reasons
    )


def test_nearest_points_matches_brute_force(spark, no_broadcasts):
    rng, radius = np.random.default_rng(5), 5000
    clusters = [rng.normal(0, stddev, (400, 2)) for stddev in (0, 3, 800, 40_000)]
    coords = np.concatenate(
        [*clusters, [[10**6, 0], [10**6 + 3000, 4000], [10**6, -5001]]]
    ).astype(np.int64)
    groups = np.concatenate([rng.integers(2, size=1600), [0, 0, 0]])
    ids = rng.permutation(len(coords))
    expected = []
    for point_id, point, group in zip(ids, coords, groups, strict=True):
        squared_distances = ((coords - point) ** 2).sum(axis=1)
        candidate_mask = (
            (groups == group) & (ids != point_id) & (squared_distances <= radius**2)
        )
        neighbors = sorted(
            zip(squared_distances[candidate_mask], ids[candidate_mask], strict=True)
        )[:5]
        expected += [
            (point_id, rank, neighbor_id, neighbor_id / 2)
            for rank, (_, neighbor_id) in enumerate(neighbors, start=1)
        ]
    rows = zip(ids, groups, *coords.T, ids / 2, strict=True)
    points_df = table(
        spark, "id bigint, g bigint, x bigint, y bigint, payload double", rows
    )
    assert_rows_equal(nearest_points(points_df, ["g"], 5, radius), expected)
