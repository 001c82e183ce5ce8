"""Exact nearest-polygon search as a chain of joins, for layers that are too large to broadcast.

Polygons are sorted along a Hilbert curve and packed into an R-tree with a fanout of 16, so nodes
stay balanced regardless of spatial skew. Each point traverses the tree with one join per level.
A node's bounding box gives a lower bound on its distance and one of its vertices an upper bound,
so each level is pruned to the few nodes that could contain the nearest polygon.
The cost per point is logarithmic in the layer size, and there is no distance cutoff.
"""

from pyspark.sql import DataFrame

from dwellmark.functions.geometry import (
    GRID_BITS,
    bounding_box,
    hilbert_index,
    ring_edges,
)
from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.joins import broadcast_if_small
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.polygon_distance import BOUNDARY_TOLERANCE, TIE_TOLERANCE
from dwellmark.storage.workspace import checkpoint

_NODE_FANOUT_BITS = 4
_BYTES_PER_BOX = 96
_BYTES_PER_EDGE = 48
_POINT_WINDOW = "OVER (PARTITION BY x, y)"


def search_nearest(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Return the nearest polygon's id, name and distance for distinct, finite points ``(x, y)``.

    See ``nearest_polygon`` for the schema of ``layer``. An empty layer returns no rows.
    """
    polygons = _index_polygons(layer)
    size_expr = (
        f"size(edges) * {_BYTES_PER_EDGE} + coalesce(octet_length(shape_name), 0)"
    )
    polygon_count, polygon_bytes = polygons.selectExpr(
        "count(*)", f"coalesce(sum({size_expr}), 0)"
    ).first()
    top_level = max((polygon_count - 1).bit_length() - 1, 0) // _NODE_FANOUT_BITS
    boxes = _build_bounding_boxes(polygons, top_level)

    last_top_node = max(polygon_count - 1, 0) >> (top_level * _NODE_FANOUT_BITS)
    frontier = points.selectExpr(
        "x",
        "y",
        "double('inf') AS reach",
        f"explode(sequence(0L, {last_top_node})) AS entry",
    )
    for level in range(top_level, -1, -1):
        join_key_expr = (
            "bundle"
            if level == top_level
            else f"shiftright(bundle, {_NODE_FANOUT_BITS})"
        )
        nodes = assign(boxes.filter(f"level = {level}"), entry=join_key_expr)
        level_bytes = (
            (polygon_count >> (level * _NODE_FANOUT_BITS)) + 1
        ) * _BYTES_PER_BOX
        frontier = _prune_candidates(
            frontier.join(broadcast_if_small(nodes, level_bytes), "entry")
        )
    outlines = polygons.selectExpr("number AS entry", "shape_id", "shape_name", "edges")
    outline_bytes = polygon_bytes + polygon_count * _BYTES_PER_BOX
    return _select_nearest_polygons(
        frontier.join(broadcast_if_small(outlines, outline_bytes), "entry")
    )


def _index_polygons(layer: DataFrame) -> DataFrame:
    """Number polygons in Hilbert order. Duplicate geometries keep only the lowest id, as it wins any tie."""
    deduplicated_df = layer.groupBy("rings").agg(
        *named_columns(shape="min(struct(shape_id, shape_name))")
    )
    geometries = deduplicated_df.select(
        "shape.*",
        *named_columns(
            edges=f"flatten(transform(rings, ring -> {ring_edges('ring')}))",
            **bounding_box("flatten(rings)"),
        ),
    )
    cell_x, cell_y = (
        f"least(greatest((min_{axis} + max_{axis}) / 720 + 0.5, 0), 1) * {2**GRID_BITS - 1}"
        for axis in "xy"
    )
    indexed_df = assign(geometries, place=hilbert_index(cell_x, cell_y))
    numbered_df = with_row_numbers(indexed_df, [], ["place", "shape_id", "edges"])
    return checkpoint(
        assign(numbered_df, number="position - 1").drop("place", "position")
    )


def _build_bounding_boxes(polygons: DataFrame, top_level: int) -> DataFrame:
    """Compute each node's bounding box and a representative vertex. Level 0 holds individual polygons."""
    polygon_levels = polygons.selectExpr(
        "*", f"explode(sequence(0, {top_level})) AS level"
    )
    by_node = polygon_levels.groupBy(
        "level",
        *named_columns(bundle=f"shiftright(number, level * {_NODE_FANOUT_BITS})"),
    )
    return checkpoint(
        by_node.agg(
            *named_columns(
                min_x="min(min_x)",
                max_x="max(max_x)",
                min_y="min(min_y)",
                max_y="max(max_y)",
                vertex_x="min_by(edges[0].x1, number)",
                vertex_y="min_by(edges[0].y1, number)",
            )
        )
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """For each point, drop nodes whose bounding box is farther than the nearest vertex seen so far."""
    bbox_dx, bbox_dy = (
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in "xy"
    )
    bounds = candidates.select(
        "x",
        "y",
        "reach",
        *named_columns(
            entry="bundle",
            at_least=_euclidean_distance(bbox_dx, bbox_dy),
            at_most=_euclidean_distance("x - vertex_x", "y - vertex_y"),
        ),
    )
    radius_expr = f"least(reach, min(at_most) {_POINT_WINDOW} * {literal(1 + TIE_TOLERANCE)} + {literal(2 * TIE_TOLERANCE)})"
    tightened_bounds = assign(bounds.filter("at_least <= reach"), reach=radius_expr)
    return tightened_bounds.filter("at_least <= reach").selectExpr(
        "x", "y", "reach", "entry"
    )


def _select_nearest_polygons(candidates: DataFrame) -> DataFrame:
    """Select each point's nearest candidate by edge distance, using even-odd ray casting for containment."""
    pair_columns = ["x", "y", "entry", "shape_id", "shape_name"]
    edges = candidates.selectExpr(*pair_columns, "inline(edges)")
    offsets = assign(edges, dx="x2 - x1", dy="y2 - y1", px="x - x1", py="y - y1")
    projection = (
        "least(greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0), 1)"
    )
    crossings = "count_if((y1 > y) != (y2 > y) AND px < py * try_divide(dx, dy))"
    boundary_distance = (
        f"min({_euclidean_distance('px - along * dx', 'py - along * dy')})"
    )
    is_on_boundary = f"{boundary_distance} <= {literal(BOUNDARY_TOLERANCE)} * greatest(abs(x), abs(y))"
    distances = (
        assign(offsets, along=projection)
        .groupBy(*pair_columns)
        .agg(
            *named_columns(
                distance=f"if({crossings} % 2 = 1 OR {is_on_boundary}, 0D, {boundary_distance})"
            )
        )
    )
    return (
        assign(distances, least=f"min(distance) {_POINT_WINDOW}")
        .filter(f"distance <= least + {literal(TIE_TOLERANCE)}")
        .groupBy("x", "y")
        .agg(
            *named_columns(
                shape="min(struct(shape_id, shape_name, distance AS shape_distance))"
            )
        )
        .selectExpr("x", "y", "shape.*")
    )


def _euclidean_distance(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
