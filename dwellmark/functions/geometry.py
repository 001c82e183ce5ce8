"""Planar geometry over nested arrays.

A position is ``[x, y]``, a ring is an array of positions, and a polygon is an array of rings with
the exterior ring first.
"""

from dwellmark.functions.missing import are_finite

GRID_BITS = 31
_POLYGON_TYPE = "array<array<array<double>>>"


def parse_geojson_polygons(geometry: str) -> str:
    """Parse a GeoJSON Polygon or MultiPolygon into an array of polygons. Return null for any other input."""
    return f"""CASE get_json_object({geometry}, '$.type')
        WHEN 'Polygon' THEN array(from_json({geometry}, 'coordinates {_POLYGON_TYPE}').coordinates)
        WHEN 'MultiPolygon' THEN from_json({geometry}, 'coordinates array<{_POLYGON_TYPE}>').coordinates
    END"""


def are_valid_rings(rings: str) -> str:
    """Check that the rings contain at least one position and every position has finite x and y coordinates."""
    is_finite = are_finite("get(p, 0)", "get(p, 1)")
    positions = f"flatten({rings})"
    return f"coalesce(size({positions}) > 0 AND forall({positions}, p -> {is_finite}), false)"


def bounding_box(positions: str) -> dict[str, str]:
    """Return the ``min_x``, ``max_x``, ``min_y`` and ``max_y`` expressions for an array of positions."""
    return {
        f"{bound}_{axis}": f"array_{bound}(transform({positions}, p -> p[{index}]))"
        for index, axis in enumerate("xy")
        for bound in ("min", "max")
    }


def ring_edges(ring: str) -> str:
    """Return a ring's edges as ``(x1, y1, x2, y2)`` structs. The last edge closes the ring if it is open."""
    next_vertex = f"{ring}[(i + 1) % size({ring})]"
    edge = f"struct(p[0] AS x1, p[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2)"
    return f"transform({ring}, (p, i) -> {edge})"


def ring_area(ring: str) -> str:
    """Compute the unsigned area with the trapezoid formula, taking y relative to the first vertex for precision."""
    trapezoid = f"(e.x2 - e.x1) * ((e.y1 - {ring}[0][1]) + (e.y2 - {ring}[0][1])) / 2"
    return f"abs(aggregate({ring_edges(ring)}, 0D, (area, e) -> area + {trapezoid}))"


def polygon_area(rings: str) -> str:
    """Compute the area of the exterior ring minus the area of its holes."""
    signed_areas = (
        f"transform({rings}, (ring, n) -> if(n = 0, 1, -1) * {ring_area('ring')})"
    )
    return f"aggregate({signed_areas}, 0D, (total, part) -> total + part)"


def hilbert_index(x: str, y: str) -> str:
    """Compute the Hilbert curve index of a cell in a grid with ``GRID_BITS``-bit coordinates.

    Sorting by it preserves spatial locality, and every quadtree cell maps to a contiguous index range.
    """
    return f"""aggregate(
        sequence({GRID_BITS - 1}, 0),
        struct(bigint({x}) AS x, bigint({y}) AS y, 0L AS place),
        (s, bit) -> CASE
            WHEN getbit(s.y, bit) = 1
                THEN struct(s.x AS x, s.y AS y, s.place * 4 + 1 + getbit(s.x, bit) AS place)
            WHEN getbit(s.x, bit) = 1 THEN struct(~s.y AS x, ~s.x AS y, s.place * 4 + 3 AS place)
            ELSE struct(s.y AS x, s.x AS y, s.place * 4 AS place)
        END,
        s -> s.place)"""


def z_order_index(x: str, y: str) -> str:
    """Compute the Z-order index, which is much cheaper than ``hilbert_index`` but jumps between quadtree cells.

    Parsing a coordinate's binary digits as base 4 inserts a zero between bits so they can be interleaved.
    """
    dilated_x, dilated_y = (
        f"bigint(conv(bin({coord} & {2**GRID_BITS - 1}), 4, 10))" for coord in (x, y)
    )
    return f"({dilated_x} * 2 + {dilated_y})"
