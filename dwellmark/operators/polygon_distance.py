"""Distances from a batch of points to a small set of polygons, computed inside a Spark task."""

from typing import NamedTuple

import numpy as np

# Distances that differ by no more than this are treated as equal.
TIE_TOLERANCE = 1e-12
# Point-on-boundary tolerance, relative to the coordinate magnitude. Set at the limit of double precision.
BOUNDARY_TOLERANCE = 2.0**-51
_PAIR_BATCH_SIZE = 2**15


class Outline(NamedTuple):
    """A polygon's edges as four rows ``x1, y1, x2, y2``, and its bounding box."""

    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_outline(rings: list[list[list[float]]]) -> Outline:
    """Convert a polygon's rings to the edges and bounding box used by ``nearest_outline``."""
    ring_vertices = [
        np.array([vertex[:2] for vertex in ring]) for ring in rings if ring
    ]
    edges = np.vstack(
        [np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in ring_vertices]
    )
    return Outline(edges.T.copy(), edges[:, :2].min(axis=0), edges[:, :2].max(axis=0))


def nearest_outline(
    outlines: list[Outline], x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest outline's index and distance for each finite point. Ties go to the lowest index."""
    unique_points, inverse_idx = np.unique(x + 1j * y, return_inverse=True)
    x = unique_points.real.copy()
    y = unique_points.imag.copy()
    with np.errstate(all="ignore"):
        nearest_idx, distance = _search_within_radius(
            outlines, x, y, reach=np.zeros(len(x))
        )
        outside_idx = np.flatnonzero(distance > 0)
        x, y = x[outside_idx], y[outside_idx]
        radius = np.full(len(x), np.inf)
        for outline in outlines:
            radius = np.minimum(
                radius,
                _euclidean_norm(x - outline.edges[0, 0], y - outline.edges[1, 0]),
            )
        nearest_idx[outside_idx], distance[outside_idx] = _search_within_radius(
            outlines, x, y, radius
        )
    return nearest_idx[inverse_idx], distance[inverse_idx]


def _search_within_radius(
    outlines: list[Outline], x: np.ndarray, y: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's nearest outline among those with a bounding box within its search radius ``reach``."""
    min_distance = np.full(len(x), np.inf)
    padded_radius = reach * (1 + TIE_TOLERANCE) + 2 * TIE_TOLERANCE
    candidates = []
    for index, (edges, bbox_min, bbox_max) in enumerate(outlines):
        bbox_distance = _euclidean_norm(
            x - x.clip(bbox_min[0], bbox_max[0]), y - y.clip(bbox_min[1], bbox_max[1])
        )
        nearby_idx = np.flatnonzero(bbox_distance <= padded_radius)
        batch_size = max(1, _PAIR_BATCH_SIZE // edges.shape[1])
        for start in range(0, len(nearby_idx), batch_size):
            batch_idx = nearby_idx[start : start + batch_size]
            distance = _distance_to_polygon(
                edges, x[batch_idx, None], y[batch_idx, None]
            )
            min_distance[batch_idx] = np.minimum(min_distance[batch_idx], distance)
            candidates.append((index, batch_idx, distance))
    nearest_idx = np.zeros(len(x), dtype=np.int64)
    nearest_distance = min_distance.copy()
    for index, batch_idx, distance in reversed(candidates):
        is_tied = distance <= min_distance[batch_idx] + TIE_TOLERANCE
        nearest_idx[batch_idx[is_tied]], nearest_distance[batch_idx[is_tied]] = (
            index,
            distance[is_tied],
        )
    return nearest_idx, nearest_distance


def _distance_to_polygon(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the distance to the nearest edge, or zero on the boundary or inside (even-odd ray casting)."""
    x1, y1, x2, y2 = edges
    dx, dy, px, py = x2 - x1, y2 - y1, x - x1, y - y1
    crossings = ((y1 > y) != (y2 > y)) & (px < py * (dx / dy))
    is_outside = crossings.sum(axis=1) % 2 == 0
    px, py = px[is_outside], py[is_outside]
    projection = np.nan_to_num((px * dx + py * dy) / (dx * dx + dy * dy)).clip(0, 1)
    distance = np.zeros(len(x))
    distance[is_outside] = _euclidean_norm(
        px - projection * dx, py - projection * dy
    ).min(axis=1)
    return np.where(
        distance <= BOUNDARY_TOLERANCE * np.maximum(abs(x), abs(y))[:, 0], 0, distance
    )


def _euclidean_norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)
