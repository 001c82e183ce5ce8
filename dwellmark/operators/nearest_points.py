"""Exact k-nearest-neighbour search within groups, without comparing all pairs in a radius.

A fixed grid pairs each point with every nearby point, which scales quadratically with density. Instead,
each point's search radius is bounded using adjacent points on a Z-order curve, and the point then
probes at most nine cells of a grid sized to that radius. Only points in sparse areas have a large
radius, so few points probe a dense cell and the number of candidate pairs stays close to linear.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellmark.functions.geometry import z_order_index
from dwellmark.functions.sql import assign, named_columns
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    top_n_per_group,
)
from dwellmark.storage.workspace import checkpoint

# Cell width grows by a factor of four at each grid level.
_GRID_STEP_BITS = 2


def nearest_points(
    points_df: DataFrame, group_keys: Sequence[str], k: int, radius: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its group within ``radius``, excluding the point itself.

    ``points_df`` must have a unique ``id``, bigint ``x`` and ``y``, a ``payload`` and non-null group
    keys. The result has ``id``, a 1-based ``position``, ``other_id`` and ``other_payload``. Ties are
    broken by lowest ID.
    """
    location_keys = [*group_keys, "x", "y"]
    # Among points with identical coordinates, only the first k + 1 can be a nearest neighbour.
    candidates_df = checkpoint(top_n_per_group(points_df, location_keys, ["id"], k + 1))
    queries_df = _with_search_radius(candidates_df, group_keys, k, radius)
    pairs_df = _join_candidate_pairs(queries_df, candidates_df, group_keys, radius)
    nearest_df = top_n_per_group(pairs_df, ["id"], ["squared", "other_id"], k)
    columns = ["id", "position", "other_id", "other_payload"]
    overflow_df = _colocated_overflow_neighbours(
        points_df, candidates_df, location_keys, k
    )
    return nearest_df.selectExpr(*columns).union(overflow_df.selectExpr(*columns))


def _with_search_radius(
    points_df: DataFrame, group_keys: Sequence[str], k: int, radius: int
) -> DataFrame:
    """Add ``reach``, an upper bound on the squared distance to a point's nearest neighbours."""
    indexed_df = points_df.selectExpr(
        *group_keys, "id", "x", "y", f"{z_order_index('x', 'y')} AS place"
    )
    adjacent_expr = f"""collect_list(struct(x, y)) OVER (
        PARTITION BY {", ".join([SLICE_COLUMN, *group_keys])} ORDER BY place, id
        ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING)"""
    sq_distances_expr = (
        "sort_array(transform(beside, p -> pow(p.x - x, 2) + pow(p.y - y, 2)))"
    )
    windowed_df = assign(
        with_range_slices(indexed_df, [*group_keys, "place"]), beside=adjacent_expr
    )
    sq_radius_expr = f"bigint(least(get({sq_distances_expr}, {k}), {radius**2}))"
    return windowed_df.selectExpr(
        *group_keys, "id", "x", "y", f"{sq_radius_expr} AS reach"
    )


def _join_candidate_pairs(
    queries_df: DataFrame, points_df: DataFrame, group_keys: Sequence[str], radius: int
) -> DataFrame:
    """Join each query point to the other points within its search radius, using grid cells as the join key."""
    grid_levels = range(0, radius.bit_length() + _GRID_STEP_BITS, _GRID_STEP_BITS)
    when_clauses = " ".join(
        f"WHEN span <= {2**bits} THEN {bits}" for bits in grid_levels
    )
    probes_df = assign(
        assign(queries_df, span="ceil(sqrt(reach))"), grid=f"CASE {when_clauses} END"
    )
    for axis in "xy":
        cells_expr = f"sequence(shiftright({axis} - span, grid), shiftright({axis} + span, grid))"
        probes_df = probes_df.selectExpr("*", f"explode({cells_expr}) AS cell_{axis}")
    exploded_df = points_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, grid_levels))})) AS grid"
    )
    grid_index_df = exploded_df.select(
        *group_keys,
        "grid",
        *named_columns(
            cell_x="shiftright(x, grid)",
            cell_y="shiftright(y, grid)",
            other_id="id",
            other_x="x",
            other_y="y",
            other_payload="payload",
        ),
    )
    # Spark's size estimate ignores the explode above, so force a sort-merge join to prevent a broadcast.
    pairs_df = probes_df.join(
        grid_index_df.hint("merge"), [*group_keys, "grid", "cell_x", "cell_y"]
    )
    sq_distance_expr = "(x - other_x) * (x - other_x) + (y - other_y) * (y - other_y)"
    return assign(pairs_df, squared=sq_distance_expr).filter(
        "id != other_id AND squared <= reach"
    )


def _colocated_overflow_neighbours(
    df: DataFrame, candidates_df: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """For points beyond the first ``k + 1`` at a location, return its first ``k`` points as their neighbours."""
    first_points_expr = (
        "collect_list(struct(position, id AS other_id, payload AS other_payload))"
    )
    dense_locations_df = (
        candidates_df.groupBy(*keys)
        .agg(*named_columns(last_leader="max(id)", first_points=first_points_expr))
        .filter(f"size(first_points) > {k}")
    )
    overflow_df = df.join(materialize_lookup(dense_locations_df), list(keys)).filter(
        "id > last_leader"
    )
    return overflow_df.selectExpr("id", "inline(first_points)").filter(
        f"position <= {k}"
    )
