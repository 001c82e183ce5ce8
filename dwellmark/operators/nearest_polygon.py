"""Match each point to its containing polygon, falling back to the nearest one.

A *layer* has one row per polygon: ``shape_id``, ``shape_name`` and ``rings`` in degrees. The parts
of a multipolygon share an id. Distances are planar and are zero inside a polygon or on its boundary;
holes count as outside. Distances within ``TIE_TOLERANCE`` of the minimum are ties, broken by lowest id.

A *locator* adds ``shape_id``, ``shape_name`` and ``shape_distance`` to a DataFrame with ``longitude``
and ``latitude``. The added columns are null if the coordinates are not finite or the layer is empty.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, inline

from dwellmark.functions.missing import are_finite
from dwellmark.functions.sql import assign, quote
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.polygon_distance import nearest_outline, build_outline
from dwellmark.operators.polygon_search import search_nearest

Locator = Callable[[DataFrame], DataFrame]

SHAPE_COLUMNS = ("shape_id", "shape_name", "shape_distance")
MAX_BROADCAST_POLYGONS = 2_000
MAX_BROADCAST_POSITIONS = 500_000


def build_polygon_locator(layer: DataFrame) -> Locator:
    """Build a locator, choosing the strategy based on the size of the layer.

    A small layer is broadcast to every task to avoid shuffling the points. A large layer is
    searched with distributed joins.
    """
    polygon_count, vertex_count = layer.selectExpr(
        "count(*)", "sum(size(flatten(rings)))"
    ).first()
    if not polygon_count:
        return _null_locator
    if (
        polygon_count <= MAX_BROADCAST_POLYGONS
        and vertex_count <= MAX_BROADCAST_POSITIONS
    ):
        return _build_broadcast_locator(layer.collect())
    return partial(locate_by_joins, layer=layer)


def locate_by_joins(rows: DataFrame, layer: DataFrame) -> DataFrame:
    """Match rows to polygons in a layer of any size. Coordinates are deduplicated before the search."""
    valid_df = rows.filter(are_finite("longitude", "latitude"))
    points = valid_df.selectExpr("longitude AS x", "latitude AS y").distinct()
    matches = search_nearest(points, layer).withColumnsRenamed(
        {"x": "longitude", "y": "latitude"}
    )
    joined_df = rows.join(
        materialize_lookup(matches), ["longitude", "latitude"], "left"
    )
    return joined_df.selectExpr(*map(quote, rows.columns), *SHAPE_COLUMNS)


def _null_locator(rows: DataFrame) -> DataFrame:
    return assign(
        rows,
        shape_id="bigint(NULL)",
        shape_name="string(NULL)",
        shape_distance="double(NULL)",
    )


def _build_broadcast_locator(polygons: list[Row]) -> Locator:
    polygons = sorted(polygons, key=lambda polygon: polygon.shape_id)
    outlines = [build_outline(polygon.rings) for polygon in polygons]
    ids = pa.array([polygon.shape_id for polygon in polygons], pa.int64())
    names = pa.array([polygon.shape_name for polygon in polygons], pa.string())

    @arrow_udf("shape_id bigint, shape_name string, shape_distance double")
    def nearest_polygon(longitude: pa.Array, latitude: pa.Array) -> pa.Array:
        x, y = (
            values.to_numpy(zero_copy_only=False) for values in (longitude, latitude)
        )
        is_finite = np.isfinite(x) & np.isfinite(y)
        nearest_idx = np.zeros(len(x), dtype=np.int64)
        distance = np.zeros(len(x))
        nearest_idx[is_finite], distance[is_finite] = nearest_outline(
            outlines, x[is_finite], y[is_finite]
        )
        fields = [ids.take(nearest_idx), names.take(nearest_idx), pa.array(distance)]
        return pa.StructArray.from_arrays(
            fields, SHAPE_COLUMNS, mask=pa.array(~is_finite)
        )

    # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
    match_columns = inline(array(nearest_polygon("longitude", "latitude")))
    return lambda rows: rows.select("*", match_columns)
