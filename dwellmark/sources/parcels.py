"""Land parcels: a large polygon layer in which each row declares its own coordinate system."""

from pyspark.sql import DataFrame

from dwellmark.functions.geometry import are_valid_rings
from dwellmark.functions.projection import is_supported_epsg, to_degrees
from dwellmark.functions.sql import assign, named_columns, evaluate_once

_REJECTION_REASON = f"""CASE
    WHEN NOT {is_supported_epsg("epsg")} THEN 'coordinate_system'
    WHEN NOT {are_valid_rings("rings")} THEN 'rings'
END"""


def build_parcel_layer(parcels: DataFrame) -> DataFrame:
    """Build a ``nearest_polygon`` layer from the valid parcels, reprojected to degrees."""
    rings = evaluate_once(f"transform(rings, ring -> {to_degrees('ring', 'epsg')})")
    valid_parcels = parcels.filter(f"{_REJECTION_REASON} IS NULL")
    return valid_parcels.select(
        *named_columns(shape_id="parcel_id", shape_name="nom", rings=rings)
    )


def parcel_vertices(parcels: DataFrame) -> DataFrame:
    """Explode the valid parcels into one row per vertex, with longitude and latitude."""
    rings = build_parcel_layer(parcels).selectExpr(
        "shape_id", "posexplode(rings) AS (ring_no, ring)"
    )
    vertices = rings.selectExpr(
        "shape_id", "ring_no", "posexplode(ring) AS (vertex_no, p)"
    )
    return vertices.selectExpr(
        "shape_id AS parcel_id",
        "ring_no",
        "vertex_no",
        "p[0] AS longitude",
        "p[1] AS latitude",
    )


def find_invalid_parcels(parcels: DataFrame) -> DataFrame:
    """Return the parcels with an unsupported coordinate system or invalid rings, with the reason."""
    return assign(parcels, reason=_REJECTION_REASON).filter("reason IS NOT NULL")
