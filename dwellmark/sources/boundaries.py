"""The administrative boundary layer: districts, neighbourhoods and census sections."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.geometry import (
    are_valid_rings,
    bounding_box,
    parse_geojson_polygons,
    polygon_area,
)
from dwellmark.functions.projection import WGS84_EPSG, is_supported_epsg, to_degrees
from dwellmark.functions.sql import assign, literal, named_columns, evaluate_once

# Administrative unit type codes used by the layer.
NEIGHBORHOOD = "BARRI"
CENSUS_SECTION = "SEC_CENS"

# Round reprojected coordinates to about a millimetre so that vertices match positions supplied in degrees.
DEGREE_DECIMALS = 8

_COLLECTION_SCHEMA = """
    crs struct<properties: struct<name: string>>,
    features array<struct<
        id: string, properties: struct<TIPUS_UA: string, NOM: string>, geometry: string>>"""
_HAS_POLYGON = are_valid_rings("flatten(polygons)")


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into the boundaries source schema.

    Polygons are reprojected to degrees if the file declares a UTM CRS; an unsupported CRS is an error.
    ``unit_id`` is the feature ID if all IDs are distinct integers, otherwise the 1-based feature index.
    """
    collection = spark.read.json(
        path, _COLLECTION_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    crs_name = "crs.properties.name"
    epsg_code = f"""CASE
        WHEN {crs_name} IS NULL OR endswith({crs_name}, 'CRS84') THEN {WGS84_EPSG}
        ELSE try_cast(regexp_extract({crs_name}, 'EPSG.*?([0-9]+)$', 1) AS int)
    END"""
    unsupported_crs_error = (
        f"raise_error('unsupported coordinate system ' || {crs_name})"
    )
    distinct_ids = "array_distinct(array_compact(transform(features.id, id -> try_cast(id AS bigint))))"
    with_metadata = collection.select(
        "features",
        *named_columns(
            epsg=f"if({is_supported_epsg(epsg_code)}, {epsg_code}, {unsupported_crs_error})",
            has_ids=f"size({distinct_ids}) = size(features)",
        ),
    )
    features = with_metadata.selectExpr(
        "epsg", "has_ids", "posexplode(features) AS (place, feature)"
    )
    polygons = parse_geojson_polygons("feature.geometry")
    reprojected_ring = f"transform({to_degrees('ring', 'epsg')}, position -> transform(position, x -> round(x, {DEGREE_DECIMALS})))"
    reprojected_polygons = (
        f"transform({polygons}, rings -> transform(rings, ring -> {reprojected_ring}))"
    )
    reprojected_geojson = f"to_json(struct('MultiPolygon' AS type, {reprojected_polygons} AS coordinates))"
    return features.select(
        *named_columns(
            unit_id="if(has_ids, try_cast(feature.id AS bigint), place + 1)",
            tipus_ua="feature.properties.TIPUS_UA",
            nom="feature.properties.NOM",
            geometry=f"if(epsg = {WGS84_EPSG} OR {polygons} IS NULL, feature.geometry, {reprojected_geojson})",
        )
    )


def build_polygon_layer(
    boundaries: DataFrame, unit_type: str = NEIGHBORHOOD
) -> DataFrame:
    """Build a ``nearest_polygon`` layer for one unit type, dropping units without a valid polygon."""
    units = _parse_units(boundaries, unit_type).filter(_HAS_POLYGON)
    parts = units.selectExpr(
        "unit_id AS shape_id", "nom AS shape_name", "explode(polygons) AS rings"
    )
    return parts.filter("size(flatten(rings)) > 0")


def describe_units(boundaries: DataFrame, unit_type: str = NEIGHBORHOOD) -> DataFrame:
    """Return polygon, hole and vertex counts, bounding box and planar area for each unit with a valid polygon."""
    units = _parse_units(boundaries, unit_type).filter(_HAS_POLYGON)
    bbox = bounding_box("all_positions")
    return assign(units, all_positions="flatten(flatten(polygons))").select(
        "unit_id",
        "nom",
        *named_columns(
            polygons="size(polygons)",
            holes="aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0))",
            positions="size(all_positions)",
            min_longitude=bbox["min_x"],
            max_longitude=bbox["max_x"],
            min_latitude=bbox["min_y"],
            max_latitude=bbox["max_y"],
            area=f"aggregate(polygons, 0D, (sum, rings) -> sum + {polygon_area('rings')})",
        ),
    )


def units_without_polygon(
    boundaries: DataFrame, unit_type: str = NEIGHBORHOOD
) -> DataFrame:
    """Return the units that have no valid polygon to match points against, with the reason."""
    invalid_units = _parse_units(boundaries, unit_type).filter(f"NOT {_HAS_POLYGON}")
    return invalid_units.selectExpr(
        "unit_id",
        "nom",
        "if(geometry IS NULL, 'no_geometry', 'not_a_polygon') AS reason",
    )


def _parse_units(boundaries: DataFrame, unit_type: str) -> DataFrame:
    units = boundaries.filter(f"tipus_ua = {literal(unit_type)}")
    return units.selectExpr(
        "*", f"{evaluate_once(parse_geojson_polygons('geometry'))} AS polygons"
    )
