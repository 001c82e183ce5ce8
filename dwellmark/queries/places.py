"""Geospatial and place name reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.missing import are_finite
from dwellmark.functions.sql import literal
from dwellmark.operators.nearest_polygon import locate_by_joins, build_polygon_locator
from dwellmark.operators.polygon_distance import TIE_TOLERANCE
from dwellmark.parallel import run_concurrently
from dwellmark.plans import places
from dwellmark.plans.formatting import neighborhood_locator
from dwellmark.queries import landed
from dwellmark.sources import boundaries, parcels
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import scratch_zone


def boundary_layer_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report each neighbourhood polygon's parts, holes, extent and area to validate the layer."""
    boundaries_df = Landing(spark, landing_dir).read("boundaries")
    report_table = scratch_zone(spark).table("neighborhoods_without_polygon")
    report_table.overwrite(boundaries.units_without_polygon(boundaries_df))
    return boundaries.describe_units(boundaries_df)


def nearest_census_section(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Match each listing to its containing census section, or else the nearest one, with the distance."""
    landing = Landing(spark, landing_dir)
    section_layer = boundaries.build_polygon_layer(
        landing.read("boundaries"), boundaries.CENSUS_SECTION
    )
    locator = build_polygon_locator(section_layer)
    return locator(landing.read_spread("listings")).selectExpr(
        "property_code",
        "folder",
        "shape_id AS unit_id",
        "shape_name AS nom",
        f"if(shape_distance <= {literal(TIE_TOLERANCE)}, 0D, shape_distance) AS distance_degrees",
    )


def listing_position_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count coordinates that are inside the city, outside it, swapped or missing, per municipality."""
    landing = Landing(spark, landing_dir)
    return places.audit_coordinates(
        landing.read("listings"), neighborhood_locator(landing.read("boundaries"))
    )


def reproject_parcels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reproject the vertices of all valid parcels to longitude and latitude."""
    parcels_df = Landing(spark, landing_dir).read("parcels")
    scratch_zone(spark).table("parcels_rejects").overwrite(
        parcels.find_invalid_parcels(parcels_df)
    )
    return parcels.parcel_vertices(parcels_df)


def nearest_parcel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Match each listing location to its containing parcel, or else the nearest one."""
    landing = Landing(spark, landing_dir)
    listings_df = landing.read("listings").filter(are_finite("longitude", "latitude"))
    points_df = listings_df.select("property_code", "longitude", "latitude").distinct()
    return locate_by_joins(
        points_df, parcels.build_parcel_layer(landing.read_spread("parcels"))
    ).selectExpr(
        *points_df.columns,
        "shape_id AS parcel_id",
        "shape_distance = 0 AS inside",
        "shape_distance AS distance_degrees",
    )


def normalize_place_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return street and municipality name variants with the normalized forms used for matching."""
    listings_df = Landing(spark, landing_dir).read("listings")
    return places.find_name_variants(listings_df, ["address", "municipality"])


def district_hierarchy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each source's neighbourhood-to-district mapping and the mismatches between sources."""
    lookup_names = (
        "income_districts",
        "income_neighborhoods",
        "rent_districts",
        "rent_neighborhoods",
    )
    return places.district_members(*map(Landing(spark, landing_dir).read, lookup_names))


def reconcile_neighborhood_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Map each listing's portal neighbourhood to its official name."""
    return _load_reconciled_listings(Landing(spark, landing_dir)).selectExpr(
        "property_code",
        "folder",
        "portal_name",
        "place_id",
        "official_name",
        "reconciled_name",
    )


def neighborhood_lookup_fallback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Resolve each listing's neighbourhood by containing polygon, then lookup tables, then nearest polygon."""
    landing = Landing(spark, landing_dir)
    reconciled_df, locator = run_concurrently(
        spark,
        lambda: _load_reconciled_listings(landing),
        lambda: neighborhood_locator(landing.read("boundaries")),
    )
    resolved_df = places.resolve_neighborhood(reconciled_df, locator)
    return resolved_df.selectExpr("property_code", "folder", "neighborhood", "method")


def neighborhood_label_crosswalk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a crosswalk from portal labels to official neighbourhoods using listing coordinates."""
    landing = Landing(spark, landing_dir)
    locator = neighborhood_locator(landing.read("boundaries"))
    return places.build_label_crosswalk(landing.read("listings"), locator)


def reconciled_incident_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate incidents by place and year after correcting misspelled neighbourhood names."""
    landing = Landing(spark, landing_dir)
    lookup_df = landing.read("income_neighborhoods")
    return places.incident_totals_by_place(landed.incidents(landing), lookup_df)


def _load_reconciled_listings(landing: Landing) -> DataFrame:
    source_names = ("listings", "rent_neighborhoods", "income_neighborhoods")
    return places.with_official_names(*map(landing.read, source_names))
