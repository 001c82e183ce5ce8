"""Entity resolution for homes relisted under new codes, and valuation from nearby comparables."""

from pyspark.sql import DataFrame

from dwellmark.functions.missing import are_positive_finite
from dwellmark.functions.sql import named_columns
from dwellmark.operators.cleaning import drop_missing_rows, normalize_missing
from dwellmark.operators.components import connected_components, edges_by_key
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.nearest_points import nearest_points
from dwellmark.parallel import run_concurrently
from dwellmark.plans.formatting import filter_dated_listings
from dwellmark.storage.workspace import checkpoint

_HOME_MATCH_COLUMNS = ["latitude", "longitude", "size", "rooms"]
# Integer units of 1e-7 degrees (about a centimetre) keep distance comparisons and ties exact.
_UNITS_PER_DEGREE = 10_000_000


def resolve_home_ids(listings: DataFrame) -> DataFrame:
    """Map each ``property_code`` to a ``home_id``, the lowest code that refers to the same home.

    Listings match on the agent's ``external_reference`` or on identical coordinates, size and rooms.
    Matches are transitive.
    """
    match_keys = listings.select(
        "property_code", "external_reference", *_HOME_MATCH_COLUMNS
    )
    match_keys = checkpoint(normalize_missing(match_keys).distinct())
    with_reference = match_keys.filter("external_reference != ''")
    with_coordinates = match_keys.filter("latitude != 0 OR longitude != 0")
    reference_edges, attribute_edges = run_concurrently(
        listings.sparkSession,
        lambda: edges_by_key(with_reference, "property_code", ["external_reference"]),
        lambda: edges_by_key(with_coordinates, "property_code", _HOME_MATCH_COLUMNS),
    )
    components = connected_components(reference_edges.union(attribute_edges))
    nodes = match_keys.selectExpr("property_code AS node").distinct()
    return nodes.join(components, "node", "left").selectExpr(
        "node AS property_code", "coalesce(root, node) AS home_id"
    )


def build_home_groups(listings: DataFrame) -> DataFrame:
    """Return the ``resolve_home_ids`` mapping with each home's listing count as ``adverts``."""
    home_ids = checkpoint(resolve_home_ids(listings))
    relisted = (
        home_ids.groupBy("home_id")
        .agg(*named_columns(adverts="count(*)"))
        .filter("adverts > 1")
    )
    return home_ids.join(materialize_lookup(relisted), "home_id", "left").selectExpr(
        "property_code", "home_id", "coalesce(adverts, 1) AS adverts"
    )


def estimate_from_comparables(
    listings: DataFrame, max_comparables: int = 5, radius_degrees: float = 0.005
) -> DataFrame:
    """Estimate each raw listing's value from the mean price per square metre of its nearest comparables.

    Comparables have the same room count and property type. Each listing's latest valid record is used.
    """
    latest = checkpoint(_get_latest_listings(listings))
    radius_units = round(radius_degrees * _UNITS_PER_DEGREE)
    points = latest.drop("price", "size")
    comparable_stats = (
        nearest_points(
            points, ["rooms", "property_type"], max_comparables, radius_units
        )
        .groupBy("id")
        .agg(
            *named_columns(
                comparables="int(count(*))",
                nearest_code="min_by(other_id, position)",
                rate="avg(other_payload)",
            )
        )
    )
    return latest.join(comparable_stats, "id", "left").selectExpr(
        "id AS property_code",
        "price",
        "coalesce(comparables, 0) AS comparables",
        "nearest_code",
        "size * rate AS estimate",
    )


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    cleaned = normalize_missing(
        filter_dated_listings(listings.filter(are_positive_finite("price", "size")))
    )
    valid = drop_missing_rows(cleaned, ["rooms", "property_type"]).filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    sort_key = """struct(
        -unix_date(snapshot_date), price, size, latitude, longitude, rooms, property_type)"""
    latest = valid.groupBy(*named_columns(id="property_code")).agg(
        *named_columns(row=f"min({sort_key})")
    )
    return latest.select("id", "row.*").selectExpr(
        "id",
        "rooms",
        "property_type",
        "price",
        "size",
        "price / size AS payload",
        f"bigint(round(longitude * {_UNITS_PER_DEGREE})) AS x",
        f"bigint(round(latitude * {_UNITS_PER_DEGREE})) AS y",
    )
