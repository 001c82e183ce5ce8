"""Reconcile place names across the listing portal, city statistics and boundary layer."""

from pyspark.sql import DataFrame

from dwellmark.functions.missing import are_finite, text_or_null
from dwellmark.functions.names import normalize_name, strip_quotes
from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.cleaning import normalize_missing
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.nearest_polygon import SHAPE_COLUMNS, Locator
from dwellmark.operators.polygon_distance import TIE_TOLERANCE
from dwellmark.operators.reshape import melt


def find_name_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each column's distinct names, their normalized form and the number of variants of that form."""
    names = melt(df, columns, "string").toDF("source", "raw_name")
    counts = (
        names.filter(f"isnotnull({text_or_null('raw_name')})")
        .groupBy("source", "raw_name")
        .agg(*named_columns(n_rows="count(*)"))
    )
    normalized = counts.select(
        "source", "raw_name", normalize_name("raw_name").alias("plain_name"), "n_rows"
    )
    return assign(
        normalized, spellings="count(*) OVER (PARTITION BY source, plain_name)"
    )


def district_members(
    income_districts: DataFrame,
    income_neighborhoods: DataFrame,
    rent_districts: DataFrame,
    rent_neighborhoods: DataFrame,
) -> DataFrame:
    """List each district's neighborhoods by source, flagging memberships present in both sources."""

    def explode_members(
        source: str, districts: DataFrame, neighborhoods: DataFrame
    ) -> DataFrame:
        exploded = districts.toDF("district_id", "district", "places").selectExpr(
            "district_id",
            "district",
            "explode(array_distinct(array_compact(places))) AS place_id",
        )
        return exploded.join(
            neighborhoods.toDF("place_id", "neighborhood"), "place_id", "left"
        ).selectExpr(
            f"{literal(source)} AS source",
            "district_id",
            "place_id",
            "district",
            "neighborhood",
        )

    income = explode_members(
        "income",
        income_districts.select("_id", "district", "neighborhood_id"),
        income_neighborhoods.select("_id", "neighborhood"),
    )
    rent = explode_members(
        "rent",
        rent_districts.select("_id", "di", "ne_id"),
        rent_neighborhoods.select("_id", "ne"),
    )
    in_both = "count(*) OVER (PARTITION BY district_id, place_id) > 1"
    return assign(income.union(rent), in_both=in_both)


def build_district_lookup(districts: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Build a lookup table mapping each official ``neighborhood`` name to its lowest ``district_id``."""
    exploded = districts.selectExpr(
        "_id AS district_id", "explode(neighborhood_id) AS _id"
    )
    by_name = exploded.join(neighborhoods, "_id").groupBy(
        *named_columns(name=strip_quotes("neighborhood"))
    )
    lookup = by_name.agg(*named_columns(district_id="min(district_id)"))
    return materialize_lookup(lookup.withColumnRenamed("name", "neighborhood"))


def with_official_names(
    listings: DataFrame, rent_neighborhoods: DataFrame, income_neighborhoods: DataFrame
) -> DataFrame:
    """Add ``portal_name`` and its matching ``place_id``, ``official_name`` and ``reconciled_name``.

    The two lookups are joined on their shared key first, so the listings need only one join
    against a small table.
    """
    place_ids = rent_neighborhoods.groupBy("ne_n").agg(*named_columns(_id="min(_id)"))
    name_lookup = place_ids.join(income_neighborhoods, "_id", "left").select(
        *named_columns(
            plain="ne_n",
            place_id="_id",
            official_name=strip_quotes("neighborhood"),
            reconciled_name=strip_quotes("neighborhood_reconciled"),
        )
    )
    labeled = assign(listings, portal_name=text_or_null("neighborhood"))
    with_join_key = labeled.withColumn("plain", normalize_name("portal_name"))
    return with_join_key.join(materialize_lookup(name_lookup), "plain", "left").drop(
        "plain"
    )


def resolve_neighborhood(reconciled: DataFrame, locate: Locator) -> DataFrame:
    """Set ``neighborhood`` to the best available match for the output of ``with_official_names``.

    ``method`` records the match type, in priority order: containing 'polygon', name 'lookup',
    'nearest' polygon or 'none'.
    """
    method = f"""CASE
        WHEN shape_distance <= {literal(TIE_TOLERANCE)} THEN 'polygon'
        WHEN official_name IS NOT NULL THEN 'lookup'
        WHEN shape_id IS NOT NULL THEN 'nearest'
        ELSE 'none'
    END"""
    with_method = assign(locate(reconciled), method=method)
    resolved = assign(
        with_method, neighborhood="if(method = 'lookup', official_name, shape_name)"
    )
    return resolved.drop(*SHAPE_COLUMNS)


def build_label_crosswalk(listings: DataFrame, locate: Locator) -> DataFrame:
    """Map each portal label to the official neighborhoods of its listings, flagging the most common one."""
    labeled = listings.filter(
        f"isnotnull({text_or_null('neighborhood')}) AND {are_finite('longitude', 'latitude')}"
    )
    locations = labeled.select(
        "property_code", "neighborhood", "longitude", "latitude"
    ).distinct()
    counts = (
        locate(locations.withColumn("portal_name", normalize_name("neighborhood")))
        .filter("shape_id IS NOT NULL")
        .groupBy(
            "portal_name",
            *named_columns(unit_id="shape_id", official_name="shape_name"),
        )
        .agg(*named_columns(listings="count(DISTINCT property_code)"))
    )
    return assign(
        counts,
        share="listings / sum(listings) OVER (PARTITION BY portal_name)",
        main="row_number() OVER (PARTITION BY portal_name ORDER BY listings DESC, unit_id) = 1",
    )


def incident_totals_by_place(
    incidents: DataFrame, income_neighborhoods: DataFrame
) -> DataFrame:
    """Sum formatted incidents by place and year, joining on normalized name to include spelling variants.

    ``recovered`` counts the incidents that an exact match on the official name would have missed.
    """
    place_expr = (
        f"min(struct(_id AS place_id, {strip_quotes('neighborhood')} AS official_name))"
    )
    by_name = income_neighborhoods.groupBy(
        *named_columns(plain=strip_quotes("neighborhood_name"))
    )
    lookup = materialize_lookup(
        by_name.agg(*named_columns(place=place_expr)).select("plain", "place.*")
    )
    variant_totals = incidents.groupBy("nom_barri", *named_columns(year="nk_any")).agg(
        *named_columns(calls="sum(numero_incidents_gub)")
    )
    joined = variant_totals.withColumn("plain", normalize_name("nom_barri")).join(
        lookup, "plain", "left"
    )
    return joined.groupBy("place_id", "year", "official_name").agg(
        *named_columns(
            spellings="count(nom_barri)",
            nof_incidents="sum(calls)",
            recovered="coalesce(sum(calls) FILTER (WHERE nom_barri != official_name), 0)",
        )
    )


def audit_coordinates(
    listings: DataFrame, locate: Locator, near_degrees: float = 0.005
) -> DataFrame:
    """Count landed rows by municipality and coordinate quality.

    Any finite position is assigned a neighborhood, regardless of distance. ``verdict`` is 'missing',
    'inside' a polygon, 'zero' for the placeholder (0, 0), 'swapped' if swapping longitude and latitude
    puts the point inside a polygon, and otherwise 'near' or 'far'.
    """
    by_position = normalize_missing(listings, ["municipality"]).groupBy(
        "municipality", "property_code", "longitude", "latitude"
    )
    located = assign(
        locate(by_position.agg(*named_columns(n="count(*)"))), gap="shape_distance"
    ).drop(*SHAPE_COLUMNS)
    outside = f"gap > {literal(TIE_TOLERANCE)}"
    swapped = assign(
        located,
        longitude=f"if({outside}, latitude, NULL)",
        latitude=f"if({outside}, longitude, NULL)",
    )
    quality_expr = f"""CASE
        WHEN gap IS NULL THEN 'missing'
        WHEN NOT {outside} THEN 'inside'
        WHEN longitude = 0 AND latitude = 0 THEN 'zero'
        WHEN shape_distance <= {literal(TIE_TOLERANCE)} THEN 'swapped'
        WHEN gap <= {literal(near_degrees)} THEN 'near'
        ELSE 'far'
    END"""
    by_quality = locate(swapped).groupBy(
        "municipality", *named_columns(verdict=quality_expr)
    )
    return by_quality.agg(
        *named_columns(n_rows="sum(n)", listings="count(DISTINCT property_code)")
    )
