"""Transformations from raw landing-zone sources to formatted tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from dwellmark.functions.casts import parse_truncated_integer
from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.cleaning import (
    CleaningResult,
    clean_table,
    distinct_then_select,
    normalize_missing,
)
from dwellmark.operators.nearest_polygon import (
    SHAPE_COLUMNS,
    Locator,
    build_polygon_locator,
)
from dwellmark.operators.reshape import flatten_structs, select_columns, union_by_name
from dwellmark.sources.boundaries import NEIGHBORHOOD, build_polygon_layer
from dwellmark.sources.snapshots import UNDATED

# Columns required by downstream jobs. These are never dropped, however sparse they become.
LISTING_COLUMNS = (
    "property_code",
    "folder",
    "year",
    "neighborhood",
    "municipality",
    "latitude",
    "longitude",
    "price",
    "size",
    "rooms",
    "bathrooms",
    "num_photos",
    "distance",
    "floor",
    "exterior",
    "has_lift",
    "has_plan",
    "has_video",
    "status",
    "property_type",
    "typology",
    "title",
)
LOOKUP_COLUMNS = (
    "_id",
    "source_rows",
    "neighborhood",
    "neighborhood_name",
    "neighborhood_reconciled",
    "ne",
    "ne_n",
    "ne_re",
)

# Income data ends in 2017. Shift it forward five years so it joins to the 2020 and 2021 listings.
INCOME_YEAR_OFFSET = 5

IS_UNDATED = f"{snapshot_date('folder')} IS NULL"


def filter_dated_listings(listings: DataFrame) -> DataFrame:
    """Keep rows whose folder name starts with a date, and add that date as ``snapshot_date``."""
    return assign(listings, snapshot_date=snapshot_date("folder")).filter(
        "isnotnull(snapshot_date)"
    )


def find_undated_listings(listings: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_dated_listings``, with the rejection reason."""
    return assign(listings.filter(IS_UNDATED), reason=literal(UNDATED))


def find_undated_folders(listings: DataFrame) -> DataFrame:
    """Return the folders rejected by ``filter_dated_listings``, with their row counts."""
    return (
        find_undated_listings(listings)
        .groupBy("folder", "reason")
        .agg(*named_columns(n_rows="count(*)"))
    )


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Keep dated listings, add their ``year`` and flatten struct columns."""
    with_year = assign(filter_dated_listings(listings), year="year(snapshot_date)")
    return flatten_structs(
        select_columns(with_year, drop=["landed_at", "snapshot_date"])
    )


def neighborhood_locator(boundaries: DataFrame) -> Locator:
    """Build a locator for the official neighbourhoods in a boundary layer."""
    return build_polygon_locator(build_polygon_layer(boundaries, NEIGHBORHOOD))


def with_official_neighborhood(listings: DataFrame, locator: Locator) -> DataFrame:
    """Replace the portal's label by the name that the income and incident sources use."""
    return assign(locator(listings), neighborhood="shape_name").drop(*SHAPE_COLUMNS)


def clean_listings(listings: DataFrame) -> CleaningResult:
    """Flatten listings, normalize missing values to null, deduplicate and drop sparse columns."""
    return clean_table(flatten_listings(listings), protected=LISTING_COLUMNS)


def format_listings(
    listings: DataFrame, locator: Locator, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Clean listings, assign official neighbourhoods and select ``columns`` in a single lazy plan.

    Deduplication still compares all columns, but unselected long text columns, such as the
    descriptions, are shuffled only as hashes.
    """
    cleaned = normalize_missing(flatten_listings(listings))
    required_columns = dict.fromkeys(
        ["property_code", "folder", "longitude", "latitude", *columns]
    )
    labelled = with_official_neighborhood(
        distinct_then_select(cleaned, list(required_columns)), locator
    )
    return select_columns(labelled, keep=columns)


def explode_yearly_income(
    income: DataFrame, year_offset: int = INCOME_YEAR_OFFSET
) -> DataFrame:
    """Explode ``info`` into one row per element and shift the year by ``year_offset``."""
    exploded = income.selectExpr("* EXCEPT (info)", "explode(info) AS figures")
    return assign(flatten_structs(exploded), year=f"try_add(year, {year_offset})")


def format_income(
    income: DataFrame, year_offset: int = INCOME_YEAR_OFFSET
) -> DataFrame:
    """Return the population and income index per neighbourhood and year, keeping conflicting rows."""
    deduplicated = normalize_missing(
        explode_yearly_income(income, year_offset)
    ).distinct()
    return select_columns(deduplicated, keep=["neigh_name", "year", "pop", "rfd"])


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Return the deduplicated monthly incident rows that have a parseable year."""
    typed = assign(
        normalize_missing(incidents), nk_any=parse_truncated_integer("nk_any")
    )
    return typed.filter("nk_any IS NOT NULL").distinct()


def incidents_without_year(incidents: DataFrame) -> DataFrame:
    """Return the rows rejected by ``clean_incidents`` for an unusable year, with the rejection reason."""
    return assign(
        incidents.filter(f"{parse_truncated_integer('nk_any')} IS NULL"),
        reason="'unusable_year'",
    )


def format_incidents(incidents: DataFrame) -> DataFrame:
    """Compute yearly totals per incident type and neighbourhood.

    Deduplication must run before the month is dropped, or two months with the same count would look
    like duplicates.
    """
    grouped = clean_incidents(incidents).groupBy(
        "codi_incident", "descripcio_incident", "nom_barri", "nk_any"
    )
    return grouped.agg(*named_columns(numero_incidents_gub="sum(numero_incidents_gub)"))


def format_lookups(lookups: Iterable[DataFrame]) -> CleaningResult:
    """Union, clean and deduplicate the place lookups into one row per place."""
    return clean_table(
        union_by_name(lookups), protected=LOOKUP_COLUMNS, count_as="source_rows"
    )
