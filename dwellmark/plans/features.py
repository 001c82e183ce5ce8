"""Second stage: build the feature table used to train the price models.

Each listing gets integer features and is enriched with incident, population and income metrics by
neighbourhood and year.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dwellmark.functions.casts import encode, parse_truncated_integer
from dwellmark.functions.sql import assign, is_in, literal, named_columns
from dwellmark.operators.cleaning import drop_missing_rows
from dwellmark.operators.imputation import truncated_mean
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.reshape import cast_to_int, select_existing
from dwellmark.parallel import run_concurrently
from dwellmark.plans.formatted_zone import require_completed_run
from dwellmark.storage.tables import Table, Zone

FEATURE_INPUTS = ("listings", "income", "incidents")
FEATURE_COLUMNS = (
    "property_code",
    "folder",
    "price",
    "bathrooms",
    "distance",
    "floor",
    "has_lift",
    "has_plan",
    "has_video",
    "num_photos",
    "rooms",
    "size",
    "year",
    "nof_incidents",
    "pop",
    "rfd",
    "exterior",
    "neighborhood",
    "property_type",
    "status",
)
AREA_KEY = ["neighborhood", "year"]
AREA_COLUMNS = ("nof_incidents", "pop", "rfd")
LISTING_FEATURE_COLUMNS = tuple(
    name for name in FEATURE_COLUMNS if name not in AREA_COLUMNS
)
_CAST_EXCLUDED_COLUMNS = (
    "property_code",
    "folder",
    "nof_incidents",
    "neighborhood",
    "property_type",
)

# Integer encodings for the status (property condition) and has_lift columns.
STATUS_CODES = {"newdevelopment": 1, "renew": 2, "good": 3}
LIFT_CODES = {"True": 1, "False": 0}


@dataclass(frozen=True)
class Scope:
    """Year and municipality filters for the listings in the feature table."""

    years: tuple[int, ...] = (2020, 2021)
    municipality: str = "Barcelona"

    @property
    def in_years(self) -> str:
        """SQL predicate on ``year``."""
        return is_in("year", self.years)

    @property
    def in_municipality(self) -> str:
        """SQL predicate for an exact match on ``municipality``."""
        return f"municipality <=> {literal(self.municipality)}"

    def select(self, listings: DataFrame) -> DataFrame:
        """Filter formatted listings to this scope."""
        return listings.filter(f"{self.in_years} AND {self.in_municipality}")

    def select_landed(self, listings: DataFrame) -> DataFrame:
        """Filter raw listings to those in scope once formatted. The predicate is pushed down to the scan."""
        year_predicate = (
            " OR ".join(f"startswith(folder, '{year:04d}')" for year in self.years)
            or "false"
        )
        return listings.filter(f"({year_predicate}) AND {self.in_municipality}")


CITY_SCOPE = Scope()


def incident_totals(incidents: DataFrame) -> DataFrame:
    """Aggregate formatted incidents into ``nof_incidents`` per neighbourhood and year."""
    grouped = incidents.groupBy(*named_columns(neighborhood="nom_barri", year="nk_any"))
    return grouped.agg(*named_columns(nof_incidents="sum(numero_incidents_gub)"))


def join_area_metrics(
    income: DataFrame, incidents: DataFrame, scope: Scope = CITY_SCOPE
) -> DataFrame:
    """Inner-join income rows to incident totals to build the feature table's area lookup."""
    scoped_income = income.withColumnRenamed("neigh_name", "neighborhood").filter(
        scope.in_years
    )
    return materialize_lookup(
        incident_totals(incidents).filter(scope.in_years).join(scoped_income, AREA_KEY)
    )


def build_area_profiles(income: DataFrame, incidents: DataFrame) -> DataFrame:
    """Build a lookup with one row per neighbourhood and year present in either source.

    Unlike ``join_area_metrics``, this neither drops nor duplicates keys. Conflicting income values
    resolve to the maximum, and ``income_rows`` and ``has_incidents`` are null where that source has no match.
    """
    income_per_area = income.groupBy(
        *named_columns(neighborhood="neigh_name", year="year")
    ).agg(*named_columns(pop="max(pop)", rfd="max(rfd)", income_rows="count(*)"))
    incidents_per_area = assign(incident_totals(incidents), has_incidents="true")
    return materialize_lookup(
        incidents_per_area.join(income_per_area, AREA_KEY, "full")
    )


def mean_floor(listings: DataFrame) -> int | None:
    """Return the mean floor, truncated toward zero, for imputing missing floors."""
    return truncated_mean(listings, parse_truncated_integer("floor"))


def build_feature_rows(
    listings: DataFrame, area_metrics: DataFrame, floor_fill: int | None
) -> DataFrame:
    """Join formatted listings to the output of ``join_area_metrics`` and encode the features.

    Listings with a missing lift or status, or no matching area, are dropped. Unrecognised lift or
    status values are encoded as null. Non-feature listing columns pass through.
    """
    valid_listings = drop_missing_rows(listings, ["has_lift", "status"])
    encoded = assign(
        valid_listings.join(area_metrics, AREA_KEY),
        floor=f"coalesce({parse_truncated_integer('floor')}, {literal(floor_fill)})",
        has_lift=encode("has_lift", LIFT_CODES),
        status=encode("status", STATUS_CODES),
    )
    numeric_columns = [
        name for name in FEATURE_COLUMNS if name not in _CAST_EXCLUDED_COLUMNS
    ]
    passthrough_columns = [
        name for name in listings.columns if name not in FEATURE_COLUMNS
    ]
    return cast_to_int(encoded, numeric_columns).selectExpr(
        *FEATURE_COLUMNS, *passthrough_columns
    )


def feature_table(exploitation_zone: Zone) -> Table:
    """Return the zone's feature table, partitioned by year."""
    return exploitation_zone.table("price_features", partition_by="year")


def build_feature_table(
    formatted_zone: Zone,
    exploitation_zone: Zone,
    scope: Scope = CITY_SCOPE,
    run_id: str | None = None,
) -> None:
    """Build the feature table from a completed formatted zone, overwriting any existing table."""
    require_completed_run(formatted_zone, FEATURE_INPUTS)
    all_listings, income, incidents = (
        formatted_zone.table(name).read() for name in FEATURE_INPUTS
    )
    listings = select_existing(scope.select(all_listings), LISTING_FEATURE_COLUMNS)
    area_metrics, floor_fill = run_concurrently(
        formatted_zone.spark,
        lambda: join_area_metrics(income, incidents, scope),
        lambda: mean_floor(listings),
    )
    metadata = {"run_id": run_id, "floor_fill": floor_fill}
    feature_table(exploitation_zone).overwrite(
        build_feature_rows(listings, area_metrics, floor_fill), metadata
    )
