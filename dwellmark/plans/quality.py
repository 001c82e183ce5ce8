"""Data quality checks for the snapshot feed and downstream tables."""

from pyspark.sql import DataFrame

from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.sql import assign, named_columns
from dwellmark.ml.dataset import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from dwellmark.operators.profiling import count_missing_values
from dwellmark.operators.statistics import categorical_drift, numeric_drift
from dwellmark.parallel import run_concurrently
from dwellmark.plans.features import AREA_KEY, CITY_SCOPE, Scope
from dwellmark.plans.formatting import filter_dated_listings
from dwellmark.plans.sightings import snapshot_calendar
from dwellmark.storage.workspace import checkpoint


def summarize_snapshots(listings: DataFrame) -> DataFrame:
    """Summarize each dated folder to validate a load: row, listing and non-null room counts, and max price."""
    by_folder = filter_dated_listings(listings).groupBy(
        "folder",
        "snapshot_date",
        *named_columns(month="month(snapshot_date)", year="year(snapshot_date)"),
    )
    return by_folder.agg(
        *named_columns(
            n_rows="count(*)",
            listings="count(DISTINCT property_code)",
            rooms_rows="count(rooms)",
            max_price="max(price) FILTER (WHERE NOT isnan(price))",
        )
    )


def detect_column_drift(listings: DataFrame) -> DataFrame:
    """Count missing values per snapshot date and column, flagging columns that vanished or appeared."""
    attributes = filter_dated_listings(listings).drop(
        "property_code", "folder", "landed_at"
    )
    counts = assign(
        count_missing_values(attributes, ["snapshot_date"]),
        absent="missing_rows = n_rows",
    )
    was_absent = "lag(absent) OVER (PARTITION BY column_name ORDER BY snapshot_date)"
    change = f"if(absent != {was_absent}, if(absent, 'vanished', 'appeared'), NULL)"
    return assign(counts, change=change).drop("absent")


def audit_arrivals(listings: DataFrame) -> DataFrame:
    """Report late-arriving rows, redelivered listings and days since the previous snapshot, per date.

    Undated rows are aggregated into a single row with a null date.
    """
    dated = assign(listings, snapshot_date=snapshot_date("folder"))
    delay = "datediff(date(landed_at), snapshot_date)"
    per_folder = dated.groupBy("snapshot_date", "folder").agg(
        *named_columns(
            n="count(*)", late=f"sum(int({delay} > 0))", delay=f"max({delay})"
        )
    )
    per_listing = dated.groupBy("snapshot_date", "property_code").agg(
        *named_columns(again="min(landed_at) < max(landed_at)")
    )
    combined = per_folder.unionByName(
        per_listing.filter("again"), allowMissingColumns=True
    )
    per_date = checkpoint(
        combined.groupBy("snapshot_date").agg(
            *named_columns(
                folders="count(folder)",
                n_rows="sum(n)",
                redelivered="count(again)",
                late_rows="sum(late)",
                max_delay_days="max(delay)",
            )
        )
    )
    return per_date.join(
        snapshot_calendar(per_date), "snapshot_date", "left"
    ).selectExpr(
        *per_date.columns,
        "datediff(snapshot_date, previous_date) AS days_since_previous",
    )


def audit_row_loss(
    listings: DataFrame, profiles: DataFrame, scope: Scope = CITY_SCOPE
) -> DataFrame:
    """Count formatted listings by the first rule that excludes them from the feature table.

    ``profiles`` is the output of ``features.build_area_profiles``.
    """
    outcome = f"""CASE
        WHEN NOT {scope.in_years} THEN 'other_year'
        WHEN NOT {scope.in_municipality} THEN 'other_municipality'
        WHEN has_lift IS NULL OR status IS NULL THEN 'no_lift_or_status'
        WHEN neighborhood IS NULL THEN 'no_neighborhood'
        WHEN has_incidents IS NULL THEN 'no_incidents'
        WHEN income_rows IS NULL THEN 'no_income'
        ELSE 'kept'
    END"""
    classified = assign(listings.join(profiles, AREA_KEY, "left"), outcome=outcome)
    return classified.groupBy(*AREA_KEY, "outcome").agg(
        *named_columns(
            n_rows="count(*)",
            listings="count(DISTINCT property_code)",
            feature_rows="sum(if(outcome = 'kept', income_rows, 0))",
        )
    )


def measure_year_drift(
    features: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Measure price and feature distribution drift between two years, from 0 (identical) to 1 (disjoint)."""
    df = features.filter(f"year IN ({earlier_year}, {later_year})")
    is_later = f"year = {later_year}"
    numeric_columns = [LABEL, *(name for name in NUMERIC_FEATURES if name != "year")]
    numeric_scores, categorical_scores = run_concurrently(
        features.sparkSession,
        lambda: numeric_drift(df, numeric_columns, is_later),
        lambda: categorical_drift(df, CATEGORICAL_FEATURES, is_later),
    )
    return numeric_scores.unionByName(categorical_scores).selectExpr(
        "column_name AS feature",
        f"earlier_rows AS rows_{earlier_year}",
        f"later_rows AS rows_{later_year}",
        "drift",
    )
