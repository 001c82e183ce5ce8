"""Propagate revised income and incident metrics to the stored feature table."""

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, is_in, named_columns
from dwellmark.operators.reshape import select_existing
from dwellmark.parallel import run_concurrently
from dwellmark.plans import features, revisions
from dwellmark.plans.features import AREA_COLUMNS, AREA_KEY, CITY_SCOPE, Scope
from dwellmark.sources.landing import Landing
from dwellmark.storage.tables import TableNotReady, Zone


def restate_feature_table(
    landing: Landing, formatted: Zone, exploitation: Zone, scope: Scope = CITY_SCOPE
) -> None:
    """Merge revision files and rebuild the feature partitions for years whose area metrics changed.

    Listings are not reformatted. Revised metrics are persisted under the formatted zone, so files
    may arrive twice or out of order. The feature table is updated atomically in the final step.
    """
    table = features.feature_table(exploitation)
    revision_zone = Zone(formatted.spark, f"{formatted.root}/revisions")
    listings = select_existing(
        scope.select(formatted.table("listings").read()),
        features.LISTING_FEATURE_COLUMNS,
    )
    metadata = table.marks()
    if "floor_fill" not in metadata:
        raise TableNotReady(f"no finished feature table at {table.path}")
    run_concurrently(
        landing.spark,
        lambda: _revise_income(landing, revision_zone),
        lambda: _revise_incidents(landing, revision_zone),
    )
    income = revisions.read_income_metrics(revision_zone).drop("file_id", "versions")
    metrics = features.join_area_metrics(
        income, revisions.read_revised_incidents(revision_zone), scope
    )

    digest = (
        f"bit_xor(xxhash64(to_json(struct(neighborhood, {', '.join(AREA_COLUMNS)}))))"
    )
    computed_digests = dict(
        metrics.groupBy("year").agg(*named_columns(digest=digest)).collect()
    )
    digests = {str(year): computed_digests.get(year, 0) for year in scope.years}
    if changed_years := [
        int(year)
        for year, digest in digests.items()
        if metadata.get("figures", {}).get(year) != digest
    ]:
        df = features.build_feature_rows(
            listings.filter(is_in("year", changed_years)),
            metrics,
            metadata["floor_fill"],
        )
        table.replace_partitions(df, changed_years, {"figures": digests})


def compare_area_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and area metrics of two feature table versions by neighborhood and year."""
    combined = assign(before, restated="false").unionByName(
        assign(after, restated="true")
    )
    return combined.groupBy(*AREA_KEY).agg(
        *named_columns(
            rows_before="count_if(NOT restated)",
            rows_after="count_if(restated)",
            incidents_before="max(nof_incidents) FILTER (WHERE NOT restated)",
            **{name: f"max({name}) FILTER (WHERE restated)" for name in AREA_COLUMNS},
        )
    )


def _revise_income(landing: Landing, zone: Zone) -> None:
    if not zone.table("income_figures").exists():
        revisions.init_income_metrics(zone, landing.read("income"))
    revisions.merge_income_files(
        zone, landing.read_spread("income_files"), landing.skip_broken
    )


def _revise_incidents(landing: Landing, zone: Zone) -> None:
    if not zone.table("incident_counts").exists():
        revisions.init_incident_counts(zone, landing.read("incidents"))
    revisions.merge_incident_files(
        zone, landing.read_lines("incident_files"), landing.skip_broken
    )
