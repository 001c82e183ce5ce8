"""Queries that replay each incremental job over the history of a landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.plans import backfill, listing_state, restatement, revisions
from dwellmark.plans.features import (
    AREA_KEY,
    FEATURE_INPUTS,
    build_feature_table,
    feature_table,
)
from dwellmark.plans.formatted_zone import build_formatted_zone
from dwellmark.plans.refresh import refresh_feature_table
from dwellmark.plans.stages import Lake
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import scratch_folder, scratch_zone


def listing_current_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert each listing's first observation and latest state, in one batch per arrival year."""
    zone = scratch_zone(spark)
    listing_state.sync_current_state(zone, Landing(spark, landing_dir).read("listings"))
    return listing_state.read_listing_table(zone, listing_state.CURRENT_LISTINGS).drop(
        "landed_at"
    )


def listing_price_history(
    spark: SparkSession, landing_dir: str, first_load: datetime = datetime(2021, 1, 1)
) -> DataFrame:
    """Build each listing's SCD Type 2 price history with an initial load and an incremental update."""
    zone = scratch_zone(spark)
    listings = Landing(spark, landing_dir).read("listings")
    for batch_df in _split_at_cutoff(listings, first_load):
        listing_state.update_price_history(zone, batch_df)
    return listing_state.read_listing_table(zone, listing_state.PRICE_HISTORY)


def incident_revisions_merge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge all revisions into the monthly incident counts, keeping the latest value per key."""
    zone = scratch_zone(spark)
    landing = Landing(spark, landing_dir)
    revisions.init_incident_counts(zone, landing.read("incidents"))
    revisions.merge_incident_files(zone, landing.read_lines("incident_files"))
    return revisions.read_incident_counts(zone)


def income_revisions_merge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge all income revisions into one record per neighbourhood and year."""
    zone = scratch_zone(spark)
    landing = Landing(spark, landing_dir)
    revisions.init_income_metrics(zone, landing.read("income"))
    revisions.merge_income_files(zone, landing.read_spread("income_files"))
    return revisions.read_income_metrics(zone)


def zone_year_backfill(
    spark: SparkSession, landing_dir: str, year: int = 2020
) -> DataFrame:
    """Load an archive as of year end, backfill that year's late-arriving rows, then append later years."""
    zone = scratch_zone(spark)
    listings = Landing(spark, landing_dir).read("listings")
    initial_df, incremental_df = _split_at_cutoff(listings, datetime(year + 1, 1, 1))
    backfill.create_archive(zone, initial_df, load_no=1)
    # Run the backfill twice to simulate a scheduler retry; it must be idempotent.
    for _ in range(2):
        backfill.backfill_year(zone, listings, year, load_no=2)
    backfill.append_listings_to_archive(
        zone, incremental_df.filter(f"folder >= '{year + 1:04d}'"), load_no=3
    )
    return backfill.summarize_archive(zone)


def feature_table_refresh(
    spark: SparkSession, landing_dir: str, first_build: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Build the feature table, refresh it with newly arrived rows, and compare both versions per area."""
    landing = Landing(spark, landing_dir)
    lake = Lake.at(spark, scratch_folder(spark))
    table = feature_table(lake.exploitation)
    refresh_feature_table(
        landing, lake.formatted, lake.exploitation, landed_before=first_build
    )
    before_df = assign(table.read(), refreshed="false")
    refresh_feature_table(landing, lake.formatted, lake.exploitation)
    combined_df = before_df.unionByName(assign(table.read(), refreshed="true"))
    return combined_df.groupBy(*AREA_KEY).agg(
        *named_columns(
            rows_before="count_if(NOT refreshed)",
            rows_after="count_if(refreshed)",
            price_sum="sum(price) FILTER (WHERE refreshed)",
            floor_sum="sum(floor) FILTER (WHERE refreshed)",
        )
    )


def feature_table_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the feature table, restate it with source revisions, and compare both versions per area."""
    landing = Landing(spark, landing_dir)
    lake = Lake.at(spark, scratch_folder(spark))
    build_formatted_zone(landing, lake.formatted, tables=FEATURE_INPUTS)
    build_feature_table(lake.formatted, lake.exploitation)
    before_df = feature_table(lake.exploitation).read()
    restatement.restate_feature_table(landing, lake.formatted, lake.exploitation)
    return restatement.compare_area_metrics(
        before_df, feature_table(lake.exploitation).read()
    )


def _split_at_cutoff(
    listings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = f"landed_at < {literal(cutoff)}"
    return listings.filter(is_before_cutoff), listings.filter(f"NOT {is_before_cutoff}")
