"""Incrementally maintained listing tables that tolerate late-arriving and duplicate snapshots.

Every update is an idempotent merge whose result is independent of batch order, so a failed batch
can safely be retried.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from dwellmark.functions.sql import literal, named_columns
from dwellmark.operators.cleaning import normalize_missing
from dwellmark.parallel import run_concurrently
from dwellmark.plans.formatting import filter_dated_listings, find_undated_folders
from dwellmark.plans.sightings import (
    min_price_per_date,
    price_periods,
    extract_observations,
)
from dwellmark.storage.merges import (
    read_current_rows,
    merge_rows,
    replace_rows_by_key,
    filter_by_keys,
    init_keyed_table,
)
from dwellmark.storage.tables import Zone
from dwellmark.storage.workspace import checkpoint

CURRENT_LISTINGS = "current_listings"
PRICE_HISTORY = "price_history"

# Property codes are issued in order, so sorting files by code lets a batch skip old listings.
_KEY = ["property_code"]


def read_listing_table(zone: Zone, table_name: str) -> DataFrame:
    """Read the current rows of a table maintained by this module."""
    return read_current_rows(zone.table(table_name))


def merge_current_state(
    zone: Zone, listings: DataFrame, marks: dict | None = None
) -> None:
    """Upsert raw listings into the table of each listing's first-seen date and latest state."""
    states = normalize_missing(filter_dated_listings(listings)).select(
        "property_code",
        "landed_at",
        "price",
        "status",
        *named_columns(first_seen="snapshot_date", last_seen="snapshot_date"),
    )
    merge_rows(zone.table(CURRENT_LISTINGS), _KEY, states, _get_latest_state, marks)


def sync_current_state(zone: Zone, listings: DataFrame) -> None:
    """Merge the feed in batches by ``landed_at`` year, skipping years whose row count is unchanged."""
    year_counts = listings.groupBy(*named_columns(year="year(landed_at)")).agg(
        *named_columns(n_rows="count(*)")
    )
    batches, _ = run_concurrently(
        zone.spark,
        year_counts.collect,
        lambda: zone.table("listings_skipped_folders").overwrite(
            find_undated_folders(listings)
        ),
    )
    table = zone.table(CURRENT_LISTINGS)
    for year, n_rows in sorted(batches):
        metadata_key = f"rows_landed_in_{year}"
        if table.marks().get(metadata_key) != n_rows:
            year_start = literal(datetime(year, 1, 1))
            year_predicate = f"landed_at >= {year_start} AND landed_at < {year_start} + INTERVAL 1 YEAR"
            merge_current_state(
                zone, listings.filter(year_predicate), {metadata_key: n_rows}
            )
    if not table.exists():
        merge_current_state(zone, listings)


def update_from_observations(
    zone: Zone,
    table_name: str,
    listings: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append the batch to the observation log and recompute ``table_name`` for the affected listings.

    A late-arriving row can change any part of a listing's history, so the derived rows alone are not enough.
    """
    observation_log = zone.table(f"{table_name}_sightings")
    table = zone.table(table_name)

    def derive_rows(observations: DataFrame) -> DataFrame:
        return transform(min_price_per_date(observations.repartition(*_KEY)))

    previous_version = observation_log.version()
    observation_log.append(extract_observations(listings).sortWithinPartitions(*_KEY))
    if not table.exists():
        init_keyed_table(table, _KEY, derive_rows(observation_log.read()))
        return
    affected_keys = checkpoint(
        observation_log.read_stored(after_version=previous_version)
        .select(*_KEY)
        .distinct()
    )
    replace_rows_by_key(
        table,
        affected_keys,
        derive_rows(filter_by_keys(observation_log.read(), affected_keys)),
    )


def update_price_history(zone: Zone, listings: DataFrame) -> None:
    """Merge raw listings into the price history table."""
    update_from_observations(zone, PRICE_HISTORY, listings, price_periods)


def _get_latest_state(states: DataFrame) -> DataFrame:
    """Return each listing's earliest ``first_seen`` and the state from its latest snapshot.

    Ties are broken by latest ``landed_at``, then lowest price, then lowest status, with nulls last.
    """
    sort_key = """struct(
        DATE '1970-01-01' - last_seen, TIMESTAMP_NTZ '1970-01-01' - landed_at,
        isnull(price), price, isnull(status), status, last_seen, landed_at)"""
    latest = states.groupBy("property_code").agg(
        *named_columns(first_seen="min(first_seen)", winner=f"min({sort_key})")
    )
    fields = (
        f"winner.{name}" for name in ("last_seen", "landed_at", "price", "status")
    )
    return latest.selectExpr("property_code", "first_seen", *fields)
