"""First stage: write the formatted tables, along with audit tables for rejected and skipped input."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmark.functions.sql import is_in, literal, named_columns
from dwellmark.operators.reshape import union_by_name
from dwellmark.parallel import run_concurrently
from dwellmark.plans import formatting
from dwellmark.sources.landing import Landing
from dwellmark.storage.tables import TableNotReady, Zone
from dwellmark.storage.workspace import checkpoint

log = logging.getLogger(__name__)

FORMATTED_TABLES = ("listings", "income", "incidents", "lookups")
_MAX_LISTED_FOLDERS = 1_000
# Per-table (place, year, amount) expressions used to reconcile a load with its sources.
_CONTROL_TOTALS = {
    "listings": ("neighborhood", "year", "rooms"),
    "income": ("neigh_name", "year", "pop"),
    "incidents": ("nom_barri", "nk_any", "numero_incidents_gub"),
    "lookups": ("_id", "NULL", "source_rows"),
}


class _FormattedTable(NamedTuple):
    rows: DataFrame
    rows_read: int
    dropped_columns: Sequence[str] = ()
    partition_by: str | None = None


def new_run_id() -> str:
    """Generate a run ID. Reusing an ID resumes that run."""
    return uuid.uuid4().hex[:12]


def build_formatted_zone(
    landing: Landing,
    zone: Zone,
    run_id: str | None = None,
    tables: Sequence[str] = FORMATTED_TABLES,
) -> None:
    """Format and write the tables concurrently, overwriting the output of earlier runs.

    Tables already written by this ``run_id`` are skipped.
    """
    run_id = run_id or new_run_id()
    run_concurrently(
        zone.spark,
        *(partial(_build_table, landing, zone, name, run_id) for name in tables),
    )


def require_completed_run(zone: Zone, tables: Sequence[str] = FORMATTED_TABLES) -> None:
    """Raise ``TableNotReady`` unless all the given tables were written by the same run."""
    run_ids = {name: zone.table(name).marks().get("run_id") for name in tables}
    if None in run_ids.values() or len(set(run_ids.values())) > 1:
        raise TableNotReady(
            f"the formatted zone {zone.root} is unfinished; its runs are {run_ids}"
        )


def summarize_zone(zone: Zone) -> DataFrame:
    """Report the input row count, stored row count and dropped columns for each formatted table."""

    def summarize_table(name: str) -> DataFrame:
        table = zone.table(name)
        metadata = table.marks()
        return table.read().select(
            *named_columns(
                table_name=literal(name),
                rows_read=f"bigint({metadata['rows_read']})",
                rows_written="count(*)",
                dropped_columns=literal(",".join(metadata["dropped_columns"])),
            )
        )

    return union_by_name(map(summarize_table, FORMATTED_TABLES))


def compute_control_totals(zone: Zone) -> DataFrame:
    """Compute the row count and control total per formatted table, place and year."""

    def compute_table_totals(name: str) -> DataFrame:
        place, year, amount = _CONTROL_TOTALS[name]
        keys = named_columns(
            table_name=literal(name), place=place, year=f"bigint({year})"
        )
        return (
            zone.table(name)
            .read()
            .groupBy(*keys)
            .agg(*named_columns(n_rows="count(*)", total=f"sum({amount})"))
        )

    return union_by_name(map(compute_table_totals, FORMATTED_TABLES))


def _build_table(landing: Landing, zone: Zone, name: str, run_id: str) -> None:
    if zone.table(name).marks().get("run_id") == run_id:
        log.info("formatted table %s is already finished", name)
        return
    df, rows_read, dropped_columns, partition_by = _FORMATTERS[name](landing, zone)
    metadata = {
        "run_id": run_id,
        "rows_read": rows_read,
        "dropped_columns": list(dropped_columns),
    }
    zone.table(name, partition_by).overwrite(df, metadata)


def _ingest_source(landing: Landing, zone: Zone, name: str) -> DataFrame:
    """Validate a source's schema, record skipped files and undeclared columns, and return its rows."""
    landing.check(name)
    df, skipped_files, column_report = landing.load(name)
    if skipped_files is not None:
        zone.table(f"{name}_skipped_files").overwrite(skipped_files)
    if column_report is not None:
        zone.table(f"{name}_undeclared_columns").overwrite(
            column_report.filter("NOT declared").drop("declared")
        )
    return df


def _listings(landing: Landing, zone: Zone) -> _FormattedTable:
    listings = _ingest_source(landing, zone, "listings")
    (cleaned, dropped_columns), locator, rows_read = run_concurrently(
        zone.spark,
        lambda: formatting.clean_listings(listings),
        lambda: formatting.neighborhood_locator(
            _ingest_source(landing, zone, "boundaries")
        ),
        lambda: _audit_folders(listings, zone),
    )
    formatted = formatting.with_official_neighborhood(cleaned, locator)
    return _FormattedTable(formatted, rows_read, dropped_columns, partition_by="year")


def _audit_folders(listings: DataFrame, zone: Zone) -> int:
    """Write the undated folders and their rows to audit tables, and return the total input row count.

    A single-column scan yields both the count and the folder names, which then prune the full-row scan.
    """
    folder_counts = checkpoint(
        listings.groupBy("folder").agg(*named_columns(n_rows="count(*)"))
    )
    undated_folders = formatting.find_undated_listings(folder_counts).select(
        "folder", "reason", "n_rows"
    )
    zone.table("listings_skipped_folders").overwrite(undated_folders)
    folder_names = [row.folder for row in undated_folders.take(_MAX_LISTED_FOLDERS + 1)]
    if len(folder_names) <= _MAX_LISTED_FOLDERS:
        listings = listings.filter(is_in("folder", folder_names))
    zone.table("listings_rejects").overwrite(formatting.find_undated_listings(listings))
    return folder_counts.selectExpr("coalesce(sum(n_rows), 0)").first()[0]


def _prepare_income(landing: Landing, zone: Zone) -> _FormattedTable:
    income = _ingest_source(landing, zone, "income")
    return _FormattedTable(formatting.format_income(income), income.count())


def _prepare_incidents(landing: Landing, zone: Zone) -> _FormattedTable:
    incidents = _ingest_source(landing, zone, "incidents")
    zone.table("incidents_rejects").overwrite(
        formatting.incidents_without_year(incidents)
    )
    return _FormattedTable(formatting.format_incidents(incidents), incidents.count())


def _prepare_lookups(landing: Landing, zone: Zone) -> _FormattedTable:
    lookups = [_ingest_source(landing, zone, name) for name in landing.lookup_sources()]
    formatted, dropped_columns = formatting.format_lookups(lookups)
    return _FormattedTable(formatted, union_by_name(lookups).count(), dropped_columns)


_FORMATTERS: dict[str, Callable[[Landing, Zone], _FormattedTable]] = {
    "listings": _listings,
    "income": _prepare_income,
    "incidents": _prepare_incidents,
    "lookups": _prepare_lookups,
}
