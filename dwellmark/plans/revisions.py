"""Upsert revision files into the stored incident counts and income metrics.

Each stored row records its source file. A merge keeps the latest record per key, so merges are
idempotent and files can be applied out of order.
"""

from pyspark.sql import DataFrame

from dwellmark.functions.missing import text_or_null
from dwellmark.functions.sql import assign, named_columns
from dwellmark.parallel import run_concurrently
from dwellmark.plans.deliveries import ingest_incident_files, ingest_income_files
from dwellmark.plans.formatting import (
    clean_incidents,
    format_income,
    incidents_without_year,
)
from dwellmark.sources.deliveries import TextLines
from dwellmark.storage.merges import (
    append_new_rows,
    read_current_rows,
    merge_rows,
    replace_rows_by_key,
    filter_by_keys,
    init_keyed_table,
)
from dwellmark.storage.tables import Zone
from dwellmark.storage.workspace import checkpoint

INCIDENT_KEY = ("codi_incident", "codi_barri", "nk_any", "mes_any")
INCOME_KEY = ("neigh_name", "year")

_HAS_INCIDENT_KEY = " AND ".join(
    f"isnotnull({key_expr})"
    for key_expr in (text_or_null("codi_incident"), *INCIDENT_KEY[1:])
)
_HAS_INCOME_KEY = f"isnotnull({text_or_null('neigh_name')}) AND isnotnull(year)"
_VERSION_KEY = (*INCOME_KEY, "pop", "rfd")
_NULL_FILE_METADATA = {
    "file_id": "bigint(NULL)",
    "landed_at": "cast(NULL AS timestamp_ntz)",
}


def init_incident_counts(zone: Zone, incidents: DataFrame) -> None:
    """Initialize monthly counts from the original export, quarantining rows with incomplete keys."""
    cleaned = checkpoint(assign(clean_incidents(incidents), **_NULL_FILE_METADATA))
    run_concurrently(
        zone.spark,
        lambda: zone.table("incident_counts_rejects").overwrite(
            _find_incomplete_keys(cleaned, _HAS_INCIDENT_KEY)
        ),
        lambda: zone.table("incidents_rejects").overwrite(
            incidents_without_year(incidents)
        ),
    )
    init_keyed_table(
        zone.table("incident_counts"), INCIDENT_KEY, _counts_per_delivery(cleaned)
    )


def merge_incident_files(
    zone: Zone, csv_lines: TextLines, skip_broken: bool = True
) -> None:
    """Upsert incident counts from CSV revision files."""
    updates = checkpoint(ingest_incident_files(csv_lines, zone, skip_broken).distinct())
    append_new_rows(
        zone.table("incident_counts_rejects"),
        _find_incomplete_keys(updates, _HAS_INCIDENT_KEY),
    )
    merge_rows(
        zone.table("incident_counts"),
        INCIDENT_KEY,
        _counts_per_delivery(updates),
        _get_latest_counts,
    )


def read_incident_counts(zone: Zone) -> DataFrame:
    """Read the current counts with their source file and merge action: 'kept', 'updated' or 'inserted'."""
    action = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_export THEN 'updated' ELSE 'inserted' END"
    current = read_current_rows(zone.table("incident_counts"))
    return current.selectExpr(
        *INCIDENT_KEY, "numero_incidents_gub", "file_id", f"{action} AS action"
    )


def read_revised_incidents(zone: Zone) -> DataFrame:
    """Read current counts by year and ``nom_barri``, plus export rows whose incomplete keys prevent revision."""
    current = read_current_rows(zone.table("incident_counts")).selectExpr(
        "nk_any", "inline(by_name)"
    )
    return current.union(
        zone.table("incident_counts_rejects")
        .read()
        .filter("file_id IS NULL")
        .select(current.columns)
    )


def init_income_metrics(zone: Zone, income: DataFrame) -> None:
    """Store one row per neighborhood and year from the original records, quarantining rows missing either."""
    metrics = assign(format_income(income), **_NULL_FILE_METADATA)
    versions = zone.table("income_versions")
    zone.table("income_rejects").overwrite(
        _find_incomplete_keys(metrics, _HAS_INCOME_KEY)
    )
    init_keyed_table(
        versions, _VERSION_KEY, _get_latest_per_version(metrics.filter(_HAS_INCOME_KEY))
    )
    init_keyed_table(
        zone.table("income_figures"),
        INCOME_KEY,
        _select_current_version(read_current_rows(versions)),
    )


def merge_income_files(zone: Zone, files: DataFrame, skip_broken: bool = True) -> None:
    """Upsert income metrics from JSON revision files.

    All versions are retained in a separate history table, from which the current version of each
    incoming key is recomputed.
    """
    updates = ingest_income_files(files, zone, skip_broken).select(
        *_VERSION_KEY, *_NULL_FILE_METADATA
    )
    append_new_rows(
        zone.table("income_rejects"), _find_incomplete_keys(updates, _HAS_INCOME_KEY)
    )
    versions = zone.table("income_versions")
    candidates = updates.filter(_HAS_INCOME_KEY)
    merge_rows(versions, _VERSION_KEY, candidates, _get_latest_per_version)
    keys = checkpoint(candidates.select(*INCOME_KEY).distinct())
    replace_rows_by_key(
        zone.table("income_figures"),
        keys,
        _select_current_version(filter_by_keys(read_current_rows(versions), keys)),
    )


def read_income_metrics(zone: Zone) -> DataFrame:
    """Read the current income metrics with their source file and version count."""
    return read_current_rows(zone.table("income_figures"))


def _find_incomplete_keys(df: DataFrame, has_key: str) -> DataFrame:
    return assign(df.filter(f"NOT ({has_key})"), reason="'incomplete_key'")


def _counts_per_delivery(incidents: DataFrame) -> DataFrame:
    """Sum incidents per key and file, with a breakdown by neighborhood name variant in ``by_name``.

    A key has about one row per file, so map-side aggregation would not reduce the shuffle. Both
    aggregation levels share one shuffle, and the window sorts once, in the key order that the merge
    and write need.
    """
    delivery_key = [*INCIDENT_KEY, "landed_at", "file_id"]
    sum_expr = "sum(numero_incidents_gub)"
    partitioned = incidents.filter(_HAS_INCIDENT_KEY).repartition(*delivery_key)
    per_name = partitioned.groupBy(*delivery_key, "nom_barri").agg(
        *named_columns(numero_incidents_gub=sum_expr)
    )
    window_spec = f"PARTITION BY {', '.join(delivery_key)} ORDER BY nom_barri"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    columns = named_columns(
        by_name=f"collect_list(struct(nom_barri, numero_incidents_gub)) {unbounded_window}",
        in_export="file_id IS NULL",
        numero_incidents_gub=f"{sum_expr} {unbounded_window}",
    )
    return (
        per_name.select(*delivery_key, "nom_barri", *columns)
        .filter("nom_barri <=> by_name[0].nom_barri")
        .drop("nom_barri")
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per key. The original export has a null ``landed_at``, so any file supersedes it."""
    latest = counts.groupBy(*INCIDENT_KEY).agg(
        *named_columns(
            winner="max(struct(landed_at, file_id, numero_incidents_gub, by_name))",
            in_export="bool_or(in_export)",
        )
    )
    return latest.selectExpr("* EXCEPT (winner)", "winner.*")


def _get_latest_per_version(candidates: DataFrame) -> DataFrame:
    by_version = candidates.groupBy(*_VERSION_KEY)
    latest = by_version.agg(*named_columns(delivery="max(struct(landed_at, file_id))"))
    return latest.selectExpr("* EXCEPT (delivery)", "delivery.*")


def _select_current_version(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*INCOME_KEY).agg(
        *named_columns(
            winner="max(struct(landed_at, file_id, rfd, pop))", versions="count(*)"
        )
    )
    return latest.selectExpr(
        *INCOME_KEY, "winner.pop", "winner.rfd", "winner.file_id", "versions"
    )
