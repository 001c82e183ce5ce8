"""Ingest incident and income files and track the load status of each file."""

from pyspark.sql import DataFrame

from dwellmark.plans.formatting import explode_yearly_income
from dwellmark.sources.deliveries import Delivery, TextLines, raise_if_skipped
from dwellmark.sources.incident_csv import parse_incident_files
from dwellmark.sources.income_json import parse_income_files
from dwellmark.storage.merges import append_new_rows
from dwellmark.storage.tables import Table, Zone


def ingest_incident_files(
    text: TextLines, zone: Zone, skip_broken: bool = True
) -> DataFrame:
    """Return typed rows from valid CSV files. Log malformed files in the zone if ``skip_broken``, else raise."""
    return _ingest(
        parse_incident_files(text), zone.table("incidents_skipped_files"), skip_broken
    )


def ingest_income_files(
    files: DataFrame, zone: Zone, skip_broken: bool = True
) -> DataFrame:
    """Return yearly income from valid JSON files. Log malformed files in the zone if ``skip_broken``, else raise."""
    return explode_yearly_income(
        _ingest(
            parse_income_files(files), zone.table("income_skipped_files"), skip_broken
        )
    )


def build_ingestion_log(incident_text: TextLines, income_files: DataFrame) -> DataFrame:
    """Return the status (loaded, skipped or ignored) and row count of each input file."""
    incident_log = parse_incident_files(incident_text).files.selectExpr(
        "'incidents' AS source", "*"
    )
    return incident_log.union(
        parse_income_files(income_files).files.selectExpr("'income'", "*")
    )


def _ingest(
    delivery: Delivery, skipped_files_table: Table, skip_broken: bool
) -> DataFrame:
    if not skip_broken:
        raise_if_skipped(delivery.skipped)
    append_new_rows(skipped_files_table, delivery.skipped)
    return delivery.records
