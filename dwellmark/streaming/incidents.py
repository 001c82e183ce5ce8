"""Streaming aggregation of incident CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmark.functions.dates import month_number
from dwellmark.functions.sql import assign, named_columns
from dwellmark.sources.deliveries import TextLines, raise_if_skipped
from dwellmark.sources.incident_csv import CSV_COLUMNS, parse_incident_files
from dwellmark.storage.merges import append_new_rows, merge_rows, filter_by_keys
from dwellmark.storage.tables import Table
from dwellmark.storage.workspace import checkpoint
from dwellmark.streaming.feeds import Feed

INCIDENT_TOTALS = "incident_totals"

_TOTALS_KEY = ["nom_barri", "year"]


def follow_incident_totals(feed: Feed) -> StreamingQuery:
    """Maintain incident totals per neighbourhood and year, deduplicating records across all files.

    Each batch merges its new records into the totals, then appends them to the deduplication table. If
    it fails between the two commits, the retry finds the same new records and skips the completed step.
    """
    lines_table = feed.zone.table("incident_lines")
    totals_table = feed.zone.table(INCIDENT_TOTALS)

    def process_batch(batch: TextLines, batch_id: int) -> None:
        metadata = {"batch_id": batch_id}
        if lines_table.marks() == metadata:
            return
        parsed = parse_incident_files(batch)
        if not feed.landing.skip_broken:
            raise_if_skipped(parsed.skipped)
        append_new_rows(feed.zone.table("incident_files_skipped"), parsed.skipped)
        new_df = checkpoint(find_new_records(parsed.records, lines_table))
        if totals_table.marks().get("batch_id") != batch_id:
            amounts = new_df.select(
                "nom_barri",
                *named_columns(
                    year="nk_any", n_lines="1L", nof_incidents="numero_incidents_gub"
                )
            )
            merge_rows(totals_table, _TOTALS_KEY, amounts, _aggregate_totals, metadata)
        lines_table.append(new_df.sortWithinPartitions("month"), metadata)

    return feed.follow_lines(INCIDENT_TOTALS, "incident_files", process_batch)


def find_new_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Return distinct records not yet in the table, with the ``month`` column used to prune its scan."""
    with_month_df = assign(
        records_df, month=month_number("nk_any", "coalesce(mes_any, 0)")
    )
    lines_df = with_month_df.select("month", *CSV_COLUMNS)
    return (
        lines_df.subtract(filter_by_keys(table.read(), lines_df))
        if table.exists()
        else lines_df.distinct()
    )


def _aggregate_totals(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*_TOTALS_KEY).agg(
        *named_columns(n_lines="sum(n_lines)", nof_incidents="sum(nof_incidents)")
    )
