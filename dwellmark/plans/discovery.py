"""Schema discovery: preserve and profile snapshot columns that are not in the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dwellmark.functions.sql import named_columns, quote
from dwellmark.operators.cleaning import normalize_missing
from dwellmark.operators.reshape import flatten_structs
from dwellmark.plans.formatting import IS_UNDATED, filter_dated_listings
from dwellmark.reports import create_report_df
from dwellmark.sources.parquet_layouts import field_name_variants
from dwellmark.sources.snapshots import read_snapshots
from dwellmark.storage.tables import Zone


def discover_snapshot_columns(root: str, declared_schema: str, zone: Zone) -> DataFrame:
    """Write the rows from dated folders with a merged schema and return a per-column report.

    Structs are flattened. The report shows whether each column was ``declared``, how many
    ``folders`` contain it, the dates it was first and last seen, and its non-missing row count.
    """
    snapshots, skipped_files, folder_columns = read_snapshots(
        zone.spark, root, declared_schema, keep_undeclared=True
    )
    zone.table("snapshots_skipped_files").overwrite(skipped_files)
    table = zone.table("snapshots")
    table.overwrite(flatten_structs(snapshots.filter(f"NOT ({IS_UNDATED})")))
    stored_df = normalize_missing(table.read())
    declared_names = StructType.fromDDL(declared_schema).names
    non_missing_counts = stored_df.selectExpr(
        *(f"count({quote(name)})" for name in stored_df.columns)
    ).first()
    # A declared column is stored under its declared name, whichever name variant the source file uses.
    count_records = [
        {"spelling": variant.lower(), "filled_rows": count}
        for name, count in zip(stored_df.columns, non_missing_counts, strict=True)
        for variant in (field_name_variants(name) if name in declared_names else [name])
    ]
    column_stats = (
        filter_dated_listings(folder_columns)
        .groupBy("column_name", "declared")
        .agg(
            *named_columns(
                folders="count(*)",
                first_seen="min(snapshot_date)",
                last_seen="max(snapshot_date)",
            )
        )
    )
    counts_df = create_report_df(
        zone.spark, count_records, "spelling string, filled_rows bigint"
    )
    return (
        column_stats.join(counts_df, expr("lower(column_name) = spelling"), "left")
        .drop("spelling")
        .fillna(0)
    )
