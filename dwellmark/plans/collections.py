"""Convert between tables and collections of JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.cleaning import dedup_by_key, is_sparse
from dwellmark.parallel import run_concurrently
from dwellmark.sources.documents import (
    extract_document_contents,
    find_malformed_documents,
)
from dwellmark.storage.tables import Zone
from dwellmark.storage.workspace import checkpoint


def export_collection(
    df: DataFrame, zone: Zone, name: str, append: bool = False
) -> None:
    """Write a DataFrame as JSON Lines, omitting null fields."""
    collection = zone.table(name, file_format="json")
    if append:
        collection.append(df)
    else:
        collection.overwrite(df)


def read_collection_with_text(zone: Zone, name: str) -> DataFrame:
    """Read each exported document as raw JSON (``doc``) and as a struct with the table's schema (``row``)."""
    collection = zone.table(name)
    parsed_doc = from_json("doc", collection.read().schema, {"mode": "FAILFAST"})
    return collection.read_lines().withColumn("row", parsed_doc)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one ``doc`` per ``_id``, with counts of total ``copies`` and distinct ``versions``."""
    versions = documents.groupBy("_id", "doc").agg(*named_columns(n_rows="count(*)"))
    return versions.groupBy("_id").agg(
        *named_columns(copies="sum(n_rows)", versions="count(*)", doc="max(doc)")
    )


def clean_collection(documents: DataFrame, zone: Zone, name: str) -> DataFrame:
    """Write a schemaless collection as a cleaned table and return a per-field report.

    Drops duplicate rows, then sparse fields, then duplicate keys. Documents remain key-value lists until
    sparse fields are dropped, so any number of rare fields is supported. Each retained field is populated
    in at least 20% of rows, which caps their number at five times the average fields per document.
    """
    distinct_df, _ = run_concurrently(
        zone.spark,
        lambda: checkpoint(_distinct_contents(documents)),
        lambda: zone.table(f"{name}_rejects").overwrite(
            find_malformed_documents(documents)
        ),
    )
    content_df = distinct_df.filter("content IS NOT NULL").select("_id", "content")
    field_counts, n_rows = run_concurrently(
        zone.spark,
        lambda: checkpoint(_count_non_missing(distinct_df)),
        content_df.count,
    )
    field_stats = assign(
        field_counts,
        distinct_rows=f"{n_rows}L",
        missing_rows=f"{n_rows}L - filled_rows",
    )
    report = assign(
        field_stats, kept=f"NOT {is_sparse('missing_rows', 'distinct_rows')}"
    )

    retained_fields = sorted(
        row.field for row in report.filter("kept").select("field").collect()
    )
    deduplicated_df = assign(
        dedup_by_key(content_df, ["_id"]), content="map_from_entries(content)"
    )
    flattened_df = deduplicated_df.selectExpr(
        "_id", *(f"content[{literal(field)}]" for field in retained_fields)
    )
    table = zone.table(name)
    table.overwrite(
        flattened_df.toDF(*_deduplicate_column_names(["_id", *retained_fields]))
    )
    return assign(report.drop("filled_rows"), rows_written=f"{table.read().count()}L")


def _distinct_contents(documents: DataFrame) -> DataFrame:
    """Return the distinct ``(_id, content)`` rows and distinct ``keys`` lists from a single parse.

    The key lists are needed to report always-missing fields, which never appear in ``content``.
    """
    stack_expr = (
        "stack(2, _id, content, NULL, NULL, NULL, keys) AS (_id, content, keys)"
    )
    return extract_document_contents(documents).selectExpr(stack_expr).distinct()


def _count_non_missing(distinct_df: DataFrame) -> DataFrame:
    field_occurrences = distinct_df.selectExpr(
        "explode(coalesce(content.key, keys)) AS field",
        "content IS NOT NULL AS has_value",
    )
    by_field = field_occurrences.filter("field != '_id'").groupBy("field")
    return by_field.agg(*named_columns(filled_rows="count_if(has_value)"))


def _deduplicate_column_names(fields: list[str]) -> list[str]:
    """Append underscores to empty or colliding names. Spark cannot write names that differ only in case."""
    unique_names: dict[str, str] = {}
    for name in fields:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
