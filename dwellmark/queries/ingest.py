"""Ingestion queries for source files and document collections."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators.reshape import stringify
from dwellmark.plans import collections, deliveries
from dwellmark.sources.documents import parse_typed_documents, find_malformed_documents
from dwellmark.sources.incident_csv import find_malformed_lines
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import scratch_zone


def incident_csv_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest all valid incident CSV files into one typed table, handling header variations."""
    lines_df = Landing(spark, landing_dir).read_lines("incident_files")
    return deliveries.ingest_incident_files(lines_df, scratch_zone(spark)).drop(
        "landed_at"
    )


def incident_csv_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine malformed incident CSV lines with their position and reason, for the provider to fix."""
    lines_df = Landing(spark, landing_dir).read_lines("incident_files")
    rejects_table = scratch_zone(spark).table("incident_lines_rejects")
    rejects_table.overwrite(find_malformed_lines(lines_df))
    return rejects_table.read()


def income_json_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest valid income JSON files as one row per neighbourhood and year."""
    files_df = Landing(spark, landing_dir).read_spread("income_files")
    return deliveries.ingest_income_files(files_df, scratch_zone(spark)).drop(
        "landed_at"
    )


def landing_file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report each source file's ingestion status (loaded, skipped or ignored) and row count."""
    landing = Landing(spark, landing_dir)
    log_table = scratch_zone(spark).table("load_log")
    log_table.overwrite(
        deliveries.build_ingestion_log(
            landing.read_lines("incident_files"), landing.read_spread("income_files")
        )
    )
    return log_table.read().drop("problem")


def zone_documents_read(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse listing documents into a typed table, tolerating missing fields and type drift."""
    documents_df = Landing(spark, landing_dir).read_spread("listing_documents")
    scratch_zone(spark).table("documents_rejects").overwrite(
        find_malformed_documents(documents_df)
    )
    return parse_typed_documents(documents_df)


def zone_documents_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export listings as JSON documents and read back the parsed fields with the raw JSON."""
    zone = scratch_zone(spark)
    listings_df = Landing(spark, landing_dir).read_spread("listings")
    collections.export_collection(listings_df.drop("landed_at"), zone, "listings")
    return collections.read_collection_with_text(zone, "listings").selectExpr(
        "row.property_code",
        "row.folder",
        "size(json_object_keys(doc)) AS field_count",
        "row.price",
        "row.latitude",
        "row.has_plan",
        "row.floor",
        "row.detailed_type.sub_typology",
        "row.suggested_texts.title",
        "row.description",
        "doc",
    )


def clean_schemaless_collection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean listing documents without a predefined schema and return a per-field report."""
    documents_df = Landing(spark, landing_dir).read_spread("listing_documents")
    return collections.clean_collection(documents_df, scratch_zone(spark), "documents")


def dedup_documents_by_id(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deduplicate listing documents by ID, with the number of copies and versions per ID."""
    return collections.deduplicate_documents(
        Landing(spark, landing_dir).read("listing_documents")
    )


def stringify_listing_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Convert nested and boolean listing columns to strings, for sinks that only support flat values."""
    string_columns = [
        "exterior",
        "new_development_finished",
        "detailed_type",
        "suggested_texts",
    ]
    listings_df = stringify(
        Landing(spark, landing_dir).read("listings"), string_columns
    )
    return listings_df.selectExpr(
        "property_code", "folder", "price", "floor", *string_columns
    )
