"""Streaming enrichment of listing documents."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmark.parallel import run_concurrently
from dwellmark.plans.features import AREA_COLUMNS, AREA_KEY, build_area_profiles
from dwellmark.plans.formatting import format_incidents, format_income
from dwellmark.sources.documents import parse_typed_documents, find_malformed_documents
from dwellmark.streaming.feeds import Feed, append_batch_idempotently

ENRICHED_DOCUMENTS = "enriched_documents"


def follow_enriched_documents(feed: Feed) -> StreamingQuery:
    """Append valid documents enriched with area metrics, and route malformed ones to a rejects table.

    Area metrics are computed once, when the stream starts.
    """
    landing = feed.landing
    profiles_df = build_area_profiles(
        format_income(landing.read("income")),
        format_incidents(landing.read("incidents")),
    )
    table = feed.zone.table(ENRICHED_DOCUMENTS)
    rejects_table = feed.zone.table(f"{ENRICHED_DOCUMENTS}_rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_typed_documents(
            landing.spread("listing_documents", batch_df), keep=["_id"]
        )
        joined_df = parsed_df.join(profiles_df, AREA_KEY, "left")
        enriched_df = joined_df.selectExpr(
            "_id", "property_code", *AREA_KEY, "price", *AREA_COLUMNS
        )
        run_concurrently(
            landing.spark,
            lambda: append_batch_idempotently(table, enriched_df, batch_id),
            lambda: append_batch_idempotently(
                rejects_table, find_malformed_documents(batch_df), batch_id
            ),
        )

    return feed.follow(ENRICHED_DOCUMENTS, "listing_documents", process_batch)
