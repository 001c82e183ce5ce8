"""Queries that run each streaming job until it has processed all available data in a landing zone."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.ml.registry import ModelVersions
from dwellmark.plans.listing_state import read_listing_table
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing
from dwellmark.storage.merges import read_current_rows
from dwellmark.storage.workspace import scratch_zone
from dwellmark.streaming import documents, incidents, listings
from dwellmark.streaming.feeds import Feed


def stream_formatted_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the formatted listings in micro-batches as files arrive."""
    feed = _create_feed(spark, landing_dir)
    listings.follow_formatted_listings(feed).awaitTermination()
    listings_df = feed.zone.table(listings.FORMATTED_LISTINGS).read()
    base_columns = ("property_code", "folder", "year", "neighborhood", "municipality")
    return listings_df.selectExpr(
        *base_columns, "price", "size", "floor", "has_lift", "status", "typology"
    )


def stream_incident_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update yearly incident totals per neighbourhood as CSV files arrive."""
    feed = _create_feed(spark, landing_dir)
    incidents.follow_incident_totals(feed).awaitTermination()
    return read_current_rows(feed.zone.table(incidents.INCIDENT_TOTALS))


def stream_document_enrichment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Enrich incoming listing documents with their area's incidents, population and income."""
    feed = _create_feed(spark, landing_dir)
    documents.follow_enriched_documents(feed).awaitTermination()
    return feed.zone.table(documents.ENRICHED_DOCUMENTS).read()


def stream_monthly_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate monthly price metrics per property type, counting late-arriving rows separately."""
    feed = _create_feed(spark, landing_dir)
    listings.follow_monthly_prices(feed).awaitTermination()
    return read_current_rows(feed.zone.table(listings.MONTHLY_PRICES)).drop(
        "total_price", "total_size"
    )


def stream_price_cuts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Track listings currently priced below their previous maximum."""
    feed = _create_feed(spark, landing_dir)
    listings.follow_price_cuts(feed).awaitTermination()
    return read_listing_table(feed.zone, listings.PRICE_CUTS)


def stream_listing_spells(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sessionize listings into continuous periods on the market, merging them when a late row fills a gap."""
    feed = _create_feed(spark, landing_dir)
    listings.follow_market_spells(feed).awaitTermination()
    return read_listing_table(feed.zone, listings.MARKET_SPELLS)


def stream_price_scoring(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Prepare features for incoming listings and score them with a saved model."""
    feed = _create_feed(spark, landing_dir)
    registry = ModelVersions(feed.zone)
    version = landed.train_and_save_small_forest(
        landed.price_features(feed.landing), registry
    )
    listings.stream_scored_listings(feed, registry, version).awaitTermination()
    scored_df = feed.zone.table(listings.SCORED_LISTINGS).read()
    return scored_df.selectExpr(
        "property_code", "folder", "floor", "price", "scored", "prediction"
    )


def _create_feed(spark: SparkSession, landing_dir: str) -> Feed:
    return Feed(Landing(spark, landing_dir), scratch_zone(spark))
