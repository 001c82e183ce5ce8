"""Streaming queries over landed listing snapshots. Each maintains a table of the same name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmark.functions.missing import are_positive_finite, text_or_null
from dwellmark.functions.sql import assign, named_columns
from dwellmark.ml.registry import ModelVersions
from dwellmark.parallel import run_concurrently
from dwellmark.plans import features, formatting, sightings
from dwellmark.plans.features import CITY_SCOPE, Scope
from dwellmark.plans.listing_state import update_from_observations
from dwellmark.plans.refresh import sort_partitions_by_date, find_new_listings
from dwellmark.storage.merges import merge_rows
from dwellmark.streaming.feeds import Feed, append_batch_idempotently

FORMATTED_LISTINGS = "listings"
SCORED_LISTINGS = "scored_listings"
MONTHLY_PRICES = "monthly_prices"
PRICE_CUTS = "price_cuts"
MARKET_SPELLS = "market_spells"

OVERDUE_AFTER_DAYS = 14

_MONTH_KEY = ["month_start", "property_type"]


def follow_formatted_listings(feed: Feed) -> StreamingQuery:
    """Format and append each batch's new listings, and route undated rows to a rejects table."""
    locator = formatting.neighborhood_locator(feed.landing.read("boundaries"))
    table = feed.zone.table(FORMATTED_LISTINGS, partition_by="year")
    rejects_table = feed.zone.table("listings_rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = formatting.with_official_neighborhood(
            find_new_listings(batch_df, table), locator
        )
        run_concurrently(
            feed.zone.spark,
            lambda: append_batch_idempotently(
                table, sort_partitions_by_date(listings_df), batch_id
            ),
            lambda: append_batch_idempotently(
                rejects_table, formatting.find_undated_listings(batch_df), batch_id
            ),
        )

    return feed.follow(FORMATTED_LISTINGS, "listings", process_batch)


def stream_scored_listings(
    feed: Feed, registry: ModelVersions, version: int, scope: Scope = CITY_SCOPE
) -> StreamingQuery:
    """Score and append new listings using a saved model and the feature table's preprocessing.

    Missing floors are imputed with the value saved with the model, so features do not depend on the batch.
    """
    landing = feed.landing
    income_df = formatting.format_income(landing.read("income"))
    incidents_df = formatting.format_incidents(landing.read("incidents"))
    model, locator, area_metrics = run_concurrently(
        landing.spark,
        lambda: registry.load(version),
        lambda: formatting.neighborhood_locator(landing.read("boundaries")),
        lambda: features.join_area_metrics(income_df, incidents_df, scope),
    )
    floor_fill = registry.notes(version)["floor_fill"]
    table = feed.zone.table(SCORED_LISTINGS, partition_by="year")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = formatting.with_official_neighborhood(
            find_new_listings(scope.select_landed(batch_df), table), locator
        )
        listing_features_df = listings_df.selectExpr(
            *features.LISTING_FEATURE_COLUMNS, "fingerprint", "snapshot_date"
        )
        scored_df = model.score(
            features.build_feature_rows(listing_features_df, area_metrics, floor_fill)
        )
        append_batch_idempotently(
            table,
            sort_partitions_by_date(assign(scored_df, model_version=str(version))),
            batch_id,
        )

    return feed.follow(SCORED_LISTINGS, "listings", process_batch)


def follow_monthly_prices(
    feed: Feed, overdue_after_days: int = OVERDUE_AFTER_DAYS
) -> StreamingQuery:
    """Maintain price aggregates per month and property type, counting late-arriving rows separately.

    Lateness is based on each row's landing time rather than a watermark, so the aggregates do not
    depend on arrival order.
    """
    table = feed.zone.table(MONTHLY_PRICES)
    is_on_time = f"datediff(date(landed_at), snapshot_date) <= {overdue_after_days}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.marks().get("batch_id") == batch_id:
            return
        agg_inputs = named_columns(
            month_start="trunc(snapshot_date, 'month')",
            property_type=text_or_null("property_type"),
            n_rows=f"bigint({is_on_time})",
            overdue_rows=f"bigint(NOT {is_on_time})",
            total_size=f"if({is_on_time}, size, NULL)",
            **dict.fromkeys(
                ["min_price", "max_price", "total_price"],
                f"if({is_on_time}, price, NULL)",
            ),
        )
        valid_df = formatting.filter_dated_listings(
            batch_df.filter(are_positive_finite("price", "size"))
        )
        merge_rows(
            table,
            _MONTH_KEY,
            valid_df.select(*agg_inputs),
            _aggregate_monthly_prices,
            {"batch_id": batch_id},
        )

    columns = ["folder", "landed_at", "property_type", "price", "size"]
    return feed.follow(MONTHLY_PRICES, "listings", process_batch, columns)


def follow_price_cuts(feed: Feed) -> StreamingQuery:
    """Maintain a table of listings currently priced below their peak price."""
    return _start_listings_stream(feed, PRICE_CUTS, sightings.price_cuts)


def follow_market_spells(feed: Feed) -> StreamingQuery:
    """Maintain each listing's on-market intervals. A late-arriving row may extend one or merge two."""
    return _start_listings_stream(feed, MARKET_SPELLS, sightings.market_spells)


def _aggregate_monthly_prices(amounts: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n_rows", "overdue_rows", "total_price", "total_size")
    }
    monthly_df = amounts.groupBy(*_MONTH_KEY).agg(
        *named_columns(
            **sum_exprs, min_price="min(min_price)", max_price="max(max_price)"
        )
    )
    return assign(monthly_df, price_per_m2="total_price / total_size")


def _start_listings_stream(
    feed: Feed, name: str, transform: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_from_observations(feed.zone, name, batch_df, transform)

    return feed.follow(
        name, "listings", process_batch, columns=["property_code", "folder", "price"]
    )
