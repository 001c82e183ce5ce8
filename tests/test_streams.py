"""Test that streaming results match batch results despite out-of-order rows, duplicates and mid-batch failures."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dwellmark.ml.registry import ModelVersions
from dwellmark.plans.listing_state import read_listing_table
from dwellmark.queries import landed
from dwellmark.queries.sql import load_statement
from dwellmark.sources.landing import Landing
from dwellmark.storage.merges import read_current_rows
from dwellmark.streaming import documents, incidents, listings
from dwellmark.streaming.feeds import Feed
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    append_landing_rows,
    make_listing,
    collect_sorted_tuples,
)


@pytest.fixture
def replay(spark, zone, small_dir, tmp_path, failing_write):
    """Replay a source in three overlapping batches, restarting the stream twice (once after a write failure)."""

    def replay_source(source_name, start_stream, failing_table):
        rows = pq.read_table(f"{small_dir}/{source_name}.parquet")
        first_indices, second_indices, third_indices = np.array_split(
            np.random.default_rng(4).permutation(len(rows)), 3
        )
        landing = Landing(
            spark, small_dir, {source_name: f"{tmp_path}/{source_name}.parquet"}
        )
        feed = Feed(landing, zone, files_per_batch=1)
        append_landing_rows(tmp_path, source_name, rows.take(first_indices))
        start_stream(feed).awaitTermination()
        append_landing_rows(tmp_path, source_name, rows.take(second_indices))
        duplicates = rows.take(first_indices[::2])
        if "file_id" in duplicates.column_names:
            duplicates = duplicates.set_column(
                0, "file_id", pc.negate(duplicates["file_id"])
            )
        append_landing_rows(
            tmp_path,
            source_name,
            pa.concat_tables([rows.take(third_indices), duplicates]),
        )
        with failing_write(failing_table):
            start_stream(feed).awaitTermination()
        start_stream(feed).awaitTermination()
        for static_source in ("boundaries", "income", "incidents"):
            append_landing_rows(
                tmp_path,
                static_source,
                pq.read_table(f"{small_dir}/{static_source}.parquet"),
            )
        return str(tmp_path)

    return replay_source


@pytest.mark.parametrize(
    ("query", "source", "follow", "table"),
    [
        (
            "stream_formatted_listings",
            "listings",
            listings.follow_formatted_listings,
            "listings",
        ),
        (
            "stream_monthly_prices",
            "listings",
            listings.follow_monthly_prices,
            "monthly_prices",
        ),
        ("stream_price_cuts", "listings", listings.follow_price_cuts, "price_cuts"),
        (
            "stream_listing_spells",
            "listings",
            listings.follow_market_spells,
            "market_spells",
        ),
        (
            "stream_incident_totals",
            "incident_files",
            incidents.follow_incident_totals,
            "incident_totals",
        ),
        (
            "stream_document_enrichment",
            "listing_documents",
            documents.follow_enriched_documents,
            "enriched_documents",
        ),
    ],
)
def test_stream_matches_reference_sql(zone, replay, query, source, follow, table):
    landing_dir = replay(source, follow, table)
    connection = connect_duckdb(landing_dir)
    columns = connection.sql(load_statement(query)).columns
    assert_matches_sql(
        read_current_rows(zone.table(table)).select(columns),
        load_statement(query),
        landing_dir,
    )
    if table == "listings":
        undated_rows = connection.sql(load_statement("dated_rows")).filter(
            "snapshot_date IS NULL"
        )
        assert zone.table("listings_rejects").read().count() == len(undated_rows) > 0


def test_streaming_scores_match_batch_scores_for_same_model(
    spark, zone, small_dir, replay
):
    registry = ModelVersions(zone)
    features = landed.price_features(Landing(spark, small_dir))
    version = landed.train_and_save_small_forest(features, registry)
    replay(
        "listings",
        lambda feed: listings.stream_scored_listings(feed, registry, version),
        "scored_listings",
    )
    expected_df = registry.load(version).score(features.rows)
    assert_rows_equal(
        zone.table("scored_listings").read().select(expected_df.columns),
        collect_sorted_tuples(expected_df),
        tolerance=0,
    )


def test_late_lower_price_on_peak_date_retracts_price_cut(spark, zone, tmp_path):
    feed = Feed(Landing(spark, str(tmp_path)), zone)
    price_cut = (1, date(2020, 3, 14), 90.0, date(2020, 3, 7), 100.0, 10.0)
    batches = [
        (
            [
                make_listing(1, "2020_03_07", price=100.0),
                make_listing(1, "2020_03_14", price=90.0),
            ],
            [price_cut],
        ),
        ([make_listing(1, "2020_03_07", price=80.0)], []),
    ]
    for rows, expected in batches:
        append_landing_rows(tmp_path, "listings", rows)
        listings.follow_price_cuts(feed).awaitTermination()
        assert_rows_equal(read_listing_table(zone, listings.PRICE_CUTS), expected)


def test_late_snapshot_with_different_schema_merges_market_spells(
    spark, zone, tmp_path
):
    def write_snapshot(day, columns):
        snapshot_dir = tmp_path / "listings" / f"{day:%Y_%m_%d}_listings"
        snapshot_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), snapshot_dir / "part.parquet")

    def refresh_and_read_spells():
        listings.follow_market_spells(
            Feed(Landing(spark, str(tmp_path)), zone)
        ).awaitTermination()
        return read_listing_table(zone, listings.MARKET_SPELLS)

    first_date = date(2020, 1, 1)
    middle_date = date(2020, 1, 22)
    last_date = date(2020, 2, 12)
    for day in (first_date, last_date):
        write_snapshot(day, {"property_code": [1], "price": [100.0]})
    assert_rows_equal(
        refresh_and_read_spells(),
        [(1, first_date, first_date, 1, 100.0), (1, last_date, last_date, 1, 100.0)],
    )
    write_snapshot(middle_date, {"propertyCode": ["1"], "price": ["90"]})
    assert_rows_equal(refresh_and_read_spells(), [(1, first_date, last_date, 3, 90.0)])


def test_monthly_prices_stream_ingests_dated_folders(spark, zone, tmp_path):
    # Use far-future snapshot dates so files written today are not treated as late data.
    for day, price in (("2999_01_05", 100.0), ("2999_01_12", 500.0)):
        (tmp_path / "listings" / day).mkdir(parents=True)
        pq.write_table(
            pa.table({"price": [price], "size": [10]}),
            tmp_path / "listings" / day / "part.parquet",
        )
        listings.follow_monthly_prices(
            Feed(Landing(spark, str(tmp_path)), zone)
        ).awaitTermination()
    monthly_prices_df = read_current_rows(zone.table(listings.MONTHLY_PRICES))
    assert_rows_equal(
        monthly_prices_df.select("n_rows", "min_price", "max_price", "price_per_m2"),
        [(2, 100.0, 500.0, 30.0)],
    )


def test_running_stream_ingests_csv_and_skips_malformed_files(spark, zone, tmp_path):
    input_dir = tmp_path / "incident_files"
    header = "NK_Any,Nom_barri,Numero_incidents_GUB\n"
    input_dir.mkdir()
    stream = incidents.follow_incident_totals(
        Feed(Landing(spark, str(tmp_path)), zone, interval="100 milliseconds")
    )
    # The second file is intentionally malformed, and the last is empty.
    for file_index, lines in enumerate(
        ["2020,,3\n2020,a,", "2020,a,1\nn/d,a,1", "2020,,3\n2020,,4", ""]
    ):
        (tmp_path / "upload").write_text(lines and header + lines)
        (tmp_path / "upload").rename(input_dir / f"{file_index}.csv")
        # Wait twice: the first call may return after a micro-batch that listed the directory just before the file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
    stream.stop()
    totals_df = read_current_rows(zone.table(incidents.INCIDENT_TOTALS))
    assert_rows_equal(totals_df, [(None, 2020, 2, 7), ("a", 2020, 1, None)])
    skipped_df = zone.table("incident_files_skipped").read().select("entry", "reason")
    assert_rows_equal(skipped_df, [("1.csv", "year"), ("3.csv", "header")])
