"""Test that incremental jobs match a full load despite duplicates, out-of-order input and interruptions."""

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellmark.plans import listing_state, revisions
from dwellmark.plans.features import build_feature_table, feature_table
from dwellmark.plans.formatted_zone import build_formatted_zone
from dwellmark.plans.formatting import LISTING_COLUMNS
from dwellmark.plans.refresh import refresh_feature_table
from dwellmark.plans.restatement import restate_feature_table
from dwellmark.queries.sql import load_statement
from dwellmark.queries.upkeep import feature_table_refresh
from dwellmark.sources.deliveries import split_into_lines
from dwellmark.sources.landing import Landing
from dwellmark.storage.files import size_in_bytes
from dwellmark.storage.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    append_landing_rows,
    make_listing,
    get_physical_plan,
    source,
)
from tests.town import (
    EAST,
    make_incident_row,
    home,
    write_town_tables,
    make_square_neighbourhood,
)

LATE_ARRIVAL_TIME = datetime(2022, 6, 1)


def test_late_snapshot_updates_first_seen_but_not_current_state(spark, zone):
    batches = [
        [
            make_listing(1, "2020_03_07", price=5.0, status="good"),
            make_listing(2, price=None, status="good"),
        ],
        [
            make_listing(1, "2020_03_14", price=None, status="nan"),
            make_listing(2, price=9.0, status="renew"),
        ],
        [
            make_listing(
                1, "2020_01_04", price=7.0, status="renew", landed_at=LATE_ARRIVAL_TIME
            ),
            make_listing(2**40, folder="tmp"),
        ],
    ]
    for batch in [*batches, batches[0]]:
        listing_state.merge_current_state(zone, source(spark, "listings", batch))
    latest_date = date(2020, 3, 14)
    current_df = listing_state.read_listing_table(zone, listing_state.CURRENT_LISTINGS)
    assert_rows_equal(
        current_df.drop("landed_at"),
        [
            (1, date(2020, 1, 4), latest_date, None, None),
            (2, latest_date, latest_date, 9.0, "renew"),
        ],
    )


def test_sync_resumes_after_failure_and_reprocesses_year_with_new_rows(
    spark, zone, small_dir, failing_write
):
    listings_df = Landing(spark, small_dir).read("listings")
    table_name = listing_state.CURRENT_LISTINGS
    listing_state.sync_current_state(
        zone, listings_df.filter("landed_at < '2020-07-01'")
    )
    with failing_write(table_name):
        listing_state.sync_current_state(zone, listings_df)
    for _ in range(2):
        listing_state.sync_current_state(zone, listings_df)
    # One commit per merged year (two initially, three later), plus one compaction.
    assert zone.table(table_name).version() == 2 + 3 + 1
    current_df = listing_state.read_listing_table(zone, table_name).drop("landed_at")
    assert_matches_sql(current_df, load_statement("listing_current_upsert"), small_dir)


def test_late_row_splits_price_period_without_rewriting_other_listings(
    spark, zone, failing_write
):
    initial_rows = [
        make_listing(1, f"2020_03_{day:02d}", price=100.0) for day in (1, 8, 15)
    ] + [make_listing(2**23, price=1.0)]
    late_df = source(
        spark,
        "listings",
        [make_listing(1, "2020_03_08", price=90.0, landed_at=LATE_ARRIVAL_TIME)],
    )
    listing_state.update_price_history(zone, source(spark, "listings", initial_rows))
    initial_files = set(zone.table(listing_state.PRICE_HISTORY).read().inputFiles())
    with failing_write(listing_state.PRICE_HISTORY):
        listing_state.update_price_history(zone, late_df)
    for _ in range(2):
        listing_state.update_price_history(zone, late_df)
    start_date, drop_date, recovery_date = (date(2020, 3, day) for day in (1, 8, 15))
    split_periods = [
        (1, start_date, drop_date, 100.0, None, 1),
        (1, drop_date, recovery_date, 90.0, 100.0, 1),
        (1, recovery_date, None, 100.0, 90.0, 1),
    ]
    unchanged_period = (2**23, date(2020, 3, 14), None, 1.0, None, 1)
    assert_rows_equal(
        listing_state.read_listing_table(zone, listing_state.PRICE_HISTORY),
        [*split_periods, unchanged_period],
    )
    assert initial_files and initial_files < set(
        zone.table(listing_state.PRICE_HISTORY).read().inputFiles()
    )


@pytest.mark.parametrize(
    "merge", [listing_state.merge_current_state, listing_state.update_price_history]
)
def test_small_merge_into_large_table_has_low_write_amplification(spark, zone, merge):
    def make_snapshot(row_count, day):
        literal_columns = (
            f"'{day}' AS folder",
            "TIMESTAMP_NTZ '2021-01-01' AS landed_at",
            "'good' AS status",
        )
        return spark.range(0, 200_000, 200_000 // row_count).selectExpr(
            "id AS property_code", "rand(1) AS price", *literal_columns
        )

    merge(zone, make_snapshot(200_000, "2020_03_07"))
    initial_bytes = size_in_bytes(spark, zone.root)
    merge(zone, make_snapshot(10, "2020_03_14"))
    assert size_in_bytes(spark, zone.root) - initial_bytes < initial_bytes / 100


def test_incident_merge_is_idempotent_and_order_independent(
    spark, zone, medium_dir, failing_write
):
    landing = Landing(spark, medium_dir)
    files_df = landing.read("incident_files")
    revisions.init_incident_counts(zone, landing.read("incidents"))
    with failing_write("incident_counts"):
        revisions.merge_incident_files(zone, split_into_lines(files_df))
    assert_rows_equal(
        revisions.read_incident_counts(zone).select("action").distinct(), [("kept",)]
    )
    rejected_count = zone.table("incident_counts_rejects").read().count()
    for predicate in ("landed_at >= '2023-04-01'", "landed_at < '2023-05-01'"):
        revisions.merge_incident_files(
            zone, split_into_lines(files_df.filter(predicate))
        )
    assert_matches_sql(
        revisions.read_incident_counts(zone),
        load_statement("incident_revisions_merge"),
        medium_dir,
    )
    assert zone.table("incident_counts_rejects").read().count() == rejected_count > 0


def test_income_merge_is_idempotent_and_order_independent(
    spark, zone, medium_dir, failing_write
):
    landing = Landing(spark, medium_dir)
    files_df = landing.read("income_files")
    revisions.init_income_metrics(zone, landing.read("income"))
    with failing_write("income_figures"):
        revisions.merge_income_files(zone, files_df.filter("landed_at >= '2023-04-01'"))
    assert_rows_equal(
        revisions.read_income_metrics(zone).select("file_id").distinct(), [(None,)]
    )
    for predicate in ("landed_at >= '2023-04-01'", "landed_at < '2023-05-01'"):
        revisions.merge_income_files(zone, files_df.filter(predicate))
    assert_matches_sql(
        revisions.read_income_metrics(zone),
        load_statement("income_revisions_merge"),
        medium_dir,
    )


def test_refresh_appends_until_imputed_mean_floor_changes(
    spark, zone, tmp_path, failing_write
):
    landing = Landing(spark, write_town_tables(tmp_path, [home(1, floor="2"), home(2)]))
    features = feature_table(zone)

    def refresh_and_read_floors():
        refresh_feature_table(landing, zone, zone)
        return features.read().select("property_code", "floor")

    assert_rows_equal(refresh_and_read_floors(), [(1, 2), (2, 2)])
    initial_files = set(features.read().inputFiles())

    append_landing_rows(
        tmp_path, "listings", [home(2, floor="None"), home(3, floor="3")]
    )
    assert_rows_equal(refresh_and_read_floors(), [(1, 2), (2, 2), (3, 3)])
    assert initial_files < set(features.read().inputFiles())

    append_landing_rows(
        tmp_path,
        "listings",
        [
            home(1, floor="2", landed_at=LATE_ARRIVAL_TIME),
            home(4, floor="10", landed_at=LATE_ARRIVAL_TIME),
        ],
    )
    with failing_write("price_features"):
        refresh_and_read_floors()
    assert_rows_equal(refresh_and_read_floors(), [(1, 2), (2, 5), (3, 3), (4, 10)])
    refresh_and_read_floors()
    assert (zone.table("listings").version(), features.version()) == (3, 3)


def test_sparse_column_is_hidden_then_restored_without_data_loss(spark, zone, tmp_path):
    landing = Landing(
        spark,
        write_town_tables(
            tmp_path, [home(0, parking_price=5.0), *map(home, range(1, 6))]
        ),
    )
    refresh_feature_table(landing, zone, zone)
    assert set(zone.table("listings").read().columns) == set(LISTING_COLUMNS)
    append_landing_rows(
        tmp_path, "listings", [home(6, "2020_01_04", parking_price=7.0)]
    )
    refresh_feature_table(landing, zone, zone)
    assert_rows_equal(
        zone.table("listings").read().select("property_code", "parking_price").dropna(),
        [(0, 5.0), (6, 7.0)],
    )


def test_refresh_ingests_backdated_file_and_reports_corrupt_file(spark, zone, tmp_path):
    snapshot_dir = tmp_path / "portal" / "2020_03_14"
    snapshot_dir.mkdir(parents=True)
    landing = Landing(
        spark, write_town_tables(tmp_path, []), {"listings": str(snapshot_dir.parent)}
    )
    # This Parquet file is intentionally truncated.
    (snapshot_dir / "cut.parquet").write_bytes(b"PAR1")
    for code, mtime in ((1, 2_000_000_000), (2, 1_000_000_000)):
        pq.write_table(
            pa.table({"propertyCode": [code]}), snapshot_dir / f"{code}.parquet"
        )
        os.utime(snapshot_dir / f"{code}.parquet", (mtime, mtime))
        refresh_feature_table(landing, zone, zone)
    assert_rows_equal(
        zone.table("listings").read().select("property_code"), [(1,), (2,)]
    )
    assert_rows_equal(
        zone.table("listings_skipped_files").read(),
        [("2020_03_14/cut.parquet", "unreadable_file")],
    )
    assert zone.table("listings_files").read().count() == 2


def test_restatement_is_atomic_and_rewrites_only_changed_partitions(
    spark, zone, tmp_path, failing_write
):
    def append_incident_file(file_id, csv_rows):
        body = f"Codi_Incident,Codi_barri,NK_Any,Mes_any,Nom_barri,Numero_incidents_GUB\n{csv_rows}"
        append_landing_rows(
            tmp_path,
            "incident_files",
            [
                {
                    "file_id": file_id,
                    "file_name": "a.csv",
                    "landed_at": LATE_ARRIVAL_TIME,
                    "body": body,
                }
            ],
        )

    def read_features():
        return (
            feature_table(zone).read().select("property_code", "nof_incidents", "pop")
        )

    landing = Landing(
        spark,
        write_town_tables(tmp_path, [home(1), home(2, **EAST), home(3, "2021_01_02")]),
    )
    append_landing_rows(tmp_path, "income_files", [])
    build_formatted_zone(landing, zone)
    build_feature_table(zone, zone)
    append_incident_file(2, "x,1,2020,1,west,7")
    with failing_write("price_features"):
        restate_feature_table(landing, zone, zone)
    assert_rows_equal(
        read_features(), [(1, 10, 10), (2, None, 20), (2, None, 21), (3, 1, 11)]
    )
    restate_feature_table(landing, zone, zone)
    files_2020 = feature_table(zone).read([2020]).inputFiles()
    append_incident_file(1, "x,1,2020,1,west,99\nx,1,2021,1,west,4")
    restate_feature_table(landing, zone, zone)
    assert_rows_equal(read_features(), [(1, 17, 10), (2, None, 21), (3, 5, 11)])
    assert feature_table(zone).read([2020]).inputFiles() == files_2020


def test_refresh_detects_new_incidents_and_boundary_changes(spark, zone, tmp_path):
    landing = Landing(spark, write_town_tables(tmp_path, [home(1)]))

    def refresh_and_read_incident_counts():
        refresh_feature_table(landing, zone, zone)
        return feature_table(zone).read().select("neighborhood", "nof_incidents")

    assert_rows_equal(refresh_and_read_incident_counts(), [("west", 10)])
    append_landing_rows(
        tmp_path, "incidents", [make_incident_row("west", "2020", 3, 7)]
    )
    assert_rows_equal(refresh_and_read_incident_counts(), [("west", 17)])
    append_landing_rows(
        tmp_path, "boundaries", [make_square_neighbourhood(0, "east", 0)]
    )
    assert_rows_equal(refresh_and_read_incident_counts(), [("east", None)] * 2)


def test_refresh_rejects_table_without_deduplication_support(spark, zone, tmp_path):
    landing = Landing(spark, write_town_tables(tmp_path, [home(1)]))
    build_formatted_zone(landing, zone, tables=["listings"])
    with pytest.raises(ValueError, match="full build"):
        refresh_feature_table(landing, zone, zone)


def test_incremental_refresh_matches_full_rebuild(spark, rough_dir):
    connection = connect_duckdb(rough_dir)
    features_sql = load_statement("price_feature_table")
    connection.execute(f"""
        CREATE TABLE rebuilt AS {features_sql};
        CREATE TABLE early AS FROM listings WHERE landed_at < '2021-07-01';
        CREATE OR REPLACE VIEW listings AS FROM early""")
    expected = connection.sql(f"""
        SELECT neighborhood, year, coalesce(any_value(n), 0), count(*), sum(price), sum(floor)
        FROM rebuilt
        LEFT JOIN (SELECT neighborhood, year, count(*) AS n FROM ({features_sql}) GROUP BY ALL)
            USING (neighborhood, year)
        GROUP BY ALL""")
    assert_rows_equal(feature_table_refresh(spark, rough_dir), expected.fetchall())


def test_incident_counts_preserve_name_variants_with_one_shuffle_and_one_sort(
    spark, zone, monkeypatch
):
    original_overwrite = Table.overwrite
    plans_by_path = {}

    def capture_plan_and_overwrite(table, df, marks=None):
        plans_by_path[table.path] = get_physical_plan(df)
        original_overwrite(table, df, marks)

    monkeypatch.setattr(Table, "overwrite", capture_plan_and_overwrite)
    monthly_counts = [
        ("west", 1, 5),
        ("west", 1, 2),
        ("wset", 1, 1),
        (None, 1, 4),
        ("west", 2, None),
    ]
    incident_rows = [
        {
            **make_incident_row(name, "2020", month, count),
            "codi_incident": "1",
            "codi_barri": 7,
        }
        for name, month, count in monthly_counts
    ]
    revisions.init_incident_counts(zone, source(spark, "incidents", incident_rows))
    assert_rows_equal(
        revisions.read_incident_counts(zone).select("mes_any", "numero_incidents_gub"),
        [(1, 12), (2, None)],
    )
    expected_by_name = [
        (2020, "west", 7),
        (2020, "wset", 1),
        (2020, None, 4),
        (2020, "west", None),
    ]
    assert_rows_equal(revisions.read_revised_incidents(zone), expected_by_name)
    plan = plans_by_path[zone.table("incident_counts").path]
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
