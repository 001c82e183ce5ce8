"""Test the reports against hand-calculated results for a small synthetic set of listings."""

from datetime import date, datetime

import pytest

from dwellmark.cli import QUERIES
from dwellmark.plans import area_history, market
from tests.support import assert_rows_equal, table
from tests.town import EAST, home, write_town_tables

FIRST = date(2020, 1, 4)
SECOND = date(2020, 1, 11)
THIRD = date(2020, 2, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Write the sample tables and return a function that runs a report by name.

    Listing 1 has a price cut followed by an increase, 2 is missing from the second snapshot,
    3 is delisted after the first, and 4 is a late-arriving record in the east neighborhood.
    """

    def make_snapshot_row(property_code, snapshot_date, price, **overrides):
        return home(
            property_code,
            f"{snapshot_date:%Y_%m_%d}",
            **{"price": price, "size": 10.0, "property_type": "flat"} | overrides,
        )

    rows = [
        make_snapshot_row(1, FIRST, 100.0, floor="1"),
        make_snapshot_row(1, SECOND, 80.0),
        make_snapshot_row(1, THIRD, 120.0),
    ]
    rows += [
        make_snapshot_row(2, FIRST, 200.0, floor="4"),
        make_snapshot_row(2, THIRD, 480.0),
        *[make_snapshot_row(3, FIRST, 600.0)] * 2,
    ]
    rows += [
        make_snapshot_row(4, SECOND, 50.0, landed_at=datetime(2020, 3, 1), **EAST),
        home(5, folder="tmp", floor="9"),
    ]
    data_dir = write_town_tables(tmp_path_factory.mktemp("town"), rows)
    return lambda name: QUERIES[name](spark, data_dir)


def test_snapshot_churn(report):
    expected = [
        (FIRST, 3, 3, 0, 0, 0, 0),
        (SECOND, 2, 1, 0, 2, 1, 0),
        (THIRD, 2, 0, 1, 1, 0, 1),
    ]
    assert_rows_equal(report("snapshot_churn"), expected)


def test_time_on_market_treats_listings_in_latest_snapshot_as_active(report):
    assert_rows_equal(
        report("time_on_market"), [("flat", 0, 4, 2, 0.5), ("flat", 28, 2, 0, 0.5)]
    )


def test_price_trend_counts_each_listing_once_per_month_at_min_price(report):
    january = date(2020, 1, 1)
    expected_west = [
        ("west", january, 3, 20.0, None, None),
        ("west", THIRD, 2, 30.0, 1.5, None),
    ]
    assert_rows_equal(
        report("monthly_price_trend"),
        [*expected_west, ("east", january, 1, 5.0, None, None)],
    )


def test_yearly_indicators(report):
    expected_west = ("west", 2020, 3, 200.0, 20.0, 10, 99.9, 10, 1000.0, 20 / 99.9)
    assert_rows_equal(
        report("neighborhood_year_indicators"),
        [expected_west, ("east", 2020, 1, 50.0, 5.0, 21, 50.0, None, None, 0.1)],
    )


def test_price_index_is_geometric_mean_of_repeat_listing_price_ratios(report):
    expected = [
        (date(2020, 1, 1), 4, 2, 100.0),
        (THIRD, 2, 2, 100 * (120 / 80 * 480 / 200) ** 0.5),
    ]
    assert_rows_equal(report("repeat_listing_price_index"), expected)


def test_point_in_time_features_use_only_prior_incidents(report):
    actual_df = (
        report("point_in_time_area_features")
        .filter("property_code = 2")
        .drop("property_code", "neighborhood")
    )
    assert_rows_equal(
        actual_df,
        [
            ("2020_01_04_listings", 2016, 101.0, None),
            ("2020_02_01_listings", 2016, 101.0, 5),
        ],
    )


def test_imputes_nulls_with_property_type_mean_truncated_to_int(report):
    assert_rows_equal(
        report("impute_listing_features").groupBy("floor").count(),
        [(1, 1), (2, 6), (4, 1), (9, 1)],
    )


def test_column_drift_flags_column_that_becomes_all_null(report):
    floor_drift_df = report("snapshot_column_drift").filter("column_name = 'floor'")
    expected = [(FIRST, 4, 2, None), (SECOND, 2, 2, "vanished"), (THIRD, 2, 2, None)]
    assert_rows_equal(
        floor_drift_df.select("snapshot_date", "n_rows", "missing_rows", "change"),
        expected,
    )


def test_price_equal_to_iqr_bound_is_not_an_outlier(spark):
    schema = "property_code bigint, folder string, neighborhood string, year int, price double, size double"
    rows = [
        (property_code, "f", "west", 2020, price, 1)
        for property_code, price in enumerate([4, 10, 11, 12, 13, 14, 20, 21])
    ]
    assert_rows_equal(
        market.find_price_outliers(table(spark, schema, rows)),
        [(7, "f", "west", 2020, 21, 10, 14, "high")],
    )


def test_district_rollup_counts_listing_in_multiple_neighborhoods_once(spark):
    schema = "neighborhood string, year int, property_code bigint, price int, size int"
    features_df = table(
        spark,
        schema,
        [("a", 2020, 1, 10, 1), ("b", 2020, 1, 30, 3), ("c", 2020, 2, 50, 2)],
    )
    districts_df = table(
        spark, "neighborhood string, district_id string", [("a", "d"), ("b", "d")]
    )
    actual_df = (
        market.district_rollup(features_df, districts_df)
        .filter("level != 'neighborhood'")
        .drop("year", "neighborhood")
    )
    expected_districts = [
        ("district", "d", 2, 1, 20, 10),
        ("district", None, 1, 1, 50, 25),
    ]
    assert_rows_equal(actual_df, [*expected_districts, ("city", None, 3, 2, 30, 15)])


def test_top_incident_types_trims_whitespace_and_looks_up_previous_year(spark):
    schema = "nom_barri string, nk_any int, descripcio_incident string, numero_incidents_gub bigint"
    rows = [("a", 2018, "noise", 9), ("a", 2020, "noise", 2), ("a", 2020, "fire", 2)]
    rows += [("a", 2021, "noise ", 3), ("a", 2021, "noise", 3), ("a", 2021, "fire", 4)]
    expected = [
        (2018, "noise", 9, 1.0, None),
        (2020, "fire", 2, 0.5, None),
        (2021, "noise", 6, 0.6, 2),
    ]
    assert_rows_equal(
        area_history.get_top_incident_types(table(spark, schema, rows), 1).drop(
            "nom_barri", "position"
        ),
        expected,
    )
