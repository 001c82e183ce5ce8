import math
from datetime import date

import numpy as np
import pytest

from dwellmark.operators.components import connected_components, edges_by_key
from dwellmark.operators.fixed_effects import fit_period_effects
from dwellmark.plans.homes import build_home_groups
from dwellmark.plans.market import repeat_listing_index
from dwellmark.queries.market import repeat_listing_price_index
from dwellmark.queries.sql import load_statement
from tests.support import assert_rows_equal, connect_duckdb, make_listing, source, table


def test_connected_components_finds_chain_star_and_ring_across_partitions(
    spark, no_broadcasts
):
    nodes = np.random.default_rng(2).permutation(1200).tolist()
    chain = nodes[:600]
    star = nodes[600:1100]
    ring = nodes[1100:]
    edges = [*zip(chain, chain[1:], strict=False), *((node, star[0]) for node in star)]
    edges += zip(ring, ring[1:] + ring[:1], strict=True)
    actual_df = connected_components(
        table(spark, "node bigint, root bigint", edges * 2)
    )
    assert_rows_equal(
        actual_df,
        [
            (n, min(members))
            for members in (chain, star, ring)
            for n in members
            if n != min(members)
        ],
    )


def test_many_components_converging_in_different_iterations(spark, no_broadcasts):
    rng = np.random.default_rng(6)
    components = [
        members.tolist()
        for members in np.split(
            rng.permutation(4000), np.unique(rng.integers(1, 4000, 900))
        )
    ]
    edges = [
        (node, members[rng.integers(i)])
        for members in components
        for i, node in enumerate(members)
        if i
    ]
    actual_df = connected_components(table(spark, "node bigint, root bigint", edges))
    assert_rows_equal(
        actual_df,
        [
            (node, min(members))
            for members in components
            for node in members
            if node != min(members)
        ],
    )


def test_edges_by_key_builds_star_instead_of_clique(spark):
    df = table(
        spark,
        "code bigint, k string",
        [(i, "hot") for i in range(500)] + [(900, None), (901, None)],
    )
    assert_rows_equal(edges_by_key(df, "code", ["k"]), [(i, 0) for i in range(1, 500)])


def test_home_groups_link_listings_only_on_valid_match_keys(spark):
    apartment = {"latitude": 41.4, "longitude": 0.0, "size": 80.0, "rooms": 3}
    rows = [
        make_listing(3, external_reference="A"),
        make_listing(2, folder="tmp", external_reference="A"),
    ]
    rows += [make_listing(2, **apartment), make_listing(1, **apartment)]
    invalid_keys = [{"external_reference": ""}, {"external_reference": "None"}]
    invalid_keys += [{**apartment, "latitude": 0.0}, {**apartment, "size": math.nan}]
    rows += [
        make_listing(10 + 2 * i + offset, **match_key)
        for i, match_key in enumerate(invalid_keys)
        for offset in (0, 1)
    ]
    expected = [(code, 1, 3) for code in (1, 2, 3)] + [
        (code, code, 1) for code in range(10, 18)
    ]
    assert_rows_equal(build_home_groups(source(spark, "listings", rows)), expected)


def test_price_index_controls_for_listing_mix_and_is_null_for_disconnected_months(
    spark,
):
    prices = {
        (1, 1): 100,
        (1, 2): 110,
        (2, 2): 5000,
        (2, 4): 10_000,
        (3, 3): 7,
        (4, 5): 1,
        (4, 6): 2,
    }
    rows = [
        make_listing(code, f"2020_0{month}_01", price=price)
        for (code, month), price in prices.items()
    ]
    rows += [
        make_listing(1, "2020_01_20", price=999),
        make_listing(1, "2020_03_01", price=0),
        make_listing(1, price=math.inf),
    ]
    monthly_metrics = [
        (1, 1, 100.0),
        (2, 2, 110.0),
        (1, 0, None),
        (1, 1, 220.0),
        (1, 1, None),
        (1, 1, None),
    ]
    expected = [
        (date(2020, month, 1), *metrics)
        for month, metrics in enumerate(monthly_metrics, start=1)
    ]
    assert_rows_equal(
        repeat_listing_index(source(spark, "listings", rows * 2)), expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([make_listing(1, price=5)], [(date(2020, 3, 1), 1, 0, 100.0)])],
)
def test_price_index_without_repeat_listings(spark, rows, expected):
    assert_rows_equal(repeat_listing_index(source(spark, "listings", rows)), expected)


def test_price_index_matches_dummy_variable_regression(spark, small_dir):
    observations = connect_duckdb(small_dir).sql(f"""
        SELECT property_code, date_trunc('month', snapshot_date)::DATE, ln(min(price))
        FROM ({load_statement("daily_prices")}) WHERE price IS NOT NULL GROUP BY ALL""")
    codes, months, log_prices = map(
        np.array, zip(*observations.fetchall(), strict=True)
    )
    listing_dummies, month_dummies = (
        labels[:, None] == np.unique(labels) for labels in (codes, months)
    )
    effects = np.linalg.lstsq(
        np.hstack([month_dummies, listing_dummies]).astype(float), log_prices
    )[0][: month_dummies.shape[1]]
    is_repeat = listing_dummies @ listing_dummies.sum(axis=0) > 1
    price_index = 100 * np.exp(effects - effects[0])
    expected = zip(
        np.unique(months),
        month_dummies.sum(axis=0),
        month_dummies[is_repeat].sum(axis=0),
        price_index,
        strict=True,
    )
    assert_rows_equal(repeat_listing_price_index(spark, small_dir), expected)


def test_fit_period_effects_handles_thousands_of_chained_periods(spark):
    panel_df = spark.range(5000).selectExpr(
        "id AS unit", "explode(array(id, id + 1)) AS period"
    )
    effects_df = fit_period_effects(
        panel_df.selectExpr("*", "unit % 7 + period / 1000 AS value")
    )
    assert_rows_equal(
        effects_df.select("period", "effect"),
        [(period, period / 1000) for period in range(5001)],
        tolerance=1e-8,
    )
