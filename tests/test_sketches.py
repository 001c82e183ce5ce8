"""Check that sketch estimates stay within their documented error bounds of the exact results."""

import math

from dwellmark.operators.profiling import estimate_cardinality, find_frequent_values
from dwellmark.queries import market, quality
from dwellmark.queries.sql import load_statement
from tests.support import connect_duckdb, collect_sorted_tuples


def compute_exact_results(landing_dir, subquery_name, query):
    rows = (
        connect_duckdb(landing_dir)
        .sql(query.format(f"({load_statement(subquery_name)})"))
        .fetchall()
    )
    return {tuple(row[:-2]): row[-2:] for row in rows}


def test_distinct_listings(spark, rough_dir):
    periods = "unnest([strftime(snapshot_date, '%Y-%m'), strftime(snapshot_date, '%Y'), 'all'])"
    query = f"""
        SELECT neighborhood, period, count(*), count(DISTINCT property_code)
        FROM (SELECT *, {periods} AS period FROM {{}} WHERE snapshot_date IS NOT NULL) GROUP BY ALL"""
    exact_results = compute_exact_results(rough_dir, "clean_rows", query)
    for neighborhood, period, n_rows, estimate in collect_sorted_tuples(
        market.approx_distinct_listings(spark, rough_dir)
    ):
        expected_count, distinct_count = exact_results.pop((neighborhood, period))
        assert n_rows == expected_count and abs(estimate - distinct_count) <= max(
            0.05 * distinct_count, 2
        )
    assert not exact_results


def test_price_quantiles(spark, rough_dir):
    query = """
        SELECT neighborhood, year(snapshot_date), count(*), list_sort(list(price / size)) FROM {}
        WHERE snapshot_date IS NOT NULL AND price > 0 AND size > 0 GROUP BY ALL"""
    exact_results = compute_exact_results(rough_dir, "clean_rows", query)
    for neighborhood, year, n_rows, *estimates in collect_sorted_tuples(
        market.approx_price_quantiles(spark, rough_dir)
    ):
        n, values = exact_results.pop((neighborhood, year))
        assert n_rows == n and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not exact_results


def test_column_cardinality(spark, rough_dir):
    query = (
        "SELECT column_name, count(value), count(DISTINCT value) FROM {} GROUP BY ALL"
    )
    exact_results = compute_exact_results(rough_dir, "listing_cells", query)
    for name, non_null_count, estimate in collect_sorted_tuples(
        quality.approx_column_cardinality(spark, rough_dir)
    ):
        expected_count, distinct_count = exact_results.pop((name,))
        assert non_null_count == expected_count and abs(
            estimate - distinct_count
        ) <= max(0.05 * distinct_count, 1)
    assert not exact_results


def test_frequent_values(spark, rough_dir):
    query = """
        SELECT column_name, value, count(*), sum(count(*)) OVER (PARTITION BY column_name) FROM {}
        WHERE value IS NOT NULL AND column_name IN ('address', 'neighborhood', 'distance', 'num_photos')
        GROUP BY column_name, value"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            quality.approx_frequent_values(spark, rough_dir)
        )
    }
    for key, (count, total) in compute_exact_results(
        rough_dir, "listing_cells", query
    ).items():
        if key in estimates:
            non_null_count, estimate = estimates.pop(key)
            assert non_null_count == total and count >= 0.0025 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_sketches_handle_high_cardinality_blank_and_missing_values(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'on the limit' WHEN id % 401 = 0 THEN 'rare' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 4).selectExpr(
        f"{value_expr} AS many", "'' AS blank", "'None' AS absent"
    )
    blank_row, (_, frequent_value, _, estimate) = collect_sorted_tuples(
        find_frequent_values(df, df.columns, 0.005)
    )
    assert blank_row == ("blank", "", 400_000, 400_000)
    assert frequent_value == "on the limit" and abs(estimate - 2000) <= 200
    absent_row, blank_row, (_, _, approx_distinct) = collect_sorted_tuples(
        estimate_cardinality(df)
    )
    assert (absent_row, blank_row) == (("absent", 0, 0), ("blank", 400_000, 1))
    assert abs(approx_distinct / df.select("many").distinct().count() - 1) < 0.05
