import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from dwellmark.operators import ordering
from dwellmark.operators.statistics import (
    categorical_drift,
    numeric_drift,
    pairwise_correlation,
)
from tests.support import assert_rows_equal, table, collect_sorted_tuples


def test_running_totals_match_window_function_when_groups_span_range_slices(
    spark, no_broadcasts
):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS g", "hash(id) AS k", "id % 11 AS v"
    )
    actual_df = ordering.with_running_totals(
        df, ["g"], [desc("k")], {"total": "v", "position": "1"}
    )
    window = "OVER (PARTITION BY g ORDER BY k DESC)"
    assert_rows_equal(
        actual_df,
        collect_sorted_tuples(
            df.selectExpr("*", f"sum(v) {window}", f"count(*) {window}")
        ),
    )


def test_hot_key_is_distributed_across_range_slices(spark, no_broadcasts):
    sliced_df = ordering.with_range_slices(
        spark.range(8000).selectExpr("'hot' AS g", "id"), ["g", "id"]
    )
    assert (
        max(
            n
            for _, n in collect_sorted_tuples(
                sliced_df.groupBy(ordering.SLICE_COLUMN).count()
            )
        )
        < 2000
    )


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(1)
    groups = {
        f"n{n}": rng.normal(size=n)
        for n in (1, 2, 3, 4, 5, 8, 2499, 2500, 5000, 10_000)
    }
    groups["large"] = rng.lognormal(size=300_000)
    groups["mostly_equal"] = np.concatenate(
        [np.full(40_000, 2.5), rng.uniform(0, 5, 20_000)]
    )
    groups["two_values"] = np.repeat([1.0, 9.0], 30_000)
    return groups


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    rows = [(name, value) for name, values in samples.items() for value in values]
    return table(spark, "g string, v double", rows).repartition(5)


def test_medians_are_exact(samples, sample_rows):
    expected = [
        (name, len(values), float(np.median(values)))
        for name, values in samples.items()
    ]
    assert collect_sorted_tuples(ordering.medians(sample_rows, ["g"], "v")) == sorted(
        expected
    )


@pytest.mark.parametrize("window_limit", [ordering.MAX_GROUP_FOR_WINDOW, 0])
def test_quartiles_are_exact(samples, sample_rows, monkeypatch, window_limit):
    monkeypatch.setattr(ordering, "MAX_GROUP_FOR_WINDOW", window_limit)
    expected = [
        (
            name,
            len(values),
            *(np.sort(values)[math.ceil(len(values) * q) - 1] for q in (0.25, 0.75)),
        )
        for name, values in samples.items()
    ]
    assert collect_sorted_tuples(ordering.quartiles(sample_rows, ["g"], "v")) == sorted(
        expected
    )


def test_top_n_rows_sorts_nulls_last_and_keeps_duplicates(spark):
    df = table(spark, "v int", [(None,), (2,), (1,), (1,)])
    assert_rows_equal(ordering.top_n_rows(df, ["v"], 3), [(1, 1), (2, 1), (3, 2)])


def test_correlation_reports_every_pair_with_null_when_undefined(spark):
    rows = [
        (1, 9, 2021, None),
        (2, 7, 2021, None),
        (3, 5, 2021, None),
        (None, 100, 2021, None),
    ]
    df = table(spark, "a int, b int, constant int, empty int", rows).repartition(3)
    assert_rows_equal(
        pairwise_correlation(df, df.columns),
        [
            ("a", "b", 3, -1.0),
            ("a", "constant", 3, None),
            ("a", "empty", 0, None),
            ("b", "constant", 4, None),
            ("b", "empty", 0, None),
            ("constant", "empty", 0, None),
        ],
    )


def test_drift_is_null_when_either_period_has_no_values(spark):
    rows = [
        (False, 1, 1, None),
        (False, 3, 1, None),
        (True, 2, None, None),
        (True, 4, None, None),
    ]
    df = table(spark, "later boolean, v int, one_sided int, empty int", rows)
    undefined_rows = [("one_sided", 2, 0, None), ("empty", 0, 0, None)]
    columns = ["v", "one_sided", "empty"]
    assert_rows_equal(
        numeric_drift(df, columns, "later"), [("v", 2, 2, 0.5), *undefined_rows]
    )
    assert_rows_equal(
        categorical_drift(df, columns, "later"), [("v", 2, 2, 1.0), *undefined_rows]
    )
