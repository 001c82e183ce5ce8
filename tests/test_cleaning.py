import hashlib
import math

import pytest

from dwellmark.operators import cleaning, reshape
from dwellmark.operators.imputation import fill_with_group_means, truncated_mean
from tests.support import assert_rows_equal, table


def test_drops_columns_missing_in_over_80_percent_of_distinct_rows(spark):
    rows = [
        (i, "x" if i < 2 else "None", 1.0 if i < 1 else math.nan, None)
        for i in range(10)
    ]
    duplicates = [rows[-1]] * 30
    raw_df = table(
        spark, "n int, at_limit string, beyond double, needed int", rows + duplicates
    )
    cleaned_df, dropped_columns = cleaning.clean_table(raw_df, protected=["needed"])
    assert dropped_columns == ["beyond"]
    assert_rows_equal(
        cleaned_df, [(i, "x" if i < 2 else None, None) for i in range(10)]
    )


def test_empty_table_keeps_its_columns(spark):
    cleaned_df, dropped_columns = cleaning.clean_table(
        table(spark, "_id string, a int", [])
    )
    assert (cleaned_df.columns, cleaned_df.count(), dropped_columns) == (
        ["_id", "a"],
        0,
        [],
    )


def test_null_markers_are_normalized_before_deduplication(spark):
    df = table(
        spark,
        "a string, b string",
        [("x", None), ("x", "None"), ("x", "nan"), ("x", "")],
    )
    assert_rows_equal(cleaning.clean_table(df).rows, [("x", None), ("x", "")])


def test_dedup_by_key_keeps_one_intact_row_regardless_of_input_order(spark):
    rows = [
        ("k", 2, None),
        ("k", 1, "z"),
        ("k", None, "zz"),
        (None, 5, "a"),
        (None, 4, "b"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = table(spark, "_id string, `a.b` int, c string", input_rows).repartition(3)
        assert_rows_equal(
            cleaning.dedup_by_key(df, ["_id"], "n"),
            [("k", 2, None, 3), (None, 5, "a", 2)],
        )


def test_distinct_rows_have_distinct_fingerprints(spark):
    long_text = "text " * 5000
    rows = [
        (1, "a", None, None),
        (1, None, "a", None),
        (1, "", "a", None),
        (1, "a", "", None),
        (1, None, None, None),
        (1, None, None, {"x": None, "y": None}),
        (1, None, None, {"x": 1, "y": None}),
        (1, None, None, {"x": None, "y": 1}),
        (1, long_text, None, None),
        (1, long_text + ".", None, None),
        (1, hashlib.sha256(long_text.encode()).hexdigest(), None, None),
    ]
    wide_df = table(
        spark, "k int, a string, b string, s struct<x: int, y: int>", rows * 2
    )
    assert_rows_equal(cleaning.distinct_then_select(wide_df, ["k"]), [(1,)] * len(rows))
    assert_rows_equal(
        cleaning.distinct_then_select(wide_df, ["a"]), [(row[1],) for row in rows]
    )
    assert cleaning.with_fingerprint(wide_df).select(
        "fingerprint"
    ).distinct().count() == len(rows)


def test_drops_rows_with_nulls(spark):
    df = table(spark, "a int, b int", [(1, 2), (1, None), (None, 2)])
    assert_rows_equal(cleaning.drop_missing_rows(df), [(1, 2)])
    assert_rows_equal(cleaning.drop_missing_rows(df, ["a"]), [(1, 2), (1, None)])


def test_selects_and_drops_columns(spark):
    df = table(spark, "a int, b int, c int", [])
    assert reshape.select_columns(df, keep=["c", "a"], drop=["a"]).columns == ["c", "a"]
    assert reshape.select_columns(df, drop=["b", "absent"]).columns == ["a", "c"]
    assert reshape.select_columns(df).columns == ["a", "b", "c"]
    assert reshape.select_existing(df, ["c", "absent", "a"]).columns == ["a", "c"]


def test_union_aligns_columns_by_name(spark):
    dfs = [
        table(spark, "a int, b int", [(1, 2)]),
        table(spark, "c int, a int", [(3, 4), (3, 4)]),
    ]
    assert_rows_equal(
        reshape.union_by_name(dfs), [(1, 2, None), (4, None, 3), (4, None, 3)]
    )


def test_flattens_structs_and_maps(spark):
    schema = "s struct<x: int, y: int>, m map<string, string>"
    nested_df = table(
        spark, schema, [({"x": 1, "y": 2}, [("title", "t")]), (None, None)]
    )
    flat_df = reshape.flatten_structs(nested_df, {"m": ["title", "subtitle"]})
    assert flat_df.columns == ["x", "y", "title", "subtitle"]
    assert_rows_equal(flat_df, [(1, 2, "t", None), (None, None, None, None)])
    with pytest.raises(ValueError, match="repeat the column names"):
        reshape.flatten_structs(nested_df, {"m": ["X"]})


def test_stringify_preserves_nulls(spark):
    df = table(
        spark,
        "f boolean, s struct<x: string>",
        [(True, {"x": 'a"'}), (None, {}), (False, None)],
    )
    assert_rows_equal(
        reshape.stringify(df, ["f", "s"]),
        [("True", '{"x":"a\\""}'), (None, "{}"), ("False", None)],
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [([2, 3, 3, None], 2), ([-1, -1, 0], 0), ([None], None), ([], None)],
)
def test_mean_is_truncated_toward_zero(spark, values, mean):
    assert truncated_mean(table(spark, "v int", [(v,) for v in values]), "v") == mean


def test_imputes_group_mean_with_global_mean_fallback(spark):
    observed_rows = [("a", 1, None), ("a", 2, None), (None, 30, None)]
    null_rows = [("a", None, None), ("b", None, None), (None, None, None)]
    imputed_df = fill_with_group_means(
        table(spark, "g string, v int, empty int", observed_rows + null_rows),
        ["v", "empty"],
        "g",
    )
    expected_imputed = [("a", 1, None, 1), ("b", 11, None, 1), (None, 11, None, 1)]
    assert_rows_equal(
        imputed_df, [(*row, 0) for row in observed_rows] + expected_imputed
    )
