import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from dwellmark.functions import casts, missing
from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.geometry import hilbert_index, polygon_area, z_order_index
from dwellmark.functions.names import normalize_name
from dwellmark.functions.sql import is_in, literal, named_columns, quote
from tests.support import table

NAN, INF = math.nan, math.inf


def evaluate(spark, expression, sql_type, values):
    df = table(spark, f"v {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def check(spark, expression, sql_type, cases):
    assert evaluate(spark, expression, sql_type, cases) == list(cases.values())


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak 🏠",
        "",
        -3,
        0.1,
        None,
        datetime(2021, 1, 2, 3),
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_quote_escapes_special_characters_and_is_in_accepts_empty_list(spark):
    df = spark.range(1).toDF("a.b `c`")
    assert df.selectExpr(quote("a.b `c`"), is_in("1", [])).first() == (0, False)


def test_null_markers_require_exact_match(spark):
    cases = {
        "None": None,
        "nan": None,
        None: None,
        "": "",
        "NaN": "NaN",
        " None": " None",
    }
    check(spark, missing.value_or_null("v", StringType()), "string", cases)
    check(
        spark,
        missing.value_or_null("v", DoubleType()),
        "double",
        {NAN: None, 0.0: 0.0, INF: INF},
    )


def test_finite_number_predicates(spark):
    cases = {-1.0: True, NAN: False, INF: False, -INF: False, None: False}
    check(spark, missing.are_finite("v"), "double", cases)
    check(
        spark,
        missing.are_positive_finite("v"),
        "double",
        {0.5: True, 0.0: False, NAN: False, INF: False},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_truncates_toward_zero_or_returns_null(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    string_cases = {
        "3.7": 3,
        " 4 ": 4,
        "-1.9": -1,
        "+2": 2,
        "2147483648": None,
        "3\n": None,
    }
    string_cases |= dict.fromkeys(["bj", "2F", "1e1", "", "nan", ".5", "٣", None])
    check(session, casts.to_int("v", StringType()), "string", string_cases)
    double_cases = {
        -3.7: -3,
        2147483647.9: 2147483647,
        9999999999.0: None,
        NAN: None,
        INF: None,
    }
    check(session, casts.to_int("v", DoubleType()), "double", double_cases)
    check(session, casts.to_int("v", LongType()), "bigint", {7: 7, 2**31: None})
    check(
        session,
        casts.to_int("v", BooleanType()),
        "boolean",
        {True: 1, False: 0, None: None},
    )


def test_strict_numeric_parsing_and_category_encoding(spark):
    check(
        spark,
        casts.parse_integer("v"),
        "string",
        {" -7 ": -7, "2020.0": None, "2O21": None},
    )
    number_cases = {
        "1e3": 1000.0,
        "-2.5": -2.5,
        "Infinity": None,
        "3d": None,
        "on request": None,
    }
    check(spark, casts.parse_number("v"), "string", number_cases)
    check(
        spark,
        casts.encode("v", {"good": 3}),
        "string",
        {"good": 3, "Good": None, None: None},
    )


def test_parse_snapshot_date(spark):
    cases = {"2020_02_29_listings": date(2020, 2, 29), "2021_03_06": date(2021, 3, 6)}
    cases |= dict.fromkeys(
        ["2021_02_30_x", "2020_7_4_listings", "2020-07-04", "tmp", "", "0000_01_01"]
    )
    check(spark, snapshot_date("v"), "string", cases)


def test_normalize_name_ignores_case_accents_and_unicode_form(spark):
    cases = {
        "  L’Hospitalet – de\tLLOBREGAT ": "l hospitalet de llobregat",
        "Gràcia": "gracia",
        "GRÀCIA": "gracia",
        '"Paral·lel, Plaça ø"': '"paral·lel, placa ø"',
        " - ": "",
        None: None,
    }
    names_df = table(spark, "v string", [(name,) for name in cases])
    normalized = names_df.select(
        normalize_name("v"), normalize_name(normalize_name("v"))
    ).collect()
    assert normalized == [(name, name) for name in cases.values()]


def test_polygon_area_ignores_winding_order_and_subtracts_holes(spark):
    outer = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    polygons = [[outer], [outer[::-1], hole], [outer[:-1]]]
    assert evaluate(
        spark, polygon_area("v"), "array<array<array<double>>>", polygons
    ) == [16, 15, 16]


def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark):
    cells_df = spark.range(256).selectExpr("id % 16 AS x", "id DIV 16 AS y")
    path = sorted(cells_df.selectExpr(hilbert_index("x", "y"), "x", "y").collect())
    assert [index for index, _, _ in path] == list(range(256))
    assert set(np.abs(np.diff(np.array(path)[:, 1:], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("curve", [hilbert_index, z_order_index])
def test_aligned_tile_maps_to_contiguous_index_range(spark, curve):
    cells_df = spark.range(256).selectExpr("id % 16 - 8 AS x", "id DIV 16 - 8 AS y")
    tiles = cells_df.selectExpr(
        "x >> 2 AS a", "y >> 2 AS b", f"{curve('x', 'y')} AS place"
    ).groupBy("a", "b")
    ranges_df = tiles.agg(
        *named_columns(
            length="max(place) - min(place) + 1", cells="count(DISTINCT place)"
        )
    )
    assert ranges_df.select("length", "cells").distinct().collect() == [(16, 16)]
