import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from dwellmark.llm import neighbours
from dwellmark.llm.hilbert import hilbert_keys
from dwellmark.llm.neighbours import HilbertSearchConfig, nearest_neighbours
from dwellmark.llm.queries import nearest_embeddings
from tests.support import assert_rows_equal, table, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def find_neighbours_by_brute_force(vectors: np.ndarray, query_step: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_step):
        candidates = sorted(
            (math.dist(vectors[query_id], vector), i)
            for i, vector in enumerate(vectors.tolist())
            if i != query_id
        )
        rows += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:10], start=1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score, *_ in actual
    }
    return np.mean(
        [
            scores.get((query_id, neighbour_id)) == pytest.approx(score, rel=1e-12)
            for query_id, _, neighbour_id, score in expected
        ]
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            collect_sorted_tuples(nearest_embeddings(spark, medium_dir)),
            find_neighbours_by_brute_force(vectors, 100),
        )
        >= 0.9
    )


def test_narrow_window_gives_high_recall_on_clustered_vectors_with_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 32))[rng.integers(300, size=9000)] + rng.normal(
        0, 0.1, (9000, 32)
    )
    vectors[rng.random(9000) < 1 / 3] = vectors[0]
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result = collect_sorted_tuples(
        nearest_neighbours(df, df.filter("vec_id % 100 = 0"))
    )
    assert (
        recall(result, find_neighbours_by_brute_force(vectors, 100)) >= 0.93
        and result[0][4] < 90
    )


def test_full_window_is_exact_across_ranges_with_large_coordinates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 37)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 4)
    vectors = np.random.default_rng(2).integers(3, size=(200, 4)) + 1e9
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        search=HilbertSearchConfig(curves=2, window=200),
    )
    assert_rows_equal(
        result.drop("window"), find_neighbours_by_brute_force(vectors, 10)
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (2, [5.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    df = table(
        spark, SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, start=3)]
    ).selectExpr("*", "'x' AS id", "'y' AS score")
    result = nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)"))
    assert_rows_equal(result.drop("window"), [(0, 1, 1, 5.0), (0, 2, 2, 5.0)])
    single_vector_df = df.filter("vec_id = 0")
    for vectors, queries in (
        (df, df.limit(0)),
        (df.limit(0), df),
        (single_vector_df, single_vector_df),
    ):
        empty_result = nearest_neighbours(vectors, queries)
        assert (empty_result.count(), empty_result.dtypes) == (0, result.dtypes)
