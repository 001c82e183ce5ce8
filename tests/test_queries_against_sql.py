"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from dwellmark.cli import QUERIES
from dwellmark.queries.sql import load_statement, load_statements
from tests.support import assert_matches_sql, get_physical_plan


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Return a future for each selected comparison, keyed by query name.

    Comparisons run concurrently because a small query leaves most cores idle.
    """

    def compare_query(name):
        result_df = QUERIES[name](spark, rough_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_sql(result_df, load_statement(name), rough_dir)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.mark.parametrize("name", load_statements())
def test_query_matches_sql_on_dirty_and_skewed_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "price_feature_table",
        "impute_listing_features",
        "nearest_census_section",
        "reconcile_neighborhood_names",
        "relisted_home_groups",
    ],
)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, small_dir, no_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, small_dir), load_statement(name), small_dir)
