"""Correlation between columns and distribution drift between two samples."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellmark.functions.sql import assign, literal, named_columns, quote
from dwellmark.operators.ordering import with_running_totals
from dwellmark.operators.reshape import melt
from dwellmark.storage.workspace import checkpoint


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``n_rows`` and ``correlation``, which is null if a column is
    constant. Grouping by column pair gives one narrow aggregate with map-side partial aggregation;
    one ``corr`` per pair would make the aggregate too wide for code generation.
    """
    names = sorted(columns)
    pair_structs = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(len(names)), 2)
    )
    cast_exprs = ", ".join(f"double({quote(name)})" for name in names)
    value_pairs = (
        df.selectExpr(f"array({cast_exprs}) AS numbers")
        .selectExpr("numbers", f"inline(array({pair_structs}))")
        .selectExpr("i", "j", "numbers[i] AS a", "numbers[j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    pearson_expr = "covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))"
    correlations = value_pairs.groupBy("i", "j").agg(
        *named_columns(
            n_rows="count(*)", correlation=f"if({has_variance}, {pearson_expr}, NULL)"
        )
    )
    names_array = f"array({', '.join(map(literal, names))})"
    all_pairs = df.sparkSession.sql(f"SELECT inline(array({pair_structs}))")
    return all_pairs.join(broadcast(correlations), ["i", "j"], "left").selectExpr(
        f"{names_array}[i] AS column_a",
        f"{names_array}[j] AS column_b",
        "coalesce(n_rows, 0) AS n_rows",
        "correlation",
    )


def numeric_drift(df: DataFrame, columns: Sequence[str], is_later: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the earlier and later samples per integer column.

    Returns ``column_name``, ``earlier_rows``, ``later_rows`` and ``drift``. Nulls are ignored.
    """
    counts = _sample_counts(df, columns, is_later, "bigint")
    totals = {"earlier_so_far": "earlier", "later_so_far": "later"}
    cumulative_df = with_running_totals(counts, ["column_name"], ["value"], totals)
    cdf_difference = _proportion_difference("earlier_so_far", "later_so_far")
    return _aggregate_drift(cumulative_df, counts, columns, f"max({cdf_difference})")


def categorical_drift(
    df: DataFrame, columns: Sequence[str], is_later: str
) -> DataFrame:
    """Compute drift like ``numeric_drift``, but using total variation distance for categorical columns."""
    counts = _sample_counts(df, columns, is_later, "string")
    return _aggregate_drift(
        counts,
        counts,
        columns,
        f"sum({_proportion_difference('earlier', 'later')}) / 2",
    )


def _sample_counts(
    df: DataFrame, columns: Sequence[str], is_later: str, sql_type: str
) -> DataFrame:
    unpivoted_df = melt(assign(df, _later=is_later), columns, sql_type, keep=["_later"])
    by_value = unpivoted_df.filter("value IS NOT NULL").groupBy("column_name", "value")
    return checkpoint(
        by_value.agg(
            *named_columns(earlier="count_if(NOT _later)", later="count_if(_later)")
        )
    )


def _proportion_difference(earlier_column: str, later_column: str) -> str:
    return f"abs(try_divide({earlier_column}, earlier_rows) - try_divide({later_column}, later_rows))"


def _aggregate_drift(
    df: DataFrame, counts: DataFrame, columns: Sequence[str], drift_expr: str
) -> DataFrame:
    """Aggregate drift per column, including all-null columns. Each broadcast has at most one row per column."""
    sample_sizes = counts.groupBy("column_name").agg(
        *named_columns(earlier_rows="sum(earlier)", later_rows="sum(later)")
    )
    drift_df = (
        df.join(broadcast(sample_sizes), "column_name")
        .groupBy("column_name", "earlier_rows", "later_rows")
        .agg(*named_columns(drift=f"if({drift_expr} > 1, 1D, {drift_expr})"))
    )
    column_names_df = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, columns))})) AS column_name"
    )
    joined_df = column_names_df.join(broadcast(drift_df), "column_name", "left")
    return joined_df.fillna(0, ["earlier_rows", "later_rows"])
