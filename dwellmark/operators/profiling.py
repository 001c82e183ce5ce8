"""Column profiling. Each profile covers all of its columns in a single scan."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from dwellmark.functions.sql import assign, literal, named_columns, evaluate_once, quote
from dwellmark.operators.cleaning import hash_long_texts, is_sparse, normalize_missing
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.reshape import flatten_structs, melt

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def count_missing_values(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``missing_rows`` per group and ``column_name``, after flattening structs."""
    normalized_df = normalize_missing(flatten_structs(df))
    counts = _aggregate_per_column(
        normalized_df, group, missing_rows="count(*) - count({0})"
    )
    return counts.selectExpr(*group, "column_name", "n_rows", "missing_rows")


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Extend ``count_missing_values`` with each column's ``missing_share`` and a ``sparse`` flag."""
    return assign(
        count_missing_values(df),
        missing_share="try_divide(missing_rows, n_rows)",
        sparse=is_sparse("missing_rows", "n_rows"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], rarest_first: Collection[str] = ()
) -> DataFrame:
    """Count rows per ``column_name`` and ``value``. By default, ``position`` ranks the most frequent first."""
    by_value = melt(normalize_missing(df), columns, "string").groupBy(
        "column_name", "value"
    )
    sign_cases = " ".join(
        f"WHEN {literal(c)} THEN {1 if c in rarest_first else -1}" for c in columns
    )
    order_by = [
        expr(f"n_rows * CASE column_name {sign_cases} END"),
        asc_nulls_last("value"),
    ]
    return with_row_numbers(
        by_value.agg(*named_columns(n_rows="count(*)")), ["column_name"], order_by
    )


def audit_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with counts of total rows, distinct rows, distinct keys and keys with conflicting rows."""
    versions = (
        hash_long_texts(df, keep=key_columns)
        .groupBy(*map(quote, df.columns))
        .agg(*named_columns(_copies="count(*)"))
    )
    key_counts = versions.groupBy(*map(quote, key_columns)).agg(
        *named_columns(_rows="sum(_copies)", _versions="count(*)")
    )
    return key_counts.select(
        *named_columns(
            n_rows="coalesce(sum(_rows), 0)",
            distinct_rows="coalesce(sum(_versions), 0)",
            distinct_keys="count(*)",
            conflicting_keys="count_if(_versions > 1)",
            max_key_rows="coalesce(max(_rows), 0)",
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact ``filled_rows`` and approximate ``distinct_values`` per ``column_name``."""
    # Hash first so that the sketch accepts any type and counts empty strings, which it otherwise ignores.
    normalized_df = normalize_missing(flatten_structs(df))
    hash_exprs = ", ".join(
        f"if(isnull({name}), NULL, xxhash64({name})) AS {name}"
        for name in map(quote, normalized_df.columns)
    )
    return _aggregate_per_column(
        normalized_df.selectExpr(
            f"{evaluate_once(f'struct({hash_exprs})')} AS hashes"
        ).select("hashes.*"),
        filled_rows="count({0})",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}))",
    ).drop("n_rows")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return every value found in at least ``share`` of a column's non-missing rows, and none below half that.

    A frequent-items sketch avoids shuffling all values. It is sized to keep the error below
    ``0.1 * share``, and values are reported if their estimated frequency is at least ``0.75 * share``.
    """
    threshold = 0.75 * share
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    sketch_template = f"approx_top_k(string({{0}}), {top_k}, {max_items_tracked})"
    top_k_df = _aggregate_per_column(
        normalize_missing(df.selectExpr(*map(quote, columns))),
        column_rows="count({0})",
        top=sketch_template + " FILTER (WHERE isnotnull({0}))",
    )
    candidates = top_k_df.selectExpr(
        "column_name", "column_rows", "inline(top) AS (value, estimated_rows)"
    )
    frequent_values = candidates.filter(
        f"estimated_rows >= {literal(threshold)} * column_rows"
    )
    return frequent_values.selectExpr(
        "column_name", "value", "column_rows", "estimated_rows"
    )


def _aggregate_per_column(
    df: DataFrame, group: Sequence[str] = (), **metrics: str
) -> DataFrame:
    """Aggregate all non-grouping columns in one pass, then unpivot to one row per group and column.

    Each metric is a SQL template with ``{0}`` as the column placeholder.
    """
    column_structs = []
    for name in df.columns:
        if name not in group:
            fields = (
                f"{template.format(quote(name))} AS {alias}"
                for alias, template in metrics.items()
            )
            column_structs.append(
                f"struct({literal(name)} AS column_name, {', '.join(fields)})"
            )
    wide_df = df.groupBy(*group).agg(
        *named_columns(n_rows="count(*)", _all=f"array({', '.join(column_structs)})")
    )
    return wide_df.selectExpr(*group, "n_rows", "inline(_all)")
