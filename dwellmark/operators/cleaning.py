"""Generic table cleaning: missing values, duplicate rows, sparse columns and duplicate keys."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from dwellmark.functions.missing import value_or_null
from dwellmark.functions.sql import named_columns, evaluate_once, quote
from dwellmark.storage.workspace import staged

# A column is dropped as sparse when its fraction of missing values strictly exceeds this threshold.
SPARSITY_THRESHOLD = Fraction(80, 100)


class CleaningResult(NamedTuple):
    """A cleaned table and the names of the sparse columns dropped from it."""

    rows: DataFrame
    dropped_columns: list[str]


class CountedTable(NamedTuple):
    """A staged table with its row count and per-column non-null counts."""

    rows: DataFrame
    n_rows: int
    filled: dict[str, int]


def normalize_missing(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace missing-value placeholders with null in the given top-level columns (default: all)."""
    select_exprs = []
    for field in df.schema:
        name = quote(field.name)
        should_normalize = columns is None or field.name in columns
        select_exprs.append(
            f"{value_or_null(name, field.dataType)} AS {name}"
            if should_normalize
            else name
        )
    return df.selectExpr(*select_exprs)


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (default: all).

    Unlike ``dropna``, per-column predicates are pushed down to the scan, and the optimizer's constraint
    inference does not take time exponential in the number of columns.
    """
    return df.filter(
        " AND ".join(f"isnotnull({quote(c)})" for c in columns or df.columns)
    )


def hash_long_texts(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Replace long strings with their SHA-256 in all columns except ``keep``, for equality comparisons only.

    This bounds the shuffle size per row. Unhashed strings are shorter than a digest, so the
    two cannot collide.
    """
    string_columns = [
        quote(name)
        for name, sql_type in df.dtypes
        if sql_type == "string" and name not in keep
    ]
    return df.selectExpr(
        *(
            (
                f"if(octet_length({name}) < 64, {name}, sha2({name}, 256)) AS {name}"
                if name in string_columns
                else name
            )
            for name in map(quote, df.columns)
        )
    )


def distinct_then_select(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().select(columns)`` without shuffling long strings in the other columns."""
    return hash_long_texts(df, keep=columns).distinct().selectExpr(*map(quote, columns))


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a SHA-256 hash of all columns used to identify the row later."""
    hash_expr = "unhex(sha2(to_json(struct(*), map('ignoreNullFields', 'true')), 256))"
    return df.selectExpr("*", f"{evaluate_once(hash_expr)} AS fingerprint")


def is_sparse(n_missing: str, n_rows: str) -> str:
    """Build the SQL sparsity predicate, using integer arithmetic so a column exactly at the threshold is kept."""
    return f"{n_missing} * {SPARSITY_THRESHOLD.denominator} > {n_rows} * {SPARSITY_THRESHOLD.numerator}"


def find_sparse_columns(
    n_rows: int, counts: Mapping[str, int], protected: Collection[str] = ()
) -> list[str]:
    """Return the sorted names of sparse columns, given their non-null ``counts``, excluding ``protected``."""
    return sorted(
        name
        for name in counts.keys() - protected
        if n_rows - counts[name] > SPARSITY_THRESHOLD * n_rows
    )


def stage_and_count(df: DataFrame) -> CountedTable:
    """Stage rows as Parquet, collecting counts during the write. Spark counts a retried write task only once."""
    count_exprs = {
        f"filled_{i}": f"count({quote(name)})" for i, name in enumerate(df.columns)
    }
    observation = Observation()
    staged_df = staged(
        df.observe(observation, *named_columns(n_rows="count(*)", **count_exprs))
    )
    n_rows, *non_null_counts = map(observation.get.get, ["n_rows", *count_exprs])
    return CountedTable(
        staged_df, n_rows, dict(zip(df.columns, non_null_counts, strict=True))
    )


def dedup_by_key(
    df: DataFrame, key_columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Deduplicate to one whole row per key, optionally adding the key's original row count as ``count_as``.

    Keeps the maximum row by struct ordering, which prefers non-null values and is independent of row order.
    """
    value_columns = ", ".join(
        quote(name) for name in df.columns if name not in key_columns
    )
    quoted_keys = list(map(quote, key_columns))
    deduped_df = df.groupBy(*quoted_keys).agg(
        *named_columns(_row=f"max(struct({value_columns}))", _copies="count(*)")
    )
    count_exprs = [f"_copies AS {quote(count_as)}"] if count_as else []
    flattened_df = deduped_df.selectExpr(*quoted_keys, "_row.*", "_copies")
    return flattened_df.selectExpr(*map(quote, df.columns), *count_exprs)


def clean_table(
    df: DataFrame,
    key: str = "_id",
    protected: Collection[str] = (),
    count_as: str | None = None,
) -> CleaningResult:
    """Drop duplicate rows, then sparse columns, then deduplicate by ``key`` if that column exists."""
    distinct_df, n_rows, non_null_counts = stage_and_count(
        normalize_missing(df).distinct()
    )
    sparse_columns = find_sparse_columns(n_rows, non_null_counts, [key, *protected])
    pruned_df = distinct_df.drop(*sparse_columns)
    return CleaningResult(
        dedup_by_key(pruned_df, [key], count_as) if key in df.columns else pruned_df,
        sparse_columns,
    )
