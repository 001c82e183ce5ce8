"""Column selection, casting and reshaping. None of these transformations triggers a shuffle."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StructType

from dwellmark.functions.casts import to_int, to_text
from dwellmark.functions.sql import assign, literal, quote


def select_columns(
    df: DataFrame, keep: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in the given order, or remove the ``drop`` columns if ``keep`` is empty."""
    return df.selectExpr(*map(quote, keep)) if keep else df.drop(*drop)


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist in ``df``, preserving its column order."""
    return df.selectExpr(*(quote(name) for name in df.columns if name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flatten_structs(
    df: DataFrame, map_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Expand each struct into one column per field, and each map in ``map_keys`` into one per listed key."""
    columns = []
    for field in df.schema:
        column = quote(field.name)
        if isinstance(field.dataType, StructType):
            columns += [
                (name, f"{column}.{quote(name)}") for name in field.dataType.names
            ]
        elif isinstance(field.dataType, MapType) and field.name in (map_keys or {}):
            keys = map_keys[field.name]
            columns += [
                (key, f"try_element_at({column}, {literal(key)})") for key in keys
            ]
        else:
            columns.append((field.name, column))
    name_counts = Counter(name.lower() for name, _ in columns)
    if duplicate_names := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise ValueError(f"flattening would repeat the column names {duplicate_names}")
    return df.selectExpr(*(f"{expr} AS {quote(name)}" for name, expr in columns))


def stringify(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to plain strings."""
    return assign(df, **{c: to_text(quote(c), df.schema[c].dataType) for c in columns})


def cast_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to 32-bit integers. Values that cannot be converted become null."""
    return assign(df, **{c: to_int(quote(c), df.schema[c].dataType) for c in columns})


def melt(
    df: DataFrame, columns: Sequence[str], sql_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, value)`` rows so that one scan covers all of them."""
    typed_df = df.selectExpr(
        *map(quote, keep),
        *(f"cast({quote(c)} AS {sql_type}) AS {quote(c)}" for c in columns),
    )
    return typed_df.unpivot(list(map(quote, keep)), None, "column_name", "value")
