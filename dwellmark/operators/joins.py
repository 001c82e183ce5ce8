"""Choose between broadcast and shuffle joins based on the measured size of the smaller side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellmark.functions.sql import quote
from dwellmark.storage.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if its measured size is small enough.

    Spark overestimates the size of an aggregate over a large table and would shuffle the other side before
    learning the actual size. A side over the limit is still shuffled, but because it is read from a
    checkpoint rather than directly from an aggregate, adaptive query execution can split a skewed join key.
    """
    checkpointed_df = checkpoint(df)
    varlen_columns = [
        name
        for name, sql_type in df.dtypes
        if sql_type in ("string", "binary") or "<" in sql_type
    ]
    length_exprs = (
        f"coalesce(octet_length(string({quote(name)})), 0)" for name in varlen_columns
    )
    row_size_expr = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    size_in_bytes = checkpointed_df.selectExpr(
        f"coalesce(sum({row_size_expr}), 0)"
    ).first()[0]
    return broadcast_if_small(checkpointed_df, size_in_bytes)


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the given size is at most ``MAX_BROADCAST_BYTES``."""
    return broadcast(df) if size_in_bytes <= MAX_BROADCAST_BYTES else df
