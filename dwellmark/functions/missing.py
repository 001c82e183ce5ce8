"""Missing value handling shared by all sources, covering nulls, NaNs and stringified nulls."""

from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from dwellmark.functions.sql import is_in

# Sentinel strings that upstream exports write for null. The empty string is a valid value.
NULL_MARKERS = ("None", "nan")


def text_or_null(expr: str, null_markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """Replace strings that match one of ``null_markers`` with null."""
    return f"if({is_in(expr, null_markers)}, NULL, {expr})"


def value_or_null(expr: str, data_type: DataType) -> str:
    """Normalize missing values to null: null markers for strings and NaN for floating-point types."""
    if isinstance(data_type, StringType):
        return text_or_null(expr)
    if isinstance(data_type, DoubleType | FloatType):
        return f"if(isnan({expr}), NULL, {expr})"
    return expr


def are_finite(*exprs: str) -> str:
    """Check that no value is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    condition = " AND ".join(f"abs({expr}) < double('inf')" for expr in exprs)
    return f"coalesce({condition}, false)"


def are_positive_finite(*exprs: str) -> str:
    """Build a filter for positive, finite prices and sizes that supports Parquet predicate pushdown."""
    condition = " AND ".join(f"{expr} > 0 AND {expr} < double('inf')" for expr in exprs)
    return f"({condition})"
