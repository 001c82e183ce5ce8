"""Safe casts that return null for invalid input, whether or not ANSI mode is enabled."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from dwellmark.functions.sql import literal

_INTEGER_PATTERN = literal(r"\A *[+-]?[0-9]+ *\z")
_DECIMAL_PATTERN = literal(r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z")
_NUMBER_PATTERN = literal(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")


def parse_integer(expr: str, sql_type: str = "int") -> str:
    """Parse an integer with an optional sign and surrounding spaces. Return null if invalid or out of range."""
    return f"if({expr} RLIKE {_INTEGER_PATTERN}, try_cast({expr} AS {sql_type}), NULL)"


def parse_truncated_integer(expr: str, sql_type: str = "int") -> str:
    """Parse an integer like ``parse_integer``, but accept and truncate a fractional part.

    Casting through double would be shorter, but would parse floor codes such as '2F' as numbers.
    """
    integer_part = f"try_cast(substring_index({expr}, '.', 1) AS {sql_type})"
    return f"if({expr} RLIKE {_DECIMAL_PATTERN}, {integer_part}, NULL)"


def parse_number(expr: str) -> str:
    """Parse a decimal string with an optional exponent as a double."""
    return f"if({expr} RLIKE {_NUMBER_PATTERN}, try_cast({expr} AS double), NULL)"


def to_int(expr: str, data_type: DataType) -> str:
    """Cast a string, number or boolean to a 32-bit integer, truncating toward zero."""
    if isinstance(data_type, StringType):
        return parse_truncated_integer(expr)
    if isinstance(data_type, DoubleType):
        # Check the range first: ``try_cast`` throws and catches an exception per NaN or overflow, which is slow.
        return f"if(abs({expr}) < {2**31 + 1}D, try_cast({expr} AS int), NULL)"
    return f"try_cast({expr} AS int)"


def to_text(expr: str, data_type: DataType) -> str:
    """Cast to string, using JSON for nested types and 'True' or 'False' for booleans. Nulls are preserved."""
    if isinstance(data_type, StructType | ArrayType | MapType):
        return f"to_json({expr}, map('ignoreNullFields', 'true'))"
    if isinstance(data_type, BooleanType):
        return f"CASE {expr} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"cast({expr} AS string)"


def encode(expr: str, codes: Mapping[str, int]) -> str:
    """Map a category label to its integer code, or to null if it is unmapped."""
    branches = " ".join(
        f"WHEN {literal(label)} THEN {code}" for label, code in codes.items()
    )
    return f"CASE {expr} {branches} END"
