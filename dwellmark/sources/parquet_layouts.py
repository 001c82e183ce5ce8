"""Discover conflicting Parquet schemas and conform them to a common schema."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from dwellmark.functions.casts import parse_truncated_integer, to_text
from dwellmark.functions.sql import literal, quote
from dwellmark.storage.files import escape_glob, list_files


class Layout(NamedTuple):
    """A schema and the glob patterns of the files that can be read with it in a single scan."""

    schema: StructType
    patterns: list[str]


def nanos_as_long_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config that reads nanosecond timestamps (as written by pandas) as longs."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return session


def find_layouts(session: SparkSession, patterns: Sequence[str]) -> list[Layout]:
    """Find the layouts of readable files by merging footers in Spark tasks, bisecting the files on schema conflicts."""
    reader = session.read.options(mergeSchema=True, ignoreCorruptFiles=True)
    try:
        return [Layout(reader.parquet(*patterns).schema, list(patterns))]
    except (Py4JJavaError, PySparkException) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return []
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(patterns) == 1:
        patterns = sorted(
            escape_glob(file.path) for file in list_files(session, patterns).collect()
        )
    middle = len(patterns) // 2
    return find_layouts(session, patterns[:middle]) + find_layouts(
        session, patterns[middle:]
    )


def merge_compatible_layouts(layouts: Iterable[Layout]) -> list[Layout]:
    """Merge layouts whose shared columns match. Spark reads columns missing from a file as null."""
    scans: list[tuple[dict[str, StructField], list[str]]] = []
    for schema, patterns in layouts:
        fields = {
            field.name.lower(): StructField(field.name, field.dataType)
            for field in schema
        }
        for scan_fields, scan_patterns in scans:
            if all(
                scan_fields.get(name, field) == field for name, field in fields.items()
            ):
                scan_fields |= fields
                scan_patterns += patterns
                break
        else:
            scans.append((fields, list(patterns)))
    return [
        Layout(StructType(list(fields.values())), patterns)
        for fields, patterns in scans
    ]


def widest_common_type(types: Sequence[DataType]) -> DataType:
    """Return a common type by merging struct fields, widening numeric types or falling back to string."""
    if all(isinstance(data_type, StructType) for data_type in types):
        fields_by_name: dict[str, list[StructField]] = {}
        for field in (field for data_type in types for field in data_type):
            fields_by_name.setdefault(field.name.lower(), []).append(field)
        return StructType(
            [
                StructField(
                    fields[0].name, widest_common_type([f.dataType for f in fields])
                )
                for fields in fields_by_name.values()
            ]
        )
    if len(set(types)) == 1:
        return types[0]
    if all(isinstance(data_type, NumericType) for data_type in types):
        return (
            LongType()
            if all(isinstance(data_type, IntegralType) for data_type in types)
            else DoubleType()
        )
    return StringType()


def field_name_variants(name: str) -> list[str]:
    """Return the declared name and the camelCase variant used by the portal."""
    first, *rest = name.split("_")
    return list(dict.fromkeys([name, first + "".join(map(str.capitalize, rest))]))


def resolve_field(
    parent: str | None, source_type: StructType | MapType, declared_field: StructField
) -> str:
    """Return a SQL expression that reads a declared field from a row, struct or map under any name variant."""
    if isinstance(source_type, MapType):
        candidates = [
            (f"try_element_at({parent}, {literal(key)})", source_type.valueType)
            for key in field_name_variants(declared_field.name)
        ]
    else:
        names = [name.lower() for name in field_name_variants(declared_field.name)]
        prefix = f"{parent}." if parent else ""
        candidates = [
            (prefix + quote(field.name), field.dataType)
            for field in source_type
            if field.name.lower() in names
        ]
    values = [
        cast_to_declared_type(value, data_type, declared_field.dataType)
        for value, data_type in candidates
    ]
    return (
        f"coalesce({', '.join(values)})"
        if values
        else _typed_null(declared_field.dataType)
    )


def cast_to_declared_type(
    value: str, source_type: DataType, declared_type: DataType
) -> str:
    """Return a SQL expression that casts a value to its declared type, or to null if it cannot be cast."""
    if source_type == declared_type:
        return value
    if isinstance(declared_type, StructType):
        if not isinstance(source_type, StructType | MapType):
            return _typed_null(declared_type)
        fields = ", ".join(
            f"{resolve_field(value, source_type, f)} AS {quote(f.name)}"
            for f in declared_type
        )
        return f"if({value} IS NULL, NULL, struct({fields}))"
    if isinstance(declared_type, StringType):
        return to_text(value, source_type)
    if "<" in source_type.simpleString():
        return _typed_null(declared_type)
    if isinstance(source_type, StringType) and isinstance(declared_type, IntegralType):
        return parse_truncated_integer(value, declared_type.simpleString())
    return f"try_cast({value} AS {declared_type.simpleString()})"


def _typed_null(data_type: DataType) -> str:
    """Return a typed SQL null. Nested types use a JSON schema, which unlike ``simpleString`` supports any field name."""
    if "<" in data_type.simpleString():
        return f"from_json(NULL, {literal(data_type.json())})"
    return f"cast(NULL AS {data_type.simpleString()})"
