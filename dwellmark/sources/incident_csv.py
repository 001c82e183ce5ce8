"""Parser for incident CSV files, whose headers and column order vary between files.

Spark's CSV reader maps columns by position for all files in a scan and would silently swap reordered
columns. This module reads each line as a row and resolves its fields against its own file's header.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmark.functions.casts import parse_integer
from dwellmark.functions.sql import assign, literal, named_columns, evaluate_once
from dwellmark.operators.joins import materialize_lookup
from dwellmark.sources.deliveries import (
    FILE_COLUMNS,
    Delivery,
    Source,
    TextLines,
    has_extension,
    classify_files,
)
from dwellmark.storage.workspace import checkpoint, staged

EXTENSION = ".csv"


class CsvColumn(NamedTuple):
    """A column's SQL type and its header names up to 2016 (``older``) and afterwards (``newer``)."""

    sql_type: str
    older: str
    newer: str


# Header names used in the city's exports.
CSV_COLUMNS = {
    "codi_incident": CsvColumn("string", "Codi Incident", "Codi_Incident"),
    "descripcio_incident": CsvColumn(
        "string", "Descripció Incident", "Descripcio_Incident"
    ),
    "codi_districte": CsvColumn("bigint", "Codi districte", "Codi_districte"),
    "nom_districte": CsvColumn("string", "Nom districte", "Nom_districte"),
    "codi_barri": CsvColumn("bigint", "Codi barri", "Codi_barri"),
    "nom_barri": CsvColumn("string", "Nom barri", "Nom_barri"),
    "nk_any": CsvColumn("int", "NK Any", "NK_Any"),
    "mes_any": CsvColumn("int", "Mes de any", "Mes_any"),
    "nom_mes": CsvColumn("string", "Nom mes", "Nom_mes"),
    "numero_incidents_gub": CsvColumn(
        "bigint", "Número d'incidents GUB", "Numero_incidents_GUB"
    ),
}

_YEAR, _COUNT = "nk_any", "numero_incidents_gub"
_CSV_FIELD_PATTERN = literal(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)')


def parse_incident_files(text_lines: TextLines) -> Delivery:
    """Parse files that must load all-or-nothing, such as revisions, into typed records.

    A file is skipped if it has no year column, or if any line has invalid UTF-8, the wrong number of
    fields or an invalid year. Other invalid numbers become null.
    """
    files = _parse_headers(text_lines)
    data_columns = named_columns(**{name: _typed_field(name) for name in CSV_COLUMNS})
    lines = checkpoint(
        _validate_lines(text_lines, files).select(
            "file_id", "landed_at", "line_no", "fault", *data_columns
        )
    )
    first_error = "min_by(fault, line_no) FILTER (WHERE fault != 'count')"
    file_stats = materialize_lookup(
        lines.groupBy("file_id").agg(
            *named_columns(n_rows="count(*)", fault=first_error)
        )
    )
    validated_files = assign(
        files.join(file_stats, "file_id", "left"),
        n_rows="nvl(n_rows, 0)",
        problem="nvl(problem, fault)",
    )
    accepted_lines = lines.join(
        file_stats.filter("fault IS NOT NULL"), "file_id", "left_anti"
    )
    return Delivery(
        accepted_lines.drop("line_no", "fault"),
        classify_files(validated_files, EXTENSION),
    )


def build_incident_source(text_lines: TextLines) -> Source:
    """Parse the city's export once into the incidents source schema.

    A malformed line never rejects the whole file. The year stays a string, to be validated during
    cleaning. Lines that cannot be split into fields are reported by file name and line number.
    """
    files = _parse_headers(text_lines)
    data_columns = named_columns(
        **{
            name: _raw_field(name) if name == _YEAR else _typed_field(name)
            for name in CSV_COLUMNS
        }
    )
    skipped_entry = (
        "if(fault IN ('encoding', 'field_count'), file_name || ':' || line_no, NULL)"
    )
    lines = staged(
        _validate_lines(text_lines, files).select(
            *named_columns(entry=skipped_entry, reason="fault"), *data_columns
        )
    )
    header_errors = files.filter(
        f"{has_extension(EXTENSION)} AND problem IS NOT NULL"
    ).select("file_name", "problem")
    skipped = (
        lines.filter("entry IS NOT NULL").select("entry", "reason").union(header_errors)
    )
    return Source(lines.filter("entry IS NULL").drop("entry", "reason"), skipped)


def find_malformed_lines(text_lines: TextLines) -> DataFrame:
    """Return each malformed line with its ``line_no`` and ``reason``. Invalid headers are reported as line 0."""
    files = _parse_headers(text_lines)
    malformed_lines = _validate_lines(text_lines, files).filter("fault IS NOT NULL")
    header_errors = files.filter(f"{has_extension(EXTENSION)} AND problem IS NOT NULL")
    line_errors = malformed_lines.select(
        "file_id",
        *named_columns(
            line_no="int(line_no)", reason="fault", line="make_valid_utf8(line)"
        ),
    )
    return line_errors.union(
        header_errors.selectExpr("file_id", "0", "problem", "NULL")
    )


def _parse_headers(text_lines: TextLines) -> DataFrame:
    """Return each file's header line number and column indexes, setting ``problem`` if the year column is missing."""
    headers = text_lines.files.selectExpr(
        "*",
        f"{evaluate_once(_split_fields('try_validate_utf8(first_line.line)'))} AS names",
    )
    column_indexes = ", ".join(
        f"{_column_index('names', column)} AS {name}"
        for name, column in CSV_COLUMNS.items()
    )
    header_metadata = named_columns(
        header_line="first_line.line_no",
        width="size(names)",
        slots=f"struct({column_indexes})",
        header_style=f"if(array_contains(names, {literal(CSV_COLUMNS[_YEAR].older)}), 'older', 'newer')",
        problem=f"if({_column_index('names', CSV_COLUMNS[_YEAR])} IS NULL, 'header', NULL)",
    )
    return materialize_lookup(headers.select(*FILE_COLUMNS, *header_metadata))


def _validate_lines(text_lines: TextLines, files: DataFrame) -> DataFrame:
    """Return the data lines of CSV files with a valid header, adding parsed ``fields`` and any error in ``fault``."""
    valid_files = files.filter(f"{has_extension(EXTENSION)} AND problem IS NULL")
    lines = text_lines.lines.join(valid_files, "file_id").filter(
        "line_no > header_line"
    )
    error_reason = f"""CASE
        WHEN NOT is_valid_utf8(line) THEN 'encoding'
        WHEN size(fields) != width THEN 'field_count'
        WHEN {_typed_field(_YEAR)} IS NULL THEN 'year'
        WHEN {_typed_field(_COUNT)} IS NULL AND {_raw_field(_COUNT)} IS NOT NULL THEN 'count'
    END"""
    return assign(
        lines.selectExpr("*", f"{evaluate_once(_split_fields('line'))} AS fields"),
        fault=error_reason,
    )


def _split_fields(line: str) -> str:
    """Return a SQL expression that splits a CSV line into unquoted fields."""
    raw_fields = f"regexp_extract_all(concat(',', {line}), {_CSV_FIELD_PATTERN}, 1)"
    unescaped = """replace(substr(f, 2, length(f) - 2), '""', '"')"""
    unquoted_fields = (
        f"""transform({raw_fields}, f -> if(f LIKE '"%"', {unescaped}, f))"""
    )
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def _column_index(header: str, column: CsvColumn) -> str:
    """Return a SQL expression for a column's 0-based index in the header, or null if it is missing."""
    older_position, newer_position = (
        f"nullif(array_position({header}, {literal(name)}), 0)"
        for name in (column.older, column.newer)
    )
    return f"int(least({older_position}, {newer_position}) - 1)"


def _raw_field(name: str) -> str:
    raw_value = f"get(fields, slots.{name})"
    return f"if({raw_value} = '', NULL, {raw_value})"


def _typed_field(name: str) -> str:
    sql_type = CSV_COLUMNS[name].sql_type
    return (
        _raw_field(name)
        if sql_type == "string"
        else parse_integer(_raw_field(name), sql_type)
    )
