"""Shared types and helpers for reading delivered text files.

A *files* table has one row per file: ``file_id``, ``file_name``, ``landed_at`` and the content in
``body``. ``TextLines`` holds the same data with one row per line, to support files of any size.
Parsers convert either representation into a ``Delivery``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.joins import materialize_lookup
from dwellmark.storage.files import FILE_PATH, list_files
from dwellmark.storage.workspace import checkpoint

FILE_COLUMNS = ("file_id", "file_name", "landed_at")

_LEADING_BYTE_ORDER_MARK = literal(r"\A\x{FEFF}")
_FILE_NAME = "split_part(path, '/', -1)"
_FILE_IDENTITY = {
    "file_id": f"xxhash64({_FILE_NAME})",
    "file_name": _FILE_NAME,
    "landed_at": "cast(modificationTime AS timestamp_ntz)",
}


class Source(NamedTuple):
    """A source's rows, plus ingestion reports if it was delivered as raw files.

    ``skipped`` lists each skipped ``entry`` with its ``reason``. ``columns`` lists each
    ``column_name`` per ``folder`` and whether it is ``declared``.
    """

    rows: DataFrame
    skipped: DataFrame | None = None
    columns: DataFrame | None = None


class TextLines(NamedTuple):
    """File metadata with ``first_line``, plus each non-empty ``line`` keyed by ``file_id`` and ``line_no``."""

    files: DataFrame
    lines: DataFrame


class Delivery(NamedTuple):
    """Loaded ``records`` with their ``file_id`` and ``landed_at``, plus per-file outcomes from ``classify_files``."""

    records: DataFrame
    files: DataFrame

    @property
    def skipped(self) -> DataFrame:
        """One row per skipped file, with the reason."""
        return self.files.filter("outcome = 'skipped'").selectExpr(
            "file_id", "file_name AS entry", "problem AS reason"
        )


class CorruptInputError(ValueError):
    """Raised when part of a source is unreadable and skipping is disabled, or on a schema mismatch."""


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder into a files table. ``body`` is null for empty or non-UTF-8 files."""
    empty_files = list_files(spark, [path]).filter("length = 0")
    all_files = spark.read.load(path, "binaryFile").unionByName(
        empty_files, allowMissingColumns=True
    )
    return all_files.select(
        *named_columns(**_FILE_IDENTITY, body="try_validate_utf8(string(content))")
    )


def split_into_lines(files: DataFrame) -> TextLines:
    """Split each ``body`` in a files table into numbered, non-empty lines."""
    lines = rf"split(regexp_replace(body, {_LEADING_BYTE_ORDER_MARK}, ''), r'\r?\n')"
    numbered_lines = f"transform({lines}, (line, i) -> struct(bigint(i + 1) AS line_no, line AS line))"
    non_empty_lines = f"filter({numbered_lines}, l -> l.line != '')"
    return TextLines(
        files.selectExpr(*FILE_COLUMNS, f"get({non_empty_lines}, 0) AS first_line"),
        files.selectExpr("file_id", f"inline({non_empty_lines})"),
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> TextLines:
    """Read numbered lines from the given files or folders.

    Spark splits large files into blocks across tasks, so a line's number is its position within
    its block plus the line counts of the file's preceding blocks.
    """
    position_columns = named_columns(
        path=FILE_PATH,
        block="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
    )
    raw_lines = checkpoint(
        spark.read.text(list(paths), lineSep="\n").select("value", *position_columns)
    )
    blocks = raw_lines.groupBy("path", "block").agg(
        *named_columns(length="count(*)", last="max(serial)")
    )
    cumulative_count = F.sum("length").over(Window.partitionBy("path").orderBy("block"))
    file_id = named_columns(file_id=_FILE_IDENTITY["file_id"])
    offsets = materialize_lookup(
        blocks.select(
            "path", "block", *file_id, (cumulative_count - col("last")).alias("shift")
        )
    )
    numbered_lines = raw_lines.join(offsets, ["path", "block"]).select(
        "file_id",
        *named_columns(
            line_no="serial + shift",
            line=r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
        ),
    )
    lines = numbered_lines.filter("line != ''")
    first_lines = lines.groupBy("file_id").agg(
        *named_columns(first_line="min(struct(line_no, line))")
    )
    return TextLines(
        list_files(spark, paths)
        .select(*named_columns(**_FILE_IDENTITY))
        .join(first_lines, "file_id", "left"),
        lines,
    )


def has_extension(extension: str) -> str:
    """Return a case-sensitive SQL predicate that checks whether ``file_name`` ends with the extension."""
    return f"endswith(file_name, {literal(extension)})"


def classify_files(files: DataFrame, extension: str) -> DataFrame:
    """Return each file's ``outcome`` and ``problem``, plus ``n_rows`` and ``header_style`` for loaded files.

    The outcome is 'ignored' for other extensions, 'skipped' if ``problem`` is set, and 'loaded' otherwise.
    """
    outcome = f"if({has_extension(extension)}, if(problem IS NULL, 'loaded', 'skipped'), 'ignored')"
    return assign(files, outcome=outcome).select(
        "file_id",
        "file_name",
        "outcome",
        *named_columns(
            n_rows="if(outcome = 'loaded', n_rows, 0)",
            header_style="if(outcome = 'loaded', header_style, NULL)",
        ),
        "problem",
    )


def raise_if_skipped(skipped: DataFrame) -> None:
    """Raise ``CorruptInputError`` if any input was skipped."""
    if first_skipped := skipped.first():
        raise CorruptInputError(
            f"cannot read {first_skipped.entry}: {first_skipped.reason}"
        )
