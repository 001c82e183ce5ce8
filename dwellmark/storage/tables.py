"""Versioned tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes the old files first, so a failed job leaves a broken table and a
merge cannot read the table that it replaces. Here every write goes to a new folder, and a small
manifest then lists the folders that make up the table. The manifest also holds commit metadata
(``marks``), such as the last processed batch ID, so data and progress are committed together.

A table supports one writer at a time. Files are never deleted; see ``Table.unused_folders``.
"""

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.functions.sql import is_in, literal, quote
from dwellmark.storage.files import Journal, list_names

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]
# Commit metadata key listing the stored columns that are internal to the writing job.
HIDDEN_COLUMNS = "hidden_columns"
# JSON Lines repeats every field name, so compress it. The files are then not splittable, so cap their row count.
_WRITE_OPTIONS = {"json": {"compression": "snappy", "maxRecordsPerFile": 100_000}}


class TableNotReady(RuntimeError):
    """Raised when a required table is missing or was not written by the expected run."""


@dataclass(frozen=True)
class Table:
    """A Parquet or JSON Lines table, optionally partitioned by one low-cardinality integer column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"

    def version(self) -> int:
        """Return the current version, which equals the number of committed writes."""
        return self._journal.last_number()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def marks(self) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict before the first write."""
        version = self.version()
        return self._journal.read(version)["marks"] if version else {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``. Later writes do not affect the result."""
        return self.read_stored(partitions).drop(*self.marks().get(HIDDEN_COLUMNS, ()))

    def read_stored(
        self, partitions: Collection[int] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Like ``read``, but include hidden columns and optionally read only rows written after a version."""
        manifest = self._state(self.version())
        previous_folders = (
            set(self._state(after_version)["folders"]) if after_version else ()
        )
        folders = [
            f
            for f in manifest["folders"]
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        new_folders = [folder for folder in folders if folder not in previous_folders]
        return self._scan(
            new_folders, manifest["format"], StructType.fromJson(manifest["schema"])
        )

    def read_lines(self) -> DataFrame:
        """Read a JSON Lines table as unparsed strings in a ``doc`` column."""
        folders = self._state(self.version())["folders"]
        return self._scan(folders, "text", StructType().add("doc", "string"))

    def overwrite(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Replace the table's data, schema and commit metadata."""
        self._write(df, self.version(), [], metadata or {})

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rows matching the table's schema, creating the table if needed."""
        self._update(df, (), metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        in_partitions = is_in(quote(self.partition_by), partitions)
        error_message = literal(
            f"a row lies outside the replaced partitions of {self.path}"
        )
        self._update(
            df.filter(f"assert_true({in_partitions}, {error_message}) IS NULL"),
            partitions,
            metadata,
        )

    def compact(self) -> None:
        """Compact the small files left by appends, preserving rows and commit metadata."""
        manifest = self._state(self.version())
        configured_table = replace(
            self, partition_by=manifest["partition_by"], file_format=manifest["format"]
        )
        configured_table.overwrite(self.read_stored(), manifest["marks"])

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, for the storage retention policy to expire."""
        referenced_folders = {
            folder.split("/")[0] for folder in self._state(self.version())["folders"]
        }
        write_folders = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("write=")
        ]
        return [
            f"{self.path}/{name}"
            for name in write_folders
            if name not in referenced_folders
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    def _state(self, version: int) -> dict[str, Any]:
        if not version:
            raise TableNotReady(f"no finished table at {self.path}")
        return self._journal.read(version)

    def _scan(
        self, folders: list[str], file_format: str, schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).schema(schema)
        if any("/" in folder for folder in folders):
            # Enable partition discovery across folders from multiple writes.
            reader = reader.option("basePath", self.path)
        df = reader.load([f"{self.path}/{folder}" for folder in folders])
        return df.selectExpr(*map(quote, schema.names))

    def _update(
        self,
        df: DataFrame,
        replaced_partitions: Collection[int],
        metadata: CommitMetadata | None,
    ) -> None:
        version = self.version()
        if not version:
            self._write(df, version, [], metadata or {})
            return
        manifest = self._state(version)
        stored_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest["schema"])
        }
        expected_layout = (stored_dtypes, manifest["partition_by"], manifest["format"])
        actual_layout = (dict(df.dtypes), self.partition_by, self.file_format)
        if actual_layout != expected_layout:
            raise ValueError(
                f"{self.path} is laid out as {expected_layout}, not as {actual_layout}"
            )
        retained_folders = [
            f
            for f in manifest["folders"]
            if not replaced_partitions
            or _parse_partition_value(f) not in replaced_partitions
        ]
        aligned_df = df.selectExpr(*map(quote, stored_dtypes))
        self._write(
            aligned_df,
            version,
            retained_folders,
            {**manifest["marks"], **(metadata or {})},
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        retained_folders: list[str],
        metadata: CommitMetadata,
    ) -> None:
        folder = f"write=v{version + 1}-{uuid.uuid4().hex[:12]}"
        target_path = f"{self.path}/{folder}"
        options = _WRITE_OPTIONS.get(self.file_format, {})
        df.write.save(
            target_path, self.file_format, partitionBy=self.partition_by, **options
        )
        if self.partition_by:
            new_folders = [
                f"{folder}/{name}"
                for name in list_names(self.spark, target_path)
                if "=" in name
            ]
        else:
            new_folders = [folder]
        manifest = {
            "schema": df.schema.jsonValue(),
            "format": self.file_format,
            "partition_by": self.partition_by,
            "folders": retained_folders + new_folders,
            "marks": dict(metadata),
        }
        self._journal.add(version + 1, manifest)
        log.info(
            "stored version %d of %s %s",
            version + 1,
            self.path,
            manifest["marks"] or "",
        )


@dataclass(frozen=True)
class Zone:
    """A folder of named tables."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> Table:
        """Return the named table. Only writers need to specify its partitioning and file format."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, file_format)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
