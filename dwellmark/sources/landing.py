"""Access to the landing zone, where each source is a Parquet table or raw files from its provider."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.sources.boundaries import read_feature_collection
from dwellmark.sources.deliveries import (
    CorruptInputError,
    Source,
    TextLines,
    read_lines,
    read_text_files,
    raise_if_skipped,
    split_into_lines,
)
from dwellmark.sources.incident_csv import build_incident_source
from dwellmark.sources.income_json import parse_income_files
from dwellmark.sources.schemas import (
    LOOKUP_FOLDER,
    PLACE_LOOKUPS,
    SCHEMAS,
    COMBINED_LOOKUP_SCHEMA,
)
from dwellmark.sources.snapshots import PARQUET_LISTING_OPTIONS, read_snapshots
from dwellmark.storage import files

_PARQUET_SUFFIX = ".parquet"
_SOURCE_SUFFIXES = (_PARQUET_SUFFIX, "", ".json", ".geojson")
_TARGET_TASK_BYTES = 32 * 2**20
# Maps each declared type to a stored type that Spark's Parquet reader converts automatically.
_COMPATIBLE_TYPES = {"bigint": "int", "double": "float", "timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class Landing:
    """Reader for the sources under ``root``.

    A source is read from ``<name>.parquet`` if it exists, otherwise from raw files at ``<name>``,
    ``<name>.json`` or ``<name>.geojson``. ``locations`` overrides the path per source. If
    ``skip_broken`` is false, an unreadable raw file raises an error. ``extra_listing_columns``
    extends the listings schema with DDL such as "url string". If ``keep_undeclared`` is true, all
    columns in the snapshot folders are read.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    skip_broken: bool = True
    extra_listing_columns: str = ""
    keep_undeclared: bool = False

    def schema(self, name: str) -> str:
        """Return a source's declared schema as a DDL string."""
        if name == LOOKUP_FOLDER:
            return COMBINED_LOOKUP_SCHEMA
        extra_columns = self.extra_listing_columns if name == "listings" else ""
        return f"{SCHEMAS[name]}, {extra_columns}" if extra_columns else SCHEMAS[name]

    def location(self, name: str) -> str:
        """Resolve a source's path."""
        if name in self.locations:
            return self.locations[name]
        for suffix in _SOURCE_SUFFIXES:
            if files.exists(self.spark, path := f"{self.root}/{name}{suffix}"):
                return path
        raise FileNotFoundError(f"the source {name} has not landed in {self.root}")

    def is_table(self, name: str) -> bool:
        """Return whether a source is stored as a Parquet table."""
        return self.location(name).endswith(_PARQUET_SUFFIX)

    def lookup_sources(self) -> tuple[str, ...]:
        """Return the place lookup source names: the shared folder if it exists, otherwise one per lookup."""
        return (
            (LOOKUP_FOLDER,)
            if files.exists(self.spark, f"{self.root}/{LOOKUP_FOLDER}")
            else PLACE_LOOKUPS
        )

    def load(self, name: str) -> Source:
        """Load a source with its declared schema, including any ingestion reports for raw files."""
        path = self.location(name)
        if path.endswith(_PARQUET_SUFFIX):
            return Source(self.spark.read.schema(self.schema(name)).parquet(path))
        return self._accepted(self._read_delivered(name, path))

    def listing_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of each file in the listings source."""
        options = (
            {"recursiveFileLookup": True}
            if self.is_table("listings")
            else PARQUET_LISTING_OPTIONS
        )
        return files.list_files(self.spark, [self.location("listings")], **options)

    def load_listing_files(self, paths: DataFrame | None) -> Source:
        """Load a batch of listing files, or all if ``paths`` is None. The declared schema keeps batches consistent."""
        root = self.location("listings")
        schema = self.schema("listings")
        if not self.is_table("listings"):
            return self._accepted(read_snapshots(self.spark, root, schema, paths))
        reader = self.spark.read.schema(schema)
        if not files.is_file(self.spark, root):
            reader = reader.option("basePath", root)
        input_paths = (
            [root]
            if paths is None
            else [
                files.escape_glob(file.path) for file in paths.select("path").collect()
            ]
        )
        return Source(reader.parquet(*input_paths))

    def read_lines(self, name: str) -> TextLines:
        """Read a text file source line by line."""
        if self.is_table(name):
            return split_into_lines(self.read_spread(name))
        return read_lines(self.spark, [self.location(name)])

    def read(self, name: str) -> DataFrame:
        """Read a source's rows with its declared schema."""
        return self.load(name).rows

    def read_spread(self, name: str) -> DataFrame:
        """Read a source and repartition it if it is small (see ``spread``)."""
        return self.spread(name, self.read(name))

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a source across all cores if it is too small to use them otherwise.

        Spark sizes partitions by compressed bytes, which yields too few tasks for expensive work such as parsing.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            files.size_in_bytes(self.spark, self.location(name))
            < parallelism * _TARGET_TASK_BYTES
        )
        return df.repartition(parallelism) if is_small else df

    def signature(self, *names: str) -> str:
        """Return a fingerprint that changes whenever a file in these sources is added, removed or rewritten."""
        source_files = self.spark.read.load(
            list(map(self.location, names)), "binaryFile", recursiveFileLookup=True
        )
        return source_files.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]

    def check(self, name: str) -> None:
        """Raise ``CorruptInputError`` if a Parquet source lacks a declared column or has an incompatible type.

        Without this check, Spark would read a missing column as nulls.
        """
        if not self.is_table(name):
            return
        actual_types = dict(self.spark.read.parquet(self.location(name)).dtypes)
        declared_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(self.schema(name))
        }
        mismatches = [
            f"{column} is {actual_types.get(column, 'absent')}, not {sql_type}"
            for column, sql_type in declared_types.items()
            if actual_types.get(column)
            not in (sql_type, _COMPATIBLE_TYPES.get(sql_type, sql_type))
        ]
        if mismatches:
            raise CorruptInputError(
                f"{name} does not match its schema: {'; '.join(mismatches)}"
            )

    def _accepted(self, source: Source) -> Source:
        if source.skipped is not None and not self.skip_broken:
            raise_if_skipped(source.skipped)
        return source

    def _read_delivered(self, name: str, path: str) -> Source:
        spark, schema = self.spark, self.schema(name)
        match name:
            case "listings":
                return read_snapshots(
                    spark, path, schema, keep_undeclared=self.keep_undeclared
                )
            case "incidents":
                return build_incident_source(read_lines(spark, [path]))
            case "income":
                delivery = parse_income_files(
                    read_text_files(spark, path), require_names=False
                )
                return Source(
                    delivery.records.drop("file_id", "landed_at"), delivery.skipped
                )
            case "incident_files" | "income_files":
                return Source(read_text_files(spark, path))
            case "boundaries":
                return Source(read_feature_collection(spark, path))
            case _:
                glob_filter = "*.json" if name == LOOKUP_FOLDER else None
                return Source(
                    spark.read.json(
                        path,
                        schema,
                        multiLine=True,
                        mode="FAILFAST",
                        pathGlobFilter=glob_filter,
                    )
                )
