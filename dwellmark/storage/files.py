"""Lightweight metadata operations on the Spark session's configured file system."""

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _decode_uri(uri: str) -> str:
    """Build SQL that percent-decodes a URI. It runs per row, so paths without escapes skip decoding."""
    return f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"


# Each row's source file path, decoded because Spark returns it percent-encoded.
FILE_PATH = _decode_uri("_metadata.file_path")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path. PySpark has no wrapper for them."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the format used by Spark's file listings."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def list_files(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the files matching the reader options.

    Scans skip empty files, so those are taken from Spark's file index without leaving the
    JVM. Their modification time is null.
    """
    metadata_df = spark.read.load(list(paths), "binaryFile", **options).drop("content")
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        metadata_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_path = (
        f"regexp_replace({_decode_uri('value')}, '^([^:]+):///', '$1:/') AS path"
    )
    return (
        DataFrame(uri_dataset.toDF(), spark)
        .selectExpr(normalized_path)
        .join(metadata_df, "path", "left")
        .fillna({"length": 0})
    )


@dataclass(frozen=True)
class Journal:
    """A commit log of numbered JSON files in a folder. Entries are immutable and written atomically."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Versions are contiguous, so a binary search avoids listing a long history.
        """
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict:
        """Read the log entry for a version."""
        fs, jvm_path = hadoop_path(self.spark, self._path(version))
        with closing(fs.open(jvm_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add(self, version: int, entry: dict) -> None:
        """Commit an entry by writing and renaming a temporary file. Fails if the version already exists."""
        fs, target_path = hadoop_path(self.spark, self._path(version))
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(entry).encode())
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already published {self._path(version)}"
            )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
