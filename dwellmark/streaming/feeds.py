"""Streaming reads from the landing zone with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dwellmark.sources.deliveries import TextLines, read_lines, split_into_lines
from dwellmark.sources.landing import Landing
from dwellmark.sources.snapshots import PARQUET_LISTING_OPTIONS
from dwellmark.storage import files
from dwellmark.storage.merges import append_new_rows
from dwellmark.storage.tables import Table, Zone

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """Source, sink and trigger settings for a streaming query.

    Without an ``interval`` such as '5 minutes', the query processes all available data and stops.
    Its checkpoint is stored in the zone, so a restart resumes where it left off.
    """

    landing: Landing
    zone: Zone
    files_per_batch: int | None = None
    interval: str | None = None

    def follow(
        self,
        name: str,
        source: str,
        handler: BatchHandler,
        columns: Sequence[str] = ("*",),
    ) -> StreamingQuery:
        """Pass each micro-batch of a source to ``handler``. A failed batch is replayed with the same rows and ID.

        ``columns`` are selected here because a projection inside the handler is not pushed down to the scan.
        """
        if self.landing.is_table(source):
            return self._start(name, self._table(source).selectExpr(*columns), handler)
        if source != "listings":
            raise ValueError(f"this stream needs {source} as a Parquet table")

        def process_files(paths_df: DataFrame, batch_id: int) -> None:
            listings_df, skipped_df, _ = self.landing.load_listing_files(paths_df)
            append_new_rows(self.zone.table(f"{name}_skipped_files"), skipped_df)
            handler(listings_df.selectExpr(*columns), batch_id)

        return self._follow_paths(
            name, source, process_files, **PARQUET_LISTING_OPTIONS
        )

    def follow_lines(
        self, name: str, source: str, handler: Callable[[TextLines, int], None]
    ) -> StreamingQuery:
        """Like ``follow``, but pass the lines of incoming text files to ``handler``."""
        spark = self.landing.spark

        def process_file_contents(batch_df: DataFrame, batch_id: int) -> None:
            handler(split_into_lines(self.landing.spread(source, batch_df)), batch_id)

        def process_files(paths_df: DataFrame, batch_id: int) -> None:
            handler(
                read_lines(
                    spark, [files.escape_glob(file.path) for file in paths_df.collect()]
                ),
                batch_id,
            )

        if self.landing.is_table(source):
            return self.follow(name, source, process_file_contents)
        return self._follow_paths(name, source, process_files)

    def _table(self, source: str) -> DataFrame:
        path = self.landing.location(source)
        # A file stream rejects a single file path, but accepts a glob that matches one file.
        pattern = (
            f"{path[:-1]}[{path[-1]}]"
            if files.is_file(self.landing.spark, path)
            else path
        )
        return self._reader().schema(self.landing.schema(source)).parquet(pattern)

    def _follow_paths(
        self, name: str, source: str, handler: BatchHandler, **search
    ) -> StreamingQuery:
        """Stream file paths only, since a file stream needs a fixed schema and the files' schemas vary.

        Empty files trigger a batch but do not appear in it, so the folder's empty files are added to every batch.
        """
        spark = self.landing.spark
        root = self.landing.location(source)

        def process_with_empty_files(paths_df: DataFrame, batch_id: int) -> None:
            empty_files_df = files.list_files(spark, [root], **search).filter(
                "length = 0"
            )
            handler(empty_files_df.select("path").union(paths_df), batch_id)

        files_df = self._reader().load(
            root, "binaryFile", files.BINARY_FILE_SCHEMA, **search
        )
        return self._start(name, files_df.select("path"), process_with_empty_files)

    def _start(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(handler)
        writer = writer.option(
            "checkpointLocation", f"{self.zone.root}/_streams/{name}"
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval).start()
        return writer.trigger(availableNow=True).start()

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores new files that are more than a week older than the latest file.
        reader = self.landing.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def append_batch_idempotently(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it was already committed before a failure."""
    if table.marks().get("batch_id") != batch_id:
        table.append(batch_df, {"batch_id": batch_id})
