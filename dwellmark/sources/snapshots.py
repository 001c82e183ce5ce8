"""Read dated Parquet snapshot folders with schema drift (added, dropped and retyped columns).

Spark's schema merging fails when a column is a string in one file and numeric in another. Instead,
schemas are inferred per folder, and folders with compatible schemas share one native Parquet scan
that is cast to the declared schema. Column pruning and filter pushdown still apply to those scans.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.sql import assign, is_in, literal, named_columns, quote
from dwellmark.operators.reshape import union_by_name
from dwellmark.parallel import run_concurrently
from dwellmark.reports import create_report_df
from dwellmark.sources.deliveries import Source
from dwellmark.sources.parquet_layouts import (
    Layout,
    merge_compatible_layouts,
    find_layouts,
    resolve_field,
    field_name_variants,
    nanos_as_long_session,
    widest_common_type,
)
from dwellmark.storage.files import FILE_PATH, escape_glob, list_files, qualify_path
from dwellmark.storage.workspace import checkpoint

UNDATED = "undated_folder"
UNREADABLE = "unreadable_file"
PARQUET_LISTING_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}

# Evaluated per row. Unlike ``split_part``, ``substring_index`` avoids a regex and an array allocation.
_FOLDER_AND_FILE = f"substring_index({FILE_PATH}, '/', -2)"
_FILE_METADATA_COLUMNS = {
    "folder": f"substring_index({_FOLDER_AND_FILE}, '/', 1)",
    "landed_at": "cast(_metadata.file_modification_time AS timestamp_ntz)",
}


def read_snapshots(
    spark: SparkSession,
    root: str,
    schema: str,
    paths: DataFrame | None = None,
    keep_undeclared: bool = False,
) -> Source:
    """Read ``root/*/*.parquet`` as one table, optionally restricted to the files in ``paths``.

    The ``folder`` and ``landed_at`` columns come from each file's folder name and modification
    time. Files that cannot be fully decoded are reported and skipped. Undated folders are also
    reported, but their rows are returned for the caller to quarantine.

    Undeclared columns are always reported. With ``keep_undeclared`` they are appended after the
    declared columns, cast to the widest common type across all files.
    """
    nanos_session, declared_schema, root = (
        nanos_as_long_session(spark),
        StructType.fromDDL(schema),
        qualify_path(spark, root),
    )
    paths_df = (
        list_files(spark, [escape_glob(root)], **PARQUET_LISTING_OPTIONS)
        if paths is None
        else paths
    )
    entries_df = assign(paths_df.select("path"), entry=f"substr(path, {len(root) + 2})")
    files_df = checkpoint(
        assign(
            entries_df.filter("size(split(entry, '/')) = 2"),
            folder="split_part(entry, '/', 1)",
        )
    )
    globs_by_folder = (
        _folder_globs(files_df, root) if paths is None else _file_globs(files_df)
    )
    inferred_layouts = run_concurrently(
        spark,
        *(
            partial(find_layouts, nanos_session, globs)
            for globs in globs_by_folder.values()
        ),
    )
    layouts_by_folder = dict(zip(globs_by_folder, inferred_layouts, strict=True))

    declared_names = {
        name.lower()
        for field in declared_schema
        for name in field_name_variants(field.name)
    }
    merged_schema = widest_common_type(
        [layout.schema for layout in chain(*inferred_layouts)]
    )
    undeclared_fields = [
        field
        for field in merged_schema
        if keep_undeclared and field.name.lower() not in declared_names
    ]
    scan_layouts = merge_compatible_layouts(
        Layout(
            StructType(
                [
                    f
                    for f in inferred_schema
                    if keep_undeclared or f.name.lower() in declared_names
                ]
            ),
            patterns,
        )
        for inferred_schema, patterns in chain(*inferred_layouts)
    )
    read_session = nanos_session if undeclared_fields else spark
    corrupt_df = _find_corrupt_files(read_session, files_df, scan_layouts)
    target_schema = StructType([*declared_schema, *undeclared_fields])
    excluded_paths = [file.path for file in corrupt_df.collect()]
    dfs = [
        _read_with_schema(read_session, layout, target_schema, root, excluded_paths)
        for layout in scan_layouts
    ]

    undated_df = files_df.filter(f"{snapshot_date('folder')} IS NULL").select(
        *named_columns(entry="folder", reason=literal(UNDATED))
    )
    return Source(
        union_by_name(dfs) if dfs else spark.createDataFrame([], target_schema),
        undated_df.distinct().union(
            corrupt_df.select("entry", *named_columns(reason=literal(UNREADABLE)))
        ),
        create_report_df(
            spark,
            list(_iter_folder_columns(layouts_by_folder, declared_names)),
            "folder string, column_name string, declared boolean",
        ),
    )


def _folder_globs(files_df: DataFrame, root: str) -> dict[str, list[str]]:
    folders = sorted(
        row.folder for row in files_df.select("folder").distinct().collect()
    )
    return {
        folder: [f"{escape_glob(f'{root}/{folder}')}/*.parquet"] for folder in folders
    }


def _file_globs(files_df: DataFrame) -> dict[str, list[str]]:
    """Return exact-match globs by folder, since a folder may also hold files from earlier batches."""
    folders = sorted(
        files_df.groupBy("folder")
        .agg(*named_columns(paths="sort_array(collect_list(path))"))
        .collect()
    )
    return {folder: list(map(escape_glob, paths)) for folder, paths in folders}


def _find_corrupt_files(
    spark: SparkSession, files_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return files with an unreadable footer or fewer decodable rows than the footer's row count.

    Spark's ``ignoreCorruptFiles`` silently drops the remainder of a corrupt file. This validation scan
    allows such files to be reported and excluded entirely, so the main scan can fail on any error.
    """
    if not layouts:
        return files_df
    count_dfs = []
    for schema, patterns in layouts:
        df = (
            spark.read.schema(schema)
            .option("ignoreCorruptFiles", "true")
            .parquet(*patterns)
        )
        # A plain count reads only footers. The hash predicate is always true, but forces decoding of every column.
        hash_inputs = (
            f"to_json({quote(f.name)})" if "map<" in f.simpleString() else quote(f.name)
            for f in schema
        )
        decoded_count = f"count_if(hash({', '.join(['0', *hash_inputs])}) % 2 < 2)"
        for count_expr in ("count(*)", f"-{decoded_count}"):
            count_dfs.append(
                df.groupBy(*named_columns(path=FILE_PATH)).agg(
                    *named_columns(change=count_expr)
                )
            )
    count_diff_df = (
        union_by_name(count_dfs).groupBy("path").agg(*named_columns(lost="sum(change)"))
    )
    suspect_files = (
        files_df.join(count_diff_df, "path", "left").filter("NOT lost <=> 0").collect()
    )
    # A file with no rows is valid as long as its footer is readable.
    read_footer = partial(find_layouts, nanos_as_long_session(spark))
    footers = run_concurrently(
        spark,
        *(partial(read_footer, [escape_glob(file.path)]) for file in suspect_files),
    )
    corrupt_files = [
        file.asDict()
        for file, footer in zip(suspect_files, footers, strict=True)
        if file.lost or not footer
    ]
    return create_report_df(
        files_df.sparkSession, corrupt_files, "path string, entry string"
    )


def _read_with_schema(
    spark: SparkSession,
    layout: Layout,
    target_schema: StructType,
    root: str,
    excluded_paths: list[str],
) -> DataFrame:
    """Read a layout's files into the target schema. Path-only filters prune files before any is opened."""
    depth_filter = f"substr({FILE_PATH}, {len(root) + 2}) = {_FOLDER_AND_FILE}"
    df = spark.read.schema(layout.schema).parquet(*layout.patterns)
    columns = {
        field.name: _FILE_METADATA_COLUMNS.get(field.name)
        or resolve_field(None, layout.schema, field)
        for field in target_schema
    }
    return df.filter(
        f"{depth_filter} AND NOT {is_in(FILE_PATH, excluded_paths)}"
    ).select(*named_columns(**columns))


def _iter_folder_columns(
    layouts_by_folder: Mapping[str, Sequence[Layout]], declared_names: set[str]
) -> Iterator[dict]:
    """Yield one record per folder and column. Structs expand to the union of their fields across folders."""
    merged_schema = widest_common_type(
        [layout.schema for layout in chain(*layouts_by_folder.values())]
    )
    fields_by_name = {field.name.lower(): field for field in merged_schema}
    for folder, layouts in layouts_by_folder.items():
        for name in {
            field.name.lower() for layout in layouts for field in layout.schema
        }:
            field = fields_by_name[name]
            for column in (
                field.dataType.names
                if isinstance(field.dataType, StructType)
                else [field.name]
            ):
                yield {
                    "folder": folder,
                    "column_name": column,
                    "declared": name in declared_names,
                }
