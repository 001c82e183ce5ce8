"""Merge-on-read keyed tables, where updates write only the changed keys.

An update appends the new rows under a higher revision, plus a tombstone per key in case the key has
no rows left. ``read_current_rows`` keeps the latest revision of each key. The table is compacted once
update rows outnumber base rows, which keeps total write volume proportional to the input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmark.functions.sql import assign, named_columns, quote
from dwellmark.operators.joins import materialize_lookup
from dwellmark.storage.tables import CommitMetadata, Table
from dwellmark.storage.workspace import checkpoint

# Wait this many updates between compactions, so a small table is not rewritten on every update.
MIN_UPDATES_PER_COMPACTION = 4


def read_current_rows(table: Table) -> DataFrame:
    """Read a table with all updates applied. Only update rows are aggregated; unkeyed tables are read as is."""
    metadata, df = table.marks(), table.read()
    if "key" not in metadata:
        return df
    if metadata["updates"]:
        keyed_df = _with_key(df, metadata["key"])
        latest_revisions_df = materialize_lookup(
            keyed_df.filter("_revision > 0")
            .groupBy("_key")
            .agg(*named_columns(_latest="max(_revision)"))
        )
        df = keyed_df.join(latest_revisions_df, "_key", "left").filter(
            "_revision = coalesce(_latest, 0) AND NOT _removed"
        )
    return df.drop("_key", "_latest", "_revision", "_removed")


def init_keyed_table(
    table: Table,
    key_columns: Sequence[str],
    df: DataFrame,
    metadata: CommitMetadata | None = None,
) -> None:
    """Overwrite a table with ``df`` as its base revision. Keys need not be unique and may be null."""
    base_df = assign(df, _revision="0", _removed="false").sortWithinPartitions(
        *key_columns
    )
    table.overwrite(
        base_df, {**(metadata or {}), "key": list(key_columns), "updates": 0}
    )


def replace_rows_by_key(
    table: Table,
    keys_df: DataFrame,
    df: DataFrame,
    metadata: CommitMetadata | None = None,
) -> None:
    """Atomically replace the rows for the distinct keys in ``keys_df``. Keys missing from ``df`` are deleted."""
    if not table.exists():
        init_keyed_table(table, keys_df.columns, df, metadata)
        return
    revision = table.marks()["updates"] + 1
    updates_df = assign(df, _removed="false").unionByName(
        assign(keys_df, _removed="true"), allowMissingColumns=True
    )
    revision_df = assign(updates_df, _revision=str(revision)).sortWithinPartitions(
        *keys_df.columns
    )
    table.append(revision_df, {**(metadata or {}), "updates": revision})
    if (
        revision % MIN_UPDATES_PER_COMPACTION == 0
        and table.read().selectExpr("avg(sign(_revision)) > 0.5").first()[0]
    ):
        compact_table(table)


def merge_rows(
    table: Table,
    key_columns: Sequence[str],
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert rows into a table. ``combine`` reduces any mix of existing and new rows to one per key."""
    if not table.exists():
        init_keyed_table(table, key_columns, combine(changes_df), metadata)
        return
    reduced_df = checkpoint(combine(changes_df))
    keys_df = reduced_df.select(*key_columns)
    replace_rows_by_key(
        table,
        keys_df,
        combine(
            filter_by_keys(read_current_rows(table), keys_df).unionByName(reduced_df)
        ),
        metadata,
    )


def append_new_rows(table: Table, df: DataFrame) -> None:
    """Idempotently append the distinct rows that are not already in a report table."""
    table.append(
        df.subtract(table.read().select(df.columns))
        if table.exists()
        else df.distinct()
    )


def compact_table(table: Table) -> None:
    """Rewrite a table to drop superseded rows and merge small files. The old folders become unreferenced."""
    metadata = table.marks()
    if "key" in metadata:
        init_keyed_table(
            table,
            metadata["key"],
            read_current_rows(table).repartitionByRange(*metadata["key"]),
            metadata,
        )
    else:
        table.compact()


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``.

    A range filter on the first key column is pushed down, enabling data skipping in files sorted by it.
    """
    first_key = col(quote(keys_df.columns[0]))
    low, high = keys_df.select(F.min(first_key), F.max(first_key)).first()
    candidates_df = _with_key(
        df.filter(first_key.isNull() | first_key.between(low, high)), keys_df.columns
    )
    return candidates_df.join(
        materialize_lookup(_with_key(keys_df, keys_df.columns).select("_key")),
        "_key",
        "left_semi",
    ).drop("_key")


def _with_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return assign(df, _key=f"struct({', '.join(map(quote, key_columns))})")
