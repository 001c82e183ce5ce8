"""Incrementally refresh the formatted listings and the feature table.

An incrementally loaded table hides sparse columns from readers but retains their values, because
later loads may populate them. It also stores each row's snapshot date and fingerprint, which are
used to deduplicate redelivered rows.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame

from dwellmark.functions.casts import parse_truncated_integer
from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.sql import assign, is_in, literal, named_columns
from dwellmark.operators.cleaning import (
    normalize_missing,
    find_sparse_columns,
    stage_and_count,
    with_fingerprint,
)
from dwellmark.operators.reshape import select_existing, union_by_name
from dwellmark.parallel import run_concurrently
from dwellmark.plans import features, formatting
from dwellmark.plans.features import CITY_SCOPE, Scope
from dwellmark.plans.formatted_zone import build_formatted_zone
from dwellmark.sources.landing import Landing
from dwellmark.sources.snapshots import UNREADABLE
from dwellmark.storage.merges import append_new_rows
from dwellmark.storage.tables import HIDDEN_COLUMNS, Table, Zone
from dwellmark.storage.workspace import checkpoint

_FILE_IDENTITY = ["path", "length", "modificationTime"]
_METADATA_COLUMNS = ["fingerprint", "snapshot_date", "load_no"]


def find_new_listings(raw_listings: DataFrame, table: Table) -> DataFrame:
    """Return cleaned, deduplicated rows not yet in ``table``, with ``fingerprint`` and ``snapshot_date``.

    ``table`` must be partitioned by year. Duplicates share a snapshot date, so only the incoming
    dates are scanned.
    """
    cleaned = normalize_missing(formatting.flatten_listings(raw_listings))
    date_expr = snapshot_date("folder")
    deduplicated = assign(with_fingerprint(cleaned.distinct()), snapshot_date=date_expr)
    if not table.exists():
        return deduplicated
    dates = cleaned.selectExpr(f"collect_set({date_expr})").first()[0]
    existing = table.read_stored({date.year for date in dates}).filter(
        is_in("snapshot_date", dates)
    )
    return deduplicated.join(existing.select("fingerprint"), "fingerprint", "left_anti")


def sort_partitions_by_date(df: DataFrame) -> DataFrame:
    """Sort within partitions before writing, so Parquet statistics let ``find_new_listings`` skip other dates."""
    return df.sortWithinPartitions("year", "snapshot_date")


def refresh_feature_table(
    landing: Landing,
    formatted: Zone,
    exploitation: Zone,
    scope: Scope = CITY_SCOPE,
    landed_before: datetime | None = None,
) -> None:
    """Ingest listings that landed since the last refresh, creating the tables on the first run.

    The result matches a full rebuild. Ingested files are logged, so late-arriving files with old
    dates are also picked up. Income, incidents and neighborhood labels are recomputed only when
    their sources have changed. An interrupted refresh is completed by the next one.
    """
    area_tables = ["income", "incidents"]
    run_concurrently(
        landing.spark,
        lambda: _ingest_new_listings(landing, formatted, landed_before or datetime.max),
        lambda: build_formatted_zone(
            landing,
            formatted,
            run_id=landing.signature(*area_tables),
            tables=area_tables,
        ),
    )
    _sync_features(formatted, features.feature_table(exploitation), scope)


def _ingest_new_listings(landing: Landing, zone: Zone, landed_before: datetime) -> None:
    """Write new rows, then log their files. After a failure in between, the retry skips the rows as duplicates."""
    table = zone.table("listings", "year")
    file_log = zone.table("listings_files")
    if table.exists() and HIDDEN_COLUMNS not in table.marks():
        raise ValueError(
            f"{table.path} comes from a full build; refresh needs a zone of its own"
        )
    pending = checkpoint(_find_pending_files(landing, file_log, landed_before))
    batches, ingested = [], pending
    for (watermark,) in pending.select("taken_before").distinct().collect() or [
        (datetime.min,)
    ]:
        # The initial load reads whole folders to avoid passing every file path.
        batch_files = (
            pending.filter(f"taken_before = {literal(watermark)}")
            if file_log.exists()
            else None
        )
        df, skipped, _ = landing.load_listing_files(batch_files)
        batches.append(
            df.filter(
                f"landed_at >= {literal(watermark)} AND landed_at < {literal(landed_before)}"
            )
        )
        if skipped is not None:
            append_new_rows(zone.table("listings_skipped_files"), skipped)
            # Leave unreadable files out of the log so the next refresh retries them.
            unreadable = skipped.filter(f"reason = {literal(UNREADABLE)}")
            ingested = assign(ingested, entry="substring_index(path, '/', -2)").join(
                unreadable, "entry", "left_anti"
            )
    _store_listings(landing, table, union_by_name(batches))
    if not pending.isEmpty():
        file_log.append(
            ingested.select(
                *_FILE_IDENTITY, *named_columns(taken_before=literal(landed_before))
            )
        )


def _find_pending_files(
    landing: Landing, file_log: Table, landed_before: datetime
) -> DataFrame:
    """Return files that may contain new rows, each with its landing-time watermark in ``taken_before``."""
    files = landing.listing_files()
    min_watermark = literal(datetime.min)
    if not file_log.exists():
        return assign(files, taken_before=min_watermark)
    watermarks = (
        file_log.read()
        .groupBy(*_FILE_IDENTITY)
        .agg(*named_columns(taken_before="max(taken_before)"))
    )
    joined = assign(
        files.join(watermarks, _FILE_IDENTITY, "left"),
        taken_before=f"coalesce(taken_before, {min_watermark})",
    )
    return joined.filter(f"taken_before < {literal(landed_before)}")


def _store_listings(landing: Landing, table: Table, raw_listings: DataFrame) -> None:
    metadata = table.marks()
    boundary_signature, staged, locate = run_concurrently(
        landing.spark,
        lambda: landing.signature("boundaries"),
        lambda: stage_and_count(find_new_listings(raw_listings, table)),
        lambda: formatting.neighborhood_locator(landing.read("boundaries")),
    )
    if metadata.get("boundaries") == boundary_signature and not staged.n_rows:
        return
    n_rows = metadata.get("n_rows", 0) + staged.n_rows
    non_null_counts = {
        name: metadata.get("filled", {}).get(name, 0) + count
        for name, count in staged.filled.items()
    }
    hidden = (
        find_sparse_columns(n_rows, non_null_counts, formatting.LISTING_COLUMNS)
        + _METADATA_COLUMNS
    )
    new_metadata = {
        "boundaries": boundary_signature,
        "n_rows": n_rows,
        "filled": non_null_counts,
        HIDDEN_COLUMNS: hidden,
    }
    df = assign(staged.rows, load_no=str(table.version() + 1))
    write = table.append
    if table.exists() and metadata["boundaries"] != boundary_signature:
        df = table.read_stored().unionByName(df)
        write = table.overwrite
    write(
        sort_partitions_by_date(formatting.with_official_neighborhood(df, locate)),
        new_metadata,
    )


def _sync_features(formatted: Zone, table: Table, scope: Scope) -> None:
    """Append features for new loads, or overwrite the table if a dependency of all rows has changed."""
    listings_table, income, incidents = (
        formatted.table(name) for name in features.FEATURE_INPUTS
    )
    metadata = table.marks() if table.marks().get("scope") == repr(scope) else {}
    load_no, (floor_sum, floor_count) = metadata.get("load_no", 0), metadata.get(
        "floor_totals", (0, 0)
    )
    new_listings = scope.select(
        listings_table.read_stored(after_version=load_no)
    ).filter(f"load_no > {load_no}")
    floor_expr = parse_truncated_integer("floor")
    added_sum, added_count = new_listings.selectExpr(
        f"coalesce(sum({floor_expr}), 0)", f"count({floor_expr})"
    ).first()
    floor_sum = floor_sum + added_sum
    floor_count = floor_count + added_count
    dependencies = {
        "floor_fill": int(Fraction(floor_sum, floor_count)) if floor_count else None,
        "scope": repr(scope),
        "boundaries": listings_table.marks()["boundaries"],
        "area_versions": [income.version(), incidents.version()],
    }
    new_metadata = {
        **dependencies,
        "load_no": listings_table.version(),
        "floor_totals": [floor_sum, floor_count],
    }
    if metadata == new_metadata:
        return
    can_append = dependencies.items() <= metadata.items()
    listings, write = (
        (new_listings, table.append)
        if can_append
        else (scope.select(listings_table.read()), table.overwrite)
    )
    metrics = features.join_area_metrics(income.read(), incidents.read(), scope)
    write(
        features.build_feature_rows(
            select_existing(listings, features.LISTING_FEATURE_COLUMNS),
            metrics,
            dependencies["floor_fill"],
        ),
        new_metadata,
    )
