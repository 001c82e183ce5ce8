from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from dwellmark.operators.joins import materialize_lookup
from dwellmark.parallel import run_concurrently
from dwellmark.storage.files import Journal
from dwellmark.storage.merges import (
    MIN_UPDATES_PER_COMPACTION,
    read_current_rows,
    compact_table,
    replace_rows_by_key,
    init_keyed_table,
)
from dwellmark.storage.tables import TableNotReady
from dwellmark.storage.workspace import shared_folder
from tests.support import assert_rows_equal, get_physical_plan, table

YEARLY_SCHEMA = "year int, v string"


def test_overwrite_replaces_and_append_adds(spark, zone):
    target = zone.table("t")
    df = table(spark, YEARLY_SCHEMA, [(2020, "a")])
    with pytest.raises(TableNotReady):
        target.read()
    target.overwrite(df, {"first": 1})
    target.overwrite(df, {"second": 2})
    before_append_df = target.read()
    target.append(df.select("v", "year"), {"third": 3})
    assert_rows_equal(before_append_df, [(2020, "a")])
    assert_rows_equal(target.read(), [(2020, "a")] * 2)
    assert target.marks() == {"second": 2, "third": 3}
    assert len(target.unused_folders()) == 1
    with pytest.raises(ValueError, match="laid out"):
        target.append(df.drop("v"))


def test_failed_write_leaves_table_unchanged(spark, zone):
    target = zone.table("t")
    target.overwrite(spark.range(2), {"done": 1})
    with pytest.raises(PySparkException):
        target.overwrite(
            spark.range(0, 100, 1, 4).filter("assert_true(id < 99) IS NULL"),
            {"done": 2},
        )
    assert_rows_equal(target.read(), [(0,), (1,)])
    assert target.marks() == {"done": 1}


def test_replace_partitions_leaves_other_partitions_untouched(spark, zone):
    target = zone.table("t", partition_by="year")
    target.overwrite(
        table(spark, YEARLY_SCHEMA, [(2019, "a"), (2020, "b"), (2021, "c")])
    )
    files_2019 = target.read([2019]).inputFiles()
    target.replace_partitions(
        table(spark, YEARLY_SCHEMA, [(2020, "new")]), [2020, 2021]
    )
    assert_rows_equal(target.read(), [(2019, "a"), (2020, "new")])
    assert target.read([2019]).inputFiles() == files_2019
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        target.read().filter("year = 2020")
    )
    with pytest.raises(PySparkException, match="outside the replaced partitions"):
        target.replace_partitions(
            table(spark, YEARLY_SCHEMA, [(2019, "stray")]), [2020]
        )


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_empty_table_preserves_schema(spark, zone, partition_by):
    target = zone.table("t", partition_by)
    empty_df = table(spark, YEARLY_SCHEMA, [])
    target.overwrite(empty_df)
    assert (target.read().dtypes, target.read().count()) == (empty_df.dtypes, 0)


def test_compaction_preserves_rows_metadata_and_partitioning(spark, zone):
    target = zone.table("t", partition_by="year")
    for batch_id in range(3):
        target.append(
            table(spark, YEARLY_SCHEMA, [(2020, "a"), (2021, "b")]),
            {"batch_id": batch_id},
        )
    zone.table("t").compact()
    assert_rows_equal(target.read([2021]), [(2021, "b")] * 3)
    assert (target.marks(), len(target.unused_folders())) == ({"batch_id": 2}, 3)


def test_replace_rows_by_key_updates_deletes_and_matches_null_keys(spark, zone):
    target = zone.table("t")
    schema = "k string, v int"
    init_keyed_table(
        target,
        ["k"],
        table(spark, schema, [(None, 0), ("gone", 0), ("kept", 0), ("kept", 1)]),
    )
    replace_rows_by_key(
        target,
        table(spark, "k string", [(None,), ("gone",)]),
        table(spark, schema, [(None, 5)]),
        {"done": 1},
    )
    assert_rows_equal(read_current_rows(target), [(None, 5), ("kept", 0), ("kept", 1)])
    compact_table(target)
    assert_rows_equal(read_current_rows(target), [(None, 5), ("kept", 0), ("kept", 1)])
    assert (
        target.read().count(),
        target.marks()["done"],
        len(target.unused_folders()),
    ) == (3, 1, 2)


def test_updates_are_compacted_once_they_exceed_base_size(spark, zone):
    target = zone.table("t")
    for value in range(MIN_UPDATES_PER_COMPACTION + 1):
        replace_rows_by_key(
            target,
            spark.range(3),
            spark.range(3).selectExpr("id", str(value) + " AS v"),
        )
    assert_rows_equal(
        target.read().select("id", "v"),
        [(key, MIN_UPDATES_PER_COMPACTION) for key in range(3)],
    )


def test_journal_finds_last_entry_and_rejects_duplicate_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "notes"))
    for number in range(1, 12):
        assert journal.last_number() == number - 1
        journal.add(number, {"text": f"é{number}"})
    with pytest.raises(FileExistsError):
        journal.add(11, {})
    assert journal.read(11) == {"text": "é11"}


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    assert shared_folder(make_stub_session("yarn", "hdfs:///work/")) == "hdfs:///work"
    assert Path(shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_lookup_is_broadcast_only_within_size_limit(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("dwellmark.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    for width, expect_broadcast in ((10, True), (10_000, False)):
        lookup_df = materialize_lookup(
            spark.range(5).selectExpr("id", f"repeat('x', {width}) AS text")
        )
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(spark.range(50).join(lookup_df, "id"))
        ) == expect_broadcast


def test_run_concurrently_raises_after_remaining_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
