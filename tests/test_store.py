"""Test that the store commits versions atomically, rewrites only changed partitions and never deletes files."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crowdtape.schemas import (
    DATE,
    INT,
    STRING,
    SchemaMismatchError,
    Table,
    partition_by_day,
    columns,
)
from crowdtape.scratch import Scratch
from crowdtape.session import preferring, get_shared_dir
from crowdtape.sources.store import Store
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

NOTES = Table(
    "notes",
    columns(id=STRING, written=DATE, stars=INT),
    key=("id",),
    partition=partition_by_day("written"),
)
MONDAY = date(2021, 3, 1)
TUESDAY = date(2021, 3, 2)
INITIAL_NOTES = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)]


def notes(spark, rows):
    return make_df(spark, "id string, written date, stars int", rows)


@pytest.fixture
def filled(spark, store):
    with store.transaction() as txn:
        txn.append(NOTES, notes(spark, INITIAL_NOTES))
    return store


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == [
        ("id", "string"),
        ("written", "date"),
        ("stars", "int"),
    ]
    assert store.read(NOTES).isEmpty()


def test_read_prunes_partitions(filled):
    monday_df = filled.read(NOTES, partitions=[MONDAY])
    assert collect_sorted_rows(monday_df) == [("a", MONDAY, 1)]
    assert all("day=2021-03-01" in file for file in monday_df.inputFiles())


def test_failed_transaction_rolls_back_all_tables(spark, filled):
    with pytest.raises(InterruptedError), filled.transaction() as txn:
        txn.replace(NOTES, notes(spark, [("z", MONDAY, 9)]))
        txn.put("other", spark.range(3))
        assert collect_sorted_rows(txn.read(NOTES)) == [("z", MONDAY, 9)]
        raise InterruptedError
    reopened_store = Store(spark, filled.root)
    assert collect_sorted_rows(reopened_store.read(NOTES)) == INITIAL_NOTES
    assert list(reopened_store.snapshot().tables) == ["notes"]


def test_commit_fails_after_concurrent_write(spark, filled):
    with pytest.raises(FileExistsError), filled.transaction() as stale_txn:
        stale_txn.put("slow", spark.range(1))
        Store(spark, filled.root).publish("fast", spark.range(1))
    assert sorted(filled.snapshot().tables) == ["fast", "notes"]


def test_append_missing_skips_existing_keys(spark, filled):
    with filled.transaction() as txn:
        inserted_df = txn.append_missing(
            NOTES, notes(spark, [("a", TUESDAY, 7), ("d", MONDAY, 4)])
        )
    assert collect_sorted_rows(inserted_df) == [("d", MONDAY, 4)]
    assert collect_sorted_rows(filled.read(NOTES)) == [*INITIAL_NOTES, ("d", MONDAY, 4)]


def test_update_rewrites_only_affected_partitions(filled):
    before = filled.snapshot()
    with filled.transaction() as txn:
        txn.update(
            NOTES,
            lambda rows: rows.withColumn("stars", -F.col("stars")),
            where=F.col("id") != "b",
        )
    after = filled.snapshot()
    assert collect_sorted_rows(after.kept_since(before, NOTES)) == [("b", TUESDAY, 2)]
    assert collect_sorted_rows(after.written_since(before, NOTES)) == [
        ("a", MONDAY, -1),
        ("c", None, -3),
    ]
    assert collect_sorted_rows(after.changes_since(before, NOTES, ["id"])) == []
    assert collect_sorted_rows(after.changes_since(before, NOTES, ["stars"])) == [
        (-3,),
        (-1,),
        (1,),
        (3,),
    ]

    assert (
        collect_sorted_rows(filled.snapshot(before.version).read(NOTES))
        == INITIAL_NOTES
    )
    assert set(filled.unused_folders()) == set(before.folders(NOTES)) - set(
        after.folders(NOTES)
    )
    assert filled.unused_folders(keep_versions=2) == []


def test_compaction_rewrites_only_partitions_with_multiple_directories(spark, filled):
    with filled.transaction() as txn:
        txn.append(NOTES, notes(spark, [("d", MONDAY, 4)]))
    before = filled.snapshot()
    with filled.transaction() as txn:
        txn.compact(txn.table("notes"))
    after = filled.snapshot()
    assert (len(before.folders(NOTES)), len(after.folders(NOTES))) == (4, 3)
    assert collect_sorted_rows(
        after.written_since(before, NOTES)
    ) == collect_sorted_rows(filled.read("notes", partitions=[MONDAY]))
    assert collect_sorted_rows(after.read(NOTES)) == collect_sorted_rows(
        before.read(NOTES)
    )


def test_attached_files_are_not_modified(spark, store, tmp_path):
    external_dir = tmp_path / "given"
    notes(spark, INITIAL_NOTES).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    with store.transaction() as txn:
        txn.attach(NOTES, str(external_dir))
        txn.merge(
            NOTES,
            notes(spark, [("a", None, None)]),
            lambda rows: rows.filter(F.col("id") != "a"),
        )
    assert collect_sorted_rows(store.read(NOTES)) == INITIAL_NOTES[1:]
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_copied_store_reads_its_own_files(spark, filled, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, str(tmp_path / "copy"))
    shutil.copytree(filled.root.removeprefix("file:"), tmp_path / "copy")
    copied_store = Store.existing(spark, str(tmp_path / "copy"))
    assert collect_sorted_rows(copied_store.read(NOTES)) == INITIAL_NOTES
    assert all("/copy/" in file for file in copied_store.read(NOTES).inputFiles())
    assert copied_store.unused_folders() == []


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(
        SchemaMismatchError, match="stars:int"
    ), store.transaction() as txn:
        txn.append(NOTES, make_df(spark, "id string, written date, stars double", []))


def test_tables_can_be_queried_in_sql(spark, filled):
    filled.snapshot().create_views()
    assert_rows_equal(spark.sql("SELECT sum(stars) FROM notes"), [(6,)])


def test_scratch_space_uses_shared_dir_and_deletes_only_its_subdirectory(spark):
    with Scratch(spark) as scratch:
        saved_df = scratch.save(spark.range(3))
        scratch_dir = Path(scratch.path("").removeprefix("file:"))
        assert saved_df.count() == 3
        assert scratch_dir.parent == Path(get_shared_dir(spark).removeprefix("file:"))
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_preferred_settings_respect_user_config_and_revert_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {user_set_key: 3, unset_key: 5}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
