"""The id index stays consistent with its table under every write operation and reads only new data."""

import shutil
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.schemas import DATE, INT, STRING, Table, partition_by_day, columns
from crowdtape.session import preferring
from crowdtape.sources import store as stores
from crowdtape.sources.id_index import IdIndex
from tests.support import make_df, collect_sorted_rows, unreadable

NOTES = Table(
    "notes",
    columns(id=STRING, written=DATE, stars=INT),
    key=("id",),
    partition=partition_by_day("written"),
)
INDEX = IdIndex(NOTES)


def notes(spark, **day_by_id):
    return make_df(
        spark,
        "id string, written date, stars int",
        [(id, date(2021, 3, day), 1) for id, day in day_by_id.items()],
    )


def collect_ids(df):
    return [id for (id,) in collect_sorted_rows(df.select("id"))]


def append(store, **day_by_id):
    with store.transaction() as txn:
        txn.append(NOTES, notes(store.spark, **day_by_id))


def catch_up(store):
    with store.transaction() as txn:
        return collect_ids(INDEX.catch_up(txn))


def rewrite_all_rows(store):
    with store.transaction() as txn:
        txn.update(
            NOTES,
            lambda df: df.withColumn("stars", F.col("stars") + 1),
            where=F.lit(True),
        )


def test_catch_up_reads_no_data_after_rewrites(spark, store):
    append(store, a=1, b=2)
    append(store, c=1)
    assert catch_up(store) == ["a", "b", "c"]
    with store.transaction() as txn:
        txn.compact(NOTES)
        txn.update(
            NOTES, lambda df: df.withColumn("stars", F.lit(2)), where=F.col("id") == "b"
        )
        txn.merge(
            NOTES,
            notes(spark, a=1),
            lambda df: df.withColumn("stars", F.lit(3)),
            adds_rows=False,
        )
    with unreadable(store.read(NOTES), store.read(INDEX.table)):
        assert catch_up(store) == []


def test_catch_up_reads_only_affected_partition_after_append_and_compaction(store):
    append(store, a=1, b=2)
    catch_up(store)
    append(store, c=1)
    with store.transaction() as txn:
        txn.compact(NOTES)
    with unreadable(store.read(NOTES).filter(F.col("id") == "b")):
        assert catch_up(store) == ["c"]
    assert collect_ids(store.read(INDEX.table)) == ["a", "b", "c"]


def test_catch_up_reads_only_newly_loaded_files_after_full_rewrite(spark, store):
    append(store, a=1, b=2)
    catch_up(store)
    append(store, c=1)
    with store.transaction() as txn:
        txn.merge(NOTES, notes(spark, c=1), lambda df: df.union(notes(spark, d=3)))
    rewrite_all_rows(store)
    with unreadable(store.read(NOTES), store.snapshot(1).read(NOTES)):
        assert catch_up(store) == ["c", "d"]
    assert collect_ids(store.read(INDEX.table)) == ["a", "b", "c", "d"]


def test_catch_up_finds_appended_rows_after_original_folders_are_deleted(store):
    append(store, a=1)
    catch_up(store)
    append(store, b=2)
    rewrite_all_rows(store)
    for folder in store.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert catch_up(store) == ["b"]


def test_index_is_rebuilt_after_table_is_replaced(spark, store):
    assert catch_up(store) == []
    append(store, a=1, b=2)
    catch_up(store)
    with store.transaction() as txn:
        txn.replace(NOTES, notes(spark, b=2, z=3))
    assert catch_up(store) == collect_ids(store.read(INDEX.table)) == ["b", "z"]


def test_folder_count_per_range_stays_bounded_across_appends(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_RANGE_FOLDERS", 2)
    for id in "abcade":
        with store.transaction() as txn:
            INDEX.catch_up(txn)
            INDEX.append(txn, INDEX.missing(txn, notes(spark, **{id: 1})))
            assert len(txn.folders(INDEX.table)) <= 3
    assert (
        collect_ids(store.read(NOTES))
        == collect_ids(store.read(INDEX.table))
        == list("abcde")
    )


@pytest.mark.parametrize("max_intervals, most_read", [(32, 60_000), (1, 600_000)])
def test_lookup_skips_pages_outside_requested_id_intervals(
    spark, store, monkeypatch, max_intervals, most_read
):
    """The indexed ids span the boundary between two adjacent ranges."""
    monkeypatch.setattr(stores, "_MAX_ID_INTERVALS", max_intervals)
    first_id = 36**5 + 36**4 - 300_000
    shuffled_df = spark.range(first_id, first_id + 600_000).orderBy(F.hash("id"))
    lookup_ids = [
        np.base_repr(first_id + offset, 36) for offset in (7, 9, 599_999, 600_000)
    ]
    with store.transaction() as txn:
        txn.append(INDEX.table, shuffled_df.select(F.conv("id", 10, 36).alias("id")))
    with preferring(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), store.transaction() as txn:
        matched_df = INDEX.matching(txn, make_df(spark, "id string", zip(lookup_ids)))
        assert sorted(row.id for row in matched_df.collect()) == lookup_ids[:3]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= most_read
