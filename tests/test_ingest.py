"""Tests for ingesting dumps, price files and existing tables. The malformed lines are synthetic test data."""

import gzip
import json
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from crowdtape.functions.dates import Period, midnight_epoch
from crowdtape.jobs.ingest import (
    import_tables,
    ingest_comments,
    ingest_posts,
    ingest_prices,
)
from crowdtape.operators.records import SubmissionFilter, day_slices
from crowdtape.schemas import (
    COMMENTS,
    POST_LINKS,
    POSTS,
    PRICES,
    RAW_SUBMISSIONS,
    REJECTED_PRICE_LINES,
    REJECTED_RECORDS,
    SchemaMismatchError,
)
from crowdtape.session import preferring
from crowdtape.sources.raw_files import PRICE_CSV_HEADER, read_price_files
from crowdtape.sources.tables import Database, TableFolder
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    make_table_df,
    write_lines,
)

TWO_DAYS = Period.of("2021-03-01", "2021-03-03")
MONDAY_EPOCH = midnight_epoch(TWO_DAYS.start)


def make_submission(id, hours=0, **fields):
    return {
        "id": id,
        "subreddit": "Pit",
        "created_utc": MONDAY_EPOCH + hours * 3600,
        "retrieved_utc": 5,
        **fields,
    }


def test_ingest_posts_deduplicates_and_quarantines_invalid_records(store, tmp_path):
    dump_dir = write_lines(
        tmp_path / "dump" / "one.jsonl",
        make_submission("a", title="later version", retrieved_utc=9),
        '{"id": "cut off',
        make_submission("b", num_comments="many"),
        make_submission("a", title="first version", author="[deleted]"),
        make_submission("waytoolong"),
        make_submission(None),
        make_submission("c", subreddit="other"),
        make_submission("d", hours=48),
    )
    (tmp_path / "dump" / "two.jsonl.gz").write_bytes(
        gzip.compress(json.dumps(make_submission("e", hours=24.5)).encode())
    )
    for _ in range(2):
        ingest_posts(store, dump_dir, SubmissionFilter("pit", TWO_DAYS))
        assert collect_sorted_rows(
            store.read(POSTS).select("id", "title", "author", "created_at")
        ) == [
            ("a", "first version", None, datetime(2021, 3, 1)),
            ("e", None, None, datetime(2021, 3, 2, 0, 30)),
        ]
        rejected_rows = store.read(REJECTED_RECORDS).collect()
        assert sorted(row.reason for row in rejected_rows) == [
            "id_too_long",
            "unreadable",
            "unreadable",
            "unreadable",
        ]
        assert '{"id": "cut off' in [row.record for row in rejected_rows]


def test_ingest_posts_applies_limit_per_day(store, tmp_path):
    records = (make_submission(f"p{hours}", hours) for hours in (3, 2, 1, 26, 25, 24))
    dump_dir = write_lines(tmp_path / "dump" / "a.jsonl", *records)
    inserted_df = ingest_posts(
        store, dump_dir, SubmissionFilter("pit", TWO_DAYS, limit_per_day=2)
    )
    assert sorted(row.id for row in inserted_df.collect()) == ["p1", "p2", "p24", "p25"]


@pytest.mark.parametrize("end", ["2021-03-01", "2021-02-01"])
def test_empty_or_reversed_period_has_no_slices(spark, end):
    submissions = make_table_df(spark, RAW_SUBMISSIONS, [make_submission("a")])
    posts = make_table_df(spark, POSTS, [])
    assert day_slices(
        submissions, posts, SubmissionFilter("pit", Period.of("2021-03-01", end))
    ).isEmpty()


def test_ingest_comments_loads_threads_atomically(
    spark, store, tmp_path, fail_publishing
):
    with store.transaction() as txn:
        comment_counts = {"quiet": 0, "pending": 3, "done": 3}
        txn.append(
            POSTS,
            make_table_df(
                spark,
                POSTS,
                ({"id": id, "num_comments": n} for id, n in comment_counts.items()),
            ),
        )
        txn.append(
            COMMENTS,
            make_table_df(
                spark, COMMENTS, [{"id": "old", "parent_id": "done"}, {"id": "stray"}]
            ),
        )
    post_id_by_comment = dict.fromkeys(["a", "b", "old", "f" * 8], "pending") | {
        "c": "done",
        "d": "quiet",
        "e": "gone",
    }
    records = (
        {"id": id, "link_id": f"t3_{post_id}", "parent_id": "t1_a"}
        for id, post_id in post_id_by_comment.items()
    )
    dump_dir = write_lines(tmp_path / "dump" / "a.jsonl", *records)

    fail_publishing()
    with pytest.raises(InterruptedError):
        ingest_comments(store, dump_dir)
    assert store.read(COMMENTS).count() == 2

    assert collect_sorted_rows(
        ingest_comments(store, dump_dir).select("id", "parent_id")
    ) == [("a", "pending"), ("b", "pending")]
    assert ingest_comments(store, dump_dir).isEmpty()
    assert_rows_equal(
        store.read(REJECTED_RECORDS).select("id", "reason"),
        [("e", "unknown_post"), ("f" * 8, "id_too_long")],
    )


def test_ingest_prices_upserts_bars_and_quarantines_invalid_lines(store, tmp_path):
    initial_dir = write_lines(
        tmp_path / "first" / "ab_us_d.csv",
        PRICE_CSV_HEADER,
        "2021-03-01,1,1,1,1,1",
        "2021-03-02,2,2,2,2,2",
    )
    ingest_prices(store, initial_dir)
    bad_lines = {
        "2021-03-01,9,9,9,n/a,9": "bad_number",
        "2021-02-30,1,1,1,1,1": "bad_date",
        "No data": "field_count",
    }
    lines = ["", "2021-03-02,,,,,", *bad_lines, "2021-03-03,3,3,3,3.5,3\r"]
    update_dir = write_lines(tmp_path / "second" / "ab_us_d.csv", *lines)
    write_lines(
        tmp_path / "second" / "ab_us_w.csv", PRICE_CSV_HEADER, "2021-03-04,4,4,4,4,4"
    )
    for _ in range(2):
        ingest_prices(store, update_dir)
        expected_closes = [
            ("AB", date(2021, 3, day), close)
            for day, close in ((1, 1), (2, None), (3, 3.5))
        ]
        assert_rows_equal(
            store.read(PRICES).select("symbol", "trade_date", "close"), expected_closes
        )
        assert_rows_equal(
            store.read(REJECTED_PRICE_LINES),
            [("ab_us_d.csv", *reject) for reject in bad_lines.items()],
        )


def test_price_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    lines = [f"2021-03-{k % 3 + 1:02},1,1,1,1,{k}" for k in range(3000)]
    prices_dir = write_lines(tmp_path / "ab_us_d.csv", "2021-03-09,1,1,1,1,1", *lines)
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert collect_sorted_rows(
            read_price_files(spark, prices_dir).select("volume")
        ) == [(2997,), (2998,), (2999,)]


def test_import_preserves_values_and_rejects_schema_mismatch(spark, store, tmp_path):
    source = TableFolder(spark, str(tmp_path))
    for table in (POSTS, POST_LINKS):
        make_table_df(spark, table, EDGE_CASE_ROWS[table]).write.parquet(
            source.path(table)
        )
    make_table_df(spark, COMMENTS, []).withColumnRenamed("body", "text").write.parquet(
        source.path(COMMENTS)
    )

    with pytest.raises(SchemaMismatchError, match="post_comments"):
        import_tables(store, source, [POSTS, COMMENTS])
    assert store.snapshot().version == 0
    for _ in range(2):
        import_tables(store, source, [POSTS, POST_LINKS])
    for table in (POSTS, POST_LINKS):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            source.read(table)
        )


@pytest.mark.parametrize("connections", [1, 7, 500])
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, store, monkeypatch, connections
):
    rows = [
        {"id": id, "symbol": "A"}
        for id in (None, "", "it's", "it's", "z", *"bbbbbbbbcdefg")
    ]
    make_table_df(spark, POST_LINKS, rows).createOrReplaceTempView("mentions")
    captured_predicates = []

    def fake_jdbc(reader, url, relation, predicates, properties):
        """Simulate a partitioned JDBC read with Spark SQL."""
        captured_predicates[:] = predicates or ["true"]
        return spark.sql(
            " UNION ALL ".join(
                f"SELECT * FROM {relation} WHERE {predicate}"
                for predicate in captured_predicates
            )
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    database = Database(
        spark,
        "jdbc:none",
        table_names={POST_LINKS.name: "mentions"},
        connections=connections,
    )
    import_tables(store, database, [POST_LINKS])
    assert_rows_equal(store.read(POST_LINKS), [tuple(row.values()) for row in rows])
    assert min(connections, 4) <= len(captured_predicates) <= connections
