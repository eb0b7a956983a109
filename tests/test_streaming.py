"""Test the streaming jobs across restarts, failed batches and replayed batches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crowdtape.functions.dates import Period, midnight_epoch
from crowdtape.jobs.ingest import merge_refetches
from crowdtape.jobs.labels import label_pending_posts
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import (
    COMMENTS,
    LABEL_FAILURES,
    POSTS,
    PRICES,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    REJECTED_RECORDS,
)
from crowdtape.sources.raw_files import stream_dump
from crowdtape.sources.store import Transaction
from crowdtape.streaming.batches import start
from crowdtape.streaming.live_tables import (
    ARRIVED_POSTS,
    DAILY_AUTHORS,
    EARLY_AUTHORS,
    HOURLY_AUTHORS,
    HOURLY_MENTIONS,
    LINK_COUNTS,
    LIVE_SENTIMENT,
    LIVE_SHARES,
    ORPHAN_COMMENTS,
    FINALIZED_MEANS,
    THREAD_ACTIVITY,
    track_forward_means,
    track_comment_mentions,
    track_daily_sentiment,
    track_post_shares,
    track_thread_activity,
)
from crowdtape.streaming.refresh import (
    COMMENT_IDS,
    PENDING_COMMENTS,
    POST_IDS,
    follow_dumps,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_table_df,
    unreadable,
    write_lines,
)

MARCH = Period.of("2021-03-01", "2021-04-01")
MARCH_START_EPOCH = midnight_epoch(MARCH.start)


def record(id, retrieved_utc, **fields):
    return {
        "id": id,
        "retrieved_utc": retrieved_utc,
        "created_utc": MARCH_START_EPOCH,
        **fields,
    }


def delete_last_checkpoint_commit(store):
    """Force a replay of the last batch, simulating a crash between the store commit and Spark's checkpoint commit."""
    last_commit = max(
        Path(store.root.removeprefix("file:")).glob("_streams/*/commits/[0-9]*")
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def after_mishaps(store, fail_publishing):
    """Return a function that runs a stream twice: first replaying the last batch and failing the next, then to completion."""

    def run_with_failures(run_stream):
        delete_last_checkpoint_commit(store)
        fail_publishing()
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
        return run_stream()

    return run_with_failures


def test_mentions_are_counted_exactly_once_across_restarts(
    spark, store, tmp_path, fail_publishing
):
    tagger = SymbolTagger(make_df(spark, "symbol string", [("AB",), ("CD",)]))
    first_hour = datetime(2021, 3, 1)
    next_day = datetime(2021, 3, 2)
    input_dir = write_lines(
        tmp_path / "inbox" / "1.jsonl",
        record("a", 2, body="CD", author="ann"),
        record("a", 1, body="AB", author="ann"),
        record("b", 2, body="CD", created_utc="made-up nonsense"),
        record("b", 3, body="AB", author="ann", created_utc=MARCH_START_EPOCH + 86_400),
    )

    def run_stream():
        track_comment_mentions(
            stream_dump(spark, input_dir, RAW_COMMENTS), store, tagger
        ).awaitTermination()
        return collect_sorted_rows(store.read(HOURLY_MENTIONS))

    assert run_stream() == [("AB", first_hour, 1, 1), ("AB", next_day, 1, 1)]

    delete_last_checkpoint_commit(store)
    second_batch = [
        record("a", 4, body="CD"),
        record("c", 5, body="AB", author="ann"),
        record("d", 6, body="AB", author="bo"),
    ]
    write_lines(tmp_path / "inbox" / "2.jsonl", *second_batch)
    fail_publishing()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    assert run_stream() == [("AB", first_hour, 3, 2), ("AB", next_day, 1, 1)]

    write_lines(tmp_path / "inbox" / "3.jsonl", record("e", 7, body="AB", author="cy"))
    unaffected_partitions = (
        store.read(table).filter(F.day("hour_start") == 2)
        for table in (HOURLY_MENTIONS, HOURLY_AUTHORS)
    )
    with unreadable(*unaffected_partitions):
        track_comment_mentions(
            stream_dump(spark, input_dir, RAW_COMMENTS), store, tagger
        ).awaitTermination()
    assert collect_sorted_rows(store.read(HOURLY_MENTIONS)) == [
        ("AB", first_hour, 4, 3),
        ("AB", next_day, 1, 1),
    ]


def test_stream_fails_when_checkpoint_does_not_match_store(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.progress["counting"] = 7
    stream_df = spark.readStream.text(
        write_lines(tmp_path / "inbox" / "1.txt", "a line")
    )
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its store is at 7"
    ):
        start(
            "counting",
            stream_df,
            store,
            lambda txn, batch_df: txn.put("lines", batch_df),
        ).awaitTermination()


def test_comment_stays_pending_until_its_post_arrives(
    spark, store, scorers, tmp_path, after_mishaps
):
    with store.transaction() as txn:
        txn.append(POSTS, make_table_df(spark, POSTS, [{"id": "old0001"}]))
        txn.append(COMMENTS, make_table_df(spark, COMMENTS, [{"id": "old0002"}]))
    # The malformed JSON line is synthetic test data.
    submissions_dir = write_lines(
        tmp_path / "submissions" / "1.jsonl",
        "{garbled",
        record("moved", 1, subreddit="other"),
    )
    comments_dir = write_lines(
        tmp_path / "comments" / "1.jsonl",
        record("early", 1, link_id="t3_p", body="bad"),
        record("lost", 1, link_id="t3_never"),
        record("unlinked", 1),
        record("old0002", 1, link_id="t3_old0001"),
    )

    def run_stream():
        streams = stream_dump(spark, submissions_dir, RAW_SUBMISSIONS), stream_dump(
            spark, comments_dir, RAW_COMMENTS
        )
        follow_dumps(
            *streams, store, SubmissionFilter("pit", MARCH), scorers
        ).awaitTermination()

    run_stream()
    assert collect_sorted_rows(store.read(PENDING_COMMENTS).select("id")) == [
        ("early",),
        ("lost",),
    ]
    second_batch = [
        "{garbled",
        record("moved", 2, subreddit="pit"),
        record("p", 2, subreddit="pit", title="good"),
    ]
    write_lines(tmp_path / "submissions" / "2.jsonl", *second_batch)
    existing_dfs = map(store.read, [POSTS, COMMENTS, POST_IDS.table, COMMENT_IDS.table])
    with unreadable(
        *existing_dfs, store.read(PENDING_COMMENTS).filter(F.col("id") == "lost")
    ):
        after_mishaps(run_stream)

    assert collect_sorted_rows(
        store.read(POSTS).select("id", "roberta_score_title")
    ) == [("old0001", None), ("p", "positive")]
    comments_df = store.read(COMMENTS).select("id", "parent_id", "vader_score_body")
    assert collect_sorted_rows(comments_df) == [
        ("early", "p", "negative"),
        ("old0002", None, None),
    ]
    assert collect_sorted_rows(store.read(PENDING_COMMENTS).select("id")) == [("lost",)]
    assert collect_sorted_rows(store.read(REJECTED_RECORDS).select("reason")) == [
        ("id_too_long",),
        ("unreadable",),
    ]
    assert collect_sorted_rows(store.read(LABEL_FAILURES)) == [
        ("posts", "p", "post_text", "null_text")
    ]


def test_batch_does_not_rescan_rows_rewritten_by_other_jobs(
    spark, store, scorers, tmp_path
):
    def add_post(id, day):
        with store.transaction() as txn:
            post = {"id": id, "title": "", "created_at": datetime(2021, 3, day)}
            txn.append(POSTS, make_table_df(spark, POSTS, [post]))

    def ingest_batch(batch_number, post_ids, post_id_by_comment):
        posts = (
            record(id, batch_number, subreddit="pit", title="good") for id in post_ids
        )
        submissions_dir = write_lines(
            tmp_path / "submissions" / f"{batch_number}.jsonl", *posts
        )
        comments = (
            record(id, batch_number, link_id=f"t3_{post_id}")
            for id, post_id in post_id_by_comment.items()
        )
        comments_dir = write_lines(
            tmp_path / "comments" / f"{batch_number}.jsonl", *comments
        )
        streams = stream_dump(spark, submissions_dir, RAW_SUBMISSIONS), stream_dump(
            spark, comments_dir, RAW_COMMENTS
        )
        follow_dumps(
            *streams, store, SubmissionFilter("pit", MARCH), scorers
        ).awaitTermination()

    add_post("stored", 1)
    ingest_batch(1, ["first"], {"held": "loaded"})
    label_pending_posts(store, scorers)
    refetched_dir = write_lines(
        tmp_path / "refetched" / "1.jsonl", record("first", 9, title="bad")
    )
    merge_refetches(store, refetched_dir, refetched_dir, scorers)
    with store.transaction() as txn:
        txn.compact(POSTS)
    with unreadable(store.read(POSTS)):
        ingest_batch(2, ["stored", "second"], {"reply": "stored"})

    existing_dfs = store.read(POSTS), store.read(COMMENTS)
    add_post("loaded", 2)
    with unreadable(*existing_dfs):
        ingest_batch(3, [], {"other": "first"})
    expected_titles = [
        ("first", "bad"),
        ("loaded", ""),
        ("second", "good"),
        ("stored", ""),
    ]
    assert (
        collect_sorted_rows(store.read(POSTS).select("id", "title")) == expected_titles
    )
    assert collect_sorted_rows(store.read(COMMENTS).select("id")) == [
        ("held",),
        ("other",),
        ("reply",),
    ]


@pytest.fixture
def follow(spark, store, scorers, tmp_path):
    """Return a function that writes one batch of records and runs `follow_dumps` to completion."""

    def ingest_batch(batch_number, posts, comments):
        submissions_dir = write_lines(
            tmp_path / "submissions" / f"{batch_number}.jsonl", *posts
        )
        comments_dir = write_lines(
            tmp_path / "comments" / f"{batch_number}.jsonl", *comments
        )
        streams = stream_dump(spark, submissions_dir, RAW_SUBMISSIONS), stream_dump(
            spark, comments_dir, RAW_COMMENTS
        )
        follow_dumps(
            *streams, store, SubmissionFilter("pit", MARCH), scorers
        ).awaitTermination()

    return ingest_batch


def test_batch_searches_each_index_once_without_recomputing_joins(follow, monkeypatch):
    search_calls = []
    original_search_for = Transaction._search_for

    def spy_search_for(txn, table, df, key):
        search_calls.append((table, get_physical_plan(df)))
        return original_search_for(txn, table, df, key)

    monkeypatch.setattr(Transaction, "_search_for", spy_search_for)
    follow(1, [record("p", 1, subreddit="pit")], [record("c", 1, link_id="t3_p")])
    tables, plans = zip(*search_calls)
    assert tables.count(POST_IDS.table) == tables.count(COMMENT_IDS.table) == 1
    assert not any("Join" in plan for plan in plans)
    assert (
        "PartitionFilters: [isnotnull(is_post" in plans[tables.index(PENDING_COMMENTS)]
    )


def test_handles_duplicate_ids_missing_fields_and_empty_batch(spark, store, follow):
    with store.transaction() as txn:
        txn.append(
            POSTS, make_table_df(spark, POSTS, [{"id": "twice"}, {"id": "twice"}])
        )
    follow(1, [record("other", 1, subreddit="elsewhere")], [])
    comment_links = [
        ("a", "t3_twice"),
        ("a", "t3_twice"),
        ("b", "t3_p"),
        ("c", "t3_other"),
        ("d", None),
        (None, "t3_p"),
    ]
    comment_links += [("e", "t3_overlong"), ("f", "t3_late")]
    posts = [record(id, 2, subreddit="pit") for id in ("twice", "p", "p", "overlong")]
    follow(2, posts, [record(id, 2, link_id=link_id) for id, link_id in comment_links])
    follow(3, [record("late", 3, subreddit="pit")], [])

    assert collect_sorted_rows(store.read(POSTS).select("id")) == [
        ("late",),
        ("p",),
        ("twice",),
        ("twice",),
    ]
    assert collect_sorted_rows(store.read(COMMENTS).select("id", "parent_id")) == [
        ("a", "twice"),
        ("b", "p"),
        ("f", "late"),
    ]
    assert collect_sorted_rows(store.read(PENDING_COMMENTS).select("id")) == [
        ("c",),
        ("e",),
    ]
    rejected = dict(
        collect_sorted_rows(store.read(REJECTED_RECORDS).select("reason", "id"))
    )
    assert rejected == {
        "id_too_long": "overlong",
        "unknown_post": "d",
        "unreadable": None,
    }
    assert collect_sorted_rows(
        store.read(LABEL_FAILURES).groupBy("reason").count()
    ) == [("null_text", 7)]


def test_late_post_without_mentions_lowers_daily_shares(
    spark, store, tmp_path, after_mishaps
):
    links_df = make_df(
        spark,
        "id string, symbol string",
        [("a", "AB"), ("b", "AB"), ("new0002", "AB"), ("new0002", "AB")],
    )
    input_dir = str(tmp_path / "inbox")

    def write_posts(**day_by_post_id):
        rows = (
            {"id": id, "author": "ann", "created_at": datetime(2021, 3, day)}
            for id, day in day_by_post_id.items()
        )
        make_table_df(spark, POSTS, rows).write.mode("append").parquet(input_dir)

    def run_stream():
        track_post_shares(
            spark.readStream.schema(POSTS.schema).parquet(input_dir), links_df, store
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(LIVE_SHARES).select(
                "created_date", "unique_authors", "post_percentage"
            )
        )

    write_posts(a=1, b=2)
    assert run_stream() == [(date(2021, 3, 1), 1, 1.0), (date(2021, 3, 2), 1, 1.0)]
    write_posts(new0001=1, new0002=2)
    with unreadable(store.read(LINK_COUNTS).filter(F.col("id") == "a")):
        assert after_mishaps(run_stream) == [
            (date(2021, 3, 1), 1, 0.5),
            (date(2021, 3, 2), 1, 1.5),
        ]

    write_posts(new0003=2)
    with unreadable(
        *(
            store.read(table).filter(F.day("created_date") == 1)
            for table in (LIVE_SHARES, DAILY_AUTHORS)
        )
    ):
        track_post_shares(
            spark.readStream.schema(POSTS.schema).parquet(input_dir), links_df, store
        ).awaitTermination()
    assert collect_sorted_rows(store.read(LIVE_SHARES).select("post_percentage")) == [
        (0.5,),
        (1.0,),
    ]


def test_daily_sentiment_deduplicates_posts_and_tags_with_aqe_enabled(
    spark, store, scorers, tmp_path, after_mishaps
):
    class AqeCheckingTagger(SymbolTagger):
        def tag(self, df, text_columns):
            assert df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            return super().tag(df, text_columns)

    tagger = AqeCheckingTagger(make_df(spark, "symbol string", [("AB",)]))
    input_dir = write_lines(
        tmp_path / "inbox" / "1.jsonl", record("a", 1, subreddit="pit", title="good AB")
    )

    def run_stream():
        submissions_df = stream_dump(spark, input_dir, RAW_SUBMISSIONS)
        track_daily_sentiment(
            submissions_df, store, "pit", tagger, scorers.classifier
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(LIVE_SENTIMENT).select("symbol", "num_posts", "score")
        )

    assert run_stream() == [("AB", 1, 1.0)]
    titles = {"a": "bad AB", "b": "AB"}
    write_lines(
        tmp_path / "inbox" / "2.jsonl",
        *(record(id, 2, subreddit="Pit", title=titles[id]) for id in titles),
    )
    assert after_mishaps(run_stream) == [("AB", 2, 0.5)]


def test_orphan_comments_are_resolved_when_their_post_arrives(
    spark, store, tmp_path, after_mishaps
):
    def make_comment(id, post_id, offset_seconds, author="ann"):
        return record(
            id,
            1,
            link_id=f"t3_{post_id}",
            author=author,
            created_utc=MARCH_START_EPOCH + offset_seconds,
        )

    submissions_dir = write_lines(
        tmp_path / "submissions" / "1.jsonl", record("old0001", 1, subreddit="pit")
    )
    first_batch = [
        make_comment("a", "old0001", 7),
        make_comment("b", "p", 60),
        make_comment("c", "other", 1),
        make_comment("d", "never01", 1),
    ]
    comments_dir = write_lines(tmp_path / "comments" / "1.jsonl", *first_batch)

    def run_stream():
        streams = stream_dump(spark, submissions_dir, RAW_SUBMISSIONS), stream_dump(
            spark, comments_dir, RAW_COMMENTS
        )
        track_thread_activity(*streams, store, "pit").awaitTermination()

    run_stream()
    assert collect_sorted_rows(store.read(ORPHAN_COMMENTS).select("id")) == [
        ("never01",),
        ("other",),
        ("p",),
    ]
    write_lines(
        tmp_path / "submissions" / "2.jsonl",
        record("p", 2, subreddit="pit"),
        record("other", 2),
    )
    second_batch = [
        make_comment("b", "p", 1),
        make_comment("e", "p", 30),
        make_comment("f", "p", 86_400, "bo"),
        make_comment("g", "other", 1),
    ]
    write_lines(tmp_path / "comments" / "2.jsonl", *second_batch)
    existing_dfs = map(store.read, [THREAD_ACTIVITY, EARLY_AUTHORS, ARRIVED_POSTS])
    with unreadable(
        *existing_dfs, store.read(ORPHAN_COMMENTS).filter(F.col("id") == "never01")
    ):
        after_mishaps(run_stream)
    assert collect_sorted_rows(store.read(THREAD_ACTIVITY)) == [
        ("old0001", 1, 1, 7),
        ("p", 2, 1, 30),
    ]
    assert collect_sorted_rows(store.read(ORPHAN_COMMENTS).select("id")) == [
        ("never01",)
    ]


def test_each_forward_mean_is_emitted_once(spark, store, tmp_path, after_mishaps):
    input_dir = str(tmp_path / "inbox")

    def write_bars(*days):
        bars = (
            {"symbol": "AB", "trade_date": date(2021, 3, day), "close": 10.0 * day}
            for day in days
        )
        make_table_df(spark, PRICES, bars).write.mode("append").parquet(input_dir)

    def run_stream():
        track_forward_means(
            spark.readStream.schema(PRICES.schema).parquet(input_dir), store, 1
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(FINALIZED_MEANS).select(
                F.day("trade_date"), F.day("settled_on"), "rolling_close"
            )
        )

    write_bars(1, 2, 3)
    assert run_stream() == [(1, 3, 30)]
    write_bars(4, 8)
    assert after_mishaps(run_stream) == [(1, 3, 30), (2, 4, 40), (3, 8, 80)]
