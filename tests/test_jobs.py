"""Tests for jobs that write to a store, covering incremental updates and failure recovery."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crowdtape.functions.dates import Period, midnight_epoch
from crowdtape.jobs import labels
from crowdtape.jobs.ingest import merge_refetches, refresh_forum
from crowdtape.jobs.labels import tag_posts
from crowdtape.jobs.report import (
    DAILY_SENTIMENT,
    correlate,
    correlate_dumps,
    refresh_daily_sentiment,
)
from crowdtape.operators.classifier import BagOfWords, Classifier
from crowdtape.operators.labelling import Scorers, select_all_texts
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.operators.vocabulary import MAX_INLINE_TOKENS
from crowdtape.schemas import (
    COMMENT_LABEL_COLUMNS,
    COMMENTS,
    LABEL_FAILURES,
    POST_LABEL_COLUMNS,
    POST_LINKS,
    POST_TEXT_COLUMNS,
    POSTS,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    make_table_df,
    write_lines,
)

UP, DOWN, FLAT = "positive", "negative", "neutral"
CORRECTIONS_SCHEMA = (
    "id string, text_column string, vader_score string, roberta_score string"
)


def post(id, day, title, text, *label_values):
    fields = {
        "id": id,
        "author": "ann",
        "created_at": datetime(2021, 3, day),
        "title": title,
        "post_text": text,
    }
    return fields | dict(zip(POST_LABEL_COLUMNS, label_values))


def read_stored_labels(store):
    return {
        id: tuple(labels)
        for id, *labels in store.read(POSTS).select("id", *POST_LABEL_COLUMNS).collect()
    }


@pytest.fixture
def forum(spark, store):
    posts = [
        post("new", 1, "good $ab", "bad"),
        post("blank", 1, "good", None, None, None, FLAT, FLAT),
        post("long", 1, "bad", "good " * 600),
        post("half", 2, "good", "good", DOWN, DOWN),
        post("done", 3, "good AB", "good", DOWN, DOWN, DOWN, DOWN),
    ]
    with store.transaction() as txn:
        txn.append(POSTS, make_table_df(spark, POSTS, posts))
        txn.append(
            POST_LINKS,
            make_table_df(spark, POST_LINKS, [{"id": "done", "symbol": "AB"}] * 2),
        )
    return store


@pytest.fixture
def tagger(spark):
    return SymbolTagger(make_df(spark, "symbol string", [("AB",)]))


def test_labelling_sets_both_labels_or_neither_and_retry_backfills_missing(
    forum, scorers
):
    initial_snapshot = forum.snapshot()
    labels.label_pending_posts(forum, scorers)
    expected = {
        "new": (UP, UP, DOWN, DOWN),
        "blank": (UP, UP, FLAT, FLAT),
        "long": (DOWN, DOWN, None, None),
        "half": (DOWN, DOWN, None, None),
        "done": (DOWN, DOWN, DOWN, DOWN),
    }
    assert read_stored_labels(forum) == expected
    assert collect_sorted_rows(
        forum.snapshot().kept_since(initial_snapshot, POSTS).select("id")
    ) == [("done",), ("half",)]
    assert labels.label_pending_posts(forum, scorers).isEmpty()
    failures = [
        ("posts", "blank", "post_text", "null_text"),
        ("posts", "long", "post_text", "too_long"),
    ]
    assert collect_sorted_rows(forum.read(LABEL_FAILURES)) == failures

    labels.retry_unlabelled_posts(forum, scorers)
    assert read_stored_labels(forum) == expected | {
        "long": (DOWN, DOWN, UP, UP),
        "half": (DOWN, DOWN, UP, UP),
    }
    assert labels.retry_unlabelled_posts(forum, scorers).isEmpty()
    assert collect_sorted_rows(forum.read(LABEL_FAILURES)) == failures[:1]


def test_corrections_update_only_targeted_labels(spark, forum, fail_publishing):
    initial_labels = read_stored_labels(forum)
    rows = [("done", "title", UP, FLAT)] * 2 + [
        ("half", "post_text", UP, UP),
        ("nobody", "title", UP, UP),
    ]
    corrections = make_df(spark, CORRECTIONS_SCHEMA, rows)
    fail_publishing()
    with pytest.raises(InterruptedError):
        labels.correct_post_labels(forum, corrections)
    assert read_stored_labels(forum) == initial_labels
    for _ in range(2):
        labels.correct_post_labels(forum, corrections)
        assert read_stored_labels(forum) == initial_labels | {
            "done": (UP, FLAT, DOWN, DOWN),
            "half": (DOWN, DOWN, UP, UP),
        }
    assert forum.read(POSTS).count() == len(initial_labels)


def test_tagging_appends_each_missing_link_once(forum, tagger):
    assert collect_sorted_rows(tag_posts(forum, tagger)) == [("new", "AB")]
    assert tag_posts(forum, tagger).isEmpty()
    assert collect_sorted_rows(forum.read(POST_LINKS)) == [
        ("done", "AB"),
        ("done", "AB"),
        ("new", "AB"),
    ]


def test_daily_sentiment_refresh_rewrites_only_changed_partitions(
    spark, forum, scorers, tagger
):
    def collect_title_scores(df):
        return collect_sorted_rows(
            df.filter(F.col("score_column") == "roberta_score_title").select(
                "created_date", "score"
            )
        )

    refresh_daily_sentiment(forum)
    initial_snapshot = forum.snapshot()
    labels.label_pending_posts(forum, scorers)
    tag_posts(forum, tagger)
    for _ in range(2):
        refresh_daily_sentiment(forum)
        assert collect_title_scores(
            forum.snapshot().kept_since(initial_snapshot, DAILY_SENTIMENT)
        ) == [(date(2021, 3, 3), -1)]
        assert collect_title_scores(
            forum.snapshot().written_since(initial_snapshot, DAILY_SENTIMENT)
        ) == [(date(2021, 3, 1), 1)]

    labels.correct_post_labels(
        forum, make_df(spark, CORRECTIONS_SCHEMA, [("done", "title", None, None)])
    )
    refresh_daily_sentiment(forum)
    assert collect_title_scores(forum.read(DAILY_SENTIMENT)) == [(date(2021, 3, 1), 1)]


def test_correlate_prunes_partitions_outside_period(forum):
    matrix = correlate(forum, periods=[Period.of("2021-03-03", "2021-04-01")])
    assert {
        file.split("/")[-2] for file in matrix.inputFiles() if "/posts/" in file
    } == {"day=2021-03-03"}
    assert matrix.count() == 121


def test_refresh_forum_resumes_after_interruption(
    store, scorers, tmp_path, fail_publishing
):
    submission_filter = SubmissionFilter("pit", Period.of("2021-03-01", "2021-03-02"))
    common_fields = {"created_utc": midnight_epoch(submission_filter.period.start)}
    submission = {
        "id": "p",
        "subreddit": "pit",
        "title": "good",
        "selftext": "",
        "num_comments": 1,
        **common_fields,
    }
    submissions_dir = write_lines(tmp_path / "submissions" / "a.jsonl", submission)
    comments_dir = write_lines(
        tmp_path / "comments" / "a.jsonl",
        {"id": "c", "link_id": "t3_p", "body": "bad", **common_fields},
    )

    fail_publishing(3)
    with pytest.raises(InterruptedError):
        refresh_forum(store, submissions_dir, comments_dir, submission_filter, scorers)
    assert read_stored_labels(store) == {"p": (None,) * 4}

    refresh_forum(store, submissions_dir, comments_dir, submission_filter, scorers)
    assert_rows_equal(
        store.read(POSTS).select("id", *POST_LABEL_COLUMNS), [("p", UP, UP, FLAT, FLAT)]
    )
    assert_rows_equal(
        store.read(COMMENTS).select("id", "parent_id", *COMMENT_LABEL_COLUMNS),
        [("c", "p", DOWN, DOWN)],
    )


@pytest.fixture(scope="module")
def large_scorers(spark, lexicon, weights, scorers):
    """Return the default scorers padded with unused tokens so their vocabularies are joined, not inlined."""
    padding_tokens = spark.range(MAX_INLINE_TOKENS).select(
        F.concat(F.lit("unused"), "id").alias("token")
    )
    return Scorers(
        LexiconScorer(
            lexicon.union(padding_tokens.select("token", F.lit("word"), F.lit(1.0)))
        ),
        Classifier(
            BagOfWords(weights.union(padding_tokens.select("token", F.lit([1.0] * 3)))),
            scorers.classifier.classes,
        ),
    )


@pytest.mark.parametrize("which", ["scorers", "large_scorers"])
@pytest.mark.parametrize("attached", [True, False])
def test_relabelling_bounds_output_file_count_regardless_of_input_layout(
    spark, store, tmp_path, request, which, attached
):
    num_days = 20
    num_tasks = max(8, spark.sparkContext.defaultParallelism)
    posts = make_table_df(
        spark,
        POSTS,
        (post(f"p{k}", k % num_days + 1, "good", "bad" * (k % 2)) for k in range(800)),
    )
    posts.repartition(6).write.parquet(str(tmp_path / "given"))
    with store.transaction() as txn:
        txn.attach(POSTS, str(tmp_path / "given"))
        if not attached:
            txn.replace(POSTS, txn.read(POSTS))

    labels.label_pending_posts(store, request.getfixturevalue(which))
    assert read_stored_labels(store) == {
        f"p{k}": (UP, UP, *[DOWN if k % 2 else FLAT] * 2) for k in range(800)
    }
    assert len(store.read(POSTS).inputFiles()) <= num_tasks + num_days


def test_large_vocabularies_shuffle_texts_once(spark, data_dir, large_scorers, capsys):
    posts = spark.read.parquet(f"{data_dir}/posts.parquet").hint("merge")
    large_scorers.label(posts, select_all_texts(POST_TEXT_COLUMNS)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        len(
            [
                inputs
                for inputs in exchanges
                if re.search(r"[ \[](title|post_text)#", inputs)
            ]
        )
        == 1
    )


def test_merge_refetches_updates_rows_without_leaving_stale_labels(
    forum, scorers, tmp_path, fail_publishing
):
    submissions_dir = write_lines(
        tmp_path / "submissions" / "a.jsonl",
        {
            "id": "done",
            "retrieved_utc": 2,
            "title": "good",
            "selftext": "bad " * 600,
            "author": "[deleted]",
        },
        {"id": "done", "retrieved_utc": 1, "title": "bad", "num_comments": 9},
        {"id": "half", "retrieved_utc": 1, "title": "good", "num_comments": 4},
        {"id": "new", "retrieved_utc": 1, "author": "ann"},
        {"id": "nobody", "retrieved_utc": 1, "title": "good"},
    )
    comments_dir = write_lines(
        tmp_path / "comments" / "a.jsonl", {"id": "nobody", "body": "good"}
    )
    initial_snapshot = forum.snapshot()
    initial_labels = read_stored_labels(forum)
    fail_publishing()
    with pytest.raises(InterruptedError):
        merge_refetches(forum, submissions_dir, comments_dir, scorers)
    assert read_stored_labels(forum) == initial_labels

    for _ in range(2):
        merge_refetches(forum, submissions_dir, comments_dir, scorers)
        rewritten_df = (
            forum.snapshot()
            .written_since(initial_snapshot, POSTS)
            .select("id", "author", "title", "num_comments")
        )
        assert_rows_equal(
            rewritten_df, [("done", None, "good", None), ("half", "ann", "good", 4)]
        )
        assert read_stored_labels(forum) == initial_labels | {
            "done": (UP, UP, None, None)
        }
        assert collect_sorted_rows(forum.read(LABEL_FAILURES)) == [
            ("posts", "done", "post_text", "too_long")
        ]


def test_correlate_dumps_resumes_after_interruption(
    store, scorers, tagger, tmp_path, fail_publishing
):
    daily_inputs = {1: ("bad", 30), 2: ("flat", 20), 3: ("good", 10)}
    common_fields = {"subreddit": "pit", "author": "ann", "selftext": ""}
    records = (
        {
            "id": f"p{day}",
            "title": f"{sentiment_word} AB",
            "created_utc": midnight_epoch(date(2021, 3, day)),
            **common_fields,
        }
        for day, (sentiment_word, _) in daily_inputs.items()
    )
    bars = (
        f"2021-03-0{day},{day},1,1,{close},1"
        for day, (_, close) in daily_inputs.items()
    )
    submissions_dir = write_lines(tmp_path / "submissions" / "a.jsonl", *records)
    prices_dir = write_lines(tmp_path / "prices" / "ab_us_d.csv", "header", *bars)

    fail_publishing(4)
    with pytest.raises(InterruptedError):
        correlate_dumps(
            store, submissions_dir, prices_dir, SubmissionFilter("pit"), scorers, tagger
        )
    result = correlate_dumps(
        store, submissions_dir, prices_dir, SubmissionFilter("pit"), scorers, tagger
    )
    assert_rows_equal(result.dropna(), [("AB", "open", 3, 1), ("AB", "close", 3, -1)])
    assert store.read(POSTS).count() == store.read(POST_LINKS).count() == 3
