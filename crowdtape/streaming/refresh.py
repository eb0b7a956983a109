"""Incremental ingestion of new dump files into the posts and comments tables.

A batch never scans those tables. It looks up IDs in each table's index and partitions pending comments by post ID
range, so its cost depends on the batch size, regardless of what other jobs have rewritten in the meantime.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtape.jobs.labels import build_failure_records
from crowdtape.operators import labelling, records
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.records import SubmissionFilter
from crowdtape.schemas import (
    COMMENT_TEXT_COLUMNS,
    COMMENTS,
    LABEL_FAILURES,
    POST_TEXT_COLUMNS,
    POSTS,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    REJECTED_RECORDS,
    Table,
    partition_by_id_range,
)
from crowdtape.session import run_concurrently
from crowdtape.sources.id_index import IdIndex
from crowdtape.sources.store import Store, Transaction
from crowdtape.streaming.batches import (
    get_first_seen_records,
    start,
    with_running_counts,
)

# Comments whose post has not arrived. They are released by the first batch that finds the post in the store.
PENDING_COMMENTS = Table(
    "held_comments", COMMENTS.schema, COMMENTS.key, partition_by_id_range("parent_id")
)
POST_IDS = IdIndex(POSTS)
COMMENT_IDS = IdIndex(COMMENTS)

# Deduplicated records are already sorted by this key, so writing posts and comments separately needs no extra sort.
_RECORD_KEY = ("is_post", "id", "unreadable")


def follow_dumps(
    submissions: DataFrame,
    comments: DataFrame,
    store: Store,
    submission_filter: SubmissionFilter,
    scorers: Scorers,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Label and append the posts and comments from two dump streams that are not yet in the store.

    Existing rows are never rewritten. Unlike the batch load, this also appends to threads that already have
    comments.
    """
    if submission_filter.limit_per_day is not None:
        raise ValueError(
            "a stream can't keep a limit per day, since an earlier post may always still arrive"
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_relevant = (
            ~F.col("is_post") | submission_filter.covers() | records.is_corrupt_record()
        )
        new_records, external_post_ids, _ = run_concurrently(
            txn.spark,
            lambda: txn.scratch.save_split(
                get_first_seen_records(batch_df, _RECORD_KEY).filter(is_relevant),
                "is_post",
            ),
            lambda: POST_IDS.catch_up(txn),
            lambda: COMMENT_IDS.catch_up(txn),
        )
        _load_batch(txn, new_records, external_post_ids, scorers)

    combined_df = submissions.withColumn("is_post", F.lit(True)).unionByName(
        comments.withColumn("is_post", F.lit(False)), allowMissingColumns=True
    )
    return start(
        "follow_dumps",
        with_running_counts(combined_df, _RECORD_KEY),
        store,
        process_batch,
        trigger_interval,
    )


def _load_batch(
    txn: Transaction,
    new_records: DataFrame,
    external_post_ids: DataFrame,
    scorers: Scorers,
) -> None:
    """Append, buffer or reject the records of one batch, already deduplicated against earlier batches."""
    submissions = new_records.filter(F.col("is_post"))
    comments = new_records.filter(~F.col("is_post"))
    comment_rejection_reason = records.rejection_reason().when(
        records.thread_post_id().isNull(), records.UNKNOWN_POST
    )
    rejected_records = records.to_reject_rows(
        submissions, RAW_SUBMISSIONS, records.rejection_reason()
    ).union(records.to_reject_rows(comments, RAW_COMMENTS, comment_rejection_reason))
    valid_posts = records.to_post_rows(
        submissions.filter(records.rejection_reason().isNull())
    )
    valid_comments = records.to_comment_rows(
        comments.filter(comment_rejection_reason.isNull())
    )
    known_posts = _get_known_posts(
        txn, new_records.filter(records.rejection_reason().isNull())
    )

    # Only a post in this batch, or one added by another job since the previous batch, can release a pending comment.
    new_parent_ids = external_post_ids.union(valid_posts.select("id")).toDF("parent_id")
    has_post = F.lit(True).alias("has_post")
    released_comments = txn.matching(PENDING_COMMENTS, new_parent_ids).select(
        "*", has_post
    )
    joined_comments = valid_comments.join(
        known_posts.select(F.col("id").alias("parent_id"), has_post),
        "parent_id",
        "left",
    )
    staged_comments = txn.scratch.save(joined_comments.unionByName(released_comments))

    def append_posts() -> DataFrame:
        new_posts = valid_posts.join(
            known_posts.filter(F.col("is_stored")), "id", "left_anti"
        )
        return _append_labelled(txn, POST_IDS, new_posts, POST_TEXT_COLUMNS, scorers)

    def append_comments() -> DataFrame:
        new_comments = COMMENT_IDS.missing(
            txn, staged_comments.filter(F.col("has_post")).drop("has_post")
        )
        return _append_labelled(
            txn, COMMENT_IDS, new_comments, COMMENT_TEXT_COLUMNS, scorers
        )

    def update_pending_comments(existing_df: DataFrame) -> DataFrame:
        new_orphans = staged_comments.filter(F.isnull("has_post")).drop("has_post")
        return existing_df.join(new_parent_ids, "parent_id", "left_anti").unionByName(
            new_orphans
        )

    post_failures, comment_failures, *_ = run_concurrently(
        txn.spark,
        append_posts,
        append_comments,
        lambda: txn.merge(
            PENDING_COMMENTS, new_parent_ids, update_pending_comments, on=["parent_id"]
        ),
        lambda: txn.append(REJECTED_RECORDS, rejected_records),
    )
    txn.append(LABEL_FAILURES, post_failures.union(comment_failures))


def _get_known_posts(txn: Transaction, valid_records: DataFrame) -> DataFrame:
    """Return one row (`id`, `is_stored`) per post that is in the batch, or is stored and commented on in the batch."""
    post_id = F.when(F.col("is_post"), F.col("id")).otherwise(records.thread_post_id())
    stored_ids = POST_IDS.matching(
        txn, valid_records.select(post_id.alias("id")).distinct()
    )
    all_ids = stored_ids.withColumn("is_stored", F.lit(True)).union(
        valid_records.filter(F.col("is_post")).select("id", F.lit(False))
    )
    # Repartition first: few IDs repeat, so map-side aggregation would only increase the lookup tasks' memory use.
    return txn.scratch.save(
        all_ids.repartition("id")
        .groupBy("id")
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )


def _append_labelled(
    txn: Transaction,
    index: IdIndex,
    new_rows: DataFrame,
    text_columns: Sequence[str],
    scorers: Scorers,
) -> DataFrame:
    """Label and append rows not yet in the table, and return failure records for the texts left unlabelled."""
    labelled_rows = index.append(
        txn, scorers.label(new_rows, labelling.select_all_texts(text_columns))
    )
    return build_failure_records(
        index.indexed, labelling.extract_label_attempts(labelled_rows, text_columns)
    )
