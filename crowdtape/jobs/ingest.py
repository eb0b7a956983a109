"""Ingest posts, comments and prices into a store, and update it incrementally from new dumps and refetches.

Records that can't be loaded are written to reject tables with a rejection reason.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape.jobs.labels import label_forum, record_failures
from crowdtape.operators import records, threads
from crowdtape.operators.labelling import Scorers, extract_label_attempts
from crowdtape.operators.partitioning import top_n_per_group
from crowdtape.operators.records import DELETED_AUTHOR, SubmissionFilter
from crowdtape.schemas import (
    COMMENT_TEXT_COLUMNS,
    COMMENTS,
    POST_LINKS,
    POST_TEXT_COLUMNS,
    POSTS,
    PRICE_FIELDS,
    PRICES,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    REJECTED_PRICE_LINES,
    REJECTED_RECORDS,
    STOCKS,
    Table,
    get_label_columns,
)
from crowdtape.scratch import materialize
from crowdtape.session import run_concurrently
from crowdtape.sources import raw_files
from crowdtape.sources.raw_files import read_dump
from crowdtape.sources.store import Store, Transaction
from crowdtape.sources.tables import TableSource, check_schemas

FORUM_TABLES = (POSTS, COMMENTS, STOCKS, POST_LINKS)


def import_tables(
    store: Store, source: TableSource, tables: Sequence[Table] = FORUM_TABLES
) -> None:
    """Overwrite the store's `tables` with exact copies from a folder or database. The schemas must match."""
    check_schemas(source, tables)
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            *(partial(txn.replace, table, source.read(table)) for table in tables),
        )


def ingest_posts(
    store: Store, dump_folder: str, submission_filter: SubmissionFilter
) -> DataFrame:
    """Append the submissions that match the filter and aren't stored yet, without labels, and return them."""
    deduped_df = records.deduplicate_records(
        read_dump(store.spark, dump_folder, RAW_SUBMISSIONS)
    )
    with store.transaction() as txn:
        candidates_df = txn.scratch.save(
            deduped_df.filter(submission_filter.covers() | records.is_corrupt_record())
        )
        posts = records.to_post_rows(
            submission_filter.pick(candidates_df).filter(records.has_valid_id_length())
        )
        return _load_rows(
            txn,
            POSTS,
            posts,
            records.to_reject_rows(
                candidates_df, RAW_SUBMISSIONS, records.rejection_reason()
            ),
        )


def ingest_comments(
    store: Store, dump_folder: str, all_threads: bool = False
) -> DataFrame:
    """Append the full thread of every post that reports comments but has none stored, and return the new comments.

    A single stored comment marks a thread as complete, so each thread must be committed atomically. With
    `all_threads`, missing comments are backfilled for every stored post, which repairs partially ingested threads.
    """
    deduped_df = records.deduplicate_records(
        read_dump(store.spark, dump_folder, RAW_COMMENTS)
    )
    with store.transaction() as txn:
        posts = threads.with_pending_flag(txn.read(POSTS), txn.read(COMMENTS))
        should_ingest = F.lit(True) if all_threads else F.col("is_pending")
        known_posts = posts.select(
            F.concat(F.lit(records.POST_PREFIX), "id").alias("link_id"),
            should_ingest.alias("is_wanted"),
        )
        reason = records.rejection_reason().when(
            F.isnull("is_wanted"), records.UNKNOWN_POST
        )
        joined_df = deduped_df.join(known_posts, "link_id", "left")
        candidates_df = txn.scratch.save(
            joined_df.filter(F.col("is_wanted") | reason.isNotNull())
        )
        comments = records.to_comment_rows(candidates_df.filter(reason.isNull()))
        return _load_rows(
            txn,
            COMMENTS,
            comments,
            records.to_reject_rows(candidates_df, RAW_COMMENTS, reason),
        )


def ingest_prices(store: Store, price_folder: str) -> DataFrame:
    """Upsert a folder of price files into the prices table. An incoming bar replaces every field of the stored one.

    Returns the bars written, with their `action`: "inserted", "updated", "unchanged", or "kept" for a
    stored bar that is absent from the files. Partitions without incoming bars are not rewritten.
    """
    with store.transaction() as txn:
        lines = raw_files.read_price_lines(store.spark, price_folder, txn.scratch)
        txn.append_missing(REJECTED_PRICE_LINES, raw_files.get_rejected_lines(lines))
        new_bars = raw_files.get_latest_bars(lines)
        return txn.merge(
            PRICES,
            new_bars,
            lambda existing_bars: _upsert_bars(existing_bars, new_bars),
        )


def _load_rows(
    txn: Transaction, table: Table, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    inserted_df, _ = run_concurrently(
        txn.spark,
        partial(txn.append_missing, table, valid_df),
        partial(txn.append_missing, REJECTED_RECORDS, rejected_df),
    )
    return inserted_df


def _upsert_bars(existing_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    def pack_price_fields(bars: DataFrame, struct_name: str) -> DataFrame:
        return bars.select(*PRICES.key, F.struct(*PRICE_FIELDS).alias(struct_name))

    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    joined_df = pack_price_fields(existing_bars, "old").join(
        pack_price_fields(new_bars, "new"), list(PRICES.key), "full"
    )
    return joined_df.withColumn("bar", F.coalesce("new", "old")).select(
        *PRICES.key, "bar.*", action.alias("action")
    )


def refresh_forum(
    store: Store,
    submissions_folder: str,
    comments_folder: str,
    submission_filter: SubmissionFilter,
    scorers: Scorers,
) -> None:
    """Ingest and label the submission and comment dumps into a new or existing store.

    Each stage commits atomically and derives its pending work from the tables, so an interrupted run can be
    resumed by repeating the call.
    """
    ingest_posts(store, submissions_folder, submission_filter)
    ingest_comments(store, comments_folder)
    label_forum(store, scorers)


def merge_refetches(
    store: Store, submissions_folder: str, comments_folder: str, scorers: Scorers
) -> tuple[DataFrame, DataFrame]:
    """Apply edits, account deletions and new comment counts from the dumps to the stored rows.

    The latest fetch of an id is assumed to be newer than the stored row, and its non-null values overwrite the
    stored ones. Edited texts are relabelled, or get null labels if that fails. No rows are inserted or deleted.
    Texts and labels of both tables are committed in one transaction, and the job is idempotent.

    Returns the changed posts and comments, with their updated values.
    """
    submissions = read_dump(store.spark, submissions_folder, RAW_SUBMISSIONS).select(
        "id",
        "retrieved_utc",
        "author",
        "title",
        F.col("selftext").alias("post_text"),
        "num_comments",
    )
    comments = read_dump(store.spark, comments_folder, RAW_COMMENTS).select(
        "id", "retrieved_utc", "author", "body"
    )
    with store.transaction() as txn:
        return (
            _merge_latest_fetches(txn, POSTS, POST_TEXT_COLUMNS, submissions, scorers),
            _merge_latest_fetches(
                txn, COMMENTS, COMMENT_TEXT_COLUMNS, comments, scorers
            ),
        )


def _merge_latest_fetches(
    txn: Transaction,
    table: Table,
    text_columns: Sequence[str],
    fetches_df: DataFrame,
    scorers: Scorers,
) -> DataFrame:
    """Merge the latest fetch of each id, relabelling only changed rows and rewriting only their partitions."""
    fields = [
        name for name in fetches_df.columns if name not in ("id", "retrieved_utc")
    ]
    latest_df = top_n_per_group(
        fetches_df.dropna(subset="id"), ["id"], [F.desc_nulls_last("retrieved_utc")], 1
    )
    merged_values = {name: F.coalesce(f"fetched.{name}", name) for name in fields}
    merged_values["author"] = F.when(
        F.col("fetched.author") == DELETED_AUTHOR, None
    ).otherwise(merged_values["author"])
    is_edited = {
        column: ~F.col(column).eqNullSafe(F.col("stored")[column])
        for column in text_columns
    }
    valid_labels = {
        name: F.when(~is_edited[column], F.col(name))
        for column in text_columns
        for name in get_label_columns(column)
    }
    changed_df = (
        txn.read(table)
        .withColumn("stored", F.struct(*fields))
        .join(latest_df.select("id", F.struct(*fields).alias("fetched")), "id")
        .withColumns(merged_values)
        .filter(F.struct(*fields) != F.col("stored"))
        .withColumns(valid_labels)
    )
    labelled_df = materialize(
        scorers.label(changed_df, is_edited).drop("stored", "fetched")
    )
    updated_df = labelled_df.select(*table.columns)
    txn.merge(
        table,
        updated_df,
        lambda existing_df: existing_df.join(updated_df, "id", "left_anti").unionByName(
            updated_df
        ),
        adds_rows=False,
    )
    record_failures(txn, table, extract_label_attempts(labelled_df, text_columns))
    return updated_df
