"""Ingestion and data quality queries for forum posts and comments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.functions.dates import created_date
from crowdtape.jobs import ingest
from crowdtape.jobs.ingest import merge_refetches, refresh_forum
from crowdtape.operators import integrity, records, threads
from crowdtape.operators.partitioning import with_global_row_number
from crowdtape.operators.records import SubmissionFilter
from crowdtape.schemas import (
    COMMENT_LABEL_COLUMNS,
    COMMENTS,
    POST_LABEL_COLUMNS,
    POSTS,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    REJECTED_RECORDS,
    STRING,
    Table,
    get_label_columns,
)
from crowdtape.sources.raw_files import restored_dump
from crowdtape.sources.scorers import load_scorers
from crowdtape.sources.store import Snapshot, Store
from crowdtape.sources.tables import TableFolder, check_schemas


def forum_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion pipeline on both dumps and return all posts and comments with their labels."""
    tables = TableFolder(spark, data_dir)
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    store = Store.temporary(tables, POSTS, COMMENTS)
    with restored_dump(raw_submissions) as submissions, restored_dump(
        raw_comments
    ) as comments:
        refresh_forum(
            store, submissions, comments, SubmissionFilter(), load_scorers(tables)
        )
    return combine_labelled_items(store.read(POSTS), store.read(COMMENTS))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the submissions dump and return the posts table, with new rows flagged as `added`."""
    tables = TableFolder(spark, data_dir)
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    store = Store.temporary(tables, POSTS)
    before = store.snapshot()
    with restored_dump(raw_submissions) as dump:
        ingest.ingest_posts(store, dump, SubmissionFilter())
    return _flag_added_rows(POSTS, before, store.snapshot())


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the missing threads and return the comments table, with new rows flagged as `added`."""
    tables = TableFolder(spark, data_dir)
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    store = Store.temporary(tables, POSTS, COMMENTS)
    before = store.snapshot()
    with restored_dump(raw_comments) as dump:
        ingest.ingest_comments(store, dump)
    return _flag_added_rows(COMMENTS, before, store.snapshot())


def append_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill comments for all stored posts, pending or not, and return the inserted rows."""
    tables = TableFolder(spark, data_dir)
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    with restored_dump(raw_comments) as dump:
        return ingest.ingest_comments(
            Store.temporary(tables, POSTS, COMMENTS), dump, all_threads=True
        )


def apply_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge refetched records and return the updated posts and comments, with `post_text` renamed to `body`."""
    tables = TableFolder(spark, data_dir)
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    store = Store.temporary(tables, POSTS, COMMENTS)
    with restored_dump(raw_submissions) as submissions, restored_dump(
        raw_comments
    ) as comments:
        changed_posts, changed_comments = merge_refetches(
            store, submissions, comments, load_scorers(tables)
        )
    column_mapping = dict(
        zip(
            ("post_text", *get_label_columns("post_text")),
            ("body", *COMMENT_LABEL_COLUMNS),
        )
    )
    return (
        changed_posts.withColumnsRenamed(column_mapping)
        .withColumn("kind", F.lit("post"))
        .unionByName(
            changed_comments.withColumn("kind", F.lit("comment")),
            allowMissingColumns=True,
        )
        .select(
            "kind",
            "id",
            "author",
            "title",
            "body",
            "num_comments",
            *get_label_columns("title", "body"),
        )
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both dumps and return the rejected records with their `source` and `reason`."""
    tables = TableFolder(spark, data_dir)
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    store = Store.temporary(tables, POSTS, COMMENTS)
    with restored_dump(raw_submissions) as submissions, restored_dump(
        raw_comments
    ) as comments:
        ingest.ingest_posts(store, submissions, SubmissionFilter())
        ingest.ingest_comments(store, comments)
    return store.read(REJECTED_RECORDS).drop("record")


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw submissions and map them to the posts schema, without filtering by forum or date."""
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    return records.to_post_rows(records.deduplicate_records(raw_submissions)).drop(
        *POST_LABEL_COLUMNS
    )


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw comments and map them to the comments schema."""
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    return records.to_comment_rows(records.deduplicate_records(raw_comments)).drop(
        *COMMENT_LABEL_COLUMNS
    )


def store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the forum tables into a new date-partitioned store and count rows and characters per table and day."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables, partitioned=True)
    ingest.import_tables(store, tables)
    sizes = reduce(
        DataFrame.union,
        (_row_sizes(table, store.read(table)) for table in ingest.FORUM_TABLES),
    )
    return sizes.groupBy("table_name", "created_date").agg(
        F.count("*").alias("num_rows"), F.sum("text_chars").alias("text_chars")
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, length and foreign key constraint violations in the stored tables and raw dumps."""
    tables = TableFolder(spark, data_dir)
    audited_tables = [*ingest.FORUM_TABLES, RAW_SUBMISSIONS, RAW_COMMENTS]
    check_schemas(tables, audited_tables)
    return integrity.audit(tables.read, audited_tables)


def day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw, missing and stored post counts for each day of the collection period."""
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    return records.day_slices(raw_submissions, posts, SubmissionFilter())


def earliest_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest submissions per day that match the submission filter."""
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    earliest_posts = SubmissionFilter(limit_per_day=5).pick(
        records.deduplicate_records(raw_submissions)
    )
    return earliest_posts.select(
        "id", "created_date", "day_rank", "created_at", "title"
    )


def posts_missing_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of posts pending comment ingestion, numbered in id order."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    pending_posts = threads.with_pending_flag(posts, comments).filter(
        F.col("is_pending")
    )
    queue = with_global_row_number(
        pending_posts.select("id", "num_comments"), ["id"], "queue_pos"
    )
    return queue.select("id", "queue_pos", "num_comments")


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's reported, stored and not yet ingested comment counts, to identify incomplete threads."""
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return threads.compute_comment_coverage(posts, comments, raw_comments)


def combine_labelled_items(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Union posts and comments without their text columns, mapping `post_text` labels to the `body` label columns."""
    renamed_posts = posts.withColumnsRenamed(
        dict(zip(get_label_columns("post_text"), COMMENT_LABEL_COLUMNS))
    )
    return (
        renamed_posts.withColumn("kind", F.lit("post"))
        .unionByName(
            comments.withColumn("kind", F.lit("comment")), allowMissingColumns=True
        )
        .select(
            "kind",
            "id",
            "parent_id",
            "author",
            "created_at",
            *get_label_columns("title", "body"),
        )
    )


def _flag_added_rows(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    existing_df = after.kept_since(before, table)
    added_df = after.written_since(before, table)
    return existing_df.withColumn("added", F.lit(False)).union(
        added_df.withColumn("added", F.lit(True))
    )


def _row_sizes(table: Table, df: DataFrame) -> DataFrame:
    string_columns = [field.name for field in table.schema if field.dataType == STRING]
    return df.select(
        F.lit(table.name).alias("table_name"),
        (
            created_date()
            if "created_at" in table.columns
            else F.lit(None).cast("date").alias("created_date")
        ),
        sum(
            F.coalesce(F.length(column), F.lit(0)).cast("bigint")
            for column in string_columns
        ).alias("text_chars"),
    )
