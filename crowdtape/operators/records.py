"""Transform raw dump records into rows of the posts and comments tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.dates import SECONDS_PER_DAY, Period, created_date, from_epoch
from crowdtape.functions.text import extract_after_prefix
from crowdtape.operators.partitioning import top_n_per_group
from crowdtape.schemas import (
    COMMENT_LABEL_COLUMNS,
    MAX_ID_LENGTH,
    POST_LABEL_COLUMNS,
    Table,
)

# The forum's id prefixes for posts and comments, and its placeholder for deleted accounts.
POST_PREFIX, COMMENT_PREFIX = "t3_", "t1_"
DELETED_AUTHOR = "[deleted]"

# Rejection reasons.
UNREADABLE = "unreadable"
ID_TOO_LONG = "id_too_long"
UNKNOWN_POST = "unknown_post"


@dataclass(frozen=True)
class SubmissionFilter:
    """Selects submissions by forum and period, optionally keeping only the first `limit_per_day` of each day."""

    forum: str = settings.FORUM
    period: Period = settings.COLLECTION_PERIOD
    limit_per_day: int | None = None

    def covers(self) -> Column:
        """Return whether a submission matches the forum and period."""
        return is_in_forum(self.forum) & self.period.contains_epoch("created_utc")

    def pick(self, submissions: DataFrame) -> DataFrame:
        """Return the matching submissions with `created_at`, plus `day_rank` if a daily limit is set."""
        filtered_df = submissions.filter(self.covers()).withColumn(
            "created_at", from_epoch("created_utc")
        )
        if self.limit_per_day is None:
            return filtered_df
        dated_df = filtered_df.select("*", created_date())
        return top_n_per_group(
            dated_df,
            ["created_date"],
            ["created_at", "id"],
            self.limit_per_day,
            "day_rank",
        )


def is_in_forum(forum: str) -> Column:
    """Return whether a submission was posted to `forum`, ignoring case."""
    return F.lower("subreddit") == forum.lower()


def author_or_null() -> Column:
    """Return a record's `author`, or null if the account was deleted."""
    return F.nullif("author", F.lit(DELETED_AUTHOR)).alias("author")


def thread_post_id() -> Column:
    """Return the id of the post at the root of a comment's thread."""
    return extract_after_prefix(F.col("link_id"), POST_PREFIX)


def has_valid_id_length() -> Column:
    """Return whether a record's id is within the store's length limit."""
    return F.length("id") <= MAX_ID_LENGTH


def is_corrupt_record() -> Column:
    """Return whether a dump row comes from a line that could not be parsed as a record."""
    return F.col("unreadable").isNotNull()


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the earliest retrieved record for each id, and one copy of each corrupt line.

    Each task deduplicates locally before the shuffle, so a heavily duplicated id does not cause skew.
    """
    keys = ["id", "unreadable"] if "unreadable" in records.columns else ["id"]
    return top_n_per_group(records, keys, [F.asc_nulls_last("retrieved_utc")], 1).drop(
        "rank"
    )


def to_post_rows(submissions: DataFrame) -> DataFrame:
    """Convert submission records to the posts table schema, with null labels."""
    return submissions.select(
        "id",
        "title",
        F.col("selftext").alias("post_text"),
        author_or_null(),
        "num_comments",
        from_epoch("created_utc").alias("created_at"),
        *_null_label_columns(POST_LABEL_COLUMNS),
    )


def to_comment_rows(records: DataFrame) -> DataFrame:
    """Convert comment records to the comments table schema, with null labels and the thread's post as `parent_id`."""
    return records.select(
        "id",
        thread_post_id().alias("parent_id"),
        author_or_null(),
        "body",
        from_epoch("created_utc").alias("created_at"),
        *_null_label_columns(COMMENT_LABEL_COLUMNS),
    )


def rejection_reason() -> Column:
    """Return the reason a dump record can never be stored, or null if there is none."""
    return F.when(is_corrupt_record(), UNREADABLE).when(
        ~has_valid_id_length(), ID_TOO_LONG
    )


def to_reject_rows(records: DataFrame, source: Table, reason: Column) -> DataFrame:
    """Return the records with a non-null `reason`, preserving the full payload so they can be fixed and reloaded."""
    return records.select(
        F.lit(source.name).alias("source"),
        "id",
        reason.alias("reason"),
        F.coalesce("unreadable", F.to_json(F.struct(*source.columns))).alias("record"),
    ).filter(F.col("reason").isNotNull())


def day_slices(
    submissions: DataFrame, posts: DataFrame, submission_filter: SubmissionFilter
) -> DataFrame:
    """Return one row per day in the filter's period, with counts of dumped, missing and stored posts."""
    period = submission_filter.period
    calendar_df = posts.sparkSession.range(period.num_days).select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("slice_date")
    )
    epoch_day = F.floor(F.floor("created_utc") / SECONDS_PER_DAY).cast("int")
    dump_df = (
        deduplicate_records(submissions)
        .filter(submission_filter.covers())
        .join(posts.select("id", F.lit(True).alias("is_known")), "id", "left")
        .select(
            F.date_from_unix_date(epoch_day).alias("slice_date"),
            F.isnull("is_known").alias("is_missing"),
        )
    )
    stored_df = posts.select(
        created_date().alias("slice_date"), F.lit(True).alias("is_stored")
    )
    day_start = F.unix_date("slice_date").cast("bigint") * SECONDS_PER_DAY
    return (
        calendar_df.unionByName(dump_df, allowMissingColumns=True)
        .unionByName(
            stored_df.filter(period.contains("slice_date")), allowMissingColumns=True
        )
        .groupBy("slice_date")
        .agg(
            day_start.alias("day_start"),
            (day_start + SECONDS_PER_DAY).alias("day_end"),
            F.count("is_missing").alias("dumped_posts"),
            F.count_if("is_missing").alias("missing_posts"),
            F.count("is_stored").alias("stored_posts"),
        )
    )


def _null_label_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.lit(None).cast("string").alias(name) for name in names]
