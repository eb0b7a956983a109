"""Comment coverage, sentiment and timing metrics per post.

Comments can be heavily skewed toward one thread, so they are partially aggregated per task before any join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.dates import month_start
from crowdtape.functions.text import label_score
from crowdtape.operators.records import (
    deduplicate_records,
    has_valid_id_length,
    thread_post_id,
)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_pending_flag(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add `is_pending`: whether the post reports comments but has none stored."""
    commented_post_ids = (
        comments.select(F.col("parent_id").alias("id"))
        .distinct()
        .withColumn("has_comments", F.lit(True))
    )
    is_pending = (F.coalesce("num_comments", F.lit(0)) > 0) & F.isnull("has_comments")
    return posts.join(commented_post_ids, "id", "left").select(
        *posts.columns, is_pending.alias("is_pending")
    )


def compute_comment_coverage(
    posts: DataFrame, comments: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Return each post's reported, stored and not yet ingested comment counts, with a completeness status."""
    new_comments = deduplicate_records(raw_comments.filter(has_valid_id_length())).join(
        comments, "id", "left_anti"
    )
    counts = (
        comments.select(F.col("parent_id").alias("id"), F.lit(True).alias("is_stored"))
        .unionByName(
            new_comments.select(
                thread_post_id().alias("id"), F.lit(False).alias("is_stored")
            )
        )
        .groupBy("id")
        .agg(
            F.count_if("is_stored").alias("num_stored"),
            F.count_if(~F.col("is_stored")).alias("num_waiting"),
        )
    )
    is_complete = (F.col("num_waiting") == 0) & (
        F.col("num_stored") >= F.coalesce("reported", F.lit(0))
    )
    status = (
        F.when(is_complete, "complete")
        .when(F.col("num_stored") == 0, "missing")
        .otherwise("partial")
    )
    return (
        posts.select("id", F.col("num_comments").alias("reported"))
        .join(counts, "id", "left")
        .fillna(0, ["num_stored", "num_waiting"])
        .withColumn("status", status)
    )


def thread_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each thread's comment counts and mean classifier score, compared with its post's title score."""
    score = label_score("roberta_score_body")
    thread_stats = comments.groupBy(F.col("parent_id").alias("id")).agg(
        F.count("*").alias("num_stored"),
        F.count_distinct("author").alias("unique_commenters"),
        F.count(score).alias("num_labelled"),
        F.avg(score).alias("comment_score"),
    )
    title_scores = posts.select(
        "id", label_score("roberta_score_title").alias("title_score")
    )
    return thread_stats.join(title_scores, "id").withColumn(
        "score_gap", F.col("comment_score") - F.col("title_score")
    )


def estimate_comment_delays(
    posts: DataFrame, comments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the post-to-comment delay in seconds, grouped by the post's month."""
    replies = comments.select(
        F.col("parent_id").alias("id"), F.col("created_at").alias("replied_at")
    )
    # Avoid timestamp_diff: it converts both timestamps to the session time zone and is wrong across DST transitions.
    delay = (
        (F.col("replied_at") - F.col("created_at"))
        .cast("decimal(18, 6)")
        .cast("double")
    )
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        replies.dropna()
        .join(posts.select("id", "created_at").dropna(), "id")
        .groupBy(month_start())
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )
