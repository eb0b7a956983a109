"""Queries for comment threads: structure, sentiment, timing and author influence."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape.operators import community, graphs, threads
from crowdtape.operators.records import deduplicate_records
from crowdtape.schemas import COMMENTS, POSTS, RAW_COMMENTS


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post's title sentiment to the size and sentiment of its comment thread."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return threads.thread_sentiment(posts, comments)


def approx_comment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between a post and its comments, per month."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return threads.estimate_comment_delays(posts, comments)


def comment_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw comment's post, top-level comment and depth using only the reply links."""
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    return graphs.find_thread_roots(deduplicate_records(raw_comments))


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and height of each raw comment's reply subtree."""
    raw_comments = spark.read.schema(RAW_COMMENTS.schema).parquet(
        f"{data_dir}/raw_comments.parquet"
    )
    return graphs.compute_subtree_sizes(deduplicate_records(raw_comments))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank on the graph of edges from commenters to post authors."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return community.influence(posts, comments)
