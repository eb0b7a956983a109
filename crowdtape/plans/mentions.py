"""Query plans for tagging symbol mentions and analysing co-mentions."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs.labels import tag_comments, tag_posts
from crowdtape.operators import community, signals
from crowdtape.operators.tagging import SymbolTagger, find_unlisted_cashtags
from crowdtape.schemas import COMMENTS, POST_LINKS, POSTS, STOCKS
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder


def tag_post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the posts and return the new post-to-symbol links appended to the link table."""
    tables = TableFolder(spark, data_dir)
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    return tag_posts(Store.temporary(tables, POSTS, POST_LINKS), SymbolTagger(stocks))


def tag_comment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the comments and return the comment-to-symbol link table."""
    tables = TableFolder(spark, data_dir)
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    return tag_comments(Store.temporary(tables, COMMENTS), SymbolTagger(stocks))


def approx_unlisted_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of frequent comment cashtags that are missing from the stocks table."""
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    return find_unlisted_cashtags(comments, "body", stocks).toDF(
        "symbol", "approx_count"
    )


def co_mention_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate baskets as connected components of the graph of symbols mentioned in the same posts."""
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    return community.find_co_mention_groups(links, stocks)


def top_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five symbols by post count, with their post counts for the prior week."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    mentions = signals.mentions(posts, links)
    return community.rank_top_symbols(mentions, stocks, limit=5)
