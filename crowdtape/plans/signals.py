"""Queries for daily counts and sentiment scores, independent of price data."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape import settings
from crowdtape.jobs.labels import label_pending_posts, tag_posts
from crowdtape.jobs.report import DAILY_SENTIMENT, refresh_daily_sentiment
from crowdtape.operators import signals
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import COHORTS, POST_LINKS, POSTS, STOCKS
from crowdtape.sources.scorers import load_scorers
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder


def posts_for_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mention of a cohort symbol with its post's author, timestamp and labels."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    return signals.mentions(posts, links.join(cohorts, "symbol", "left_semi"))


def encode_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions in complete posts, with the four labels encoded as numeric scores."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    return signals.encode_mentions(posts, links)


def total_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all posts per day."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    return signals.count_daily_posts(posts)


def daily_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct posts per basket and day."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    mentions = signals.mentions(posts, links)
    return signals.count_daily_basket_mentions(mentions, cohorts)


def daily_symbol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per symbol and day, including those in incomplete posts."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    mentions = signals.mentions(posts, links)
    return signals.count_daily_mentions(mentions)


def daily_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean title sentiment per basket and day, with no date filter."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return signals.daily_basket_scores(label_sums, cohorts, settings.TITLE_LABEL)


def daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per symbol, day, label column and label."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    mentions = signals.mentions(posts, links)
    return signals.daily_label_counts(mentions)


def sentiment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily mean score for all four label columns, in long format."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return signals.daily_scores_long(label_sums)


def complete_case_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions dropped as incomplete per symbol and reason, and show the effect on the mean score."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    mentions = signals.mentions(posts, links)
    return signals.summarize_incomplete_mentions(mentions, settings.TITLE_LABEL)


def backfill_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels and links, then return the refreshed daily scores with the previous value in `old_score`."""
    tables = TableFolder(spark, data_dir)
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    store = Store.temporary(tables, POSTS, POST_LINKS, partitioned=True)
    refresh_daily_sentiment(store)
    old_scores = store.read(DAILY_SENTIMENT).withColumnRenamed("score", "old_score")
    label_pending_posts(store, load_scorers(tables))
    tag_posts(store, SymbolTagger(stocks))
    refresh_daily_sentiment(store)
    return store.read(DAILY_SENTIMENT).join(
        old_scores, list(DAILY_SENTIMENT.key), "left"
    )
