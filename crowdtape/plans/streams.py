"""Queries that run the streaming jobs over a replay of the input tables.

Rows arrive as files in several batches. The job restarts for each batch and resumes from its
checkpoint, as it would under a scheduler. Each query returns its stored table after the last batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.plans.collection import combine_labelled_items
from crowdtape.schemas import (
    COMMENTS,
    POST_LINKS,
    POSTS,
    PRICES,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    STOCKS,
    Table,
)
from crowdtape.sources.raw_files import StreamReplay, stream_dump
from crowdtape.sources.scorers import load_classifier, load_scorers
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder
from crowdtape.streaming import live_tables, refresh
from crowdtape.streaming.live_tables import FINALIZED_MEANS, track_forward_means


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both dumps incrementally and return the newly stored posts and comments with their labels."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables, POSTS, COMMENTS)
    scorers = load_scorers(tables)
    before = store.snapshot()
    replay, streams = _create_replay_streams(tables, RAW_SUBMISSIONS, RAW_COMMENTS)
    replay.feed(
        lambda: refresh.follow_dumps(*streams, store, SubmissionFilter(), scorers)
    )
    after = store.snapshot()
    return combine_labelled_items(
        after.written_since(before, POSTS), after.written_since(before, COMMENTS)
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily title sentiment per symbol, tagging and labelling submissions as they arrive."""
    tables = TableFolder(spark, data_dir)
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    store = Store.temporary(tables)
    tagger = SymbolTagger(stocks)
    classifier = load_classifier(tables)
    replay, streams = _create_replay_streams(tables, RAW_SUBMISSIONS)
    replay.feed(
        lambda: live_tables.track_daily_sentiment(
            *streams, store, settings.FORUM, tagger, classifier
        )
    )
    return store.read(live_tables.LIVE_SENTIMENT).drop("score_sum")


def stream_comment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments and distinct commenters per symbol and hour from the comment stream."""
    tables = TableFolder(spark, data_dir)
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    store = Store.temporary(tables, partitioned=True)
    tagger = SymbolTagger(stocks)
    replay, streams = _create_replay_streams(tables, RAW_COMMENTS)
    replay.feed(lambda: live_tables.track_comment_mentions(*streams, store, tagger))
    return store.read(live_tables.HOURLY_MENTIONS)


def stream_thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment activity in each post's first 24 hours. Posts and comments may arrive in either order."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables)
    replay, streams = _create_replay_streams(tables, RAW_SUBMISSIONS, RAW_COMMENTS)
    replay.feed(
        lambda: live_tables.track_thread_activity(*streams, store, settings.FORUM)
    )
    return store.read(live_tables.THREAD_ACTIVITY)


def stream_post_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily share of posts and distinct author count from an out-of-order post stream."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    store = Store.temporary(tables, partitioned=True)
    replay = StreamReplay({POSTS.name: posts}, F.hash("id"), "parquet")
    post_stream = spark.readStream.schema(POSTS.schema).parquet(
        replay.inbox(POSTS.name), recursiveFileLookup=True
    )
    replay.feed(lambda: live_tables.track_post_shares(post_stream, links, store))
    return store.read(live_tables.LIVE_SHARES)


def stream_forward_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price bar's forward means, emitting them once the subsequent bars have arrived."""
    tables = TableFolder(spark, data_dir)
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    store = Store.temporary(tables)
    replay = StreamReplay({PRICES.name: prices}, F.unix_date("trade_date"), "parquet")
    bar_stream = spark.readStream.schema(PRICES.schema).parquet(
        replay.inbox(PRICES.name), recursiveFileLookup=True
    )
    replay.feed(lambda: track_forward_means(bar_stream, store))
    return store.read(FINALIZED_MEANS)


def _create_replay_streams(
    tables: TableFolder, *dumps: Table
) -> tuple[StreamReplay, list[DataFrame]]:
    """Return a JSON Lines replay of `dumps` in retrieval order, and a streaming DataFrame for each dump."""
    replay = StreamReplay(
        {dump.name: tables.read(dump) for dump in dumps}, F.col("retrieved_utc"), "json"
    )
    return replay, [
        stream_dump(tables.spark, replay.inbox(dump.name), dump) for dump in dumps
    ]
