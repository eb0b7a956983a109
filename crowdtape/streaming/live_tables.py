"""Tables maintained incrementally by streaming queries.

- Sentiment and attention per symbol. Late records are counted in the day or hour of their event time.
- Comment activity in each post's first day, whether the post or its comments arrive first.
- Forward means of daily bars, each emitted as soon as all of its required bars have arrived.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtape import settings
from crowdtape.functions.dates import (
    SECONDS_PER_DAY,
    created_date,
    from_epoch,
    hour_start,
    is_valid_epoch,
)
from crowdtape.functions.text import label_score
from crowdtape.operators import signals
from crowdtape.operators.classifier import Classifier
from crowdtape.operators.prices import (
    ROLLING_FIELDS,
    required_lookahead,
    symbol_history_window,
    with_forward_means,
)
from crowdtape.operators.records import is_in_forum, author_or_null, thread_post_id
from crowdtape.operators.signals import SYMBOL_DAY_KEYS
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PRICES,
    STRING,
    TIMESTAMP,
    Table,
    partition_by_day,
    partition_by_id_range,
    columns,
)
from crowdtape.sources.store import Store, Transaction
from crowdtape.streaming.batches import (
    upsert_running_totals,
    get_first_seen_records,
    start,
    with_running_counts,
)

LIVE_SENTIMENT = Table(
    "live_daily_sentiment",
    columns(
        symbol=STRING,
        created_date=DATE,
        num_posts=BIGINT,
        score=DOUBLE,
        score_sum=DOUBLE,
    ),
    key=("symbol", "created_date"),
    partition=partition_by_day("created_date"),
)
LIVE_SHARES = Table(
    "live_post_share",
    columns(
        symbol=STRING,
        created_date=DATE,
        num_posts=BIGINT,
        unique_authors=BIGINT,
        total_num_posts=BIGINT,
        post_percentage=DOUBLE,
    ),
    key=("symbol", "created_date"),
    partition=partition_by_day("created_date"),
)
# State tables for `LIVE_SHARES`: link counts per post, authors already counted per day, and total posts per day.
LINK_COUNTS = Table(
    "live_link_counts",
    columns(id=STRING, symbol=STRING, num_posts=BIGINT),
    key=("id", "symbol"),
    partition=partition_by_id_range("id"),
)
DAILY_AUTHORS = Table(
    "live_post_authors",
    columns(symbol=STRING, created_date=DATE, author=STRING),
    key=("symbol", "created_date", "author"),
    partition=partition_by_day("created_date"),
)
DAILY_TOTALS = Table(
    "live_post_totals",
    columns(created_date=DATE, total_num_posts=BIGINT),
    key=("created_date",),
)
HOURLY_MENTIONS = Table(
    "hourly_comment_mentions",
    columns(
        symbol=STRING, hour_start=TIMESTAMP, num_comments=BIGINT, unique_authors=BIGINT
    ),
    key=("symbol", "hour_start"),
    partition=partition_by_day("hour_start"),
)
HOURLY_AUTHORS = Table(
    "hourly_comment_authors",
    columns(symbol=STRING, hour_start=TIMESTAMP, author=STRING),
    key=("symbol", "hour_start", "author"),
    partition=partition_by_day("hour_start"),
)

THREAD_ACTIVITY = Table(
    "thread_activity",
    columns(
        id=STRING,
        early_comments=BIGINT,
        early_authors=BIGINT,
        first_reply_seconds=DOUBLE,
    ),
    key=("id",),
    partition=partition_by_id_range("id"),
)
EARLY_AUTHORS = Table(
    "thread_early_authors",
    columns(id=STRING, author=STRING),
    ("id", "author"),
    partition_by_id_range("id"),
)
# All posts seen so far. Untracked posts get a null `posted_utc`, so their comments aren't buffered as orphans.
ARRIVED_POSTS = Table(
    "thread_posts",
    columns(id=STRING, posted_utc=DOUBLE),
    ("id",),
    partition_by_id_range("id"),
)
# Comments whose post has not arrived yet. `id` is the post's ID.
ORPHAN_COMMENTS = Table(
    "thread_orphans",
    columns(id=STRING, author=STRING, created_utc=DOUBLE),
    partition=partition_by_id_range("id"),
)

_RECORD_KEY = ("is_post", "id")

FINALIZED_MEANS = Table(
    "settled_forward_means",
    columns(
        symbol=STRING,
        trade_date=DATE,
        settled_on=DATE,
        **dict.fromkeys(ROLLING_FIELDS, DOUBLE)
    ),
    key=PRICES.key,
)
# The job's only state: each symbol's latest bars, whose forward means are not final yet.
PENDING_BARS = Table("unsettled_bars", PRICES.schema, key=PRICES.key)


def track_daily_sentiment(
    submissions: DataFrame,
    store: Store,
    forum: str,
    tagger: SymbolTagger,
    classifier: Classifier,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_SENTIMENT` by tagging and labelling a stream of raw submissions."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        posts = txn.scratch.save(
            get_first_seen_records(batch_df).filter(
                is_in_forum(forum) & is_valid_epoch("created_utc")
            )
        )
        labelled_posts = classifier.score(posts, "title", "verdict").withColumn(
            "label", F.col("verdict.label")
        )
        increments = (
            tagger.tag(labelled_posts, ["title", "selftext"])
            .groupBy(
                "symbol", from_epoch("created_utc").cast("date").alias("created_date")
            )
            .agg(
                F.count("label").alias("num_posts"),
                F.sum(label_score("label")).alias("score_sum"),
            )
            .filter(F.col("num_posts") > 0)
        )
        num_posts = F.sum("num_posts")
        score_sum = F.sum("score_sum")
        upsert_running_totals(
            txn,
            LIVE_SENTIMENT,
            increments,
            num_posts=num_posts,
            score=score_sum / num_posts,
            score_sum=score_sum,
        )

    records = submissions.dropna(subset="id").drop(
        "author", "num_comments", "unreadable"
    )
    return start(
        LIVE_SENTIMENT.name,
        with_running_counts(records),
        store,
        process_batch,
        trigger_interval,
    )


def track_comment_mentions(
    comments: DataFrame,
    store: Store,
    tagger: SymbolTagger,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `HOURLY_MENTIONS` from a stream of raw comments.

    Distinct counts are not additive, so `HOURLY_AUTHORS` stores the authors already counted in each hour.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_comments = txn.scratch.save(
            get_first_seen_records(batch_df).filter(is_valid_epoch("created_utc"))
        )
        mentions = txn.scratch.save(
            tagger.tag(valid_comments, ["body"])
            .groupBy("symbol", hour_start("created_utc"), "author")
            .agg(F.count("*").alias("num_comments"))
        )
        new_authors = txn.append_missing(
            HOURLY_AUTHORS, mentions.dropna().select(*HOURLY_AUTHORS.columns)
        )
        upsert_running_totals(
            txn,
            HOURLY_MENTIONS,
            mentions.groupBy(*HOURLY_MENTIONS.key).agg(
                F.sum("num_comments").alias("num_comments")
            ),
            new_authors.groupBy(*HOURLY_MENTIONS.key).agg(
                F.count("*").alias("unique_authors")
            ),
            num_comments=F.sum("num_comments"),
            unique_authors=F.zeroifnull(F.sum("unique_authors")),
        )

    records = comments.dropna(subset="id").select(
        "id", author_or_null(), "body", "created_utc", "retrieved_utc"
    )
    return start(
        HOURLY_MENTIONS.name,
        with_running_counts(records),
        store,
        process_batch,
        trigger_interval,
    )


def track_post_shares(
    posts: DataFrame,
    links: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_SHARES` from a duplicate-free stream of posts and a static table of links.

    The first batch stores the links partitioned by post ID range. Later batches read only the partitions they need.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if LINK_COUNTS.name not in txn.tables:
            txn.replace(
                LINK_COUNTS,
                links.dropna()
                .groupBy("id", "symbol")
                .agg(F.count("*").alias("num_posts")),
            )
        new_posts = txn.scratch.save(batch_df)
        posts_per_author = txn.scratch.save(
            txn.matching(LINK_COUNTS, new_posts.select("id"))
            .join(new_posts, "id")
            .groupBy(*DAILY_AUTHORS.key)
            .agg(F.sum("num_posts").alias("num_posts"))
        )
        new_authors = txn.append_missing(
            DAILY_AUTHORS, posts_per_author.dropna().select(*DAILY_AUTHORS.columns)
        )
        new_totals = new_posts.groupBy("created_date").agg(
            F.count("*").alias("total_num_posts")
        )
        grouped_totals = (
            txn.read(DAILY_TOTALS).unionByName(new_totals).groupBy("created_date")
        )
        totals = txn.replace(
            DAILY_TOTALS,
            grouped_totals.agg(F.sum("total_num_posts").alias("total_num_posts")),
        )

        # A new post changes its day's total, so every symbol's share for that day must be recomputed.
        def recompute_shares(existing_df: DataFrame) -> DataFrame:
            counts = (
                existing_df.unionByName(
                    posts_per_author.withColumn("unique_authors", F.lit(0)),
                    allowMissingColumns=True,
                )
                .unionByName(
                    new_authors.withColumn("unique_authors", F.lit(1)),
                    allowMissingColumns=True,
                )
                .groupBy(*SYMBOL_DAY_KEYS)
                .agg(
                    F.sum("num_posts").alias("num_posts"),
                    F.sum("unique_authors").alias("unique_authors"),
                )
            )
            return signals.with_post_share(counts, totals)

        txn.merge(LIVE_SHARES, new_totals, recompute_shares, on=["created_date"])

    dated_posts = posts.filter(F.isnotnull("created_at")).select(
        "id", "author", created_date()
    )
    return start(LIVE_SHARES.name, dated_posts, store, process_batch, trigger_interval)


def track_thread_activity(
    submissions: DataFrame,
    comments: DataFrame,
    store: Store,
    forum: str,
    within_seconds: float = SECONDS_PER_DAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `THREAD_ACTIVITY` from raw submission and comment streams, regardless of the lag between them."""
    posted_utc = F.when(
        is_in_forum(forum) & is_valid_epoch("created_utc"), F.col("created_utc")
    ).alias("posted_utc")
    records = submissions.select(
        F.lit(True).alias("is_post"), "id", "retrieved_utc", posted_utc
    ).unionByName(
        comments.withColumns(
            {"is_post": F.lit(False), "post_id": thread_post_id()}
        ).select(
            "is_post", "id", "retrieved_utc", "post_id", author_or_null(), "created_utc"
        ),
        allowMissingColumns=True,
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_records = txn.scratch.save(get_first_seen_records(batch_df, _RECORD_KEY))
        new_posts = txn.append(
            ARRIVED_POSTS,
            new_records.filter(F.col("is_post")).select(*ARRIVED_POSTS.columns),
        )
        new_comments = new_records.select(
            F.col("post_id").alias("id"), "author", "created_utc"
        ).dropna(subset=["id", "created_utc"])

        delay = F.col("created_utc") - F.col("posted_utc")
        early_comments = _match_comments_to_posts(txn, new_posts, new_comments).filter(
            (delay >= 0) & (delay < within_seconds)
        )
        new_authors = txn.append_missing(
            EARLY_AUTHORS, early_comments.select("id", "author").dropna().distinct()
        )
        upsert_running_totals(
            txn,
            THREAD_ACTIVITY,
            new_posts.dropna().select("id"),
            early_comments.groupBy("id").agg(
                F.count("*").alias("early_comments"),
                F.min(delay).alias("first_reply_seconds"),
            ),
            new_authors.groupBy("id").agg(F.count("*").alias("early_authors")),
            early_comments=F.zeroifnull(F.sum("early_comments")),
            early_authors=F.zeroifnull(F.sum("early_authors")),
            first_reply_seconds=F.min("first_reply_seconds"),
        )

    records_with_counts = with_running_counts(records.dropna(subset="id"), _RECORD_KEY)
    return start(
        THREAD_ACTIVITY.name,
        records_with_counts,
        store,
        process_batch,
        trigger_interval,
    )


def _match_comments_to_posts(
    txn: Transaction, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the new and buffered comments matched to a tracked post in this batch, with the post's `posted_utc`.

    New comments whose post has not arrived are buffered in `ORPHAN_COMMENTS`.
    """
    parent_posts = txn.matching(
        ARRIVED_POSTS, comments.select("id").distinct()
    ).withColumn("has_post", F.lit(True))
    resolved_orphans = (
        txn.matching(ORPHAN_COMMENTS, posts.select("id"))
        .join(posts, "id")
        .withColumn("has_post", F.lit(True))
    )
    joined_df = txn.scratch.save(
        comments.join(parent_posts.hint("rebalance"), "id", "left").unionByName(
            resolved_orphans
        )
    )
    new_orphans = joined_df.filter(F.isnull("has_post")).select(
        *ORPHAN_COMMENTS.columns
    )
    txn.merge(
        ORPHAN_COMMENTS,
        posts,
        lambda existing_df: existing_df.join(posts, "id", "left_anti").unionByName(
            new_orphans
        ),
        on=["id"],
    )
    return joined_df.dropna(subset="posted_utc")


def track_forward_means(
    bars: DataFrame,
    store: Store,
    window: int = settings.SHORT_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to `FINALIZED_MEANS` from a stream in which each symbol's bars arrive once, in date order."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        recent_bars = with_forward_means(
            batch_df.unionByName(txn.read(PENDING_BARS)), window
        )
        settled_on = F.lead("trade_date", required_lookahead(window)).over(
            symbol_history_window()
        )
        recent_bars = txn.scratch.save(recent_bars.withColumn("settled_on", settled_on))
        txn.append(
            FINALIZED_MEANS,
            recent_bars.filter(F.isnotnull("settled_on")).select(
                *FINALIZED_MEANS.columns
            ),
        )
        txn.replace(
            PENDING_BARS,
            recent_bars.filter(F.isnull("settled_on")).select(*PENDING_BARS.columns),
        )

    return start(FINALIZED_MEANS.name, bars, store, process_batch, trigger_interval)
