"""Aggregate posts and their symbol links into daily signals: sentiment, attention and community size per symbol.

This is the main data reduction step. Every aggregation here runs map-side before its shuffle, so even
a symbol with a third of all posts does not cause skew, and downstream stages process at most one row
per symbol and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.dates import created_date
from crowdtape.functions.text import is_complete, is_valid, label_score
from crowdtape.schemas import POST_LABEL_COLUMNS, get_label_columns

SYMBOL_DAY_KEYS = ["symbol", "created_date"]


def matches_symbols(symbols: Sequence[str] | None) -> Column:
    """Return whether a row's symbol is in `symbols`, or is non-null if `symbols` is None."""
    return (
        F.col("symbol").isNotNull()
        if symbols is None
        else F.col("symbol").isin(list(symbols))
    )


def mentions(
    posts: DataFrame, links: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per link to a stored post, including duplicates, optionally filtered to `symbols`."""
    post_attributes = posts.select(
        "id", "author", "created_at", created_date(), *POST_LABEL_COLUMNS
    )
    return links.filter(matches_symbols(symbols)).join(post_attributes, "id")


def encode_mentions(
    posts: DataFrame,
    links: DataFrame,
    symbols: Sequence[str] | None = None,
    required_labels: Sequence[str] = POST_LABEL_COLUMNS,
) -> DataFrame:
    """Return the mentions from complete posts, with labels encoded as scores from -1 to 1.

    A complete post has an author, a timestamp and all `required_labels`. Other label columns are dropped.
    """
    complete_posts = posts.filter(is_complete(required_labels))
    encoded_posts = complete_posts.withColumns(
        {name: label_score(name) for name in required_labels}
    )
    return mentions(encoded_posts, links, symbols).select(
        "id", "symbol", "author", "created_date", *required_labels
    )


def daily_label_sums(encoded_df: DataFrame) -> DataFrame:
    """Count mentions (`num_scored`) and sum each label column's scores per symbol and day.

    Sums roll up exactly across symbols and days, so all mean scores are derived from this table.
    """
    sums = [
        F.sum(name).alias(name)
        for name in POST_LABEL_COLUMNS
        if name in encoded_df.columns
    ]
    return encoded_df.groupBy(*SYMBOL_DAY_KEYS).agg(
        F.count("*").alias("num_scored"), *sums
    )


def pooled_score(label_column: str) -> Column:
    """Aggregate rows of `daily_label_sums` into a mean `score` that weights every mention equally."""
    return (F.sum(label_column) / F.sum("num_scored")).alias("score")


def daily_scores(label_sums: DataFrame, label_column: str) -> DataFrame:
    """Compute the mean `score` of one label column per symbol and day."""
    return label_sums.select(
        *SYMBOL_DAY_KEYS, (F.col(label_column) / F.col("num_scored")).alias("score")
    )


def daily_basket_scores(
    label_sums: DataFrame, cohorts: DataFrame, label_column: str
) -> DataFrame:
    """Compute the mean `score` of one label column per basket and day. A post counts once per basket symbol it mentions."""
    return (
        label_sums.join(cohorts, "symbol")
        .groupBy("basket_id", "created_date")
        .agg(pooled_score(label_column))
    )


def daily_scores_long(label_sums: DataFrame) -> DataFrame:
    """Compute the mean `score` of every label column per symbol and day, in long format keyed by `score_column`."""
    means = [
        (F.col(name) / F.col("num_scored")).alias(name)
        for name in POST_LABEL_COLUMNS
        if name in label_sums.columns
    ]
    return label_sums.select(*SYMBOL_DAY_KEYS, *means).unpivot(
        SYMBOL_DAY_KEYS, None, "score_column", "score"
    )


def daily_label_counts(mentions_df: DataFrame) -> DataFrame:
    """Count mentions per symbol, day, label column and label."""
    labels_df = mentions_df.dropna(subset="created_date").unpivot(
        SYMBOL_DAY_KEYS, POST_LABEL_COLUMNS, "score_column", "label"
    )
    grouped = labels_df.dropna(subset="label").groupBy(
        *SYMBOL_DAY_KEYS, "score_column", "label"
    )
    return grouped.agg(F.count("*").alias("num_posts"))


def count_daily_posts(posts: DataFrame) -> DataFrame:
    """Count all posts per day. Posts without a timestamp are grouped under a null date."""
    return posts.groupBy(created_date()).agg(F.count("*").alias("total_num_posts"))


def count_daily_mentions(mentions_df: DataFrame) -> DataFrame:
    """Count mentions per symbol and day."""
    return (
        mentions_df.dropna(subset="created_date")
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count("*").alias("num_posts"))
    )


def count_daily_basket_mentions(
    mentions_df: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Count mentions and distinct posts per basket and day."""
    basket_mentions = mentions_df.dropna(subset="created_date").join(cohorts, "symbol")
    return basket_mentions.groupBy("basket_id", "created_date").agg(
        F.count("*").alias("num_posts"), F.count_distinct("id").alias("distinct_posts")
    )


def with_post_share(counts: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add the day's `total_num_posts`, and `post_percentage`, which is `num_posts` as a fraction of that total."""
    # The totals are safe to broadcast: they have one row per calendar day regardless of post volume.
    joined_df = counts.join(F.broadcast(daily_totals), "created_date")
    share = (F.col("num_posts") / F.col("total_num_posts")).alias("post_percentage")
    return joined_df.select(*counts.columns, "total_num_posts", share)


def daily_shares(
    posts: DataFrame, links: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return each symbol's daily mentions, both as a count and as a share of all posts that day."""
    return with_post_share(
        count_daily_mentions(mentions(posts, links, symbols)), count_daily_posts(posts)
    )


def filter_with_author_and_date(mentions_df: DataFrame) -> DataFrame:
    """Keep mentions with a non-null author and date, regardless of their labels."""
    return mentions_df.filter(F.isnotnull("author") & F.isnotnull("created_date"))


def count_daily_authors(mentions_df: DataFrame) -> DataFrame:
    """Compute the exact distinct author count per symbol and day. The shuffle key includes the author."""
    return (
        filter_with_author_and_date(mentions_df)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count_distinct("author").alias("unique_authors"))
    )


def summarize_incomplete_mentions(
    mentions_df: DataFrame, label_column: str
) -> DataFrame:
    """Per symbol, count the mentions the studies drop by first failed check, with mean scores before and after filtering."""
    status = (
        F.when(F.col("created_at").isNull(), "no_time")
        .when(F.col("author").isNull(), "no_author")
        .when(is_valid(*POST_LABEL_COLUMNS), "kept")
        .when(is_valid(*get_label_columns("title")), "no_text_label")
        .otherwise("no_title_label")
    )
    statuses = ("no_time", "no_author", "no_title_label", "no_text_label", "kept")
    return (
        mentions_df.select(
            "symbol", status.alias("fate"), label_score(label_column).alias("score")
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("mentions"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in statuses),
            F.avg(F.when(F.col("fate") == "kept", F.col("score"))).alias("kept_score"),
            F.avg("score").alias("all_score"),
        )
    )
