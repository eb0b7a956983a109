"""Community analytics: author growth and migration, symbol rankings, influence and co-mention groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtape.functions.dates import Period, month_start
from crowdtape.operators.graphs import connected_components, page_rank, similar_sets
from crowdtape.operators.partitioning import (
    top_n_per_group,
    with_lookahead_columns,
    with_group_aggregates,
)
from crowdtape.operators.signals import SYMBOL_DAY_KEYS, filter_with_author_and_date
from crowdtape.scratch import Scratch, materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%; small communities are counted almost exactly.
SKETCH_PRECISION = 14


def compute_community_growth(mentions: DataFrame) -> DataFrame:
    """Count distinct, first-time and cumulative authors per symbol and day."""
    # Each set has at most one entry per calendar day, so it stays small even for a bot.
    author_days = (
        filter_with_author_and_date(mentions)
        .groupBy("symbol", "author")
        .agg(F.collect_set("created_date").alias("days"))
    )
    visits = author_days.select(
        "symbol", F.posexplode(F.sort_array("days")).alias("visit", "created_date")
    )
    daily_counts = visits.groupBy(*SYMBOL_DAY_KEYS).agg(
        F.count("*").alias("unique_authors"),
        F.count_if(F.col("visit") == 0).alias("new_authors"),
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("created_date")
    return daily_counts.withColumn(
        "total_authors", F.sum("new_authors").over(cumulative_window)
    )


def migration(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Count first-time authors per symbol and month by `origin` and, where applicable, `from_symbol`.

    An author joins a symbol with their first post that mentions it. The origin is "newcomer" if that is their first
    post overall, "forum" if none of their earlier posts mentions a symbol, and otherwise "symbol", attributed equally
    to the symbols of the latest post that does. `weight` sums these fractions. Posts are ordered by timestamp and then
    id, and those with a null author or timestamp are excluded.
    """
    order_cols = ["created_at", "id"]
    earliest_post = F.min(F.struct(*order_cols)).alias("post")
    valid_posts = posts.select("id", "author", "created_at").dropna()
    mentions = materialize(
        links.select("id", "symbol").dropna().distinct().join(valid_posts, "id")
    )
    first_mentions = (
        mentions.groupBy("author", "symbol")
        .agg(earliest_post)
        .select("symbol", "post.*")
    )
    first_posts = (
        valid_posts.groupBy("author")
        .agg(earliest_post)
        .select("post.id", F.lit(True).alias("is_debut"))
    )

    # Also partition by day to avoid skew from high-volume authors such as bots.
    transitions = with_lookahead_columns(
        mentions.groupBy("id", "author", "created_at").agg(
            (1 / F.count("*")).alias("part")
        ),
        ["author"],
        order_cols,
        lambda window: {"next_id": F.lead("id").over(window)},
        reach=1,
        piece=F.col("created_at").cast("date"),
    )
    sources = (
        transitions.join(mentions, "id")
        .select("next_id", "symbol", "part")
        .toDF("id", "from_symbol", "part")
        .dropna()
    )
    origin = (
        F.when(F.isnotnull("from_symbol"), "symbol")
        .when(F.col("is_debut"), "newcomer")
        .otherwise("forum")
    )
    return (
        first_mentions.join(first_posts, "id", "left")
        .join(sources, "id", "left")
        .groupBy("symbol", month_start(), origin.alias("origin"), "from_symbol")
        .agg(
            F.count("*").alias("num_authors"),
            F.sum(F.coalesce("part", F.lit(1.0))).alias("weight"),
        )
    )


def rank_top_symbols(
    mentions: DataFrame, stocks: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each day's top listed symbols by distinct posts, with their post count over the previous seven days."""
    prior_week_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("created_date"))
        .rangeBetween(-7, -1)
    )
    daily_counts = (
        mentions.dropna(subset="created_date")
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count_distinct("id").alias("num_posts"))
        .join(stocks, "symbol")
        .withColumn(
            "prior_week_posts",
            F.coalesce(F.sum("num_posts").over(prior_week_window), F.lit(0)),
        )
    )
    top_symbols = top_n_per_group(
        daily_counts,
        ["created_date"],
        [F.desc("num_posts"), "symbol"],
        limit,
        "day_rank",
    )
    return top_symbols.select(
        "created_date", "symbol", "name", "day_rank", "num_posts", "prior_week_posts"
    )


def estimate_daily_authors(mentions: DataFrame) -> DataFrame:
    """Count mentions with a non-null author and estimate the distinct authors, per symbol and day."""
    estimate = F.hll_sketch_estimate(_author_sketch()).alias("approx_authors")
    return (
        filter_with_author_and_date(mentions)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count("*").alias("num_posts"), estimate)
    )


def build_monthly_sketches(
    posts: DataFrame, comments: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a HyperLogLog `sketch` (at most 16 KB) of post and comment authors per symbol and month."""
    activity = posts.select("id", "author", month_start()).unionByName(
        comments.select(F.col("parent_id").alias("id"), "author", month_start())
    )
    # Pre-aggregate by thread so that the join doesn't duplicate a hot thread's comments for each of its symbols.
    thread_sketches = (
        activity.dropna()
        .groupBy("id", "month_start")
        .agg(_author_sketch().alias("sketch"))
    )
    symbol_sketches = thread_sketches.join(links.dropna().distinct(), "id")
    return symbol_sketches.groupBy("symbol", "month_start").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_monthly_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's monthly and cumulative distinct authors from the output of `build_monthly_sketches`."""
    # Window partitions stay small because each symbol has at most one sketch per month.
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("symbol").orderBy("month_start")
    )
    return sketches.select(
        "symbol",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("month_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_authors"),
    )


def estimate_period_size(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate each symbol's distinct authors over the months starting in `period`, from `build_monthly_sketches`."""
    period_sketches = sketches.filter(period.contains("month_start"))
    return period_sketches.groupBy("symbol").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")
    )


def influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each author's PageRank, treating each comment as an edge from the commenter to the post's author."""
    post_authors = posts.select(
        F.col("id").alias("parent_id"), F.col("author").alias("target")
    )
    edges = (
        comments.select("parent_id", F.col("author").alias("source"))
        .join(post_authors, "parent_id")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).toDF("author", "comments_received", "influence")


def find_co_mention_groups(
    links: DataFrame, stocks: DataFrame, min_shared: int = 2, one_in: int = 20
) -> DataFrame:
    """Group the listed symbols into connected components of the co-mention graph.

    Two symbols are adjacent if they share at least `min_shared` posts and the Jaccard similarity of their
    post sets is at least 1 / `one_in`.

    Symbols are equivalent (`twins`) if they have the same post count and the same set of multi-symbol posts.
    Equivalent symbols have the same neighbours, so the smallest represents its class in the similarity join. A few
    posts that list thousands of rarely mentioned symbols therefore produce one node instead of millions of pairs.
    """
    with Scratch(links.sparkSession) as scratch:
        mentions = scratch.save(
            links.dropna()
            .join(stocks, "symbol", "left_semi")
            .select("symbol", "id")
            .distinct()
        )
        is_shared = F.col("width") > 1
        # A 128-bit fingerprint identifies a set of posts without collecting it.
        hashes = [
            F.bit_xor(F.when(is_shared, F.xxhash64(F.lit(seed), "id")))
            for seed in range(2)
        ]
        profile = F.struct(
            F.count("*").alias("posts"), F.count_if(is_shared).alias("shared"), *hashes
        )
        profiles = (
            with_group_aggregates(mentions, "id", width=F.count("*"))
            .groupBy("symbol")
            .agg(profile.alias("profile"))
        )
        num_posts = F.col("profile.posts")
        num_shared = F.col("profile.shared")
        equivalence_classes = scratch.save(
            with_group_aggregates(
                profiles.filter(num_shared >= min_shared),
                "profile",
                node=F.min("symbol"),
                twins=F.count("*"),
            )
        )
        nodes = equivalence_classes.filter(F.col("symbol") == F.col("node")).select(
            "symbol", "twins"
        )
        edges = similar_sets(
            mentions.join(nodes, "symbol", "left_semi").toDF("owner", "item"),
            min_shared,
            one_in,
        )

        symmetric_edges = edges.union(edges.select("target", "source")).toDF(
            "node", "symbol"
        )
        neighbour_counts = (
            symmetric_edges.join(nodes, "symbol")
            .groupBy("node")
            .agg(F.sum("twins").alias("partners"))
        )
        is_class_connected = num_shared * one_in >= 2 * num_posts - num_shared
        intra_class_neighbours = F.when(
            is_class_connected, F.col("twins") - 1
        ).otherwise(0)
        symbol_groups = (
            stocks.join(equivalence_classes, "symbol", "left")
            .join(
                connected_components(edges).join(neighbour_counts, "node"),
                "node",
                "left",
            )
            .select(
                "symbol",
                F.coalesce(
                    "component", F.when(is_class_connected, F.col("node")), "symbol"
                ).alias("group_symbol"),
                (F.coalesce("partners", F.lit(0)) + intra_class_neighbours).alias(
                    "num_neighbours"
                ),
            )
        )
        with_sizes = with_group_aggregates(
            scratch.save(symbol_groups), "group_symbol", group_size=F.count("*")
        )
        return materialize(
            with_sizes.select("symbol", "group_symbol", "group_size", "num_neighbours")
        )


def _author_sketch() -> Column:
    # Hash first, because sketches skip empty strings and an empty name is a valid author.
    return F.hll_sketch_agg(F.xxhash64("author"), SKETCH_PRECISION)
