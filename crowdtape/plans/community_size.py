"""Query plans for the third study: attention and community size per symbol."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs.report import YEAR_PARTITION
from crowdtape.operators import community, signals
from crowdtape.schemas import COHORTS, COMMENTS, POST_LINKS, POSTS, PRICES
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder
from crowdtape.studies import community_size as study


def post_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's share of daily posts, joined to its price bar and forward means."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    shares = signals.daily_shares(posts, links)
    return study.join_prices(shares, prices)


def post_share_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's share of daily posts, joined to the forward means of every symbol in its cohort."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    shares = signals.daily_shares(posts, links)
    return study.build_pooled_shares(shares, prices, cohorts)


def post_share_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of post share and same-symbol forward means per basket and cohort."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    shares = signals.daily_shares(posts, links)
    return study.compute_share_correlation(shares, prices, cohorts)


def post_share_correlation_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of post share and forward means over all symbol pairs per basket and cohort."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    shares = signals.daily_shares(posts, links)
    return study.compute_pooled_share_correlation(shares, prices, cohorts)


def posters_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention with its post's author and labels, joined to the mentioned symbol's price bar."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    mentions = signals.mentions(posts, links)
    return study.join_prices(mentions, prices)


def daily_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct author counts per symbol and trading day, joined to the symbol's forward mean prices."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    author_counts = signals.count_daily_authors(signals.mentions(posts, links))
    return study.join_author_days_to_prices(author_counts, prices)


def cohort_author_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the daily distinct author counts per basket and cohort."""
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    return study.compute_cohort_totals(daily_unique_authors(spark, data_dir), cohorts)


def unique_authors_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of daily distinct authors and forward mean prices per basket and cohort."""
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    return study.compute_author_correlation(
        daily_unique_authors(spark, data_dir), cohorts
    )


def posters_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export chart data of daily distinct author counts for the studied symbols, partitioned by year."""
    tables = TableFolder(spark, data_dir)
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    series = study.chart_series(daily_unique_authors(spark, data_dir), cohorts)
    return Store.temporary(tables, partitioned=True).publish(
        "posters_series", series, YEAR_PARTITION
    )


def critical_mass_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by cohort and bucketed daily author count."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    author_counts = signals.count_daily_authors(signals.mentions(posts, links))
    return study.compute_returns_by_size(author_counts, prices, cohorts)


def community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time and cumulative distinct authors per symbol and day."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    mentions = signals.mentions(posts, links)
    return community.compute_community_growth(mentions)


def community_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time authors per symbol and month by origin, such as new to the forum or coming from another symbol."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    return community.migration(posts, links)


def approx_daily_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per symbol and day, shuffling sketches instead of author names."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    mentions = signals.mentions(posts, links)
    return community.estimate_daily_authors(mentions)


def approx_community_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's monthly and cumulative distinct post and comment authors from stored monthly sketches."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    sketches = community.build_monthly_sketches(posts, comments, links)
    return community.estimate_monthly_sizes(
        Store.temporary(tables).publish("community_sketches", sketches)
    )
