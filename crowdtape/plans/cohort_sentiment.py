"""Queries for the second study, which compares sentiment between successful and unsuccessful symbols."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs.report import export_sentiment_series
from crowdtape.operators import signals
from crowdtape.schemas import COHORTS, POST_LINKS, POSTS, PRICES
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder
from crowdtape.studies import cohort_sentiment as study


def period_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily score per symbol, report year and label column."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compute_yearly_means(label_sums)


def cohort_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the daily scores of the two cohorts in each basket."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compare_means(label_sums, cohorts)


def cohort_ranksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank-sum test on the daily scores of the two cohorts in each basket."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compare_ranks(label_sums, cohorts)


def pre_squeeze_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test per basket and label column, restricting successful symbols to days before their price peak."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compare_means_before_peak(label_sums, prices, cohorts)


def squeeze_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's mean title sentiment, author count and price ratio by bar offset from the price peak."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.run_peak_event_study(
        label_sums,
        signals.count_daily_authors(signals.mentions(posts, links)),
        prices,
        cohorts,
    )


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return daily title sentiment chart data for the symbols in the study."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return export_sentiment_series(Store.temporary(tables), label_sums, cohorts)
