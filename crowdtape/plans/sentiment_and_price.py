"""Queries for the first study, which compares daily sentiment with prices and their forward rolling means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.jobs.report import correlate
from crowdtape.operators import signals
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import COHORTS, COMMENTS, POST_LINKS, POSTS, PRICES, STOCKS
from crowdtape.sources.tables import TableFolder
from crowdtape.studies import sentiment_and_price as study


def sentiment_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's daily title sentiment to that day's price bar and forward means."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.build_panel(label_sums, prices)


def sentiment_price_panel_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each basket's daily title sentiment to the price bars of all its symbols."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.build_pooled_panel(label_sums, prices, cohorts).drop("symbol_pos")


def next_session_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title sentiment per trading day, assigning weekend and holiday posts to the next session."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.next_session_panel(label_sums, prices)


def comment_sentiment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's daily comment sentiment, comment count and author count to its closing price."""
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    return study.build_comment_panel(comments, SymbolTagger(stocks), prices)


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of title sentiment, prices and forward means per symbol and period."""
    tables = TableFolder(spark, data_dir)
    return correlate(tables)


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of title sentiment, prices and forward means per symbol and period."""
    tables = TableFolder(spark, data_dir)
    return correlate(tables, method="spearman")


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kendall correlation matrix of title sentiment, prices and forward means per symbol and period."""
    tables = TableFolder(spark, data_dir)
    return correlate(tables, method="kendall")


def basket_correlation_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of each basket's title sentiment and its symbols' forward means."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compute_pooled_correlation(label_sums, prices, cohorts)


def correlation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each label column with the forward mean close at five horizons, per symbol."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.correlation_sweep(label_sums, prices)


def rolling_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day correlation of title sentiment and the forward mean close, per symbol and day."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.compute_rolling_correlation(label_sums, prices)


def granger_sentiment_to_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sentiment Granger-causes each price field, per symbol."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    granger_results = study.causality(label_sums, prices)
    return granger_results.filter(F.col("direction") == study.SENTIMENT_TO_PRICE).drop(
        "direction", "num_lags"
    )


def granger_price_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each price field Granger-causes sentiment, per symbol."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    granger_results = study.causality(label_sums, prices)
    return granger_results.filter(F.col("direction") == study.PRICE_TO_SENTIMENT).drop(
        "direction", "num_lags"
    )


def granger_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Granger tests in both directions between sentiment and each price field, per basket."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.run_pooled_granger_tests(label_sums, prices, cohorts)


def granger_lag_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Granger tests in both directions between sentiment and the close at lags 1 to 5, per symbol."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    granger_results = study.causality(
        label_sums, prices, metrics=["close"], lags=range(1, 6)
    )
    return granger_results.select(
        "symbol", "direction", "num_lags", "n", "status", "f_stat", "f_p"
    )


def significant_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the per-symbol Granger tests that remain significant after false discovery rate correction."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return study.control_false_discoveries(study.causality(label_sums, prices))
