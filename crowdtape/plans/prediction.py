"""Query plans for predicting returns and squeeze success from sentiment and attention, and for backtesting a strategy."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs.training import save_forecast
from crowdtape.operators import signals
from crowdtape.schemas import COHORTS, POST_LINKS, POSTS, PRICES, STOCKS
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder
from crowdtape.studies import backtest
from crowdtape.studies import prediction as study


def forward_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol linear regression of forward return on sentiment and post share."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    return study.fit_return_regression(study.build_daily_features(posts, links, prices))


def price_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression across all symbols and return out-of-sample probabilities of a price increase."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    forecast = study.price_direction(study.build_daily_features(posts, links, prices))
    return save_forecast(Store.temporary(tables), "price_direction", forecast)


def cohort_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's probability of a successful squeeze from its peak daily author count."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    author_counts = signals.count_daily_authors(signals.mentions(posts, links))
    forecast = study.squeeze_success(author_counts, stocks, cohorts)
    return save_forecast(Store.temporary(tables), "squeeze_success", forecast)


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily returns of buying symbols with positive prior title sentiment against buying all symbols."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    links = spark.read.schema(POST_LINKS.schema).parquet(
        f"{data_dir}/posts_stocks_xref.parquet"
    )
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    return backtest.backtest_portfolio(backtest.compute_bar_signals(label_sums, prices))
