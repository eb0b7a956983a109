"""Analysis of whether a stock needs a critical mass of attention to succeed.

Attention is measured as a symbol's share of the day's posts (`signals.daily_shares`) and as its number
of distinct authors (`signals.count_daily_authors`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.operators.correlation import (
    correlation_matrix,
    weighted_correlation_matrix,
)
from crowdtape.operators.partitioning import exact_median
from crowdtape.operators.prices import (
    ROLLING_FIELDS,
    ROLLING_PRICES,
    join_same_day_bars,
    join_pooled_bars,
    with_forward_means,
    with_forward_return,
    with_pooled_forward_means,
)
from crowdtape.operators.signals import SYMBOL_DAY_KEYS
from crowdtape.scratch import materialize
from crowdtape.session import get_shuffle_partitions

BASKET_COHORT_KEYS = ["basket_id", "cohort"]
SHARE_VARIABLES = ("post_percentage", *ROLLING_FIELDS)


def join_prices(
    df: DataFrame, prices: DataFrame, window: int = settings.SHORT_WINDOW
) -> DataFrame:
    """Join daily shares or individual mentions to their symbol's same-day bar and its forward means."""
    return join_same_day_bars(df, with_forward_means(prices, window))


def compute_share_correlation(
    shares: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Correlate symbols' post shares with their own forward means, per basket and cohort."""
    joined_df = join_prices(shares.join(cohorts, "symbol"), prices, window)
    repartitioned_df = joined_df.repartition(
        get_shuffle_partitions(joined_df.sparkSession), "symbol"
    )
    return correlation_matrix(repartitioned_df, BASKET_COHORT_KEYS, SHARE_VARIABLES)


def build_pooled_shares(
    shares: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Join each symbol's daily share to the pooled forward means of every symbol in its basket and cohort."""
    cohort_shares = shares.join(
        cohorts.select("symbol", *BASKET_COHORT_KEYS), "symbol"
    ).withColumnRenamed("symbol", "post_symbol")
    bars = with_pooled_forward_means(prices, cohorts, window, BASKET_COHORT_KEYS)
    joined_df = join_pooled_bars(cohort_shares, bars, BASKET_COHORT_KEYS)
    return joined_df.select(
        *BASKET_COHORT_KEYS,
        "post_symbol",
        "created_date",
        "price_symbol",
        *SHARE_VARIABLES
    )


def compute_pooled_share_correlation(
    shares: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Compute the correlation matrix of `build_pooled_shares` per basket and cohort without enumerating symbol pairs.

    The correlation depends only on the count, mean and variance of each day's shares. Replacing them with two
    points, one standard deviation on either side of the mean and each with half the weight, preserves all three.
    """
    share_column = "post_percentage"
    daily_stats = (
        shares.join(cohorts, "symbol")
        .groupBy(*BASKET_COHORT_KEYS, "created_date")
        .agg(
            (F.count("*") / 2).alias("weight"),
            F.avg(share_column).alias("mean"),
            F.stddev_pop(share_column).alias("deviation"),
        )
    )
    bars = with_pooled_forward_means(prices, cohorts, window, BASKET_COHORT_KEYS)
    mean, stddev = F.col("mean"), F.col("deviation")
    weighted_points = (
        join_pooled_bars(daily_stats, bars, BASKET_COHORT_KEYS)
        .repartition(
            get_shuffle_partitions(daily_stats.sparkSession),
            *BASKET_COHORT_KEYS,
            "price_symbol"
        )
        .withColumn(share_column, F.explode(F.array(mean - stddev, mean + stddev)))
    )
    return weighted_correlation_matrix(
        weighted_points, BASKET_COHORT_KEYS, SHARE_VARIABLES, "weight"
    )


def join_author_days_to_prices(
    daily_authors: DataFrame, prices: DataFrame, window: int = settings.SHORT_WINDOW
) -> DataFrame:
    """Join daily distinct author counts to the trading days that have all four forward mean prices."""
    bars = (
        with_forward_means(prices, window)
        .select("symbol", "trade_date", *ROLLING_PRICES)
        .dropna()
    )
    return join_same_day_bars(daily_authors, bars, "inner")


def compute_cohort_totals(author_days: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count the rows of `join_author_days_to_prices` and sum their author counts, per basket and cohort."""
    return (
        cohorts.join(author_days, "symbol", "left")
        .groupBy(*BASKET_COHORT_KEYS)
        .agg(
            F.count("created_date").alias("symbol_days"),
            F.coalesce(F.sum("unique_authors"), F.lit(0)).alias("author_days"),
        )
    )


def compute_author_correlation(author_days: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute the correlation matrix of `join_author_days_to_prices` output, per basket and cohort."""
    joined_df = author_days.join(cohorts, "symbol").repartition(
        get_shuffle_partitions(cohorts.sparkSession), "symbol"
    )
    return correlation_matrix(
        joined_df, BASKET_COHORT_KEYS, ("unique_authors", *ROLLING_PRICES)
    )


def chart_series(
    author_days: DataFrame,
    cohorts: DataFrame,
    years: Sequence[int] = settings.REPORT_YEARS,
) -> DataFrame:
    """Build a chart series per year for each symbol in `cohorts` from `join_author_days_to_prices` output."""
    symbol_year_window = Window.partitionBy("symbol", "year").orderBy("created_date")
    return (
        author_days.join(cohorts, "symbol", "left_semi")
        .withColumn("year", F.year("created_date"))
        .filter(F.col("year").isin(*years))
        .select(
            *SYMBOL_DAY_KEYS,
            "year",
            F.row_number().over(symbol_year_window).alias("point_no"),
            "unique_authors"
        )
    )


def compute_returns_by_size(
    daily_authors: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Compute the mean and median forward return per cohort and community size, bucketed by powers of two."""
    size_floor = (
        F.pow(2, F.length(F.bin("unique_authors")) - 1).cast("long").alias("size_floor")
    )
    joined_df = join_same_day_bars(
        daily_authors.join(cohorts, "symbol"),
        with_forward_return(prices, window),
        "inner",
    )
    bucketed_returns = materialize(
        joined_df.select("cohort", size_floor, "forward_return", *SYMBOL_DAY_KEYS)
    )
    group_keys = ["cohort", "size_floor"]
    summary = bucketed_returns.groupBy(*group_keys).agg(
        F.count("*").alias("symbol_days"),
        F.count_distinct("symbol").alias("num_symbols"),
        F.avg("forward_return").alias("mean_return"),
    )
    medians = exact_median(
        bucketed_returns, group_keys, "forward_return", tie_breakers=SYMBOL_DAY_KEYS
    )
    return summary.join(
        medians.withColumnRenamed("median", "median_return"), group_keys
    )
