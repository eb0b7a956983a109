"""Analyses of whether forum sentiment about a stock predicts its future price.

The analyses take `label_sums`, the daily aggregates from `signals.daily_label_sums`. The "pooled" variants
treat a basket of symbols as one time series: one score per day, joined to the price bar of each symbol.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.dates import Period, created_date
from crowdtape.functions.statistics import pearson
from crowdtape.functions.text import is_complete, label_score
from crowdtape.operators.correlation import correlation_matrix
from crowdtape.operators.partitioning import with_global_row_number
from crowdtape.operators.prices import (
    ROLLING_FIELDS,
    asof_join_next_bar,
    join_same_day_bars,
    join_pooled_bars,
    forward_mean,
    symbol_history_window,
    with_forward_close,
    with_forward_means,
    with_pooled_forward_means,
)
from crowdtape.operators.signals import (
    SYMBOL_DAY_KEYS,
    daily_basket_scores,
    daily_scores,
    daily_scores_long,
    pooled_score,
)
from crowdtape.operators.significance import STATISTICS, granger_tests
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import COMMENT_LABEL_COLUMNS, COMMENT_TEXT_COLUMNS, PRICE_FIELDS
from crowdtape.scratch import materialize
from crowdtape.session import get_shuffle_partitions

PANEL_VARIABLES = ("score", *PRICE_FIELDS, *ROLLING_FIELDS)
SENTIMENT_TO_PRICE = "sentiment_to_price"
PRICE_TO_SENTIMENT = "price_to_sentiment"


def build_panel(
    label_sums: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    period: Period | None = settings.PANEL_PERIOD,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Join each symbol's daily scores to its price bars and forward means, which may extend past the period."""
    scores = daily_scores(label_sums, label_column)
    if period:
        scores = scores.filter(period.contains("created_date"))
    return join_same_day_bars(scores, with_forward_means(prices, window))


def build_pooled_panel(
    label_sums: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    period: Period = settings.PANEL_PERIOD,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Join each basket's daily scores to the price bar of every symbol in the basket that traded that day."""
    scores = daily_basket_scores(
        label_sums.filter(period.contains("created_date")), cohorts, label_column
    )
    joined = join_pooled_bars(
        scores, with_pooled_forward_means(prices, cohorts, window), ["basket_id"]
    )
    return joined.select(
        "basket_id", "created_date", "symbol_pos", "price_symbol", *PANEL_VARIABLES
    )


def next_session_panel(
    label_sums: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    window: int = settings.SHORT_WINDOW,
    max_wait_days: int = 7,
) -> DataFrame:
    """Build a panel by trading day, assigning weekend and holiday posts to the next trading session."""
    carried_posts = F.when(
        F.col("created_date") < F.col("trade_date"), F.col("num_scored")
    ).otherwise(0)
    return (
        asof_join_next_bar(
            label_sums, with_forward_close(prices, window), max_wait_days
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.sum("num_scored").alias("num_posts"),
            F.sum(carried_posts).alias("carried_posts"),
            pooled_score(label_column),
            F.max("close").alias("close"),
            F.max("rolling_close").alias("rolling_close"),
        )
    )


def build_comment_panel(
    comments: DataFrame,
    tagger: SymbolTagger,
    prices: DataFrame,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Aggregate daily sentiment and activity from complete comments mentioning each symbol, and join its close."""
    daily_stats = (
        tagger.tag(
            comments.filter(is_complete(COMMENT_LABEL_COLUMNS)), COMMENT_TEXT_COLUMNS
        )
        .groupBy("symbol", created_date())
        .agg(
            F.count("*").alias("num_comments"),
            F.count_distinct("author").alias("unique_authors"),
            F.avg(label_score("roberta_score_body")).alias("score"),
        )
    )
    return join_same_day_bars(daily_stats, with_forward_close(prices, window))


def correlation(
    label_sums: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    periods: Sequence[Period] = settings.CORRELATION_PERIODS,
    window: int = settings.SHORT_WINDOW,
    method: str = "pearson",
) -> DataFrame:
    """Compute the correlation matrix of each symbol's panel per period, keyed by `period_start`."""
    overall_period = Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )
    period_starts = [
        F.when(period.contains("created_date"), period.start) for period in periods
    ]
    panel = (
        build_panel(label_sums, prices, label_column, overall_period, window)
        .withColumn("period_start", F.explode(F.array(*period_starts)))
        .dropna(subset="period_start")
    )
    series_keys = ["symbol", "period_start"]
    # Volumes can be huge relative to their spread. Subtract the series minimum to avoid losing precision.
    min_volumes = {
        name: F.min(name).over(Window.partitionBy(*series_keys))
        for name in ("volume", "rolling_volume")
    }
    by_series = panel.repartition(
        get_shuffle_partitions(panel.sparkSession), *series_keys
    )
    rebased = by_series.withColumns(
        {name: F.col(name) - minimum for name, minimum in min_volumes.items()}
    )
    return correlation_matrix(rebased, series_keys, PANEL_VARIABLES, method)


def compute_pooled_correlation(
    label_sums: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    period: Period = settings.PANEL_PERIOD,
    window: int = settings.SHORT_WINDOW,
    method: str = "pearson",
    variables: Sequence[str] = ("score", *ROLLING_FIELDS),
) -> DataFrame:
    """Compute the correlation matrix of each basket's pooled panel."""
    panel = build_pooled_panel(
        label_sums, prices, cohorts, label_column, period, window
    )
    by_symbol = panel.repartition(
        get_shuffle_partitions(panel.sparkSession), "basket_id", "price_symbol"
    )
    return correlation_matrix(by_symbol, ["basket_id"], variables, method, daily=False)


def correlation_sweep(
    label_sums: DataFrame, prices: DataFrame, windows: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Correlate every label column with the forward mean close for every window size, per symbol."""
    horizons = [
        F.struct(
            F.lit(window).alias("w"),
            forward_mean("close", window, symbol_history_window()).alias("later_close"),
        )
        for window in windows
    ]
    null_horizons = [
        F.struct(F.lit(window).alias("w"), F.lit(None).alias("later_close"))
        for window in windows
    ]
    bars = prices.select("symbol", "trade_date", F.array(*horizons).alias("horizons"))
    return (
        join_same_day_bars(daily_scores_long(label_sums), bars)
        .repartition(get_shuffle_partitions(prices.sparkSession), "symbol")
        .select(
            "symbol",
            "score_column",
            "score",
            F.inline(F.coalesce("horizons", F.array(*null_horizons))),
        )
        .groupBy("symbol", "score_column", "w")
        .agg(*pearson("score", "later_close"))
    )


def compute_rolling_correlation(
    label_sums: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    window: int = settings.SHORT_WINDOW,
    span_days: int = 90,
) -> DataFrame:
    """Correlate the score with the forward mean close over a trailing window of `span_days` days."""
    panel = build_panel(label_sums, prices, label_column, None, window).filter(
        F.col("rolling_close").isNotNull()
    )
    trailing_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("created_date"))
        .rangeBetween(1 - span_days, 0)
    )
    by_symbol = panel.repartition(get_shuffle_partitions(panel.sparkSession), "symbol")
    return by_symbol.select(
        *SYMBOL_DAY_KEYS, *pearson("score", "rolling_close", over=trailing_window)
    )


def causality(
    label_sums: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TEXT_LABEL,
    period: Period = settings.CAUSALITY_PERIOD,
    window: int = settings.LONG_WINDOW,
    metrics: Sequence[str] = PRICE_FIELDS,
    lags: Sequence[int] = (settings.CAUSALITY_LAG,),
) -> DataFrame:
    """Run Granger causality tests between each symbol's score and price fields, skipping panel rows with nulls."""
    panel = _drop_incomplete_rows(
        build_panel(label_sums, prices, label_column, period, window)
    )
    tests = granger_tests(panel, ["symbol"], ["created_date"], "score", metrics, lags)
    return tests.select(
        "symbol", _causal_direction(), "metric", "num_lags", "n", "status", *STATISTICS
    )


def run_pooled_granger_tests(
    label_sums: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    label_column: str = settings.TEXT_LABEL,
    period: Period = settings.CAUSALITY_PERIOD,
    window: int = settings.LONG_WINDOW,
    lag: int = settings.CAUSALITY_LAG,
) -> DataFrame:
    """Run Granger tests on each basket's pooled panel, where a lagged row is often another symbol on the same day."""
    panel = materialize(
        _drop_incomplete_rows(
            build_pooled_panel(
                label_sums, prices, cohorts, label_column, period, window
            )
        )
    )
    order_columns = ["created_date", "symbol_pos", "price_symbol"]
    month = F.trunc("created_date", "month")
    tests = granger_tests(
        panel, ["basket_id"], order_columns, "score", PRICE_FIELDS, [lag], piece=month
    )
    return tests.select(
        "basket_id", _causal_direction(), "metric", "n", "status", *STATISTICS
    )


def control_false_discoveries(
    tests: DataFrame, rate: float = 0.05, stretch: int = 100_000
) -> DataFrame:
    """Return the `causality` tests with status "ok", each with its Benjamini-Hochberg `q_value`.

    Among thousands of tests, many have a small p-value by chance. For those marked `significant`, the false
    discovery rate is at most `rate` in each direction. Each family of tests is ranked with a distributed sort,
    and its cumulative minimum is computed first within buckets of `stretch` tests and then across buckets.
    """
    valid_tests = tests.filter(F.col("status") == "ok").select(
        "symbol", "direction", "metric", "f_p"
    )
    ranked = with_global_row_number(
        materialize(valid_tests), ["direction", "f_p", "symbol", "metric"], "number"
    )
    # One row per direction, so only two rows to broadcast.
    family_stats = ranked.groupBy("direction").agg(
        F.count("*").alias("num_tests"), F.min("number").alias("first")
    )
    p_values = (
        ranked.groupBy("direction", "f_p")
        .agg(F.max("number").alias("last"))
        .join(F.broadcast(family_stats), "direction")
        .withColumn(
            "adjusted",
            F.col("num_tests") * F.col("f_p") / (F.col("last") - F.col("first") + 1),
        )
        .withColumn("stretch", F.floor(F.col("last") / stretch))
    )
    buckets_desc = Window.partitionBy("direction").orderBy(F.desc("stretch"))
    later_buckets = buckets_desc.rowsBetween(Window.unboundedPreceding, -1)
    within_bucket = Window.partitionBy("direction", "stretch").orderBy(F.desc("f_p"))
    bucket_mins = p_values.groupBy("direction", "stretch").agg(
        F.min("adjusted").alias("least")
    )
    q_values = (
        p_values.join(
            bucket_mins.withColumn("least", F.min("least").over(later_buckets)),
            ["direction", "stretch"],
        )
        .withColumn(
            "q_value",
            F.greatest("f_p", F.least("least", F.min("adjusted").over(within_bucket))),
        )
        .withColumn("significant", F.col("q_value") <= rate)
    )
    return ranked.join(q_values.hint("rebalance"), ["direction", "f_p"]).select(
        *valid_tests.columns, "num_tests", "q_value", "significant"
    )


def _drop_incomplete_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(reduce(and_, map(F.isnotnull, PANEL_VARIABLES)))


def _causal_direction() -> Column:
    return (
        F.when(F.col("signal_is_cause"), SENTIMENT_TO_PRICE)
        .otherwise(PRICE_TO_SENTIMENT)
        .alias("direction")
    )
