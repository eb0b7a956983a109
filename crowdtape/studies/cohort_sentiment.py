"""Comparison of forum sentiment between stocks with successful and unsuccessful squeezes.

The studies take `label_sums`, the daily output of `signals.daily_label_sums`. All scored days are weighted
equally, regardless of post count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.statistics import snap_to_zero
from crowdtape.operators.signals import SYMBOL_DAY_KEYS, daily_scores, daily_scores_long
from crowdtape.operators.significance import rank_sum_test, t_test
from crowdtape.schemas import POST_LABEL_COLUMNS

SUCCESSFUL = "successful"
UNSUCCESSFUL = "unsuccessful"


def compute_yearly_means(
    label_sums: DataFrame, years: Sequence[int] = settings.REPORT_YEARS
) -> DataFrame:
    """Compute the mean daily score per year, symbol and label column."""
    return (
        daily_scores_long(label_sums.filter(F.year("created_date").isin(*years)))
        .groupBy(F.year("created_date").alias("year"), "symbol", "score_column")
        .agg(
            F.count("*").alias("num_days"),
            snap_to_zero(F.avg("score")).alias("mean_score"),
        )
    )


def compare_means(label_sums: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Run a t-test per basket of successful against unsuccessful symbols, pooling all days and label columns."""
    return t_test(
        _join_cohort_scores(label_sums, cohorts),
        ["basket_id"],
        "score",
        _sample_index(),
    )


def compare_ranks(label_sums: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Like `compare_means`, but use a rank-sum test, which does not assume normally distributed scores."""
    return rank_sum_test(
        _join_cohort_scores(label_sums, cohorts),
        ["basket_id"],
        "score",
        _sample_index(),
    )


def compare_means_before_peak(
    label_sums: DataFrame, prices: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Run a t-test per basket and label column, including successful symbols only before their highest close."""
    peaks = (
        prices.dropna(subset="close")
        .groupBy("symbol")
        .agg(
            F.min_by("trade_date", F.struct(-F.col("close"), "trade_date")).alias(
                "peak_date"
            )
        )
    )
    members = cohorts.join(peaks, "symbol", "left").withColumn(
        "score_column", F.explode(F.lit(list(POST_LABEL_COLUMNS)))
    )
    scores = members.join(
        daily_scores_long(label_sums), ["symbol", "score_column"], "left"
    )
    is_included = (F.col("cohort") == UNSUCCESSFUL) | (
        F.col("created_date") < F.col("peak_date")
    )
    return t_test(
        scores,
        ["basket_id", "score_column"],
        "score",
        F.when(is_included, _sample_index()),
    )


def run_peak_event_study(
    label_sums: DataFrame,
    daily_authors: DataFrame,
    prices: DataFrame,
    cohorts: DataFrame,
    label_column: str = settings.TITLE_LABEL,
) -> DataFrame:
    """Compute each cohort's mean score, author count and price at every `bar_offset` from its symbols' peaks.

    Only bars with a positive close are used. A symbol's peak is its highest close, with ties broken by earliest date,
    and prices are normalized by that close. `daily_authors` is the output of `signals.count_daily_authors`. Days
    missing from it count as zero authors, whereas days without a score are excluded from the mean score.
    """
    # Partition size is bounded by the number of calendar days.
    symbol_window = Window.partitionBy("symbol")
    bars = (
        prices.filter(F.col("close") > 0)
        .join(cohorts, "symbol")
        .select("cohort", "symbol", F.col("trade_date").alias("created_date"), "close")
        .withColumn(
            "later_bars",
            F.row_number().over(symbol_window.orderBy(F.desc("created_date"))),
        )
        .withColumn("peak", F.max(F.struct("close", "later_bars")).over(symbol_window))
    )
    return (
        bars.join(daily_scores(label_sums, label_column), SYMBOL_DAY_KEYS, "left")
        .join(daily_authors, SYMBOL_DAY_KEYS, "left")
        .groupBy(
            "cohort",
            (F.col("peak.later_bars") - F.col("later_bars")).alias("bar_offset"),
        )
        .agg(
            F.count("*").alias("num_symbols"),
            F.count("score").alias("num_scored"),
            snap_to_zero(F.avg("score")).alias("mean_score"),
            F.avg(F.zeroifnull("unique_authors")).alias("mean_posters"),
            snap_to_zero(F.avg(F.col("close") / F.col("peak.close"))).alias(
                "mean_close_ratio"
            ),
        )
    )


def build_chart_series(
    label_sums: DataFrame, cohorts: DataFrame, label_column: str = settings.TITLE_LABEL
) -> DataFrame:
    """Build the sentiment chart series for each symbol in `cohorts`."""
    scores = daily_scores(label_sums, label_column).join(cohorts, "symbol", "left_semi")
    return scores.select(
        *SYMBOL_DAY_KEYS,
        F.col("created_date").cast("string").alias("date_label"),
        F.row_number()
        .over(Window.partitionBy("symbol").orderBy("created_date"))
        .alias("point_no"),
        "score",
    )


def _join_cohort_scores(label_sums: DataFrame, cohorts: DataFrame) -> DataFrame:
    return cohorts.join(daily_scores_long(label_sums), "symbol", "left")


def _sample_index() -> Column:
    return F.when(F.col("cohort") == SUCCESSFUL, 1).when(
        F.col("cohort") == UNSUCCESSFUL, 2
    )
