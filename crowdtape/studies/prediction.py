"""Models that predict returns, price direction and squeeze success from sentiment and attention."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.statistics import TIE_DECIMALS
from crowdtape.functions.text import is_complete, label_score
from crowdtape.operators.prices import join_same_day_bars, with_forward_return
from crowdtape.operators.regression import (
    LogisticModel,
    fit_logistic,
    fit_least_squares,
)
from crowdtape.operators.signals import (
    SYMBOL_DAY_KEYS,
    count_daily_posts,
    mentions,
    with_post_share,
)
from crowdtape.schemas import POST_LABEL_COLUMNS
from crowdtape.scratch import materialize
from crowdtape.studies.cohort_sentiment import SUCCESSFUL

FEATURES = ("score", "share")


@dataclass(frozen=True)
class Forecast:
    """A fitted model, its predictions, and a single-row summary report."""

    model: LogisticModel
    predictions: DataFrame
    report: DataFrame


def build_daily_features(
    posts: DataFrame,
    links: DataFrame,
    prices: DataFrame,
    label_column: str = settings.TITLE_LABEL,
    window: int = settings.SHORT_WINDOW,
) -> DataFrame:
    """Build the `score` and post `share` features for each symbol's scored days that have a `forward_return`.

    The share counts all mentions and the score only fully labelled ones, so both are computed from a single join.
    """
    mean_score = F.avg(
        F.when(is_complete(POST_LABEL_COLUMNS), label_score(label_column))
    )
    daily_stats = (
        mentions(posts, links)
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(F.count("*").alias("num_posts"), mean_score.alias("score"))
    )
    scored_days = with_post_share(
        daily_stats.filter(F.isnotnull("score")), count_daily_posts(posts)
    )
    features = scored_days.select(
        *SYMBOL_DAY_KEYS, "score", F.col("post_percentage").alias("share")
    )
    return join_same_day_bars(features, with_forward_return(prices, window), "inner")


def fit_return_regression(daily_features: DataFrame) -> DataFrame:
    """Fit a linear regression of forward return per symbol on `build_daily_features` output."""
    return fit_least_squares(daily_features, ["symbol"], "forward_return", FEATURES)


def price_direction(
    daily_features: DataFrame, holdout_start: date = settings.HOLDOUT_START
) -> Forecast:
    """Fit one price direction classifier for all symbols on the days before `holdout_start`, and predict the rest.

    Takes `build_daily_features` output. The report has the holdout log loss and accuracy, and the training base rate.
    """
    went_up = F.round("rolling_close", TIE_DECIMALS) > F.round("close", TIE_DECIMALS)
    dataset = materialize(
        daily_features.select(*SYMBOL_DAY_KEYS, *FEATURES, went_up.alias("went_up"))
    )
    is_holdout = F.col("created_date") >= holdout_start
    model = fit_logistic(dataset.filter(~is_holdout), "went_up", FEATURES)

    is_correct = (model.probability() > 0.5) == F.col("went_up")
    report = dataset.agg(
        F.count_if(~is_holdout).alias("training_rows"),
        F.avg(F.when(~is_holdout, F.col("went_up").cast("int"))).alias(
            "training_base_rate"
        ),
        F.count_if(is_holdout).alias("test_rows"),
        F.avg(F.when(is_holdout, model.log_loss("went_up"))).alias("log_loss"),
        F.avg(F.when(is_holdout, is_correct.cast("int"))).alias("accuracy"),
    )
    predictions = dataset.filter(is_holdout).select(
        *SYMBOL_DAY_KEYS, "went_up", model.probability().alias("p_up")
    )
    return Forecast(model, predictions, report)


def squeeze_success(
    daily_authors: DataFrame, stocks: DataFrame, cohorts: DataFrame
) -> Forecast:
    """Fit a logistic regression of squeeze success on peak daily author count, and predict for all symbols.

    The report's `critical_mass` is the author count above which the probability of success exceeds 0.5.
    It is 0 if the probability always does, and null if the slope is not positive.
    """
    peaks = daily_authors.groupBy("symbol").agg(
        F.max("unique_authors").alias("peak_authors")
    )
    dataset = materialize(
        stocks.join(cohorts, "symbol", "left")
        .join(peaks, "symbol", "left")
        .select(
            "symbol",
            "cohort",
            F.coalesce("peak_authors", F.lit(0)).alias("peak_authors"),
        )
    ).withColumns(
        {
            "log_size": F.log1p("peak_authors"),
            "succeeded": F.col("cohort") == SUCCESSFUL,
        }
    )
    model = fit_logistic(dataset.dropna(subset="cohort"), "succeeded", ["log_size"])

    slope = F.lit(model.slopes["log_size"])
    decision_boundary = F.expm1(F.try_divide(F.lit(-model.intercept), slope))
    report = dataset.agg(
        F.count("cohort").alias("training_rows"),
        F.avg(F.col("succeeded").cast("int")).alias("training_base_rate"),
        F.when(slope > 0, F.greatest(decision_boundary, F.lit(0.0))).alias(
            "critical_mass"
        ),
    )
    predictions = dataset.select(
        "symbol", "cohort", "peak_authors", model.probability().alias("p_success")
    )
    return Forecast(model, predictions, report)
