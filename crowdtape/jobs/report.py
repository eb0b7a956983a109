"""Run the studies on stored tables and publish their results.

Also maintains the daily sentiment table incrementally, including late-arriving changes to old posts and links.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.dates import Period, created_date
from crowdtape.jobs.ingest import ingest_posts, ingest_prices
from crowdtape.jobs.labels import label_pending_posts, tag_posts
from crowdtape.operators import signals
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import (
    DATE,
    DOUBLE,
    POST_LABEL_COLUMNS,
    POST_LINKS,
    POSTS,
    PRICES,
    STRING,
    PartitionSpec,
    Table,
    partition_by_day,
    columns,
)
from crowdtape.scratch import Scratch
from crowdtape.session import run_concurrently
from crowdtape.sources.raw_files import read_price_files
from crowdtape.sources.store import Snapshot, Store
from crowdtape.sources.tables import TableSource
from crowdtape.studies import (
    backtest,
    cohort_sentiment,
    community_size,
    sentiment_and_price,
)

YEAR_PARTITION = PartitionSpec("series_year", "year", "INT")

# Maps each report table to its main metric column.
MAIN_COLUMNS = {
    "sentiment_price_correlation": "corr",
    "basket_correlation_pooled": "corr",
    "granger_pooled": "f_stat",
    "period_mean_sentiment": "mean_score",
    "cohort_ttest": "t_stat",
    "sentiment_series": "score",
    "post_share_correlation_pooled": "corr",
    "cohort_author_days": "author_days",
    "unique_authors_correlation": "corr",
    "posters_series": "unique_authors",
}

log = logging.getLogger(__name__)

DAILY_SENTIMENT = Table(
    "daily_sentiment",
    columns(symbol=STRING, created_date=DATE, score_column=STRING, score=DOUBLE),
    key=("symbol", "created_date", "score_column"),
    partition=partition_by_day("created_date"),
)


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters. The defaults are those of the standard study."""

    correlation_periods: Sequence[Period] = settings.CORRELATION_PERIODS
    basket_period: Period = settings.PANEL_PERIOD
    years: Sequence[int] = settings.REPORT_YEARS
    label_column: str = settings.TITLE_LABEL
    window: int = settings.SHORT_WINDOW
    causality_period: Period = settings.CAUSALITY_PERIOD
    causality_label_column: str = settings.TEXT_LABEL
    causality_window: int = settings.LONG_WINDOW
    lag: int = settings.CAUSALITY_LAG


def correlate(
    source: TableSource,
    symbols: Sequence[str] | None = None,
    price_folder: str | None = None,
    label_column: str = settings.TITLE_LABEL,
    periods: Sequence[Period] = settings.CORRELATION_PERIODS,
    window: int = settings.SHORT_WINDOW,
    method: str = "pearson",
) -> DataFrame:
    """Correlate daily sentiment with prices and their forward means, for `symbols` (all symbols by default).

    Prices are read from the CSV files in `price_folder` if given, otherwise from the source's prices table.
    """
    label_sums, prices = _load_study_inputs(source, symbols, price_folder, periods)
    return sentiment_and_price.correlation(
        label_sums, prices, label_column, periods, window, method
    )


def correlate_basket(
    source: TableSource,
    symbols: Sequence[str],
    price_folder: str | None = None,
    label_column: str = settings.TITLE_LABEL,
    period: Period = settings.PANEL_PERIOD,
    window: int = settings.SHORT_WINDOW,
    method: str = "pearson",
) -> DataFrame:
    """Like `correlate`, but return one matrix for all the symbols, pooled as a basket in the order given."""
    label_sums, prices = _load_study_inputs(source, symbols, price_folder, [period])
    basket = create_baskets_df(source.spark, [symbols])
    matrix = sentiment_and_price.compute_pooled_correlation(
        label_sums,
        prices,
        basket,
        label_column,
        period,
        window,
        method,
        sentiment_and_price.PANEL_VARIABLES,
    )
    return matrix.drop("basket_id")


def create_baskets_df(
    spark: SparkSession, baskets: Sequence[Sequence[str]]
) -> DataFrame:
    """Convert ordered symbol lists to rows of `basket_id` (1-based), `symbol_pos` (0-based) and `symbol`."""
    symbol_arrays = F.array(*(F.lit(list(symbols)) for symbols in baskets)).cast(
        "array<array<string>>"
    )
    return spark.range(1, len(baskets) + 1, numPartitions=1).select(
        F.col("id").alias("basket_id"),
        F.posexplode(symbol_arrays[F.col("id") - 1]).alias("symbol_pos", "symbol"),
    )


def run_granger_tests(
    source: TableSource,
    baskets: DataFrame,
    symbols: Sequence[str] | None = None,
    price_folder: str | None = None,
    label_column: str = settings.TEXT_LABEL,
    period: Period = settings.CAUSALITY_PERIOD,
    window: int = settings.LONG_WINDOW,
    lag: int = settings.CAUSALITY_LAG,
) -> DataFrame:
    """Test Granger causality between sentiment and each price field, in both directions, per symbol and per basket.

    Each of `symbols` (all symbols by default) is tested individually and has a null `basket_id`. Each of `baskets`
    is pooled and has a null `symbol`. A series that is too short or constant gets a `status` instead of statistics.
    """
    with Scratch(source.spark) as scratch:
        label_sums, prices = _load_study_inputs(source, None, price_folder, [period])
        label_sums = scratch.save(label_sums.filter(period.contains("created_date")))
        symbol_filter = signals.matches_symbols(symbols)
        per_symbol_df = sentiment_and_price.causality(
            label_sums.filter(symbol_filter),
            prices.filter(symbol_filter),
            label_column,
            period,
            window,
            lags=[lag],
        )
        pooled_df = sentiment_and_price.run_pooled_granger_tests(
            label_sums, prices, baskets, label_column, period, window, lag
        )
        combined_df = per_symbol_df.unionByName(
            pooled_df, allowMissingColumns=True
        ).select("symbol", *pooled_df.columns)
        results_df, metrics = Scratch(source.spark).save_and_measure(
            combined_df, run=F.count_if(F.col("status") == "ok")
        )
    if not metrics["run"]:
        log.warning(
            "nothing to test: no series has enough complete days from %s up to %s",
            *period
        )
    return results_df


def correlate_dumps(
    store: Store,
    submissions_folder: str,
    price_folder: str,
    submission_filter: SubmissionFilter,
    scorers: Scorers,
    tagger: SymbolTagger,
) -> DataFrame:
    """Ingest raw files and publish `score_correlations`: each symbol's score correlated with each price column.

    Every stage is atomic and idempotent, so an interrupted run can be resumed by repeating the call.
    """
    ingest_posts(store, submissions_folder, submission_filter)
    label_pending_posts(store, scorers)
    tag_posts(store, tagger)
    ingest_prices(store, price_folder)
    score_correlations = (
        correlate(store.snapshot(), periods=[submission_filter.period])
        .filter((F.col("x") == "score") & (F.col("y") != "score"))
        .select("symbol", F.col("y").alias("price_column"), "n", "corr")
    )
    return store.publish("score_correlations", score_correlations)


def write_report(
    source: TableSource,
    cohorts: DataFrame,
    output_store: Store,
    price_folder: str | None = None,
    options: ReportSettings = ReportSettings(),
) -> None:
    """Run the three studies and overwrite the tables listed in `MAIN_COLUMNS` in one transaction.

    Posts are aggregated to daily signals once, and all results are computed from those. An empty result,
    which usually means that the periods don't overlap the data, is published with a warning.
    """
    source = source.snapshot() if isinstance(source, Store) else source
    posts = source.read(POSTS)
    links = source.read(POST_LINKS)
    label_column = options.label_column
    window = options.window
    granger_args = (
        options.causality_label_column,
        options.causality_period,
        options.causality_window,
        options.lag,
    )
    with output_store.transaction() as txn:
        prices, cohorts = txn.scratch.save_all(
            _read_prices(source, price_folder), cohorts
        )
        label_sums, shares, author_days = txn.scratch.save_all(
            signals.daily_label_sums(signals.encode_mentions(posts, links)),
            signals.daily_shares(posts, links),
            community_size.join_author_days_to_prices(
                signals.count_daily_authors(signals.mentions(posts, links)),
                prices,
                window,
            ),
        )
        result_builders = {
            "sentiment_price_correlation": lambda: sentiment_and_price.correlation(
                label_sums, prices, label_column, options.correlation_periods, window
            ),
            "basket_correlation_pooled": lambda: sentiment_and_price.compute_pooled_correlation(
                label_sums, prices, cohorts, label_column, options.basket_period, window
            ),
            "granger_pooled": lambda: sentiment_and_price.run_pooled_granger_tests(
                label_sums, prices, cohorts, *granger_args
            ),
            "period_mean_sentiment": lambda: cohort_sentiment.compute_yearly_means(
                label_sums, options.years
            ),
            "cohort_ttest": lambda: cohort_sentiment.compare_means(label_sums, cohorts),
            "sentiment_series": lambda: cohort_sentiment.build_chart_series(
                label_sums, cohorts, label_column
            ),
            "post_share_correlation_pooled": lambda: community_size.compute_pooled_share_correlation(
                shares, prices, cohorts, window
            ),
            "cohort_author_days": lambda: community_size.compute_cohort_totals(
                author_days, cohorts
            ),
            "unique_authors_correlation": lambda: community_size.compute_author_correlation(
                author_days, cohorts
            ),
            "posters_series": lambda: community_size.chart_series(
                author_days, cohorts, options.years
            ),
        }

        def write_result(name: str) -> None:
            if txn.put(
                name,
                result_builders[name](),
                YEAR_PARTITION if name == "posters_series" else None,
            ).isEmpty():
                log.warning("the result %s is empty", name)

        run_concurrently(
            output_store.spark, *(partial(write_result, name) for name in MAIN_COLUMNS)
        )


def summarise_report(output_store: Store) -> DataFrame:
    """Return each report table's row count, and the non-null count and sum of absolute values of its main column."""
    snapshot = output_store.snapshot()
    summaries = [
        snapshot.read(snapshot.table(name)).agg(
            F.lit(name).alias("result"),
            F.count("*").alias("num_rows"),
            F.count(column).alias("num_values"),
            F.coalesce(F.sum(F.abs(column).cast("double")), F.lit(0.0)).alias(
                "abs_total"
            ),
        )
        for name, column in MAIN_COLUMNS.items()
    ]
    return reduce(DataFrame.union, summaries)


def export_sentiment_series(
    output_store: Store,
    label_sums: DataFrame,
    cohorts: DataFrame,
    label_column: str = settings.TITLE_LABEL,
) -> DataFrame:
    """Publish the sentiment chart data of one label column. The table and its folder are named after the column."""
    return output_store.publish(
        label_column,
        cohort_sentiment.build_chart_series(label_sums, cohorts, label_column),
    )


def backtest_sentiment(
    source: TableSource,
    symbols: Sequence[str] | None = None,
    price_folder: str | None = None,
    label_column: str = settings.TITLE_LABEL,
    period: Period = settings.PANEL_PERIOD,
    min_signal: float = 0.0,
) -> DataFrame:
    """Backtest the trading rule of `studies.backtest` over a period, starting in cash and using no earlier data."""
    label_sums, prices = _load_study_inputs(source, symbols, price_folder, [period])
    bars = backtest.compute_bar_signals(
        label_sums, prices.filter(period.contains("trade_date")), label_column
    )
    return backtest.backtest_portfolio(bars, min_signal)


def analyse_peaks(
    source: TableSource,
    cohorts: DataFrame,
    price_folder: str | None = None,
    label_column: str = settings.TITLE_LABEL,
) -> DataFrame:
    """Run an event study of sentiment, author counts and price around the peaks of each cohort's symbols."""
    posts = source.read(POSTS)
    links = source.read(POST_LINKS).join(cohorts, "symbol", "left_semi")
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    author_counts = signals.count_daily_authors(signals.mentions(posts, links))
    return cohort_sentiment.run_peak_event_study(
        label_sums,
        author_counts,
        _read_prices(source, price_folder),
        cohorts,
        label_column,
    )


def _load_study_inputs(
    source: TableSource,
    symbols: Sequence[str] | None,
    price_folder: str | None,
    periods: Sequence[Period],
) -> tuple[DataFrame, DataFrame]:
    """Return the daily label sums and the prices. For a store, post partitions outside `periods` are pruned."""
    days = [day for period in periods for day in period.days()]
    posts = (
        source.read(POSTS, days)
        if isinstance(source, Store | Snapshot)
        else source.read(POSTS)
    )
    encoded_mentions = signals.encode_mentions(posts, source.read(POST_LINKS), symbols)
    return signals.daily_label_sums(encoded_mentions), _read_prices(
        source, price_folder
    ).filter(signals.matches_symbols(symbols))


def _read_prices(source: TableSource, price_folder: str | None) -> DataFrame:
    return (
        read_price_files(source.spark, price_folder)
        if price_folder
        else source.read(PRICES)
    )


def refresh_daily_sentiment(store: Store) -> None:
    """Build the daily sentiment table, or recompute only the days whose posts or links changed since the last run.

    Changed days are found by diffing two versions of the store, so it doesn't matter which jobs made
    the changes or how many ran in between.
    """
    with store.transaction() as txn:
        posts = txn.read(POSTS)
        links = txn.read(POST_LINKS)
        last_processed_version = txn.progress.get(DAILY_SENTIMENT.name)
        if last_processed_version is None:
            txn.replace(DAILY_SENTIMENT, _compute_daily_sentiment(posts, links))
        else:
            changed_days = txn.scratch.save(
                _find_changed_days(store.snapshot(last_processed_version), txn)
            )
            recomputed_df = _compute_daily_sentiment(
                posts.select("*", created_date()).join(
                    changed_days, "created_date", "left_semi"
                ),
                links,
            )
            txn.merge(
                DAILY_SENTIMENT,
                changed_days,
                lambda existing_df: existing_df.join(
                    changed_days, "created_date", "left_anti"
                ).unionByName(recomputed_df),
                on=["created_date"],
            )
        txn.progress[DAILY_SENTIMENT.name] = txn.version


def _compute_daily_sentiment(posts: DataFrame, links: DataFrame) -> DataFrame:
    return signals.daily_scores_long(
        signals.daily_label_sums(signals.encode_mentions(posts, links))
    )


def _find_changed_days(before: Snapshot, after: Snapshot) -> DataFrame:
    changed_posts = after.changes_since(
        before, POSTS, ["id", "author", "created_at", *POST_LABEL_COLUMNS]
    )
    changed_links = after.changes_since(before, POST_LINKS, POST_LINKS.columns)
    relinked_posts = after.read(POSTS).join(changed_links, "id", "left_semi")
    return (
        changed_posts.select(created_date())
        .union(relinked_posts.select(created_date()))
        .dropna()
        .distinct()
    )
