"""Command-line interface. See `python -m crowdtape <command> --help` for usage."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crowdtape import settings
from crowdtape.functions.dates import Period
from crowdtape.jobs import ingest, labels, report
from crowdtape.jobs.ingest import merge_refetches, refresh_forum
from crowdtape.jobs.report import refresh_daily_sentiment
from crowdtape.operators import community, integrity
from crowdtape.operators.correlation import METHODS
from crowdtape.operators.idioms import IdiomScorer
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.operators.transformer import OnnxTransformer
from crowdtape.plans import catalog
from crowdtape.schemas import (
    COHORTS,
    COMMENT_LINKS,
    LEXICON_PHRASES,
    POST_LABEL_COLUMNS,
    POST_LINKS,
    POSTS,
    PRICES,
    RAW_COMMENTS,
    RAW_SUBMISSIONS,
    STOCKS,
)
from crowdtape.sources.raw_files import stream_dump
from crowdtape.sources.scorers import load_scorers
from crowdtape.sources.store import Store
from crowdtape.sources.tables import Database, TableFolder
from crowdtape.streaming.refresh import follow_dumps

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 150


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Write any result to a new Parquet directory if `--save-to` is set, else show its first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crowdtape").setLevel(logging.INFO)
    spark = spark or (
        SparkSession.builder.appName("crowdtape")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = args.run(spark, args)
    if result_df is not None and args.save_to:
        result_df.write.parquet(args.save_to)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """copy posts, comments, symbols and mentions into a store"""
    if args.tables:
        source = TableFolder(spark, args.tables)
    else:
        source = Database(spark, **json.loads(Path(args.database).read_text()))
    tables = [*ingest.FORUM_TABLES, PRICES] if args.with_prices else ingest.FORUM_TABLES
    ingest.import_tables(Store(spark, args.store), source, tables)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """load new posts and their comments from dump files, and label both"""
    submission_filter = SubmissionFilter(
        args.forum, Period(args.start, args.end), args.limit_per_day
    )
    refresh_forum(
        Store(spark, args.store),
        args.submissions,
        args.comments,
        submission_filter,
        _load_scorers_from_args(spark, args),
    )


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """add and label the records of arriving dump files, resuming where the last run stopped"""
    submissions_df = stream_dump(
        spark, args.submissions, RAW_SUBMISSIONS, args.batch_bytes
    )
    comments_df = stream_dump(spark, args.comments, RAW_COMMENTS, args.batch_bytes)
    submission_filter = SubmissionFilter(args.forum, Period(args.start, args.end))
    store = Store(spark, args.store)
    follow_dumps(
        submissions_df,
        comments_df,
        store,
        submission_filter,
        _load_scorers_from_args(spark, args),
        args.every,
    ).awaitTermination()


def _run_refetch(spark: SparkSession, args: Namespace) -> None:
    """apply the edits and deletions of later fetches to the stored rows, and relabel changed texts"""
    merge_refetches(
        Store.existing(spark, args.store),
        args.submissions,
        args.comments,
        _load_scorers_from_args(spark, args),
    )


def _run_label(spark: SparkSession, args: Namespace) -> None:
    """label the pending posts and relabel all comments"""
    jobs = {
        "posts": labels.label_pending_posts,
        "comments": labels.relabel_comments,
        None: labels.label_forum,
    }
    jobs[args.only](
        Store.existing(spark, args.store), _load_scorers_from_args(spark, args)
    )


def _run_retry(spark: SparkSession, args: Namespace) -> None:
    """label the post texts that still lack a label"""
    labels.retry_unlabelled_posts(
        Store.existing(spark, args.store), _load_scorers_from_args(spark, args)
    )


def _run_tag(spark: SparkSession, args: Namespace) -> None:
    """link posts and comments to the symbols that they mention"""
    store = Store.existing(spark, args.store)
    tagger = SymbolTagger(store.read(STOCKS), args.cashtag_only)
    labels.tag_posts(store, tagger)
    labels.tag_comments(store, tagger)


def _run_prices(spark: SparkSession, args: Namespace) -> None:
    """merge a folder of daily price files into the stored bars"""
    ingest.ingest_prices(Store(spark, args.store), args.price_files)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """bring the stored daily sentiment up to date with the posts and links"""
    refresh_daily_sentiment(Store.existing(spark, args.store))


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """merge the many small folders that appends leave behind"""
    with Store.existing(spark, args.store).transaction() as txn:
        for table_name in list(txn.tables):
            txn.compact(txn.table(table_name))


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """count violations of the store's key, length and foreign-key rules"""
    return integrity.audit(
        Store.existing(spark, args.store).snapshot().read,
        [*ingest.FORUM_TABLES, COMMENT_LINKS],
    )


def _run_correlate(spark: SparkSession, args: Namespace) -> DataFrame:
    """correlate daily sentiment with prices and their forward means"""
    snapshot = Store.existing(spark, args.store).snapshot()
    period = Period(args.start, args.end)
    options = {
        "label_column": args.label_column,
        "window": args.window,
        "method": args.method,
    }
    if args.basket:
        return report.correlate_basket(
            snapshot, args.basket, args.price_files, period=period, **options
        )
    return report.correlate(
        snapshot, args.symbols, args.price_files, periods=[period], **options
    )


def _run_granger(spark: SparkSession, args: Namespace) -> DataFrame:
    """test whether sentiment helps predict prices, and prices sentiment"""
    snapshot = Store.existing(spark, args.store).snapshot()
    period = Period(args.start, args.end)
    symbols = args.symbols or ([] if args.basket else None)
    baskets_df = report.create_baskets_df(spark, args.basket)
    return report.run_granger_tests(
        snapshot,
        baskets_df,
        symbols,
        args.price_files,
        args.label_column,
        period,
        args.window,
        args.lag,
    )


def _run_backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """follow a portfolio that buys the symbols with positive prior sentiment"""
    snapshot = Store.existing(spark, args.store).snapshot()
    period = Period(args.start, args.end)
    return report.backtest_sentiment(
        snapshot,
        args.symbols,
        args.price_files,
        args.label_column,
        period,
        args.min_signal,
    )


def _run_peaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare the cohorts' sentiment, posters and prices around their peaks"""
    snapshot = Store.existing(spark, args.store).snapshot()
    cohorts_df = spark.read.schema(COHORTS.schema).parquet(args.cohorts)
    return report.analyse_peaks(
        snapshot, cohorts_df, args.price_files, args.label_column
    )


def _run_migration(spark: SparkSession, args: Namespace) -> DataFrame:
    """trace where each symbol's first-time posters come from"""
    snapshot = Store.existing(spark, args.store).snapshot()
    return community.migration(snapshot.read(POSTS), snapshot.read(POST_LINKS))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """run all three studies and publish their result tables"""
    output_store = Store(spark, args.output)
    cohorts_df = spark.read.schema(COHORTS.schema).parquet(args.cohorts)
    periods = [Period(*dates) for dates in args.period]
    overall_period = (
        Period(min(start for start, _ in periods), max(end for _, end in periods))
        if periods
        else None
    )
    overrides = {
        "correlation_periods": periods or None,
        "basket_period": overall_period,
        "years": args.years,
        "label_column": args.label_column,
        "window": args.window,
        "causality_period": overall_period,
        "causality_label_column": args.granger_label_column or args.label_column,
        "causality_window": args.granger_window or args.window,
        "lag": args.lag,
    }
    options = report.ReportSettings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    report.write_report(
        Store.existing(spark, args.store),
        cohorts_df,
        output_store,
        args.price_files,
        options,
    )
    return report.summarise_report(output_store)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a Spark SQL query on the tables of a store"""
    Store.existing(spark, args.store).snapshot().create_views()
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a ready-made query on a folder of Parquet tables"""
    return catalog.queries()[args.name](spark, args.tables)


def _load_scorers_from_args(spark: SparkSession, args: Namespace) -> Scorers:
    model = OnnxTransformer(*args.transformer) if args.transformer else None
    scorer_tables = TableFolder(spark, args.scorers)
    phrases_df = scorer_tables.read(LEXICON_PHRASES) if args.phrases else None
    scorer_factory = (
        partial(IdiomScorer, phrases=phrases_df)
        if args.idioms or args.phrases
        else LexiconScorer
    )
    return load_scorers(scorer_tables, model, args.class_file, scorer_factory)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crowdtape")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest_options = (
        _add_store_option,
        _add_dump_options,
        _add_selection_options,
        _add_scorer_options,
    )
    analysis_options = (_add_store_option, _add_price_option, _add_result_option)

    add_command("import", _run_import, _add_store_option, _add_import_options)
    add_command("refresh", _run_refresh, *ingest_options).add_argument(
        "--limit-per-day", type=int
    )
    follow_parser = add_command("follow", _run_follow, *ingest_options)
    follow_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    follow_parser.add_argument(
        "--batch-bytes", type=int, help="about how much of each dump one batch takes"
    )
    add_command(
        "refetch",
        _run_refetch,
        _add_store_option,
        _add_dump_options,
        _add_scorer_options,
    )
    add_command(
        "label", _run_label, _add_store_option, _add_scorer_options
    ).add_argument("--only", choices=("posts", "comments"))
    add_command("retry", _run_retry, _add_store_option, _add_scorer_options)
    add_command("tag", _run_tag, _add_store_option).add_argument(
        "--cashtag-only", nargs="*", default=settings.CASHTAG_ONLY
    )
    add_command("prices", _run_prices, _add_store_option).add_argument(
        "--price-files", required=True
    )
    add_command("daily", _run_daily, _add_store_option)
    add_command("compact", _run_compact, _add_store_option)
    add_command("audit", _run_audit, _add_store_option, _add_result_option)
    add_command(
        "correlate",
        _run_correlate,
        *analysis_options,
        _add_period_options,
        _add_label_option,
        _add_correlation_options
    )
    add_command(
        "granger",
        _run_granger,
        *analysis_options,
        _add_period_options,
        _add_granger_options
    )
    add_command(
        "backtest",
        _run_backtest,
        *analysis_options,
        _add_period_options,
        _add_label_option,
        _add_backtest_options
    )
    add_command(
        "peaks", _run_peaks, *analysis_options, _add_cohorts_option, _add_label_option
    )
    add_command("migration", _run_migration, _add_store_option, _add_result_option)
    add_command(
        "report", _report, *analysis_options, _add_cohorts_option, _add_report_options
    )
    add_command("sql", _run_sql, _add_store_option, _add_result_option).add_argument(
        "statement"
    )
    query_parser = add_command("query", _run_query, _add_result_option)
    query_parser.add_argument("name", choices=sorted(catalog.queries()), metavar="name")
    query_parser.add_argument(
        "--tables", required=True, help="a folder of Parquet tables"
    )
    return parser


def _add_store_option(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the store's folder")


def _add_result_option(parser: ArgumentParser) -> None:
    parser.add_argument("--save-to", help="a new folder for the result as Parquet")


def _add_price_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--price-files", help="a folder of CSV files to use instead of the stored bars"
    )


def _add_period_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, default=settings.COLLECTION_PERIOD.start
    )
    parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=settings.COLLECTION_PERIOD.end,
        help="excluded",
    )


def _add_label_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--label-column", choices=POST_LABEL_COLUMNS, default=settings.TITLE_LABEL
    )


def _add_cohorts_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cohorts", required=True, help="the Parquet table of the symbols under study"
    )


def _add_dump_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--submissions", required=True, help="a folder of JSON-lines files"
    )
    parser.add_argument(
        "--comments", required=True, help="a folder of JSON-lines files"
    )


def _add_selection_options(parser: ArgumentParser) -> None:
    parser.add_argument("--forum", default=settings.FORUM)
    _add_period_options(parser)


def _add_scorer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--scorers",
        required=True,
        help="a folder with lexicon, model_weights and class_names",
    )
    parser.add_argument(
        "--transformer",
        nargs=2,
        metavar=("MODEL", "TOKENIZER"),
        help="replaces model_weights",
    )
    parser.add_argument(
        "--class-file", help="a tab-separated class list that replaces class_names"
    )
    parser.add_argument(
        "--idioms", action="store_true", help="use the complete lexicon rules"
    )
    parser.add_argument(
        "--phrases",
        action="store_true",
        help="use them with the scorers' table lexicon_phrases",
    )


def _add_import_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="a folder of Parquet tables")
    source_group.add_argument(
        "--database",
        help="a JSON file with the JDBC url, and optionally properties and table_names",
    )
    parser.add_argument(
        "--with-prices", action="store_true", help="copy the source's prices table too"
    )


def _add_correlation_options(parser: ArgumentParser) -> None:
    symbols_group = parser.add_mutually_exclusive_group()
    symbols_group.add_argument(
        "--symbols", nargs="+", help="study only these, each on its own"
    )
    symbols_group.add_argument(
        "--basket", nargs="+", help="pool these symbols, in this order"
    )
    parser.add_argument("--window", type=int, default=settings.SHORT_WINDOW)
    parser.add_argument("--method", choices=METHODS, default="pearson")


def _add_granger_options(parser: ArgumentParser) -> None:
    parser.set_defaults(**settings.CAUSALITY_PERIOD._asdict())
    parser.add_argument("--symbols", nargs="+", help="test only these, each on its own")
    parser.add_argument(
        "--basket",
        nargs="+",
        action="append",
        default=[],
        help="pool these in order; repeatable",
    )
    parser.add_argument(
        "--label-column", choices=POST_LABEL_COLUMNS, default=settings.TEXT_LABEL
    )
    parser.add_argument("--window", type=int, default=settings.LONG_WINDOW)
    parser.add_argument("--lag", type=int, default=settings.CAUSALITY_LAG)


def _add_backtest_options(parser: ArgumentParser) -> None:
    parser.set_defaults(**settings.PANEL_PERIOD._asdict())
    parser.add_argument("--symbols", nargs="+", help="trade only these")
    parser.add_argument(
        "--min-signal",
        type=float,
        default=0.0,
        help="buy above this mean score, from -1 to 1",
    )


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the store for the result tables"
    )
    parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        action="append",
        default=[],
        metavar=("START", "END"),
        help="may be repeated; baskets are studied from the first start to the last end",
    )
    parser.add_argument(
        "--years",
        nargs="+",
        type=int,
        help="those of the yearly means and the charts of posters",
    )
    parser.add_argument("--label-column", choices=POST_LABEL_COLUMNS)
    parser.add_argument("--window", type=int)
    parser.add_argument(
        "--granger-label-column",
        choices=POST_LABEL_COLUMNS,
        help="if it differs from --label-column",
    )
    parser.add_argument(
        "--granger-window", type=int, help="if it differs from --window"
    )
    parser.add_argument("--lag", type=int)
