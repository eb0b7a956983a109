"""End-to-end pipelines, from input data to published results."""

from pyspark.sql import DataFrame, SparkSession

from crowdtape import settings
from crowdtape.jobs import report
from crowdtape.operators.records import SubmissionFilter
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import COHORTS, PRICE_FILES, RAW_SUBMISSIONS, STOCKS
from crowdtape.sources.raw_files import restored_dump, restored_price_files
from crowdtape.sources.scorers import load_scorers
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten result tables of the three studies and return one summary row per table."""
    tables = TableFolder(spark, data_dir)
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    output_store = Store.temporary(tables, partitioned=True)
    report.write_report(tables, cohorts, output_store)
    return report.summarise_report(output_store)


def custom_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study report with follow-up settings: later dates, the lexicon title label, window 3 and lag 3."""
    tables = TableFolder(spark, data_dir)
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    options = report.ReportSettings(
        correlation_periods=[settings.FOLLOW_UP_PERIOD],
        basket_period=settings.FOLLOW_UP_PERIOD,
        years=[2022, 2023],
        label_column="vader_score_title",
        window=3,
        causality_period=settings.FOLLOW_UP_PERIOD,
        causality_label_column="vader_score_title",
        causality_window=3,
        lag=3,
    )
    output_store = Store.temporary(tables, partitioned=True)
    report.write_report(tables, cohorts, output_store, options=options)
    return report.summarise_report(output_store)


def granger_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all Granger causality tests on title sentiment for the follow-up period, per symbol and per basket."""
    tables = TableFolder(spark, data_dir)
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    return report.run_granger_tests(
        tables,
        cohorts,
        label_column=settings.TITLE_LABEL,
        period=settings.FOLLOW_UP_PERIOD,
        window=3,
        lag=3,
    )


def dumps_to_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate title sentiment with prices per symbol, starting from the raw dump and price files."""
    tables = TableFolder(spark, data_dir)
    raw_submissions = spark.read.schema(RAW_SUBMISSIONS.schema).parquet(
        f"{data_dir}/raw_submissions.parquet"
    )
    price_files = spark.read.schema(PRICE_FILES.schema).parquet(
        f"{data_dir}/price_files.parquet"
    )
    stocks = spark.read.schema(STOCKS.schema).parquet(f"{data_dir}/stocks.parquet")
    store = Store.temporary(tables)
    scorers = load_scorers(tables)
    with restored_dump(raw_submissions) as submissions, restored_price_files(
        price_files
    ) as prices:
        return report.correlate_dumps(
            store,
            submissions,
            prices,
            SubmissionFilter(),
            scorers,
            SymbolTagger(stocks),
        )
