"""Query plans for ingesting daily price bars and computing forward rolling means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.jobs.ingest import ingest_prices
from crowdtape.operators.prices import (
    ROLLING_FIELDS,
    with_forward_means,
    with_pooled_forward_means,
)
from crowdtape.schemas import COHORTS, PRICE_FILES, PRICES
from crowdtape.sources.raw_files import restored_price_files
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder


def price_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded price files into a new table and return its bars."""
    tables = TableFolder(spark, data_dir)
    price_files = spark.read.schema(PRICE_FILES.schema).parquet(
        f"{data_dir}/price_files.parquet"
    )
    store = Store.temporary(tables)
    with restored_price_files(price_files) as csv_dir:
        ingest_prices(store, csv_dir)
    return store.read(PRICES)


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded price files and return all stored bars with the `action` taken on each."""
    tables = TableFolder(spark, data_dir)
    price_files = spark.read.schema(PRICE_FILES.schema).parquet(
        f"{data_dir}/price_files.parquet"
    )
    store = Store.temporary(tables, PRICES)
    initial_snapshot = store.snapshot()
    with restored_price_files(price_files) as csv_dir:
        upserted = ingest_prices(store, csv_dir)
    return upserted.union(
        store.snapshot()
        .kept_since(initial_snapshot, PRICES)
        .withColumn("action", F.lit("kept"))
    )


def forward_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bar, compute the means of the same symbol's 10th to 14th following bars."""
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    bars = with_forward_means(prices, settings.LONG_WINDOW)
    return bars.select(*PRICES.key, *ROLLING_FIELDS)


def forward_rolling_mean_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bar, compute the means of the 10th to 14th following bars in its basket's concatenated price histories."""
    prices = spark.read.schema(PRICES.schema).parquet(f"{data_dir}/prices.parquet")
    cohorts = spark.read.schema(COHORTS.schema).parquet(f"{data_dir}/cohorts.parquet")
    bars = with_pooled_forward_means(prices, cohorts, settings.LONG_WINDOW)
    return bars.select("basket_id", *PRICES.key, *ROLLING_FIELDS)
