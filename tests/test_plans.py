"""Check the physical plan properties that queries need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from crowdtape.operators import signals, threads
from crowdtape.operators.labelling import select_all_texts
from crowdtape.operators.records import deduplicate_records
from crowdtape.plans import catalog
from crowdtape.schemas import COMMENTS, POSTS, PRICES, RAW_COMMENTS
from crowdtape.session import preferring
from crowdtape.sources.tables import TableFolder
from crowdtape.studies.community_size import join_prices
from tests.support import get_physical_plan

SINGLE_PLAN_QUERIES = """
    sentiment_price_correlation basket_correlation_pooled next_session_panel comment_sentiment_panel
    correlation_sweep rolling_sentiment_correlation granger_pooled granger_lag_sweep cohort_ttest cohort_ranksum
    pre_squeeze_ttest post_share_correlation_pooled posters_panel unique_authors_correlation community_growth
    top_symbols_per_day forward_return_regression day_slices earliest_posts_per_day comment_coverage
    thread_sentiment approx_comment_delay score_text_columns scorer_agreement community_migration squeeze_event_study
""".split()

# Disable automatic broadcast joins and lower the AQE skew thresholds so small test tables behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def data(spark, data_dir):
    return TableFolder(spark, data_dir)


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, data_dir, name):
    plan = get_physical_plan(catalog.queries()[name](spark, data_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )


def test_studies_prune_text_columns_and_push_down_filters(spark, data_dir):
    with preferring(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(
            catalog.queries()["sentiment_price_correlation"](spark, data_dir)
        )
    scan = next(line for line in plan.splitlines() if "posts.parquet" in line)
    assert not re.search(r"[<,](title|post_text):", scan)
    assert re.search(r"PushedFilters: .*In\(roberta_score_title", scan)


def test_labelling_needs_no_shuffle_and_scores_each_text_once(data, scorers):
    labelled_df = scorers.label(data.read(COMMENTS), select_all_texts(["body"]))
    plan = get_physical_plan(
        labelled_df.where(F.col("vader_score_body") != F.col("roberta_score_body"))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 2


def test_partial_deduplication_runs_before_shuffle(data):
    plan = get_physical_plan(deduplicate_records(data.read(RAW_COMMENTS)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_aqe_splits_skewed_partitions_in_thread_and_symbol_day_joins(spark, data):
    number = F.col("number")
    post_id = F.col("number").cast("string")
    df = spark.range(0, 90_000, 1, 8).toDF("number")
    skewed_key = F.when(number % 3 == 0, "x1").otherwise(post_id)
    arbitrary_timestamp = F.timestamp_seconds(F.hash(number)).cast("timestamp_ntz")
    comments = df.select(
        skewed_key.alias("parent_id"), arbitrary_timestamp.alias("created_at")
    )
    posts = df.select(
        post_id.alias("id"),
        F.md5(post_id).alias("author"),
        F.make_timestamp_ntz(
            F.lit(2021), F.lit(3), F.lit(1), number % 24, F.lit(0), F.lit(0)
        ).alias("created_at"),
        *(F.lit("neutral").alias(name) for name in signals.POST_LABEL_COLUMNS),
    )
    links = df.select(post_id.alias("id"), skewed_key.alias("symbol"))
    with preferring(spark, LARGE_DATA_CONF):
        delays = threads.estimate_comment_delays(data.read(POSTS), comments)
        panel = join_prices(signals.mentions(posts, links), data.read(PRICES))
        for result in (delays, panel):
            result.collect()
            assert "skew=true" in get_physical_plan(result)


def test_pooled_forward_means_scan_and_shuffle_bars_once(spark, data_dir):
    with preferring(spark, LARGE_DATA_CONF):
        bars = catalog.queries()["forward_rolling_mean_pooled"](spark, data_dir)
        bars.collect()
    final_plan = get_physical_plan(bars).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[symbol#\d+,trade_date", final_plan)) == 1
