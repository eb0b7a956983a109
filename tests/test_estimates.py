"""Test that approximate aggregates stay within their documented error bounds."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.functions.dates import Period
from crowdtape.operators import community
from crowdtape.plans import community_size, threads
from crowdtape.plans.community_size_sql import EXACT_COMMUNITY_SIZE, EXACT_DAILY_AUTHORS
from crowdtape.plans.threads_sql import COMMENT_DELAYS
from tests.support import run_duckdb_query, make_df


def assert_near(estimates, exact):
    assert (estimates >= 1).all()
    assert (abs(estimates - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_approx_daily_authors_within_tolerance(spark, data_dir):
    result = community_size.approx_daily_unique_authors(spark, data_dir).toPandas()
    merged = result.merge(
        run_duckdb_query(data_dir, EXACT_DAILY_AUTHORS),
        "outer",
        on=["symbol", "created_date", "num_posts"],
    )
    assert_near(merged.approx_authors, merged.unique_authors)


def test_approx_community_size_within_tolerance(spark, data_dir):
    result = community_size.approx_community_size(spark, data_dir).toPandas()
    merged = result.merge(
        run_duckdb_query(data_dir, EXACT_COMMUNITY_SIZE),
        "outer",
        on=["symbol", "month_start"],
    )
    assert_near(merged.month_authors_x, merged.month_authors_y)
    assert_near(merged.total_authors_x, merged.total_authors_y)


def test_high_cardinality_sketches_stay_small_and_merge_across_months(spark):
    # Three months with 100,000 authors each and 50% overlap between consecutive months.
    comments = spark.range(300_000).select(
        F.lit("p").alias("parent_id"),
        (F.floor(F.col("id") / 3) + F.col("id") % 3 * 50000)
        .cast("string")
        .alias("author"),
        F.make_date(F.lit(2021), F.col("id") % 3 + 1, F.lit(1))
        .cast("timestamp_ntz")
        .alias("created_at"),
    )
    posts = comments.limit(0).withColumnRenamed("parent_id", "id")
    sketches = community.build_monthly_sketches(
        posts, comments, make_df(spark, "id string, symbol string", [("p", "A")])
    )
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    estimate = (
        community.estimate_period_size(
            sketches, Period(date(2021, 2, 1), date(2021, 4, 1))
        )
        .first()
        .authors
    )
    assert estimate == pytest.approx(150_000, rel=0.03)


def test_approx_comment_delay_quantiles_within_tolerance(spark, data_dir):
    delays_by_month = dict(
        list(run_duckdb_query(data_dir, COMMENT_DELAYS).groupby("month_start").delay)
    )
    result = threads.approx_comment_delay(spark, data_dir).collect()
    assert sorted(row.month_start for row in result) == sorted(delays_by_month)
    for row in result:
        delays = delays_by_month[row.month_start].to_numpy()
        assert (row.n, row.max_delay) == (len(delays), delays.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert (delays < estimate).mean() <= quantile + 0.005
            assert (delays <= estimate).mean() >= quantile - 0.005
