"""Distributed ranks, row numbers, medians and lookahead windows match their single-partition results."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from crowdtape.operators.partitioning import (
    exact_median,
    top_n_per_group,
    with_lookahead_columns,
    with_global_row_number,
)
from crowdtape.operators.prices import with_forward_means, with_pooled_forward_means
from crowdtape.schemas import PRICES
from crowdtape.session import preferring
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, make_table_df


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    assert collect_sorted_rows(
        with_global_row_number(df, [F.desc("value")], "number")
    ) == [(k, 5000 - k) for k in range(5000)]
    assert with_global_row_number(
        df.filter(F.col("value") < 0), ["value"], "number"
    ).isEmpty()


def test_exact_median_handles_even_odd_tied_and_large_groups(spark):
    rng = random.Random(3)
    groups = {"one": [4.0], "two": [1.0, 2.0], "tied": [0.0] * 900 + [1.0]}
    groups["big"] = [rng.random() for _ in range(2000)]
    rows = [
        (name, value, k)
        for name, values in groups.items()
        for k, value in enumerate(values)
    ]
    medians = exact_median(
        make_df(spark, "g string, v double, k int", rows), ["g"], "v", ["k"]
    )
    assert_rows_equal(
        medians, [(name, statistics.median(values)) for name, values in groups.items()]
    )


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(6000).select(
        F.when(F.col("id") < 2, "small").otherwise("hot").alias("g"), "id"
    )
    expected = [("small", k, k + 1) for k in range(min(limit, 2))] + [
        ("hot", k + 2, k + 1) for k in range(limit)
    ]
    assert_rows_equal(top_n_per_group(df, ["g"], ["id"], limit), expected)


@pytest.mark.parametrize("reach", [1, 5, 14])
def test_chunked_lookahead_matches_unchunked(spark, reach):
    # Chunk sizes grow from a single row, so some chunks are shorter than the lookahead window.
    day = F.col("id")
    df = spark.range(400).select(
        (day % 2).alias("g"), day.alias("day"), (day * day % 17).alias("v")
    )

    def build_columns(window):
        return {"ahead": F.collect_list("v").over(window.rowsBetween(0, reach))}

    chunked_df = with_lookahead_columns(
        df, ["g"], ["day"], build_columns, reach, piece=F.floor(F.sqrt("day"))
    )
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
        with_lookahead_columns(df, ["g"], ["day"], build_columns, reach)
    )


def make_price_history(spark, **closes_by_symbol):
    return make_table_df(
        spark,
        PRICES,
        (
            {
                "symbol": symbol,
                "trade_date": date(2021, 1, 1) + timedelta(3 * day),
                "close": close,
            }
            for symbol, closes in closes_by_symbol.items()
            for day, close in enumerate(closes)
        ),
    )


def collect_forward_closes(bars):
    return [row.rolling_close for row in bars.orderBy("symbol", "trade_date").collect()]


def test_forward_mean_skips_two_windows(spark):
    assert (
        collect_forward_closes(
            with_forward_means(make_price_history(spark, A=range(10)), 2)
        )
        == [4.5, 5.5, 6.5, 7.5, 8.5] + [None] * 5
    )
    with pytest.raises(ValueError, match="window"):
        with_forward_means(make_price_history(spark), 0)


def test_pooled_forward_mean_crosses_symbol_boundaries(spark):
    prices = make_price_history(spark, A=range(6), B=range(100, 106))
    basket = make_df(
        spark,
        "basket_id int, symbol string, symbol_pos int",
        [(1, "A", 0), (1, "B", 1)],
    )
    assert collect_forward_closes(with_forward_means(prices, 2))[1] is None
    assert (
        collect_forward_closes(with_pooled_forward_means(prices, basket, 2))[1] == 52.5
    )
