"""Test author migration, the backtest and the event study on synthetic data small enough to verify by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from crowdtape.operators import community
from crowdtape.studies import backtest, cohort_sentiment
from tests.support import assert_rows_equal, make_df

POSTS_SCHEMA = "id string, author string, created_at timestamp_ntz"
LINKS_SCHEMA = "id string, symbol string"
LABEL_SUMS_SCHEMA = "symbol string, created_date date, num_scored long, roberta_score_title double, vader_score_title double"
BARS_SCHEMA = "symbol string, trade_date date, open double, close double"


def make_march_df(spark, schema_ddl, rows):
    """Build a DataFrame, converting each row's second value from a day of the month to a date in March 2021."""
    return make_df(
        spark,
        schema_ddl,
        [(symbol, date(2021, 3, day), *rest) for symbol, day, *rest in rows],
    )


def test_migration_classifies_author_origins(spark):
    march = datetime(2021, 3, 1)
    april = datetime(2021, 4, 9)
    post_rows = [
        ("a1", "ann", march, "AA BB AA"),
        ("a2", "ann", datetime(2021, 3, 5), ""),
        ("a3", "ann", april, "CC AA"),
        ("b1", "bo", march, ""),
        ("b2", "bo", april, "AA"),
        ("b3", "bo", april, "CC"),
        ("c1", "Ann", None, "AA"),
        ("c2", "Ann", april, "CC"),
        ("d1", None, march, "AA"),
    ]
    posts = make_df(spark, POSTS_SCHEMA, post_rows)
    link_rows = [
        (id, symbol) for id, *_, symbols in post_rows for symbol in symbols.split()
    ]
    links = make_df(spark, LINKS_SCHEMA, [*link_rows, ("b1", None), ("gone", "AA")])
    assert_rows_equal(
        community.migration(posts, links),
        [
            ("AA", date(2021, 3, 1), "newcomer", None, 1, 1),
            ("BB", date(2021, 3, 1), "newcomer", None, 1, 1),
            ("AA", date(2021, 4, 1), "forum", None, 1, 1),
            ("CC", date(2021, 4, 1), "newcomer", None, 1, 1),
            ("CC", date(2021, 4, 1), "symbol", "AA", 2, 1 / 2 + 1),
            ("CC", date(2021, 4, 1), "symbol", "BB", 1, 1 / 2),
        ],
    )


def test_migration_handles_author_with_new_symbol_in_every_post(spark):
    hours = spark.range(3000).toDF("hour")
    created_at = F.timestamp_add(
        "HOUR", "hour", F.lit("2021-01-01").cast("timestamp_ntz")
    )
    posts = hours.select(
        F.md5(F.col("hour").cast("string")).alias("id"),
        F.lit("bot").alias("author"),
        "hour",
    )
    links = posts.select("id", F.col("hour").cast("string").alias("symbol"))
    actual = community.migration(
        posts.withColumn("created_at", created_at), links
    ).select("symbol", "from_symbol")
    assert_rows_equal(
        actual, [("0", None), *((str(hour), str(hour - 1)) for hour in range(1, 3000))]
    )


def test_signal_aggregates_days_since_previous_bar_without_lookahead(spark):
    rows = [
        ("AA", 3, 1, 1.0, 0.0),
        ("AA", 5, 1, -1.0, -1.0),
        ("AA", 6, 3, 2.0, -3.0),
        ("AA", 9, 2, 2.0, 1.0),
    ]
    label_sums = make_march_df(
        spark, LABEL_SUMS_SCHEMA, [*rows, ("ZZ", 5, 1, 1.0, 1.0)]
    )
    prices = make_march_df(
        spark, BARS_SCHEMA, [("AA", day, None, None) for day in (4, 5, 8, 9)]
    )
    for label_column, monday_signal in [
        ("roberta_score_title", 1 / 4),
        ("vader_score_title", -1),
    ]:
        actual = backtest.compute_bar_signals(label_sums, prices, label_column).select(
            F.day("trade_date"), "signal"
        )
        assert_rows_equal(actual, [(4, None), (5, None), (8, monday_signal), (9, None)])


def test_backtest_compounds_returns_and_includes_initial_value_in_drawdown(spark):
    rows = [
        ("AA", 1, 10.0, 8.0, 0.5),
        ("BB", 1, 10.0, 12.0, 0.0),
        ("AA", 2, 10.0, 20.0, 1.0),
        ("BB", 2, 10.0, 10.0, 0.1),
        ("AA", 3, 0.0, 5.0, 1.0),
        ("BB", 3, 5.0, None, 1.0),
        ("AA", 4, 10.0, 5.0, None),
        ("AA", 5, 10.0, 9.0, 1.0),
    ]
    bars = make_march_df(spark, f"{BARS_SCHEMA}, signal double", rows)
    assert_rows_equal(
        backtest.backtest_portfolio(bars).withColumn("trade_date", F.day("trade_date")),
        [
            (1, 2, 1, -0.2, 0, 0.8, 1, 0.2),
            (2, 2, 2, 0.5, 0.5, 1.2, 1.5, 0),
            (4, 1, 0, 0, -0.5, 1.2, 0.75, 0),
            (5, 1, 1, -0.1, -0.1, 1.08, 0.675, 0.1),
        ],
    )
    assert_rows_equal(
        backtest.backtest_portfolio(bars, min_signal=0.5).agg(F.sum("num_bought")),
        [(2,)],
    )


def test_event_study_aligns_symbols_on_earliest_peak_close(spark):
    closes = {
        "AA": [5.0, 10.0, 0.0, 10.0],
        "BB": [2.0, None, 1.0, 4.0],
        "CC": [3.0],
        "unstudied": [1.0],
    }
    bars = [
        (symbol, day, None, close)
        for symbol, series in closes.items()
        for day, close in enumerate(series, start=1)
    ]
    label_sums = make_march_df(
        spark,
        LABEL_SUMS_SCHEMA,
        [("AA", 2, 4, 0.0, 2.0), ("BB", 4, 1, 0.0, -1.0), ("AA", 3, 1, 0.0, 1.0)],
    )
    authors = make_march_df(
        spark,
        "symbol string, created_date date, unique_authors long",
        [("AA", 2, 3), ("BB", 3, 1)],
    )
    cohorts = make_df(
        spark,
        "symbol string, cohort string",
        [("AA", "up"), ("BB", "up"), ("CC", "down"), ("DD", "down")],
    )
    assert_rows_equal(
        cohort_sentiment.run_peak_event_study(
            label_sums,
            authors,
            make_march_df(spark, BARS_SCHEMA, bars),
            cohorts,
            "vader_score_title",
        ),
        [
            ("up", -2, 1, 0, None, 0, 2 / 4),
            ("up", -1, 2, 0, None, 1 / 2, (5 / 10 + 1 / 4) / 2),
            ("up", 0, 2, 2, (2 / 4 - 1) / 2, 3 / 2, 1),
            ("up", 1, 1, 0, None, 0, 1),
            ("down", 0, 1, 0, None, 0, 1),
        ],
    )
