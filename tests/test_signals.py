"""Test filtering and aggregation in the daily signals and studies on small, hand-checkable inputs."""

from datetime import date, datetime

import pytest

from crowdtape.operators import signals
from crowdtape.schemas import POST_LABEL_COLUMNS, POSTS, PRICES
from crowdtape.settings import TITLE_LABEL
from crowdtape.studies import cohort_sentiment, community_size, sentiment_and_price
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, make_table_df

FRIDAY = date(2021, 3, 5)
SATURDAY = date(2021, 3, 6)
MONDAY = date(2021, 3, 8)


def post(symbols, label, day=FRIDAY, **overrides):
    """Return `(symbols, row)` for a complete post. Each character of `symbols` is a mentioned symbol."""
    defaults = {
        "author": "ann",
        "created_at": datetime(day.year, day.month, day.day, 23, 59),
    }
    return symbols, defaults | dict.fromkeys(POST_LABEL_COLUMNS, label) | overrides


def forum(spark, *posts):
    rows = [{"id": str(i), **row} for i, (_, row) in enumerate(posts)]
    links = [
        (str(i), symbol) for i, (symbols, _) in enumerate(posts) for symbol in symbols
    ]
    return make_table_df(spark, POSTS, rows), make_df(
        spark, "id string, symbol string", links
    )


def make_label_sums(spark, *posts, **options):
    return signals.daily_label_sums(
        signals.encode_mentions(*forum(spark, *posts), **options)
    )


@pytest.fixture(scope="module")
def basket(spark):
    members = [("A", "successful", 1, 0), ("B", "successful", 1, 1)]
    return make_df(
        spark, "symbol string, cohort string, basket_id bigint, symbol_pos int", members
    )


@pytest.fixture(scope="module")
def prices(spark):
    bars = (
        {"symbol": symbol, "trade_date": day, "close": 1.0}
        for symbol in "AB"
        for day in (FRIDAY, MONDAY)
    )
    return make_table_df(spark, PRICES, bars)


def test_excludes_posts_missing_author_or_required_labels(spark):
    posts = (
        post("A", "positive"),
        post("A", "negative", author=None),
        post("A", "neutral", vader_score_post_text=None),
    )
    assert {
        row.score
        for row in signals.daily_scores_long(make_label_sums(spark, *posts)).collect()
    } == {1.0}
    title_label_sums = make_label_sums(spark, *posts, required_labels=[TITLE_LABEL])
    assert collect_sorted_rows(signals.daily_scores_long(title_label_sums)) == [
        ("A", FRIDAY, TITLE_LABEL, 0.5)
    ]


def test_basket_score_counts_post_once_per_symbol(spark, basket):
    label_sums = make_label_sums(spark, post("AB", "positive"), post("A", "negative"))
    assert collect_sorted_rows(signals.daily_scores(label_sums, TITLE_LABEL)) == [
        ("A", FRIDAY, 0.0),
        ("B", FRIDAY, 1.0),
    ]
    assert_rows_equal(
        signals.daily_basket_scores(label_sums, basket, TITLE_LABEL),
        [(1, FRIDAY, 1 / 3)],
    )


def test_yearly_mean_weights_days_equally(spark):
    label_sums = make_label_sums(
        spark, *[post("A", "positive")] * 3, post("A", "negative", MONDAY)
    )
    assert {
        (row.num_days, row.mean_score)
        for row in cohort_sentiment.compute_yearly_means(label_sums).collect()
    } == {(2, 0.0)}


def test_weekend_posts_have_null_price_unless_rolled_to_next_session(spark, prices):
    label_sums = make_label_sums(
        spark, post("A", "positive", SATURDAY), post("A", "neutral", MONDAY)
    )
    panel_df = sentiment_and_price.build_panel(label_sums, prices).select(
        "created_date", "score", "close"
    )
    assert collect_sorted_rows(panel_df) == [(SATURDAY, 1.0, None), (MONDAY, 0.0, 1.0)]
    assert collect_sorted_rows(
        sentiment_and_price.next_session_panel(label_sums, prices)
    ) == [("A", MONDAY, 2, 1, 0.5, 1.0, None)]


def test_pooled_shares_join_to_all_basket_bars_on_same_date(spark, prices, basket):
    posts = post("A", None), *[post("", None)] * 3, post("AAB", None, SATURDAY)
    pooled_df = community_size.build_pooled_shares(
        signals.daily_shares(*forum(spark, *posts)), prices, basket
    )
    assert_rows_equal(
        pooled_df.select(
            "post_symbol", "created_date", "price_symbol", "post_percentage"
        ),
        [
            ("A", FRIDAY, "A", 0.25),
            ("A", FRIDAY, "B", 0.25),
            ("A", SATURDAY, None, 2),
            ("B", SATURDAY, None, 1),
        ],
    )
