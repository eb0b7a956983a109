"""Test aggregation and correlation queries against hand-calculated results for a small synthetic forum dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdtape import schemas
from crowdtape.operators import threads
from crowdtape.operators.correlation import correlation_matrix
from crowdtape.plans import catalog
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)

UP, DOWN, FLAT = "positive", "negative", "neutral"
FIRST, SECOND, THIRD = (date(2021, 3, day) for day in (1, 2, 3))


def post(id, day, author, label, **fields):
    labels = dict.fromkeys(schemas.POST_LABEL_COLUMNS, label)
    return {
        "id": id,
        "author": author,
        "created_at": day and datetime(2021, 3, day),
        **labels,
        **fields,
    }


def comment(id, parent_id, author, labels, body=None):
    record = {
        "id": id,
        "parent_id": parent_id,
        "author": author,
        "body": body,
        "created_at": datetime(2021, 3, 1),
    }
    return record | dict(zip(schemas.COMMENT_LABEL_COLUMNS, labels))


LINKS = {"AA": "p1 p1 p2 p3 p4 p5 p6 p7 p8", "BB": "p1 p3", "TOOLONG": "unknown8"}
# All price fields in a bar share one value. The forward means (4th and 5th bars ahead) for March 1, 2 and 3
# are 20, 40 and 30 for AA. BB has a forward mean only on March 1, where it is 6.
CLOSES = {"AA": [10, 10, 10, 10, 10, 30, 50, 10], "BB": [4, 2, 8, 2, 4, 8]}
FORUM = {
    schemas.POSTS: [
        post("p1", 1, "ann", UP, num_comments=3),
        post("p2", 1, "bo", DOWN, num_comments=1),
        post("p3", 2, "ann", UP, vader_score_title=DOWN, num_comments=1),
        post("p4", 3, "cy", DOWN),
        post("p5", 3, None, UP),
        post("p6", None, "ann", FLAT),
        post("p7", 3, "di", None),
        post("p8", 3, "ed", UP, roberta_score_post_text=None),
        post("p9", 2, "flo", None),
    ],
    schemas.COMMENTS: [
        comment("c1", "p1", "ann", (UP, UP), "AA $aa $zz $ZZ"),
        comment("c2", "p1", "ann", (UP, FLAT), "AA $y $toolong $y1"),
        comment("c3", "p1", None, (), "AA"),
        comment("c4", "p3", "bo", ()),
        comment("c5", "gone", "bo", ()),
        comment("c6", None, "bo", ()),
    ],
    schemas.POST_LINKS: [
        {"id": id, "symbol": symbol}
        for symbol, ids in LINKS.items()
        for id in ids.split()
    ],
    schemas.STOCKS: [{"symbol": "AA", "name": "Acme"}, {"symbol": "BB"}],
    schemas.COHORTS: [
        {"symbol": symbol, "cohort": "successful", "basket_id": 1, "symbol_pos": i}
        for i, symbol in enumerate(CLOSES)
    ],
    schemas.PRICES: [
        {
            "symbol": symbol,
            "trade_date": date(2021, 3, day),
            **dict.fromkeys(schemas.PRICE_FIELDS, close),
        }
        for symbol, closes in CLOSES.items()
        for day, close in enumerate(closes, start=1)
    ],
    schemas.RAW_SUBMISSIONS: [{"id": "too long", "retrieved_utc": 1}] * 2,
    schemas.RAW_COMMENTS: [
        {"id": id, "link_id": f"t3_{post_id}", "retrieved_utc": i}
        for i, (id, post_id) in enumerate(
            [("c1", "p1"), ("c7", "p3"), ("c7", "p1"), ("c8", "no such post")]
        )
    ],
}


def pearson(xs, ys):
    return len(xs), np.corrcoef(xs, ys)[0, 1]


AA_SCORES, AA_LATER = [1 / 3, 1, -1], [20, 40, 30]
# Expected rows, keyed by query name.
EXPECTED = {
    "integrity_audit": [
        ("post_comments", "post_missing", 1, 6),
        *(
            ("posts_stocks_xref", rule, 1, 12)
            for rule in ("post_missing", "post_ref_too_long")
        ),
        *(
            ("posts_stocks_xref", rule, 1, 12)
            for rule in ("symbol_missing", "symbol_too_long")
        ),
        *(
            ("raw_comments", rule, 1, 4)
            for rule in ("key_repeated", "post_missing", "post_ref_too_long")
        ),
        ("raw_submissions", "key_repeated", 1, 2),
        ("raw_submissions", "key_too_long", 2, 2),
    ],
    "comment_coverage": [
        ("p1", 3, 3, 0, "complete"),
        ("p2", 1, 0, 0, "missing"),
        ("p3", 1, 1, 1, "partial"),
        *((f"p{i}", None, 0, 0, "complete") for i in range(4, 10)),
    ],
    "append_comments": [("c7", "p3", None, None, None, None, None)],
    "complete_case_loss": [
        ("AA", 9, 1, 1, 1, 1, 5, 1 / 5, 3 / 8),
        ("BB", 2, 0, 0, 0, 0, 2, 1, 1),
    ],
    # For titles, the chance agreement used in Cohen's kappa is (3 * 4 + 3 * 2) / 36.
    "scorer_agreement": [
        ("title", FIRST, 6, 1, 5 / 6, (5 / 6 - 1 / 2) / (1 / 2)),
        ("title", None, 1, 0, 1, None),
        ("post_text", FIRST, 5, 0, 1, 1),
        ("post_text", None, 1, 0, 1, None),
        ("body", FIRST, 2, 0, 1 / 2, 0),
    ],
    "thread_sentiment": [("p1", 3, 1, 2, 0.5, 1, -0.5), ("p3", 1, 1, 0, None, 1, None)],
    "daily_label_counts": [
        (FIRST, UP, 2),
        (FIRST, DOWN, 1),
        (SECOND, DOWN, 1),
        (THIRD, DOWN, 1),
        (THIRD, UP, 2),
    ],
    "approx_unlisted_cashtags": [("ZZ", 2), ("Y", 1)],
    "community_growth": [
        *(
            ("AA", *row)
            for row in [(FIRST, 2, 2, 2), (SECOND, 1, 0, 2), (THIRD, 3, 3, 5)]
        ),
        *(("BB", *row) for row in [(FIRST, 1, 1, 1), (SECOND, 1, 0, 1)]),
    ],
    "top_symbols_per_day": [
        (FIRST, "AA", "Acme", 1, 2, 0),
        (FIRST, "BB", None, 2, 1, 0),
        (SECOND, "AA", "Acme", 1, 1, 2),
        (SECOND, "BB", None, 2, 1, 1),
        (THIRD, "AA", "Acme", 1, 4, 3),
    ],
    # Forward returns are 3 (AA) and 0.5 (BB) on days with one author, and 1 and 2 on days with two or three.
    "critical_mass_returns": [
        ("successful", 1, 2, 2, 1.75, 1.75),
        ("successful", 2, 2, 1, 1.5, 1.5),
    ],
    "daily_unique_authors": [
        (*row, *[price] * 4)
        for *row, price in [
            ("AA", FIRST, 2, 20),
            ("AA", SECOND, 1, 40),
            ("AA", THIRD, 3, 30),
            ("BB", FIRST, 1, 6),
        ]
    ],
    "cohort_author_days": [(1, "successful", 4, 7)],
    "unique_authors_correlation": [pearson([2, 1, 3, 1], [*AA_LATER, 6])],
    "post_share_correlation": [pearson([3 / 2, 1 / 2, 1, 1 / 2], [*AA_LATER, 6])],
    # Each post share is joined to both symbols' price bars; BB has a forward mean only on March 1.
    "post_share_correlation_pooled": [
        pearson(
            [3 / 2, 3 / 2, 1 / 2, 1 / 2, 1 / 2, 1 / 2, 1], [20, 6, 20, 6, 40, 40, 30]
        )
    ],
    "correlation_sweep": [
        (1, 3, None),
        (2, *pearson(AA_SCORES, AA_LATER)),
        (3, 0, None),
        (5, 0, None),
        (10, 0, None),
    ],
    "rolling_sentiment_correlation": [
        ("AA", FIRST, 1, None),
        ("AA", SECOND, 2, 1),
        ("AA", THIRD, *pearson(AA_SCORES, AA_LATER)),
        ("BB", FIRST, 1, None),
    ],
    "comment_sentiment_panel": [("AA", FIRST, 2, 1, 0.5, 10, 20)],
}


def select_checked_subset(query_name, df):
    """Restrict larger query results to the rows and columns covered by EXPECTED."""
    if query_name == "integrity_audit":
        assert df.count() == 23
        return df.filter(F.col("violations") > 0)
    if query_name == "daily_label_counts":
        filtered_df = df.filter(
            (F.col("symbol") == "AA") & (F.col("score_column") == "vader_score_title")
        )
        return filtered_df.select("created_date", "label", "num_posts")
    if query_name == "correlation_sweep":
        filtered_df = df.filter(
            (F.col("symbol") == "AA") & (F.col("score_column") == "roberta_score_title")
        )
        return filtered_df.select("w", "n", "corr")
    if "x" in df.columns:
        return df.filter(
            ~F.col("x").startswith("rolling_") & (F.col("y") == "rolling_close")
        ).select("n", "corr")
    return df


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("small forum")
    queries = catalog.queries()
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, FORUM.get(table, [])),
            input_dir / f"{table.name}.parquet",
        )

    def run_query(name):
        return collect_sorted_rows(
            select_checked_subset(name, queries[name](spark, str(input_dir)))
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])


def test_label_store_returns_labels_and_status_per_text(
    spark, tmp_path, lexicon, weights
):
    existing_text_labels = dict.fromkeys(schemas.get_label_columns("post_text"), FLAT)
    rows_by_table = {
        schemas.POSTS: [
            post("done", 1, "ann", DOWN, title="good", post_text=None),
            post(
                "new",
                None,
                None,
                None,
                title="good",
                post_text="bad " * 513,
                **existing_text_labels,
            ),
            post("untitled", 1, "ann", None, post_text="bad " * 512),
        ],
        schemas.COMMENTS: [
            comment("done", "new", "bo", (UP, UP), "bad"),
            comment("gone", "new", "bo", (UP, None)),
        ],
        schemas.CLASS_NAMES: [
            {"line_no": i, "line": f"{i}\t{name}"}
            for i, name in enumerate([FLAT, UP, DOWN])
        ],
    }
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / f"{table.name}.parquet"
        )
    lexicon.write.parquet(str(tmp_path / "lexicon.parquet"))
    weights.write.parquet(str(tmp_path / "model_weights.parquet"))
    assert_rows_equal(
        catalog.queries()["label_store"](spark, str(tmp_path)),
        [
            ("done", "title", DOWN, DOWN, "skipped"),
            ("done", "post_text", DOWN, DOWN, "skipped"),
            ("new", "title", UP, UP, "labelled"),
            ("new", "post_text", FLAT, FLAT, "too_long"),
            ("untitled", "title", None, None, "null_text"),
            ("untitled", "post_text", DOWN, DOWN, "labelled"),
            ("done", "body", DOWN, DOWN, "labelled"),
            ("gone", "body", UP, None, "null_text"),
        ],
    )


def test_comment_delay_is_unaffected_by_dst_gap(spark):
    posts_df = make_df(
        spark,
        "id string, created_at timestamp_ntz",
        [("p", datetime(2021, 3, 14, 2, 30))],
    )
    replied_at = datetime(2021, 3, 14, 3, 10, 0, 250_000)
    comments_df = make_df(
        spark, "parent_id string, created_at timestamp_ntz", [("p", replied_at)]
    )
    assert_rows_equal(
        threads.estimate_comment_delays(posts_df, comments_df).select(
            "p50", "max_delay"
        ),
        [(2400.25, 2400.25)],
    )


@pytest.mark.parametrize("method", ["spearman", "kendall"])
def test_distributed_rank_correlation_matches_single_task(spark, method):
    rng = np.random.default_rng(2)
    tied_values = rng.integers(5, size=300).astype(float)
    rows = [
        ("long", a, a + b, None if b > 1 else 7.0)
        for a, b in zip(tied_values, rng.normal(size=300).round(1))
    ]
    rows = make_df(
        spark,
        "g string, a double, b double, c double",
        [*rows, ("short", 1.0, 2.0, None)],
    )
    single_task_rows = collect_sorted_rows(
        correlation_matrix(rows, ["g"], list("abc"), method)
    )
    assert_rows_equal(
        correlation_matrix(rows, ["g"], list("abc"), method, daily=False),
        single_task_rows,
    )
