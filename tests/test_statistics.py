"""Check correlations and hypothesis tests against worked examples and NumPy reference implementations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.operators.correlation import correlation_matrix
from crowdtape.operators.significance import granger_tests, rank_sum_test, t_test
from crowdtape.plans import cohort_sentiment, cohort_sentiment_sql, sentiment_and_price
from crowdtape.plans.prices_sql import bars_sql
from crowdtape.plans.sentiment_and_price_sql import panel_sql, pooled_panel_sql
from crowdtape.plans.signals_sql import daily_scores_sql
from crowdtape.schemas import PRICE_FIELDS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    make_df,
)


def f_upper_tail(statistic, df1, df2):
    """Compute the F-test p-value by Gaussian quadrature over `theta`, where `tan(theta)**2 = df1 * F / df2`."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_from(lower_bound):
        half_width = (math.pi / 2 - lower_bound) / 2
        angles = lower_bound + half_width * (nodes + 1)
        return (
            half_width
            * weights
            @ (np.sin(angles) ** (df1 - 1) * np.cos(angles) ** (df2 - 1))
        )

    return float(
        integrate_from(math.atan(math.sqrt(df1 * statistic / df2))) / integrate_from(0)
    )


def granger(effect, cause, lags):
    """Return `n`, `status` and the six Granger test statistics from restricted and full least-squares fits."""
    effect, cause = np.asarray(effect, float), np.asarray(cause, float)
    n = max(len(effect) - lags, 0)
    dof = n - 2 * lags - 1
    if dof < 1:
        return n, "too_short", *[None] * 6
    matrix = np.column_stack(
        [series[k : k + n] for series in (effect, cause) for k in range(lags)]
        + [effect[lags:]]
    )
    if np.ptp(matrix, axis=0).min() == 0:
        return n, "degenerate", *[None] * 6
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    if np.linalg.matrix_rank(matrix, tol=1e-9) < matrix.shape[1]:
        return n, "degenerate", *[None] * 6
    rss_restricted, rss_full = (
        float(np.linalg.lstsq(matrix[:, :k], matrix[:, -1])[1][0])
        for k in (lags, 2 * lags)
    )
    f_stat = dof * (rss_restricted / rss_full - 1) / lags
    chi2 = n * (rss_restricted / rss_full - 1)
    lr = n * math.log(rss_restricted / rss_full)
    return (
        n,
        "ok",
        f_stat,
        f_upper_tail(max(f_stat, 0), lags, dof),
        chi2,
        math.exp(-chi2 / 2),
        lr,
        math.exp(-lr / 2),
    )


def granger_both_directions(panel_pdf, metric, lags):
    yield "sentiment_to_price", granger(panel_pdf[metric], panel_pdf.score, lags)
    yield "price_to_sentiment", granger(panel_pdf.score, panel_pdf[metric], lags)


@pytest.fixture(scope="module")
def symbol_days(data_dir):
    panel_pdf = run_duckdb_query(
        data_dir,
        panel_sql(
            daily_scores_sql("roberta_score_post_text"), bars_sql(5), "2022-11-01"
        ),
    )
    return panel_pdf.dropna().sort_values("created_date").groupby("symbol")


@pytest.mark.parametrize(
    "method, expected",
    [("pearson", 0.917286), ("spearman", 0.763158), ("kendall", 0.666667)],
)
def test_correlation_uses_pairwise_complete_rows(spark, method, expected):
    a = [1, 2, 2, 4, 7, None, 3]
    b = [2, 1, 4, 4, 9, 3, None]
    df = make_df(
        spark,
        "g int, a int, b int, flat double, blank int",
        [(0, *pair, 0.1, None) for pair in zip(a, b)],
    )
    matrix_df = correlation_matrix(df, ["g"], ["a", "b", "flat", "blank"], method)
    cells = {(row.x, row.y): (row.n, row.corr) for row in matrix_df.collect()}
    assert len(cells) == 16
    assert cells["a", "b"] == cells["b", "a"] == (5, pytest.approx(expected, abs=1e-6))
    assert cells["a", "a"] == (6, pytest.approx(1))
    assert (cells["a", "flat"], cells["flat", "flat"], cells["a", "blank"]) == (
        (6, None),
        (7, None),
        (0, None),
    )


def test_rejects_unknown_correlation_method(spark):
    with pytest.raises(ValueError, match="cosine"):
        correlation_matrix(spark.range(1), [], ["id"], "cosine")


def test_granger_worked_example(spark):
    cause = [1, 0, -1, 1, 1, 0, -1, -1, 0, 1, 0, 1, -1, 0]
    effect = [10, 12, 11, 9, 12, 14, 12, 9, 8, 10, 13, 11, 14, 10]
    df = make_df(
        spark,
        "g int, day int, mood int, price int",
        zip([0] * 14, range(14), cause, effect),
    )
    result = (
        granger_tests(df, ["g"], ["day"], "mood", ["price"], [2])
        .filter(F.col("signal_is_cause"))
        .first()
    )
    expected = (12, 76.185675, 1.775854e-05, 261.208029, 37.503922)
    assert (
        result.n,
        result.f_stat,
        result.f_p,
        result.chi2,
        result.lr,
    ) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("direction", ["sentiment_to_price", "price_to_sentiment"])
def test_granger_for_every_symbol(spark, data_dir, symbol_days, direction):
    expected = [
        (
            symbol,
            metric,
            *dict(granger_both_directions(panel_pdf, metric, 2))[direction],
        )
        for symbol, panel_pdf in symbol_days
        for metric in PRICE_FIELDS
    ]
    assert {row[3] for row in expected} == {"ok", "too_short", "degenerate"}
    assert_rows_equal(
        getattr(sentiment_and_price, f"granger_{direction}")(spark, data_dir), expected
    )


def test_granger_lag_sweep(spark, data_dir, symbol_days):
    expected = [
        (symbol, direction, lags, *result[:4])
        for symbol, panel_pdf in symbol_days
        for lags in range(1, 6)
        for direction, result in granger_both_directions(panel_pdf, "close", lags)
    ]
    assert_rows_equal(sentiment_and_price.granger_lag_sweep(spark, data_dir), expected)


def test_granger_on_pooled_baskets(spark, data_dir):
    pooled_pdf = run_duckdb_query(
        data_dir, pooled_panel_sql("roberta_score_post_text", 5, "2022-11-01")
    ).dropna()
    expected = [
        (int(basket_id), direction, metric, *result)
        for basket_id, panel_pdf in pooled_pdf.sort_values(
            ["created_date", "symbol_pos"]
        ).groupby("basket_id")
        for metric in PRICE_FIELDS
        for direction, result in granger_both_directions(panel_pdf, metric, 2)
    ]
    assert_rows_equal(sentiment_and_price.granger_pooled(spark, data_dir), expected)


def test_two_sample_worked_examples(spark):
    samples = {
        "usual": ([1, 2, 3], [2, 4, 6, 8]),
        "constant": ([1, 1], [2, 2]),
        "one-sided": ([1, 2], []),
    }
    rows = [
        (name, k, value)
        for name, pair in samples.items()
        for k in (1, 2)
        for value in pair[k - 1]
    ]
    df = make_df(spark, "g string, k int, v double", rows)
    assert_rows_equal(
        t_test(df, ["g"], "v", F.col("k")),
        [
            ("usual", 3, 4, 2, 5, -1.872563, 0.120018),
            ("constant", 2, 2, 1, 2, None, None),
            ("one-sided", 2, 0, 1.5, None, None, None),
        ],
        tolerance=1e-6,
    )
    assert_rows_equal(
        rank_sum_test(df, ["g"], "v", F.col("k")).select("g", "rank_sum", "z"),
        [
            ("usual", 7.5, -4.5 / math.sqrt(8)),
            ("constant", 3, -2 / math.sqrt(5 / 3)),
            ("one-sided", None, None),
        ],
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (cohort_sentiment.cohort_ttest, cohort_sentiment_sql.COHORT_T_STATISTICS),
        (
            cohort_sentiment.pre_squeeze_ttest,
            cohort_sentiment_sql.PRE_SQUEEZE_T_STATISTICS,
        ),
    ],
    ids=["all days", "before the peak"],
)
def test_cohort_t_tests(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop("p_value"), statement, data_dir)
    for row in result_df.collect():
        expected_p_value = (
            None
            if row.t_stat is None
            else f_upper_tail(row.t_stat**2, 1, row.n1 + row.n2 - 2)
        )
        assert row.p_value == pytest.approx(expected_p_value, abs=1e-9)


def test_cohort_rank_sum_test(spark, data_dir):
    result_df = cohort_sentiment.cohort_ranksum(spark, data_dir)
    assert_matches_sql(
        result_df.drop("p_value"), cohort_sentiment_sql.COHORT_RANK_SUMS, data_dir
    )
    for row in result_df.collect():
        assert row.p_value == pytest.approx(
            None if row.z is None else math.erfc(abs(row.z) / math.sqrt(2))
        )
