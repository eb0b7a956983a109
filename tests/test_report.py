"""Tests for the report job and the correlation entry points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.dates import Period
from crowdtape.jobs import report
from crowdtape.operators import signals
from crowdtape.plans import catalog
from crowdtape.schemas import COHORTS, POST_LINKS, POSTS, PRICES
from crowdtape.sources.raw_files import PRICE_CSV_HEADER
from crowdtape.sources.tables import TableFolder
from crowdtape.studies import cohort_sentiment, community_size, sentiment_and_price
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    collect_sorted_rows,
    write_lines,
)


def test_published_report_matches_individual_queries(spark, data_dir, store):
    tables = TableFolder(spark, data_dir)
    store.publish("cohort_ttest", spark.range(5))
    report.write_report(tables, tables.read(COHORTS), store)

    expected_summary = []
    for name, column in report.MAIN_COLUMNS.items():
        expected = catalog.queries()[name](spark, data_dir).collect()
        assert_rows_equal(store.read(name), expected)
        values = [abs(row[column]) for row in expected if row[column] is not None]
        expected_summary.append((name, len(expected), len(values), sum(values)))
    assert_rows_equal(report.summarise_report(store), expected_summary)
    assert_rows_equal(
        catalog.queries()["study_report"](spark, data_dir), expected_summary
    )
    partitions = {
        file.split("/")[-2] for file in store.read("posters_series").inputFiles()
    }
    assert partitions == {"series_year=2021", "series_year=2022"}


def test_single_symbol_basket_with_csv_prices_matches_symbol_correlation(
    spark, data_dir, tmp_path
):
    tables = TableFolder(spark, data_dir)
    bars = tables.read(PRICES).where(F.col("symbol") == "ZUQ").drop("symbol").collect()
    lines = (
        ",".join("" if value is None else str(value) for value in bar) for bar in bars
    )
    prices_dir = write_lines(tmp_path / "zuq_us_d.csv", PRICE_CSV_HEADER, *lines)

    options = {"label_column": "vader_score_title", "window": 3}
    symbol_df = report.correlate(
        tables, ["ZUQ"], periods=[settings.PANEL_PERIOD], **options
    ).drop("symbol", "period_start")
    pooled_rows = collect_sorted_rows(
        report.correlate_basket(tables, ["ZUQ"], prices_dir, **options)
    )
    assert len(pooled_rows) == 121
    assert_rows_equal(symbol_df, pooled_rows)


def test_sentiment_series_is_exported_to_label_directory(spark, data_dir, store):
    tables = TableFolder(spark, data_dir)
    label_sums = signals.daily_label_sums(
        signals.encode_mentions(tables.read(POSTS), tables.read(POST_LINKS))
    )
    series_df = report.export_sentiment_series(
        store, label_sums, tables.read(COHORTS), "vader_score_post_text"
    )
    assert {file.split("/")[-3] for file in series_df.inputFiles()} == {
        "vader_score_post_text"
    }


def test_custom_report_applies_settings_to_every_table(spark, data_dir):
    tables = TableFolder(spark, data_dir)
    period = Period.of("2021-07-01", "2023-02-01")
    label_column = "vader_score_title"
    posts, links, prices, cohorts = map(
        tables.read, (POSTS, POST_LINKS, PRICES, COHORTS)
    )
    label_sums = signals.daily_label_sums(signals.encode_mentions(posts, links))
    author_days = community_size.join_author_days_to_prices(
        signals.count_daily_authors(signals.mentions(posts, links)), prices, 3
    )
    shares = signals.daily_shares(posts, links)
    results = {
        "sentiment_price_correlation": sentiment_and_price.correlation(
            label_sums, prices, label_column, [period], 3
        ),
        "basket_correlation_pooled": sentiment_and_price.compute_pooled_correlation(
            label_sums, prices, cohorts, label_column, period, 3
        ),
        "granger_pooled": sentiment_and_price.run_pooled_granger_tests(
            label_sums, prices, cohorts, label_column, period, 3, 3
        ),
        "period_mean_sentiment": cohort_sentiment.compute_yearly_means(
            label_sums, [2022, 2023]
        ),
        "cohort_ttest": cohort_sentiment.compare_means(label_sums, cohorts),
        "sentiment_series": cohort_sentiment.build_chart_series(
            label_sums, cohorts, label_column
        ),
        "post_share_correlation_pooled": community_size.compute_pooled_share_correlation(
            shares, prices, cohorts, 3
        ),
        "cohort_author_days": community_size.compute_cohort_totals(
            author_days, cohorts
        ),
        "unique_authors_correlation": community_size.compute_author_correlation(
            author_days, cohorts
        ),
        "posters_series": community_size.chart_series(
            author_days, cohorts, [2022, 2023]
        ),
    }
    expected_summary = []
    for name, column in report.MAIN_COLUMNS.items():
        values = results[name].select(column).toPandas()[column].astype(float)
        expected_summary.append(
            (name, len(values), int(values.count()), float(values.abs().sum()))
        )
    assert_rows_equal(
        catalog.queries()["custom_study_report"](spark, data_dir), expected_summary
    )


def test_granger_study_matches_least_squares(spark, data_dir):
    panel_pdf = run_duckdb_query(
        data_dir,
        """
        WITH scores AS (
            SELECT created_at::DATE AS trade_date,
                   avg(list_position(['negative', 'neutral', 'positive'], roberta_score_title) - 2) AS score
            FROM posts JOIN posts_stocks_xref USING (id)
            WHERE symbol = 'ZUQ' AND author IS NOT NULL AND COLUMNS('_score_') IN ('negative', 'neutral', 'positive')
              AND created_at >= '2021-07-01' AND created_at < '2023-02-01' GROUP BY ALL),
        bars AS (
            SELECT trade_date, close FROM prices WHERE symbol = 'ZUQ'
            QUALIFY open + high + low + close + volume IS NOT NULL AND count(open + high + low + close + volume)
                OVER (ORDER BY trade_date ROWS BETWEEN 6 FOLLOWING AND 8 FOLLOWING) = 3)
        FROM scores JOIN bars USING (trade_date) ORDER BY trade_date""",
    )
    n = len(panel_pdf) - 3

    def compute_rss(*predictors):
        lagged_columns = [
            panel_pdf[name].to_numpy()[lag : lag + n]
            for name in predictors
            for lag in range(3)
        ]
        return np.linalg.lstsq(
            np.column_stack([np.ones(n), *lagged_columns]),
            panel_pdf.close.to_numpy()[3:],
        )[1][0]

    relative_rss_diff = compute_rss("close") / compute_rss("close", "score") - 1
    results_pdf = catalog.queries()["granger_study"](spark, data_dir).toPandas()
    actual_pdf = results_pdf.query(
        "symbol == 'ZUQ' and metric == 'close' and direction == 'sentiment_to_price'"
    )
    assert actual_pdf[["n", "f_stat", "chi2"]].values.tolist() == [
        pytest.approx([n, relative_rss_diff * (n - 7) / 3, relative_rss_diff * n])
    ]
    assert (results_pdf.symbol.isna() != results_pdf.basket_id.isna()).all()
    assert set(results_pdf.groupby(["symbol", "basket_id"], dropna=False).size()) == {
        10
    }


def test_granger_study_warns_on_empty_input(spark, data_dir, caplog):
    tables = TableFolder(spark, data_dir)
    period = Period.of("1999-01-01", "1999-02-01")
    assert report.run_granger_tests(
        tables, report.create_baskets_df(spark, []), period=period
    ).isEmpty()
    assert "nothing to test" in caplog.text


def test_fdr_correction_handles_multiple_chunks_and_ties(spark):
    rng = np.random.default_rng(3)
    families = {
        "up": (rng.random(60) ** 4).round(3).tolist(),
        "down": [0.03, 0.04, 0.04, 0.5],
    }
    rows = [
        (f"S{i}", name, "close", p, "ok")
        for name, p_values in families.items()
        for i, p in enumerate(p_values)
    ]
    expected = []
    for *test_key, p, _ in rows:
        p_values = families[test_key[1]]
        q = min(
            len(p_values) * threshold / sum(value <= threshold for value in p_values)
            for threshold in p_values
            if threshold >= p
        )
        expected.append((*test_key, p, len(p_values), q, q <= 0.05))
    schema = "symbol string, direction string, metric string, f_p double, status string"
    results_df = make_df(
        spark, schema, [*rows, ("X", "up", "close", None, "too_short")]
    )
    assert_rows_equal(
        sentiment_and_price.control_false_discoveries(results_df, stretch=7), expected
    )
