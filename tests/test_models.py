"""Validate fitted models against NumPy reference implementations and on held-out data."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.jobs import training
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.regression import (
    LogisticModel,
    fit_logistic,
    fit_least_squares,
)
from crowdtape.plans import labels, prediction
from crowdtape.plans.prediction_sql import FEATURE_DAYS, PEAK_AUTHORS
from crowdtape.schemas import COMMENTS
from crowdtape.studies.prediction import price_direction, squeeze_success
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    collect_sorted_rows,
    make_table_df,
)


def add_intercept(*features):
    return np.column_stack([np.ones(len(features[0])), *features])


def logistic(design_matrix, weights):
    return 1 / (1 + np.exp(-design_matrix @ weights))


def reference_penalised_fit(design_matrix, outcomes):
    """Fit L2-penalised logistic regression using a fixed Hessian bound, independently of the library's solver."""
    weights = np.zeros(design_matrix.shape[1])
    hessian_bound = design_matrix.T @ design_matrix / 4 + np.eye(design_matrix.shape[1])
    for _ in range(20_000):
        weights -= np.linalg.solve(
            hessian_bound,
            design_matrix.T @ (logistic(design_matrix, weights) - outcomes) + weights,
        )
    return weights


def test_return_regression_matches_least_squares(spark, data_dir):
    expected = []
    for symbol, features in run_duckdb_query(data_dir, FEATURE_DAYS).groupby("symbol"):
        design_matrix = add_intercept(features.score, features.share)
        y = features.forward_return.to_numpy()
        if len(features) < 4 or np.linalg.matrix_rank(design_matrix) < 3:
            expected.append((symbol, len(features), None, None, None, None))
            continue
        coefficients, rss = np.linalg.lstsq(design_matrix, y)[:2]
        r2 = 1 - rss[0] / (y.var() * len(y)) if np.ptp(y) else None
        expected.append((symbol, len(features), *coefficients, r2))
    assert_rows_equal(prediction.forward_return_regression(spark, data_dir), expected)


def test_collinear_features_yield_null_coefficients(spark):
    df = make_df(
        spark,
        "g int, y double, a double, b double",
        [(0, k * k, k / 10, 1 - k * 0.3) for k in range(9)],
    )
    assert collect_sorted_rows(fit_least_squares(df, ["g"], "y", ["a", "b"])) == [
        (0, 9, None, None, None, None)
    ]


def test_price_direction_trains_only_on_dates_before_cutoff(spark, data_dir):
    features = run_duckdb_query(data_dir, FEATURE_DAYS)
    train = features[features.created_date < date(2022, 1, 1)]
    test = features[features.created_date >= date(2022, 1, 1)]
    weights = reference_penalised_fit(
        add_intercept(train.score, train.share), train.went_up.to_numpy()
    )
    p_up = logistic(add_intercept(test.score, test.share), weights)
    expected = zip(test.symbol, test.created_date, test.went_up, p_up)
    assert_rows_equal(prediction.price_direction_classifier(spark, data_dir), expected)


def test_success_model_predicts_for_every_listed_symbol(spark, data_dir):
    symbols = run_duckdb_query(data_dir, PEAK_AUTHORS)
    train = symbols.dropna()
    outcomes = (train.cohort == "successful").to_numpy()
    weights = reference_penalised_fit(
        add_intercept(np.log1p(train.peak_authors)), outcomes
    )
    p_success = logistic(add_intercept(np.log1p(symbols.peak_authors)), weights)
    expected = zip(symbols.symbol, symbols.cohort, symbols.peak_authors, p_success)
    assert_rows_equal(prediction.cohort_success_model(spark, data_dir), expected)


def test_logistic_fit_handles_separable_and_empty_data(spark):
    x = np.array([-9.0, -3.0, 2.0, 8.0, 11.0])
    df = make_df(spark, "x double, up boolean", zip(x, x > 0))
    model = fit_logistic(df, "up", ["x"])
    assert (model.intercept, model.slopes["x"]) == pytest.approx(
        reference_penalised_fit(add_intercept(x), x > 0)
    )
    assert fit_logistic(df.where(F.col("x") > 99), "up", ["x"]) == LogisticModel(
        0.0, {"x": 0.0}
    )


def test_saved_success_model_has_zero_log_odds_at_critical_mass(spark, store):
    author_counts = {"A": 1, "B": 2, "C": 3, "D": 300, "E": 900}
    authors = make_df(
        spark, "symbol string, unique_authors bigint", author_counts.items()
    )
    cohort = F.when(F.col("unique_authors") > 9, "successful").otherwise("unsuccessful")
    cohorts = authors.select("symbol", cohort.alias("cohort"))
    forecast = squeeze_success(authors, authors.select("symbol"), cohorts)
    training.save_forecast(store, "success", forecast)

    model = LogisticModel.from_table(store.read("success_model"))
    critical_mass = store.read("success_report").first().critical_mass
    assert model == forecast.model
    assert model.intercept + model.slopes["log_size"] * np.log1p(
        critical_mass
    ) == pytest.approx(0, abs=1e-12)


def test_direction_report_computes_metrics_on_held_out_days(spark):
    schema = "symbol string, created_date date, score double, share double, close double, rolling_close double"
    train_rows = [
        ("A", date(2021, 1, day), score, 0.1, 5, 5 + score)
        for day, score in enumerate([1, 1, 1, -1], 1)
    ]
    test_rows = [
        ("A", date(2022, 1, 1), 1, 0.1, 5, 6),
        ("A", date(2022, 1, 2), 1, 0.1, 5, 5),
    ]
    forecast = price_direction(make_df(spark, schema, train_rows + test_rows))
    p_up = forecast.predictions.first().p_up
    assert_rows_equal(
        forecast.report, [(4, 0.75, 2, -(np.log(p_up) + np.log(1 - p_up)) / 2, 0.5)]
    )


def test_distilled_classifier_beats_majority_class_baseline(spark, data_dir):
    result = labels.train_sentiment_classifier(spark, data_dir).toPandas()
    held_out_sql = """SELECT id FROM post_comments WHERE body IS NOT NULL AND
        (created_at < '2022-01-01' AND roberta_score_body IN ('negative', 'neutral', 'positive')) IS NOT TRUE"""
    assert sorted(result.id) == sorted(run_duckdb_query(data_dir, held_out_sql).id)
    assert np.allclose(result.neg + result.neu + result.pos, 1)
    test = result[result.stored_label.isin(["negative", "neutral", "positive"])]
    assert (test.label == test.stored_label).mean() > test.stored_label.value_counts(
        normalize=True
    ).max() + 0.15


def test_held_out_labels_affect_report_but_not_predictions(spark, store):
    examples = [
        ("to the moon", "positive"),
        ("bags again", "negative"),
        ("any news", "neutral"),
    ]
    rows = [
        {
            "id": f"{year}-{k}",
            "body": body,
            "roberta_score_body": label,
            "created_at": datetime(year, 1, 1),
        }
        for year, copies in ((2021, 20), (2022, 1))
        for k, (body, label) in enumerate(examples * copies)
    ]
    comments = make_table_df(spark, COMMENTS, rows)
    predictions = collect_sorted_rows(
        training.distil_classifier(store, comments).drop("stored_label")
    )
    assert_rows_equal(store.read("distilled_report"), [(3, 1, 1 / 3)])

    updated_label = F.when(F.year("created_at") == 2022, "neutral").otherwise(
        F.col("roberta_score_body")
    )
    retrained_predictions = training.distil_classifier(
        store, comments.withColumn("roberta_score_body", updated_label)
    )
    assert (
        collect_sorted_rows(retrained_predictions.drop("stored_label")) == predictions
    )
    assert_rows_equal(
        store.read("distilled_confusion"),
        [("neutral", label, 1) for _, label in examples],
    )


def test_learned_words_extend_the_lexicon(spark, store, lexicon):
    examples = [("good TENDIES!", "positive"), ("bad bags, bags", "negative")] * 5
    rows = [
        {"id": str(k), "body": body, "roberta_score_body": label}
        for k, (body, label) in enumerate(examples)
    ]
    training.extend_lexicon(store, make_table_df(spark, COMMENTS, rows), lexicon)
    learned_lexicon = store.read(training.LEARNED_LEXICON)
    assert_rows_equal(
        learned_lexicon, [("tendies", "word", np.log(6)), ("bags", "word", -np.log(6))]
    )
    scored_df = LexiconScorer(lexicon.union(learned_lexicon)).score(
        spark.range(1), F.lit("tendies"), "sentiment"
    )
    assert scored_df.first().sentiment.label == "positive"
