"""Shared helpers for supervised classifiers: bounded sampling of training examples, and logistic calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` documents, sampled by a hash of their id.

    Labels must be 0 or 1 in `label_column`; other values and null ids are ignored. Conflicting labels resolve to 1,
    and rows that share an id are deduplicated by keeping the maximum text. Only the sampled texts are shuffled.
    """
    sample = (
        labels.filter(F.col(label_column).isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic (sigmoid) function in a form that avoids overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method.

    Weak L2 regularisation towards the prior keeps the fit stable when labels are separable or scarce.
    """
    coefficients = np.zeros(len(prior))
    for _ in range(50):
        predicted = probability(features @ coefficients)
        gradient = features.T @ (predicted - labels) + l2_penalty * (
            coefficients - prior
        )
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(prior))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
