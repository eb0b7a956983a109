"""Linear and logistic regression, fitted from aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.functions.arrays import optimizer_barrier
from crowdtape.functions.statistics import (
    has_residual_variance,
    regress_out,
    snap_to_zero,
)

_MAX_NEWTON_ITERATIONS = 100
# Newton's method converges quadratically, so the error after a step this small is roughly its square.
_STEP_TOLERANCE = 1e-6


def covariance_matrices(
    df: DataFrame, keys: Sequence[str], observation: Column, max_variables: int
) -> DataFrame:
    """Compute `n`, `means` and the `covariance` matrix per group for an array of up to `max_variables` variables.

    Null observations are skipped. Each matrix row is aggregated as a separate group, which keeps the
    generated code small enough for the JVM to compile.
    """
    covariances = F.array(
        *(F.covar_pop("value", F.get("observation", j)) for j in range(max_variables))
    )
    matrix_rows = (
        df.select(*keys, optimizer_barrier(observation).alias("observation"))
        .select("*", F.posexplode_outer("observation").alias("i", "value"))
        .groupBy(*keys, "i")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            covariances.alias("cells"),
        )
    )
    matrix = F.sort_array(
        F.collect_list(F.when(F.col("n") > 0, F.struct("i", "mean", "cells")))
    )
    return (
        matrix_rows.groupBy(*keys)
        .agg(F.max("n").alias("n"), matrix.alias("matrix"))
        .select(
            *keys,
            "n",
            F.col("matrix.mean").alias("means"),
            F.col("matrix.cells").alias("covariance"),
        )
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit an OLS model per group, returning `n`, `intercept`, `b_<feature>` and `r2`. Inputs must be non-null.

    The estimates are null if a group has no more rows than coefficients, or if the features are collinear.
    """
    y = len(features)
    covariance = F.col("covariance")
    means = F.col("means")
    solved = F.col("solved")
    slopes = {
        f"b_{name}": solved[k][y] / solved[k][k] for k, name in enumerate(features)
    }
    intercept = means[y] - sum(
        slope * means[k] for k, slope in enumerate(slopes.values())
    )
    r2 = F.when(
        has_residual_variance(covariance, F.lit(y)),
        snap_to_zero(1 - solved[y][y] / covariance[y][y]),
    )
    solution = regress_out(covariance, F.sequence(F.lit(0), F.lit(y - 1)))
    return (
        covariance_matrices(df, keys, F.array(*features, target), y + 1)
        .withColumn("solved", F.when(F.col("n") > y + 1, solution))
        .withColumns({"intercept": intercept, **slopes, "r2": r2})
        .select(*keys, "n", "intercept", *slopes, "r2")
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model that predicts a binary outcome from feature columns."""

    intercept: float
    slopes: dict[str, float]

    def log_odds(self) -> Column:
        """Return the predicted log odds for each row."""
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the predicted probability for each row."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def log_loss(self, target: str) -> Column:
        """Return each row's log loss, in a numerically stable form that stays finite for confident mispredictions."""
        negative_margin = F.when(F.col(target), -self.log_odds()).otherwise(
            self.log_odds()
        )
        return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(negative_margin))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame of `term` and `coefficient`."""
        terms = {"intercept": self.intercept, **self.slopes}
        coefficients = F.create_map(
            *(F.lit(part) for term in terms.items() for part in term)
        )
        return spark.range(0, 1, 1, 1).select(
            F.explode(coefficients).alias("term", "coefficient")
        )

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> Self:
        """Load a model from the output of `to_table`."""
        terms = dict(coefficients_df.select("term", "coefficient").collect())
        return cls(terms.pop("intercept"), terms)


def fit_logistic(df: DataFrame, target: str, features: Sequence[str]) -> LogisticModel:
    """Fit a logistic regression by minimising total log loss plus half the squared L2 norm, intercept included.

    The penalty makes the minimum unique even for separable or empty data. MLlib can't penalise the
    intercept, so this implements Newton's method directly. Each iteration is one aggregation over `df`,
    which should be materialized, and only the loss, gradient and Hessian are collected to the driver.
    """
    p = F.col("p")
    terms = [F.lit(1.0), *map(F.col, features)]
    gradient_expr = F.array(
        *(F.sum((p - F.col(target).cast("double")) * term) for term in terms)
    )
    hessian_expr = F.array(
        *(F.sum(p * (1 - p) * row * column) for row in terms for column in terms)
    )

    def build_model(weights: np.ndarray) -> LogisticModel:
        return LogisticModel(
            float(weights[0]), dict(zip(features, weights[1:].tolist()))
        )

    accepted_weights = np.zeros(len(terms))
    accepted_loss = np.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        weights = accepted_weights + step
        model = build_model(weights)
        scored_df = df.withColumns(
            {"p": model.probability(), "loss": model.log_loss(target)}
        )
        loss, gradient, flat_hessian = scored_df.agg(
            F.sum("loss"), gradient_expr, hessian_expr
        ).first()
        if loss is None:
            return model
        loss += weights @ weights / 2
        if loss > accepted_loss * (1 + 1e-9):
            step /= 2
            continue
        accepted_weights, accepted_loss = weights, loss
        hessian = np.reshape(flat_hessian, (len(terms), len(terms))) + np.eye(
            len(terms)
        )
        step = -np.linalg.solve(hessian, gradient + weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return build_model(accepted_weights + step)
    raise ArithmeticError(
        "the logistic model did not converge; are all features finite?"
    )
