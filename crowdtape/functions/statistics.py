"""Column expressions for statistics.

Correlation and least squares are derived from centred co-moments, which Spark aggregates in one pass. Tail
probabilities are computed in the JVM by the Commons Math library that ships with Spark.
"""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Treat a series as constant if its standard deviation is at most this fraction of its mean (floating-point noise).
CONSTANT_TOLERANCE = 1e-13
# Treat a variable as collinear if the regressors leave at most this fraction of its variance unexplained.
COLLINEAR_TOLERANCE = 1e-11
# Statistics with an absolute value below this are reported as zero.
ZERO_TOLERANCE = 1e-9
# Values equal to this many decimal places are ties, so floating-point noise can't affect their order.
TIE_DECIMALS = 6


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _variance_noise_floor(mean: Column) -> Column:
    return F.pow(mean * CONSTANT_TOLERANCE, 2)


class CoMoments(NamedTuple):
    """The count, centred sums of products and means of two variables, over rows where both are non-null."""

    n: Column
    sxy: Column
    sxx: Column
    syy: Column
    mean_x: Column
    mean_y: Column

    @classmethod
    def of(cls, x: str, y: str) -> Self:
        """Build the aggregate expressions for the co-moments of columns `x` and `y`."""
        aggregates = (
            F.regr_count,
            F.regr_sxy,
            F.regr_sxx,
            F.regr_syy,
            F.regr_avgx,
            F.regr_avgy,
        )
        return cls(*(aggregate(y, x) for aggregate in aggregates))

    def correlation(self) -> list[Column]:
        """Return `n` and `corr`. `corr` is null if either variable is constant, where Spark's built-in `corr` fails."""
        both_have_variance = (
            self.sxx > self.n * _variance_noise_floor(self.mean_x)
        ) & (self.syy > self.n * _variance_noise_floor(self.mean_y))
        corr = F.greatest(
            F.lit(-1.0), F.least(F.lit(1.0), self.sxy / F.sqrt(self.sxx * self.syy))
        )
        return [
            self.n.cast("bigint").alias("n"),
            F.when(both_have_variance, snap_to_zero(corr)).alias("corr"),
        ]


def pearson(x: str, y: str, over: WindowSpec | None = None) -> list[Column]:
    """Return the `n` and `corr` aggregates for a group or window frame, ignoring rows where either value is null."""
    moments = CoMoments.of(x, y)
    return (
        moments
        if over is None
        else CoMoments(*(moment.over(over) for moment in moments))
    ).correlation()


def has_residual_variance(matrix: Column, index: Column) -> Column:
    """Check whether variable `index` has non-negligible variance in `matrix`, relative to `covariance` and `means`."""
    original_variance = F.col("covariance")[index][index]
    threshold = F.greatest(
        original_variance * COLLINEAR_TOLERANCE,
        _variance_noise_floor(F.col("means")[index]),
    )
    return matrix[index][index] > threshold


def regress_out(matrix: Column, regressor_indices: Column) -> Column:
    """Apply Gauss-Jordan elimination to a covariance matrix, pivoting on the variables at `regressor_indices`.

    In the result `m`, `m[y][y]` is the residual variance of any other variable y after a least-squares
    fit on an intercept and the regressors, and `m[k][y] / m[k][k]` is the coefficient of regressor k.
    The result is null if a regressor is constant or collinear with the others.
    """

    def eliminate(m: Column, k: Column) -> Column:
        def reduce_row(row: Column) -> Column:
            return F.zip_with(
                row, m[k], lambda cell, pivot_cell: cell - row[k] / m[k][k] * pivot_cell
            )

        reduced_rows = F.transform(
            m, lambda row, i: F.when(i == k, row).otherwise(reduce_row(row))
        )
        return F.when(has_residual_variance(m, k), reduced_rows)

    return F.aggregate(
        regressor_indices, matrix.cast("array<array<double>>"), eliminate
    )


def _call_special_function(function_name: str, *args: Column) -> Column:
    class_name, method_name = (
        f"org.apache.commons.math3.special.{function_name}".rsplit(".", 1)
    )
    double_args = [arg.cast("double") for arg in args]
    all_non_null = sum(double_args[1:], double_args[0]).isNotNull()
    return F.when(
        all_non_null,
        F.reflect(F.lit(class_name), F.lit(method_name), *double_args).cast("double"),
    )


def f_test_p_value(statistic: Column, df1: Column, df2: Column) -> Column:
    """Return P(F > statistic) under the F distribution."""
    return _call_special_function(
        "Beta.regularizedBeta", df2 / (df2 + df1 * statistic), df2 / 2, df1 / 2
    )


def t_two_sided_p_value(statistic: Column, df: Column) -> Column:
    """Return P(|T| > |statistic|) under Student's t distribution."""
    return f_test_p_value(statistic * statistic, F.lit(1), df)


def chi2_p_value(statistic: Column, df: Column) -> Column:
    """Return P(X > statistic) under the chi-squared distribution."""
    return _call_special_function("Gamma.regularizedGammaQ", df / 2, statistic / 2)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return P(|Z| > |z|) under the standard normal distribution."""
    return _call_special_function("Erf.erfc", F.abs(z) / math.sqrt(2))
