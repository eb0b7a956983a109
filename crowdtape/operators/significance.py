"""Per-group significance tests: two-sample tests and Granger (1969) causality.

In the two-sample tests, `sample_id` assigns each row to sample 1 or 2. Rows with any other `sample_id` or a
null value are excluded from both samples, but their group still appears in the output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdtape.functions.arrays import let, optimizer_barrier
from crowdtape.functions.statistics import (
    TIE_DECIMALS,
    chi2_p_value,
    f_test_p_value,
    has_residual_variance,
    normal_two_sided_p_value,
    regress_out,
    snap_to_zero,
    t_two_sided_p_value,
)
from crowdtape.operators.partitioning import with_lookahead_columns
from crowdtape.operators.regression import covariance_matrices

STATISTICS = ("f_stat", "f_p", "chi2", "chi2_p", "lr", "lr_p")


def t_test(
    df: DataFrame, keys: Sequence[str], value_column: str, sample_id: Column
) -> DataFrame:
    """Run Student's two-sided t-test with equal variances. The result is null if a sample is empty or both are constant."""
    aggregates = []
    for i in (1, 2):
        values = F.when(sample_id == i, F.col(value_column))
        aggregates += [
            F.count(values).alias(f"n{i}"),
            snap_to_zero(F.avg(values)).alias(f"mean{i}"),
            F.var_pop(values).alias(f"variance{i}"),
            (F.min(values) < F.max(values)).alias(f"varies{i}"),
        ]
    n1, n2 = F.col("n1"), F.col("n2")
    dof = n1 + n2 - 2
    pooled_variance = (n1 * F.col("variance1") + n2 * F.col("variance2")) / dof
    t_stat = (F.col("mean1") - F.col("mean2")) / F.sqrt(
        pooled_variance * (1 / n1 + 1 / n2)
    )
    is_defined = (n1 > 0) & (n2 > 0) & (F.col("varies1") | F.col("varies2"))
    return (
        df.groupBy(*keys)
        .agg(*aggregates)
        .select(
            *keys,
            n1,
            n2,
            "mean1",
            "mean2",
            F.when(is_defined, snap_to_zero(t_stat)).alias("t_stat"),
        )
        .withColumn("p_value", t_two_sided_p_value(F.col("t_stat"), dof))
        .withColumn("p_value", snap_to_zero(F.col("p_value")))
    )


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], value_column: str, sample_id: Column
) -> DataFrame:
    """Run Wilcoxon's two-sided rank-sum test without tie or continuity correction. The result is null if a sample is empty.

    Ranks come from a cumulative count over the distinct rounded values rather than over the rows. Scores
    between -1 and 1 have at most two million such values, regardless of group size.
    """
    count1, count2 = F.col("first"), F.col("second")
    value_counts = df.groupBy(
        *keys, F.round(value_column, TIE_DECIMALS).alias("level")
    ).agg(
        F.count(F.when(sample_id == 1, F.col(value_column))).alias("first"),
        F.count(F.when(sample_id == 2, F.col(value_column))).alias("second"),
    )
    cumulative_count = F.sum(count1 + count2).over(
        Window.partitionBy(*keys).orderBy("level")
    )
    rank_sums = (
        value_counts.withColumn(
            "mid_rank", cumulative_count - (count1 + count2 - 1) / 2
        )
        .groupBy(*keys)
        .agg(
            F.sum(count1).alias("n1"),
            F.sum(count2).alias("n2"),
            F.sum(count1 * F.col("mid_rank")).alias("total"),
        )
    )
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    z = F.try_divide(
        F.col("rank_sum") - n1 * (n1 + n2 + 1) / 2, F.sqrt(n1 * n2 * (n1 + n2 + 1) / 12)
    )
    return (
        rank_sums.select(
            *keys,
            "n1",
            "n2",
            F.when((n1 > 0) & (n2 > 0), F.col("total")).alias("rank_sum"),
        )
        .withColumn("z", z)
        .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
    )


def granger_tests(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    signal: str,
    metrics: Sequence[str],
    lags: Sequence[int],
    piece: Column | None = None,
) -> DataFrame:
    """Test whether past values of `signal` help predict each of `metrics`, and vice versa.

    Input columns must be non-null, and lags are measured in rows. Returns one row per key, `metric`,
    `num_lags` and `signal_is_cause`. Where the test is undefined, `status` is "too_short" or "degenerate"
    and the `STATISTICS` columns are null. `piece` splits long series into chunks; see `with_lookahead_columns`.
    """
    if min(lags) < 1:
        raise ValueError(f"lags must be at least 1, not {min(lags)}")
    window_size = max(lags) + 1

    def collect_window_values(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(0, window_size - 1)
        return {
            name: F.collect_list(F.col(name).cast("double")).over(frame)
            for name in (signal, *metrics)
        }

    # At lag p, an observation is a row plus the next p rows. Its last value is the prediction target.
    series_df = df.select(*keys, *order_by, signal, *metrics)
    metric_structs = [
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("stretch"))
        for name in metrics
    ]
    observations_df = (
        with_lookahead_columns(
            series_df, keys, order_by, collect_window_values, window_size - 1, piece
        )
        .select(
            *keys, F.col(signal).alias("signal"), F.inline(F.array(*metric_structs))
        )
        .withColumn("num_lags", F.explode(F.array(*map(F.lit, lags))))
    )
    length = F.col("num_lags") + 1
    observation = F.concat(F.slice("signal", 1, length), F.slice("stretch", 1, length))
    test_keys = [*keys, "metric", "num_lags"]
    moments = covariance_matrices(
        observations_df,
        test_keys,
        F.when(F.size("signal") >= length, observation),
        2 * window_size,
    )
    return _compute_test_statistics(_fit_both_directions(moments)).select(
        *test_keys, "signal_is_cause", "n", "status", *STATISTICS
    )


def _fit_both_directions(moments: DataFrame) -> DataFrame:
    """Add `gain` for each direction: the relative increase in the effect's residual variance without the cause's lags."""
    p = F.col("num_lags")
    effect_start = F.when(F.col("signal_is_cause"), p + 1).otherwise(0)
    cause_start = p + 1 - effect_start
    target_index = effect_start + p

    def compute_gain(restricted_cov: Column, full_cov: Column) -> Column:
        restricted_var = restricted_cov[target_index][target_index]
        full_var = full_cov[target_index][target_index]
        return F.when(
            has_residual_variance(full_cov, target_index),
            F.greatest((restricted_var - full_var) / full_var, F.lit(0.0)),
        )

    gain = let(
        regress_out(
            F.col("covariance"), F.sequence(effect_start, effect_start + p - 1)
        ),
        lambda cov: let(
            regress_out(cov, F.sequence(cause_start, cause_start + p - 1)),
            partial(compute_gain, cov),
        ),
    )
    return (
        moments.withColumn("signal_is_cause", F.explode(F.lit([True, False])))
        .withColumn("df", F.col("n") - 2 * p - 1)
        .withColumn("gain", optimizer_barrier(F.when(F.col("df") >= 1, gain)))
    )


def _compute_test_statistics(fits: DataFrame) -> DataFrame:
    n = F.col("n")
    p = F.col("num_lags")
    dof = F.col("df")
    gain = F.col("gain")
    return fits.withColumns(
        {
            "status": F.when(dof < 1, "too_short")
            .when(gain.isNull(), "degenerate")
            .otherwise("ok"),
            "f_stat": snap_to_zero(gain * dof / p),
            "chi2": snap_to_zero(gain * n),
            "lr": snap_to_zero(F.log1p(gain) * n),
        }
    ).withColumns(
        {
            "f_p": f_test_p_value(F.col("f_stat"), p, dof),
            "chi2_p": chi2_p_value(F.col("chi2"), p),
            "lr_p": chi2_p_value(F.col("lr"), p),
        }
    )
