"""Per-group correlation matrices in long format.

Nulls are handled by pairwise deletion: each pair of columns uses the rows where both are non-null.
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtape.functions import ranks
from crowdtape.functions.statistics import (
    TIE_DECIMALS,
    CoMoments,
    pearson,
    snap_to_zero,
)
from crowdtape.operators.partitioning import with_global_row_number
from crowdtape.scratch import Scratch, materialize
from crowdtape.session import register_pickle_by_value

RANK_METHODS = {"spearman": ranks.spearman, "kendall": ranks.kendall}
METHODS = ("pearson", *RANK_METHODS)

register_pickle_by_value(ranks.__name__)


def correlation_matrix(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    method: str = "pearson",
    daily: bool = True,
) -> DataFrame:
    """Return one row per group and ordered pair of variables `x`, `y`, with `n` and `corr`.

    `corr` is null for fewer than two rows or a constant variable. Pearson uses partial aggregation and scales to
    groups of any size; it is cheapest when a group spans few partitions. The rank methods sort a `daily` series
    in a single task, since one row per day keeps it small, and use a distributed sort for any other group.
    """
    if method not in METHODS:
        raise ValueError(
            f"unknown correlation method {method!r}; choose from {METHODS}"
        )
    if method == "pearson":
        upper_triangle = (
            _explode_variable_pairs(df, keys, variables)
            .groupBy(*keys, "i", "j")
            .agg(*pearson("x", "y"))
        )
    elif daily:
        upper_triangle = _local_rank_correlation(
            df, keys, variables, RANK_METHODS[method]
        )
    else:
        upper_triangle = _distributed_rank_correlation(df, keys, variables, method)
    return _expand_symmetric_matrix(upper_triangle, keys, variables)


def weighted_correlation_matrix(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute the Pearson `correlation_matrix` with frequency weights, as if each row were repeated `weight_col` times.

    Spark has no weighted moments, so rows of equal weight are aggregated first. The few resulting strata are then
    combined by summing the within-stratum and between-strata co-moments.
    """
    cell_keys = [*keys, "i", "j"]
    strata = _explode_variable_pairs(df, [*keys, weight_col], variables).groupBy(
        *cell_keys, weight_col
    )
    moments = strata.agg(
        *(
            moment.alias(name)
            for name, moment in CoMoments.of("x", "y")._asdict().items()
        )
    )

    weighted_n = F.col("n") * F.col(weight_col)
    window = Window.partitionBy(*cell_keys)
    means = {
        f"centre_{axis}": F.try_divide(
            F.sum(weighted_n * F.col(f"mean_{axis}")).over(window),
            F.sum(weighted_n).over(window),
        )
        for axis in "xy"
    }

    def pool_comoment(a: str, b: str) -> Column:
        between_strata = (F.col(f"mean_{a}") - F.col(f"centre_{a}")) * (
            F.col(f"mean_{b}") - F.col(f"centre_{b}")
        )
        return F.sum(
            F.col(weight_col) * (F.col(f"s{a}{b}") + F.col("n") * between_strata)
        )

    pooled = CoMoments(
        F.sum(weighted_n),
        pool_comoment("x", "y"),
        pool_comoment("x", "x"),
        pool_comoment("y", "y"),
        *map(F.max, means),
    )
    return _expand_symmetric_matrix(
        moments.withColumns(means).groupBy(*cell_keys).agg(*pooled.correlation()),
        keys,
        variables,
    )


def _upper_triangle_indices(variables: Sequence[str]) -> list[tuple[int, int]]:
    """Return the index pairs `i` <= `j` of a symmetric matrix."""
    return list(combinations_with_replacement(range(len(variables)), 2))


def _explode_variable_pairs(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    values = F.array(*variables).cast("array<double>")
    cells = F.array(
        *(
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
            for i, j in _upper_triangle_indices(variables)
        )
    )
    return (
        df.select(*keys, values.alias("values"))
        .select("*", F.inline(cells))
        .select(
            *keys,
            "i",
            "j",
            F.col("values")[F.col("i")].alias("x"),
            F.col("values")[F.col("j")].alias("y"),
        )
    )


def _expand_symmetric_matrix(
    upper_triangle: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    names = F.lit(list(variables))
    mirrored = upper_triangle.withColumn(
        "cell",
        F.explode(F.array_distinct(F.array(F.array("i", "j"), F.array("j", "i")))),
    )
    x, y = (names[F.col("cell")[axis]] for axis in range(2))
    return mirrored.select(*keys, x.alias("x"), y.alias("y"), "n", "corr")


def _local_rank_correlation(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    corr_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    i, j = np.array(_upper_triangle_indices(variables), dtype=np.int32).T
    num_variables = len(variables)

    @F.arrow_udf("array<struct<i: int, j: int, n: bigint, corr: double>>")
    def correlate_udf(batch: pa.Array) -> pa.Array:
        counts, coefficients = [], []
        for values in batch.to_numpy(zero_copy_only=False):
            x, y, n = ranks.paired_ranks(values.reshape(-1, num_variables).T, i, j)
            counts.append(n)
            coefficients.append(corr_fn(x, y))
        corr = pa.array(np.concatenate(coefficients), from_pandas=True)
        fields = [
            np.tile(i, len(batch)),
            np.tile(j, len(batch)),
            np.concatenate(counts),
            corr,
        ]
        cells = pa.StructArray.from_arrays(fields, ["i", "j", "n", "corr"])
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * len(i), cells)

    row_values = F.array(
        *(F.round(F.col(name).cast("double"), TIE_DECIMALS) for name in variables)
    )
    series = df.groupBy(*keys).agg(
        F.flatten(F.collect_list(row_values)).alias("values")
    )
    return series.select(*keys, F.inline(correlate_udf("values"))).withColumn(
        "corr", snap_to_zero(F.col("corr"))
    )


def _distributed_rank_correlation(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], method: str
) -> DataFrame:
    """Compute rank correlations for groups of any size, using each point's row number in two global sorts."""
    with Scratch(df.sparkSession) as scratch:
        pairs = scratch.save(
            _explode_variable_pairs(df, keys, variables).select(
                F.struct(*keys, "i", "j").alias("cell"),
                *(F.round(axis, TIE_DECIMALS).alias(axis) for axis in "xy"),
                F.monotonically_increasing_id().alias("point"),
            )
        )
        points = with_global_row_number(
            pairs.dropna(), ["cell", "x", "y", "point"], "x_place"
        )
        points = with_global_row_number(points, ["cell", "y", "x", "point"], "y_place")
        if method == "spearman":
            ranked = points
            for axis in "xy":
                mid_ranks = points.groupBy("cell", axis).agg(
                    F.avg(f"{axis}_place").alias(f"{axis}_rank")
                )
                ranked = ranked.join(mid_ranks.hint("rebalance"), ["cell", axis])
            correlations = ranked.groupBy("cell").agg(*pearson("x_rank", "y_rank"))
        else:
            correlations = _kendall_tau_b(points)
        all_cells = pairs.select("cell").distinct().join(correlations, "cell", "left")
        return materialize(all_cells.fillna(0, "n").select("cell.*", "n", "corr"))


def _kendall_tau_b(points: DataFrame) -> DataFrame:
    """Compute Kendall's tau-b as `corr` for each `cell`. A pair is discordant if the two sorts order it differently.

    Both sort orders are split into buckets. A discordant pair shares an x bucket, or else a y bucket, or neither;
    the last case is counted from the grid of bucket counts alone. With n ** (2 / 3) points per bucket, the grid
    has that many entries too, which bounds the data held by any task.
    """
    bucket_size = math.ceil((points.count() + 1) ** (2 / 3))
    bucketed = points.withColumns(
        {
            f"{axis}_strip": F.floor(F.col(f"{axis}_place") / bucket_size)
            for axis in "xy"
        }
    )

    @F.arrow_udf("double")
    def count_inversions_udf(sequences: pa.Array) -> pa.Array:
        dense_ranks = (
            np.unique(values, return_inverse=True)[1]
            for values in sequences.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [float(ranks.count_inversions(values[None])[0]) for values in dense_ranks],
            pa.float64(),
        )

    def count_discordant_within_buckets(axis: str, value_col: str) -> DataFrame:
        ordered_values = F.sort_array(
            F.collect_list(F.struct(f"{axis}_place", value_col))
        )[value_col].alias("sequence")
        sequences = bucketed.groupBy("cell", f"{axis}_strip").agg(ordered_values)
        return sequences.select("cell", count_inversions_udf("sequence").alias("pairs"))

    def count_discordant_across_buckets(grid: pa.Table) -> pa.Table:
        row_idx, col_idx = (
            np.unique(grid[name].to_numpy(), return_inverse=True)[1]
            for name in ("x_strip", "y_strip")
        )
        counts = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
        counts[row_idx, col_idx] = grid["count"].to_numpy()
        lower_x = counts.cumsum(axis=0) - counts
        lower_x_higher_y = lower_x.sum(axis=1, keepdims=True) - lower_x.cumsum(axis=1)
        return pa.table(
            {"cell": grid["cell"][:1], "pairs": [(counts * lower_x_higher_y).sum()]}
        )

    within_buckets = count_discordant_within_buckets("x", "y_place").union(
        count_discordant_within_buckets("y", "x_strip")
    )
    grids = bucketed.groupBy("cell", "x_strip", "y_strip").count().groupBy("cell")
    across_buckets = grids.applyInArrow(
        count_discordant_across_buckets, within_buckets.schema
    )
    discordant = (
        within_buckets.union(across_buckets)
        .groupBy("cell")
        .agg(F.sum("pairs").alias("discordant"))
    )

    num_pairs = F.col("count") / 2 * (F.col("count") - 1)
    counts = points.groupBy("cell").count().join(discordant, "cell")
    for axes in ("x", "y", "xy"):
        tie_counts = (
            points.groupBy("cell", *axes)
            .count()
            .groupBy("cell")
            .agg(F.sum(num_pairs).alias(f"tied_{axes}"))
        )
        counts = counts.join(tie_counts, "cell")
    untied_x = num_pairs - F.col("tied_x")
    untied_y = num_pairs - F.col("tied_y")
    concordant_minus_discordant = (
        untied_x - F.col("tied_y") + F.col("tied_xy") - 2 * F.col("discordant")
    )
    tau = snap_to_zero(
        F.try_divide(concordant_minus_discordant, F.sqrt(untied_x * untied_y))
    )
    return counts.select("cell", F.col("count").alias("n"), tau.alias("corr"))
