"""Skew-resistant aggregates, windows, ranks and medians that avoid putting a whole group or table in one task.

These helpers preserve parallelism and avoid unnecessary shuffles of large tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdtape.scratch import materialize
from crowdtape.session import get_shuffle_partitions

# A Parquet file can only be split at row group boundaries, and row groups are rarely smaller than this.
ROW_GROUP_BYTES = 64 * 2**20

# Up to this rank, Spark applies the limit in each task before the shuffle (windowGroupLimitThreshold).
_MAX_GROUP_LIMIT_PUSHDOWN = 1000
_SALT_BUCKETS = 256
# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33
# Maximum number of 64-bit words in the Bloom filter of `split_by_candidate_keys` (a few megabytes to broadcast).
FILTER_WORDS = 2**16


def repartition_if_small(rows: DataFrame, partition_key: Column | str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(num_cores, partition_key)
        if size_bytes < num_cores * ROW_GROUP_BYTES
        else rows
    )


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`.

    A plain anti-join shuffles every existing key. Semi-joining them to the incoming keys first lets Spark
    check a small batch against a large table with only a scan.
    """
    key = list(key)
    matched_keys = existing_df.select(*key).join(rows.select(*key), key, "left_semi")
    return rows.join(matched_keys, key, "left_anti")


def split_by_candidate_keys(
    rows: DataFrame, key: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer `key` may be in the single-column `ids` and those whose key is definitely not.

    Only the candidates need to be shuffled for an exact join. The split broadcasts a Bloom filter of bounded size
    and does not shuffle `rows`. The false positive rate is 1 in 6 at a million ids, and over half at five million.
    """

    def hash_to_word_and_mask(name: str) -> tuple[Column, Column]:
        id = F.col(name).try_cast("long")
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(id, F.lit(k)))
            for k in range(2)
        )
        return F.pmod(F.xxhash64(id), F.lit(FILTER_WORDS)), first_bit.bitwiseOR(
            second_bit
        )

    word_index, mask = hash_to_word_and_mask(*ids.columns)
    bloom_filter = F.broadcast(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask(key)
    is_candidate = (
        F.isnotnull(key)
        & (word_index == bloom_filter["_word"])
        & (mask.bitwiseAND(bloom_filter["_bits"]) == mask)
    )
    return rows.join(bloom_filter, is_candidate, "left_semi"), rows.join(
        bloom_filter, is_candidate, "left_anti"
    )


def with_group_aggregates(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add group-level aggregates to each row, using a join because a window would send a hot key to one task."""
    aggregates_df = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    # Adaptive query execution only splits a skewed join if both sides are shuffled specifically for that join.
    return rows.join(aggregates_df.hint("rebalance"), key)


def with_lookahead_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    piece: Column | None = None,
) -> DataFrame:
    """Add window `columns` that look at most `reach` rows ahead in each key's series.

    `piece` splits a series that is too long for one task into contiguous chunks. Each chunk is padded with
    the next `reach` rows and computed independently, giving the same result. Only the first `reach` rows
    of each chunk are shuffled together, to determine which earlier chunks they pad.
    """
    series_window = Window.partitionBy(*keys).orderBy(*order_by)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if piece is None:
        return rows.repartition(num_partitions, *keys).withColumns(
            columns(series_window)
        )

    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    # The leading rows reuse this shuffle, and a union of co-partitioned inputs needs no additional one.
    chunked_df = rows.withColumn("_piece", piece).repartition(
        num_partitions, *keys, "_piece"
    )
    leading_df = chunked_df.withColumn(
        "_place", F.row_number().over(chunk_window)
    ).filter(F.col("_place") <= reach)
    with_prior_chunks = leading_df.withColumn(
        "_before", F.collect_set("_piece").over(series_window.rowsBetween(-reach, -1))
    )
    padding_df = with_prior_chunks.select(
        *rows.columns,
        F.explode(F.array_remove("_before", F.col("_piece"))).alias("_piece")
    )
    return (
        chunked_df.unionByName(padding_df.repartition(num_partitions, *keys, "_piece"))
        .withColumns(columns(chunk_window))
        .filter(F.col("_piece") == piece)
        .drop("_piece")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column named by `rank`."""

    def rank_and_limit(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)

    if limit > _MAX_GROUP_LIMIT_PUSHDOWN:
        rows = rank_and_limit(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_SALT_BUCKETS))
        )
    return rank_and_limit(rows, *keys)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive row number, starting at 1, in the given order. The ordering should have no ties.

    Rows are sorted globally and materialized with their index within the partition, so task retries can't
    change the numbering. Partition offsets are then computed from the per-partition row counts.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    indexed_df = sorted_df.withColumn("_task", F.shiftright("_place", _ROW_INDEX_BITS))
    partition_sizes = dict(indexed_df.groupBy("_task").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[
        F.col("_task").cast("int")
    ]
    return indexed_df.withColumn(
        name, offset + F.col("_place") % 2**_ROW_INDEX_BITS + 1
    ).drop("_place", "_task")


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_column: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Compute the `median` of a non-null column per group, averaging the two middle values for an even count.

    Spark's built-in `median` collects a group's values in one task. This selects the middle rows of a global
    sort instead, where `tie_breakers` allow even a run of equal values to be split across partitions.
    """
    keys = list(keys)
    numbered_df = with_global_row_number(
        rows.select(*keys, value_column, *tie_breakers),
        [*keys, value_column, *tie_breakers],
        "_number",
    )
    midpoints_df = numbered_df.groupBy(*keys).agg(
        (F.min("_number") + F.max("_number")).alias("_twice")
    )
    middle_row_numbers = F.array(
        F.shiftright("_twice", 1), F.shiftright(F.col("_twice") + 1, 1)
    )
    middle_rows_df = midpoints_df.select(F.explode(middle_row_numbers).alias("_number"))
    return (
        numbered_df.join(middle_rows_df, "_number", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_column).alias("median"))
    )
