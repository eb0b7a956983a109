"""Compute exact global ranks using parallel sorting by regular sampling (Shi and Schaeffer 1992).

1. Each task sorts its partition into a run.
2. Every run is sampled at regular intervals, and splitters are picked at regular intervals of the sorted sample.
3. The splitters divide each run into slices. Slices in the same key range are shuffled and merged into a segment.
4. A row's rank is its position in its segment plus the total size of the preceding segments.

Ties are broken by position in the run, so a segment is at most about twice the average size even if all keys are equal.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crowdtape.llm.batches import map_batches, lengths_to_offsets
from crowdtape.operators.partitioning import with_global_row_number
from crowdtape.scratch import Scratch, materialize
from crowdtape.session import get_shuffle_partitions

# Every task receives one splitter and one count per segment; this limit keeps them to a few megabytes.
MAX_SEGMENTS = 2**17
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_RUN_CAPACITY = 2**33


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[Column],
    limit: int | None = None,
    segment_rows: int = 2**20,
) -> DataFrame:
    """Add or replace `rank`, a 1-based row number in ascending order of the integer `order_by` columns.

    Nulls sort as the largest integer. Tied rows get distinct ranks in arbitrary order. Rows beyond `limit` are
    kept with a null rank, and segments that contain only such rows are neither shuffled nor merged.
    """
    keys = {
        f"key_{index}": F.coalesce(key.cast("long"), F.lit(2**63 - 1))
        for index, key in enumerate(order_by)
    }
    keyed = rows.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    sort_columns = [*keys, "place"]
    with Scratch(rows.sparkSession) as scratch:
        runs, metrics = scratch.save_and_measure(
            keyed.sortWithinPartitions(*keys).withColumn(
                "place", F.monotonically_increasing_id()
            ),
            size=F.count("*"),
            runs=F.count_if(F.col("place") % _RUN_CAPACITY == 0),
        )
        num_segments = min(
            max(
                get_shuffle_partitions(rows.sparkSession),
                metrics["size"] // segment_rows,
            ),
            MAX_SEGMENTS,
        )
        sample_interval = max(
            1, metrics["size"] // (num_segments * max(metrics["runs"], 1))
        )
        slices = materialize(
            _split_runs(
                runs,
                sort_columns,
                _compute_splitters(
                    runs.select(*sort_columns), sample_interval, num_segments
                ),
            )
        )

    segment_sizes = dict(slices.groupBy("segment").agg(F.sum("size")).collect())
    segment_offsets = lengths_to_offsets(
        [segment_sizes.get(segment, 0) for segment in range(num_segments)]
    )
    limit = metrics["size"] if limit is None else limit
    num_ranked_segments = int(np.searchsorted(segment_offsets[:-1], limit))

    def merge_slices(segment_slices: pa.Table) -> pa.Table:
        segment = pa.RecordBatch.from_struct_array(
            segment_slices["rows"].combine_chunks().flatten()
        )
        # NumPy's stable sort detects the presorted slices and only has to merge them.
        order = np.argsort(_encode_sort_keys(segment, sort_columns), kind="stable")
        ranks = (
            segment_offsets[segment_slices["segment"][0].as_py()]
            + 1
            + np.arange(len(order))
        )
        return pa.table(
            {
                "row": segment["row"].take(order),
                "rank": pa.array(ranks, mask=ranks > limit),
            }
        )

    merged = (
        slices.filter(F.col("segment") < num_ranked_segments)
        .repartitionById(max(num_ranked_segments, 1), "segment")
        .groupBy("segment")
        .applyInArrow(
            merge_slices, StructType([runs.schema["row"]]).add("rank", "long")
        )
    )
    unranked = slices.filter(F.col("segment") >= num_ranked_segments).select(
        F.explode("rows.row").alias("row")
    )
    combined = merged.unionByName(unranked, allowMissingColumns=True)
    return combined.select(
        F.col("row").withField("rank", F.col("rank")).alias("row")
    ).select("row.*")


def _compute_splitters(
    keys: DataFrame, sample_interval: int, num_segments: int
) -> np.ndarray:
    """Return the lower-bound sort key of every segment but the first, using a distributed sort of the sample."""
    sample = with_global_row_number(
        keys.filter(
            F.col("place") % _RUN_CAPACITY % sample_interval == sample_interval // 2
        ),
        keys.columns,
        "number",
    )
    sample_size = max(sample.count(), 1)
    is_splitter = (
        (F.col("number") - 1) * num_segments % sample_size < num_segments
    ) & (F.col("number") > 1)
    return np.sort(
        _encode_sort_keys(sample.filter(is_splitter).toArrow(), keys.columns)
    )


def _split_runs(
    runs: DataFrame, sort_columns: Sequence[str], splitters: np.ndarray
) -> DataFrame:
    """Split the runs at the splitters, returning one row per slice with its `segment`, `size` and sorted `rows`."""

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, pa.Array]]:
        for batch in batches:
            segment_ids = np.searchsorted(
                splitters, _encode_sort_keys(batch, sort_columns), side="right"
            )
            offsets = np.flatnonzero(np.diff(segment_ids, prepend=-1, append=-2))
            rows = pa.ListArray.from_arrays(offsets, batch.to_struct_array())
            yield {
                "segment": segment_ids[offsets[:-1]],
                "size": np.diff(offsets),
                "rows": rows,
            }

    schema = StructType.fromDDL("segment int, size long").add(
        "rows", ArrayType(runs.schema)
    )
    return map_batches(runs, split_batches, schema)


def _encode_sort_keys(
    rows: pa.Table | pa.RecordBatch, sort_columns: Sequence[str]
) -> np.ndarray:
    """Encode each row's integer keys as a single order-preserving byte string."""
    unsigned = np.column_stack([rows[name].to_numpy() for name in sort_columns]).view(
        np.uint64
    ) ^ np.uint64(2**63)
    return unsigned.astype(">u8").view(f"S{8 * len(sort_columns)}").ravel()
