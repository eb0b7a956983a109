"""Compress vectors to one byte per subvector using product quantisation, trained with exact k-means.

Components are integers, so results do not depend on aggregation order. Each round is a single pass over the vectors,
which stay in their partitions; only each task's partial sums for the centroids are shuffled.

Most distance computations are pruned. Each subvector stores an upper bound on the distance to its assigned centroid
and a lower bound for each group of other centroids, each stamped with the round in which it was exact. The codebook
history is used to adjust a bound by how far the centroids have moved since that round. This net displacement never
exceeds the sum of the per-round moves (Newling and Fleuret 2016, "Fast k-means with accurate bounds"). Only groups
that the adjusted bounds cannot rule out are rescanned.

Between rounds, a vector, its bounds and their round stamps are packed into one record, using the narrowest integer
types that fit.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtape.llm.batches import (
    to_list_array,
    lists_to_matrix,
    map_batches,
    strings_to_ragged_bytes,
)
from crowdtape.llm.model_files import read_arrays, write_arrays
from crowdtape.operators.partitioning import with_group_aggregates
from crowdtape.scratch import Scratch, materialize

# Greater than any squared distance; `compress` rejects input that could reach it.
_MAX_DISTANCE = 2**62
_STATE_SCHEMA = (
    "record binary, code binary, error long, distances long, totals array<long>"
)


@dataclass(frozen=True)
class QuantiserConfig:
    """Codebook dimensions and training settings for product quantisation."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    """Fixed-point scale: a component x is converted to the integer floor(scale * x)."""
    group_size: int = 32
    """Centroids per lower bound. Smaller groups prune more distances but use more disk; the codes are unaffected."""

    def __post_init__(self) -> None:
        if (
            not 1 <= self.entries <= 256
            or min(self.parts, self.scale, self.group_size) < 1
            or self.rounds < 0
        ):
            raise ValueError(f"{self} needs 1 to 256 entries and positive sizes")


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded vectors, with the codebooks and metadata needed to decode them."""

    codes: DataFrame
    """The input columns except `embedding`, plus `code`, its squared `error` and the number of `distances` computed."""
    codebooks: np.ndarray
    """Integer centroids, with shape (parts, entries, subvector width)."""
    scale: int
    length: int
    """Original vector length, excluding zero padding."""

    def digest(self) -> str:
        """Return the SHA-256 of the codebooks, to guard against decoding with codebooks from another run."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel())).encode()
        ).hexdigest()

    def decoded(self) -> DataFrame:
        """Return `codes` with an `embedding` column reconstructed from each code."""
        codebooks = (self.codebooks + 0.5) / self.scale
        parts = np.arange(len(self.codebooks))
        padded_length = len(parts) * codebooks.shape[2]
        length = self.length

        @F.arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            centroids = codebooks[
                parts, strings_to_ragged_bytes(codes)[0].reshape(-1, len(parts))
            ]
            return to_list_array(centroids.reshape(-1, padded_length)[:, :length])

        return self.codes.withColumn("embedding", decode_batch("code"))

    def encode(self, vectors: DataFrame) -> Self:
        """Encode new vectors with the existing codebooks, without retraining or shuffling any vectors.

        Rows are handled as in `compress`, except that vectors must match the length of the training vectors.
        """
        n_centroids = self.codebooks.shape[1]
        if not n_centroids:
            raise ValueError(
                "codebooks that were trained on no vectors can't encode any"
            )
        valid_df = _filter_valid_vectors(vectors).filter(
            F.array_size("vector") == self.length
        )
        max_abs = max(
            _measure(valid_df, self.scale)[1], int(np.abs(self.codebooks).max())
        )
        config = QuantiserConfig(
            len(self.codebooks),
            n_centroids,
            rounds=0,
            scale=self.scale,
            group_size=n_centroids,
        )
        return replace(
            self,
            codes=_extract_codes(
                _run_assignment_step(valid_df, self.codebooks[None], config, max_abs)
            ),
        )

    def save(self, folder: str) -> None:
        """Write the codes to a new folder, followed by the codebooks, so that a partial write cannot be loaded."""
        self.codes.write.parquet(f"{folder}/codes")
        arrays = {
            "codebooks": self.codebooks,
            "scale": self.scale,
            "length": self.length,
        }
        write_arrays(self.codes.sparkSession, f"{folder}/codebooks.npz", **arrays)


def load(spark: SparkSession, folder: str) -> CompressedVectors:
    """Load the codes and codebooks written by `CompressedVectors.save`."""
    arrays = read_arrays(spark, f"{folder}/codebooks.npz")
    codes = spark.read.parquet(f"{folder}/codes")
    return CompressedVectors(
        codes, arrays["codebooks"], int(arrays["scale"]), int(arrays["length"])
    )


def compress(
    vectors: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> CompressedVectors:
    """Train codebooks on all rows of a DataFrame with `vec_id` and `embedding` columns, and encode those rows.

    Codebooks are initialised from the vectors with the smallest ids, so a small input yields fewer centroids. Each
    subvector is assigned to its nearest centroid, with ties going to the lowest index. Each centroid is updated to
    the floored mean of its cluster, or left unchanged if the cluster is empty.

    A vector is dropped if it is null or empty, has a null or non-finite component, or differs from the most common
    length. Vectors are zero-padded to a multiple of `parts`. Null ids sort last, and duplicate rows are all used for
    training and kept. Other columns pass through unless they collide with an output column. Empty input gives no
    codes and empty codebooks. Raises `ValueError` if a squared distance could overflow 62 bits; lower `scale` to
    avoid this.
    """
    valid_df = _filter_valid_vectors(vectors)
    length, max_abs = _measure(valid_df, config.scale)
    state = valid_df.filter(F.array_size("vector") == length)
    seeds = (
        state.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .select("vector")
        .take(config.entries)
    )
    history = _to_integer_subvectors(
        np.array(seeds).reshape(len(seeds), length), config
    ).swapaxes(0, 1)[None]

    previous_scratch = Scratch(vectors.sparkSession)
    for _ in range(config.rounds):
        with previous_scratch:
            scratch = Scratch(vectors.sparkSession)
            state = scratch.save(_run_assignment_step(state, history, config, max_abs))
        previous_scratch = scratch
        history = np.concatenate([history, [_compute_centroids(state, history[-1])]])
    with previous_scratch:
        codes = materialize(
            _extract_codes(_run_assignment_step(state, history, config, max_abs))
        )
    return CompressedVectors(codes, history[-1], config.scale, length)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its squared error and the total squared error for its label."""
    compressed = compress(
        spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
            "vec_id", "label", "embedding"
        )
    )
    # Wrap the label in a struct to make the join key null-safe: structs with null fields compare equal.
    labelled = compressed.codes.withColumn("label", F.struct("label"))
    return with_group_aggregates(labelled, "label", label_error=F.sum("error")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.digest()).alias("codebooks_sha256"),
    )


def assign(
    points: np.ndarray,
    history: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
    stamps: np.ndarray,
    group_size: int,
) -> np.ndarray:
    """Assign each point to its nearest centroid in `history[-1]`; return the number of distances computed per point.

    Updates `codes`, `bounds` and `stamps` (the round of each bound) in place. Column 0 of `bounds` and `stamps` is
    for the assigned centroid, and the rest are for the centroid groups. All-zero bounds force a full scan.
    """
    current_round = len(history) - 1
    codebook = history[-1]
    starts = np.arange(0, len(codebook), group_size)
    drift = _sqrt_upper_bound(np.square(history - codebook).sum(axis=2))
    lower_bounds = (
        bounds[:, 1:]
        - np.maximum.reduceat(drift, starts, axis=1)[
            stamps[:, 1:], np.arange(len(starts))
        ]
    )
    may_change = bounds[:, 0] + drift[stamps[:, 0], codes] >= lower_bounds.min(axis=1)

    bounds[may_change, 0] = _sqrt_upper_bound(
        np.square(points[may_change] - codebook[codes[may_change]]).sum(axis=1)
    )
    stamps[may_change, 0] = current_round
    needs_scan = may_change[:, None] & (lower_bounds <= bounds[:, :1])
    rows = np.flatnonzero(needs_scan.any(axis=1))
    # Rescan the assigned centroid's group too: its bound excludes that centroid, so reassignment invalidates it.
    needs_scan[rows, codes[rows] // group_size] = True

    nearest, best, second_best = (
        np.full(needs_scan.shape, _MAX_DISTANCE) for _ in range(3)
    )
    augmented_points, augmented_centroids = _augment_for_distances(points, codebook)
    for group, (start, end) in enumerate(pairwise([*starts, len(codebook)])):
        scan_rows = np.flatnonzero(needs_scan[:, group])
        distances = augmented_points[scan_rows] @ augmented_centroids[start:end].T
        min_index = np.arange(len(scan_rows)), distances.argmin(axis=1)
        nearest[scan_rows, group], best[scan_rows, group] = (
            start + min_index[1],
            distances[min_index],
        )
        distances[min_index] = _MAX_DISTANCE
        second_best[scan_rows, group] = distances.min(axis=1)

    best_index = rows, best[rows].argmin(axis=1)
    codes[rows], bounds[rows, 0] = nearest[best_index], _sqrt_upper_bound(
        best[best_index]
    )
    best[best_index] = second_best[best_index]
    bounds[:, 1:][needs_scan], stamps[:, 1:][needs_scan] = (
        _sqrt_upper_bound(best[needs_scan]) - 2,
        current_round,
    )
    return may_change + needs_scan @ np.diff(starts, append=len(codebook))


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return the next integer above each square root. Subtracting 2 gives a lower bound, regardless of rounding."""
    return np.sqrt(squares).astype(np.int64) + 1


def _augment_for_distances(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append two components to points and centroids so that their inner products are exact squared distances.

    Uses doubles where possible: they multiply much faster than integers and are exact below 2 ** 53.
    """
    max_diff = int(np.abs(points).max(initial=0)) + int(np.abs(centroids).max())
    dtype = np.float64 if max_diff**2 * centroids.shape[1] < 2**53 else np.int64
    left = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points), np.int64)]
    )
    right = np.column_stack(
        [
            -2 * centroids,
            np.ones(len(centroids), np.int64),
            np.square(centroids).sum(axis=1),
        ]
    )
    return left.astype(dtype), right.astype(dtype)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid embeddings as `vector`, with the remaining columns packed into a `row` struct."""
    vector = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    is_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    passthrough_cols = [
        vectors[name] for name in vectors.columns if name.lower() != "embedding"
    ]
    return vectors.filter(is_finite).select(
        F.struct(*passthrough_cols).alias("row"), vector.alias("vector")
    )


def _to_integer_subvectors(vectors: np.ndarray, config: QuantiserConfig) -> np.ndarray:
    """Zero-pad, scale and split vectors into an integer array of shape (vectors, parts, subvector width)."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % config.parts)])
    shape = len(padded), config.parts, padded.shape[1] // config.parts
    return np.floor(padded * config.scale).astype(np.int64).reshape(shape)


def _extract_codes(state: DataFrame) -> DataFrame:
    row = F.col("row")
    for name in ("code", "error", "distances"):
        row = row.withField(name, F.col(name))
    return state.filter(F.isnotnull("code")).select(row.alias("row")).select("row.*")


def _measure(valid_df: DataFrame, scale: int) -> tuple[int, int]:
    """Return the most common vector length (longest on ties) and a bound on those vectors' scaled components."""
    magnitude = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias(
        "magnitude"
    )
    lengths = valid_df.groupBy(F.array_size("vector").alias("length")).agg(
        F.count("*").alias("vectors"), magnitude
    )
    length, _, magnitude = lengths.orderBy(
        F.desc("vectors"), F.desc("length")
    ).first() or (1, 0, 0.0)
    max_abs = math.ceil(min(magnitude * scale, _MAX_DISTANCE))
    if length * (2 * max_abs) ** 2 >= _MAX_DISTANCE:
        raise ValueError(
            f"a component of {magnitude} is too large at a scale of {scale}; lower the scale"
        )
    return length, max_abs


def _record_dtype(
    history: np.ndarray, config: QuantiserConfig, max_abs: int
) -> np.dtype:
    """Return the structured dtype for a vector's state between rounds, sized for components up to `max_abs`."""
    _, n_parts, n_centroids, width = history.shape
    distance_dtype = np.min_scalar_type(-math.isqrt(width * (2 * max_abs) ** 2) - 3)
    bounds_shape = n_parts, 1 + len(range(0, n_centroids, config.group_size))
    return np.dtype(
        [
            ("point", distance_dtype, (n_parts, width)),
            ("bounds", distance_dtype, bounds_shape),
            ("stamps", np.min_scalar_type(config.rounds), bounds_shape),
        ]
    )


def _run_assignment_step(
    state: DataFrame, history: np.ndarray, config: QuantiserConfig, max_abs: int
) -> DataFrame:
    """Run one k-means assignment step on the previous state, or on the valid vectors in the first round.

    Each task emits one extra row with only `totals` set: the subvector count and component sums for every centroid.
    """
    n_rounds, n_parts, n_centroids, width = history.shape
    record_dtype = _record_dtype(history, config, max_abs)

    def unpack_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if n_rounds > 1:
            records, codes = (
                strings_to_ragged_bytes(batch[name])[0].copy()
                for name in ("record", "code")
            )
            return (
                records.view(record_dtype),
                codes.reshape(-1, n_parts).astype(np.int64),
                batch["distances"].to_numpy(),
            )
        records = np.zeros(len(batch), record_dtype)
        records["point"] = _to_integer_subvectors(
            lists_to_matrix(batch["vector"]), config
        )
        return (
            records,
            np.zeros((len(batch), n_parts), np.int64),
            np.zeros(len(batch), np.int64),
        )

    def assign_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, pa.Array]]:
        totals = np.zeros((n_parts, 1 + width, n_centroids), np.int64)
        for batch in filter(len, batches):
            records, codes, n_distances = unpack_batch(batch)
            points, bounds, stamps = (
                records[name].astype(np.int64) for name in record_dtype.names
            )
            for part in range(n_parts):
                part_state = codes[:, part], bounds[:, part], stamps[:, part]
                n_distances = n_distances + assign(
                    points[:, part], history[:, part], *part_state, config.group_size
                )
                for total, values in zip(
                    totals[part], [1, *points[:, part].T], strict=True
                ):
                    np.add.at(total, codes[:, part], values)
            # Only the lower bound of a group with no other centroids can overflow the dtype, and it is safe to clamp.
            records["bounds"], records["stamps"] = (
                np.minimum(bounds, np.iinfo(records["bounds"].dtype).max),
                stamps,
            )
            yield {
                "row": batch["row"],
                "record": _to_binary_array(records),
                "code": _to_binary_array(codes.astype(np.uint8)),
                "error": np.square(points - history[-1, np.arange(n_parts), codes]).sum(
                    axis=(1, 2)
                ),
                "distances": n_distances,
            }
        yield {"totals": to_list_array(totals[None])}

    schema = StructType(
        [state.schema["row"], *StructType.fromDDL(_STATE_SCHEMA)]
    ).toNullable()
    input_df = (
        state.filter(F.isnotnull("code")).drop("error", "totals")
        if n_rounds > 1
        else state
    )
    return map_batches(input_df, assign_batches, schema)


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    """Serialise each row of an array as one binary value. Spark transfers bytes much faster than numeric arrays."""
    return pa.Array.from_buffers(
        pa.binary(rows.nbytes // len(rows)),
        len(rows),
        [None, pa.py_buffer(rows.tobytes())],
    )


def _compute_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Compute the updated codebooks. Only each centroid's count and component sums are collected to the driver."""
    n_parts, n_centroids, width = codebooks.shape
    aggregated = (
        state.select(F.posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    totals = (
        aggregated.sort_by("pos")["total"]
        .to_numpy()
        .reshape(n_parts, 1 + width, n_centroids)
        .swapaxes(1, 2)
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
