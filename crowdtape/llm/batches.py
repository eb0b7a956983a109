"""NumPy helpers for processing Arrow batches in Spark tasks: size-bounded slicing, tokenization and 64-bit hashing.

A ragged array is a flat array with `offsets`, such that item i is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Intermediate arrays take up to 100 bytes per byte of text, so the slice size bounds worker memory.
SLICE_BYTES = 2**19
# Each batch is held twice: off-heap in the executor, and in the Python worker. Spark's default limit is 64 MiB.
BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_udf(
    func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each text slice. For a struct type, `func` returns a list of field arrays."""
    _set_default_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _to_arrow_array(func(texts), arrow_type)
            for batch in batches
            for texts in iter_text_slices(batch)
        )
        release_memory()

    return process_slices


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields arrays keyed by column name. Omitted columns are null."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_record_batch(columns: Mapping[str, Any]) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        return pa.record_batch(
            [
                _to_arrow_array(columns.get(field.name, nulls), field.type)
                for field in arrow_schema
            ],
            arrow_schema,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_record_batch, transform(batches))
        release_memory()

    return df.mapInArrow(process_batches, schema)


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy it on exit. Spark would otherwise keep a copy on every node's disk."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold their peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `max_bytes`, with nulls as empty strings. A text is never split across slices."""
    texts = texts.cast(pa.string()).fill_null("")
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, and return the vocabulary and the texts as a ragged array of indices into it.

    Dictionary encoding lets callers compute per-word values only once for each distinct word.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    return (
        encoded.dictionary,
        indices[is_word],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def strings_to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged array of bytes."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(strings: pa.Array, table: bytes) -> pa.Array:
    """Apply `bytes.translate` to a string array without nulls. The table may only remap ASCII bytes to ASCII bytes."""
    data, offsets = strings_to_ragged_bytes(strings)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.tobytes().translate(table)
    )
    return pa.StringArray.from_buffers(len(strings), *buffers)


def lists_to_ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists without nulls to a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length numeric lists without nulls to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow list array, with one flattened list per entry of the first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * np.prod(rows.shape[1:]), rows.ravel()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Compute the offsets of a ragged array from its item lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of every element of a ragged array within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ragged_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item of a ragged array independently of the other items. Empty items sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ragged_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each item of a ragged byte array to 64 bits by summing one pseudorandom value per (position, byte) pair."""
    return splitmix64(
        ragged_sums(splitmix64(ragged_positions(offsets) << 8 | data), offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    return hash_ragged_bytes(*strings_to_ragged_bytes(strings))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It is not restored, as Spark reads it only when an action runs."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    if pa.types.is_struct(arrow_type):
        field_arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
    return pa.array(values, arrow_type)
