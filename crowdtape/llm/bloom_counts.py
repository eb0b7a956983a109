"""Approximate counts of 64-bit keys in a distributed log-frequency Bloom filter.

The filter follows Talbot and Osborne (2007). A count is quantised to a level on a logarithmic scale, and the key
is inserted once for each level up to its own. A lookup probes successive levels until one is missing, so it can
overestimate a count but never underestimate it. The filter takes about two bytes per key.

The key space is range-partitioned into equal shards, each with its own filter. Keys are sorted, packed into one row
per route (destination) and shuffled to their shards. A sender uses at most `fan_out` routes. If there are more
shards, each route covers a range of them, and intermediate relays merge the incoming rows and repack them for
narrower ranges. The row count therefore scales with the number of keys, not with senders times shards.

Packed keys are delta-encoded and stored as byte planes: the lowest byte of every value first, then the next, and so
on. The high bytes of deltas and counts then form long runs of zeros, which shuffle compression removes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    map_batches,
    lengths_to_offsets,
    splitmix64,
    strings_to_ragged_bytes,
)
from crowdtape.session import get_shuffle_partitions

# The minimum count of each level (starting at level 1) and its representative count (starting at level 0).
LEVEL_LOWER_BOUNDS = np.unique(np.floor(1.5 ** np.arange(100)))
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1))]
)
LOOKUP_REQUEST_SCHEMA = "sender long, route int, keys binary"
COUNTS_SCHEMA = f"{LOOKUP_REQUEST_SCHEMA}, counts binary"
_LOOKUP_RESPONSE_SCHEMA = "sender long, route int, levels array<byte>"
# Keys that have failed a probe are filtered out after each batch of this many probes.
_PROBE_BATCH_SIZE = 6


@dataclass(frozen=True)
class FilterLayout:
    """Sharding, routing and probing configuration of a filter."""

    num_shards: int = 1
    probes: tuple[int, ...] = (6, 4)
    """Probes per level, from level 1; the last value applies to all higher levels. Each probe halves the false positive rate."""
    fan_out: int = 1024

    def spans(self) -> list[int]:
        """Return the number of shards covered by one route at each hop."""
        num_hops = next(
            hops for hops in count(1) if self.fan_out**hops >= self.num_shards
        )
        return [
            self.fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))
        ]

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys >> np.uint64(32)) * np.uint64(self.num_shards) >> np.uint64(32)
        ).view(np.int64)

    def pack(
        self, sender: int, keys: np.ndarray, hop: int = 0, **values: np.ndarray
    ) -> dict[str, pa.Array]:
        """Encode sorted keys and any associated `values` as Arrow columns with one row per route."""
        routes = self.shard_of(keys) // self.spans()[hop]
        offsets = np.flatnonzero(np.diff(routes, prepend=-1, append=-2))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        return {
            "sender": pa.array(np.full(len(offsets) - 1, sender)),
            "route": pa.array(routes[offsets[:-1]], pa.int32()),
            **{
                name: _encode_byte_planes(column, offsets)
                for name, column in {"keys": deltas, **values}.items()
            },
        }

    def tests(self, level: int) -> Iterator[tuple[int, int]]:
        """Yield the seed and probe count of each batch in the membership test for `level`."""
        num_probes = self.probes[min(level, len(self.probes)) - 1]
        for batch_start in range(0, num_probes, _PROBE_BATCH_SIZE):
            yield level + batch_start * len(LEVEL_COUNTS), min(
                _PROBE_BATCH_SIZE, num_probes - batch_start
            )


def build_filter(
    keys: np.ndarray, counts: np.ndarray, layout: FilterLayout
) -> np.ndarray:
    """Build the packed bit array of a filter from distinct keys, sized so that about half of the bits are set."""
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")
    keys_per_level = np.cumsum(np.bincount(levels)[:0:-1])[::-1]
    insertions = sum(
        size * probes
        for level, size in enumerate(keys_per_level, start=1)
        for _, probes in layout.tests(level)
    )
    bits = np.zeros(8 * math.ceil(8 + insertions / math.log(2) / 8), bool)
    for level in range(1, len(keys_per_level) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for probe_batch in layout.tests(level):
            for positions in _bit_positions(keys, *probe_batch, np.uint64(len(bits))):
                bits[positions] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(
    keys: np.ndarray, bits: np.ndarray, shard_offsets: np.ndarray, layout: FilterLayout
) -> np.ndarray:
    """Look up each key's level in the concatenated shard filters, returning 0 for absent keys."""
    shards = layout.shard_of(keys)
    byte_offsets = shard_offsets[shards]
    filter_sizes = (8 * np.diff(shard_offsets)).astype(np.uint64)[shards]
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(filter_sizes)
    for level in count(1):
        if not len(active) or level == len(LEVEL_COUNTS):
            return levels
        for probe_batch in layout.tests(level):
            all_set = np.ones(len(active), np.uint8)
            starts = byte_offsets[active]
            for positions in _bit_positions(
                keys[active], *probe_batch, filter_sizes[active]
            ):
                all_set &= bits.take(starts + (positions >> 3)) >> (
                    positions.astype(np.uint8) & 7
                )
            active = active[all_set.view(bool)]
        levels[active] = level


def build_shards(counts_df: DataFrame, layout: FilterLayout) -> DataFrame:
    """Build the `bits` of each `shard` from `COUNTS_SCHEMA` rows, whose total key count should roughly match the shards' capacity."""

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = build_filter(*_merge_partial_counts(batches), layout)
        yield pa.record_batch({"shard": pa.array(group_key), "bits": [bits.tobytes()]})

    for hop, span in enumerate(layout.spans()[:-1], start=1):
        counts_df = _relay_counts(_group_by_relay(counts_df, span), layout, hop)
    by_shard = counts_df.repartitionById(
        get_shuffle_partitions(counts_df.sparkSession), "route"
    ).groupBy("route")
    return by_shard.applyInArrow(build_shard, "shard int, bits binary")


def collect_shards(
    shards_df: DataFrame, layout: FilterLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the concatenated shard filters and their offsets to the driver. Check that they fit in memory first."""
    filters = [b""] * layout.num_shards
    for shard, bits in shards_df.toLocalIterator():
        filters[shard] = bits
    return np.frombuffer(b"".join(filters), np.uint8), lengths_to_offsets(
        np.array([len(bits) for bits in filters])
    )


def query_shards(
    requests_df: DataFrame,
    num_senders: int,
    shards_df: DataFrame,
    layout: FilterLayout,
    hop: int = 0,
) -> DataFrame:
    """Return the `sender`, `route` and key `levels` for each `LOOKUP_REQUEST_SCHEMA` row.

    Each relay receives about as many keys as one original sender had, and deduplicates them before forwarding.
    """
    spans = layout.spans()
    if hop == len(spans) - 1:
        return _probe_shards(requests_df, shards_df, layout)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys = np.sort(pd.unique(unpack_keys(requests["keys"].combine_chunks())[0]))
        return pa.table(layout.pack(requests["bundle"][0].as_py(), keys, hop + 1))

    def match_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = unpack_keys(requests["keys"].combine_chunks())
        levels = levels_in_key_order(responses)[np.unique(keys, return_inverse=True)[1]]
        return requests.select(["sender", "route"]).append_column(
            "levels", pa.ListArray.from_arrays(offsets, levels)
        )

    by_relay = _group_by_relay(
        requests_df, math.ceil(num_senders * spans[hop] / layout.num_shards)
    )
    responses_df = query_shards(
        by_relay.applyInArrow(forward_requests, LOOKUP_REQUEST_SCHEMA),
        num_senders,
        shards_df,
        layout,
        hop + 1,
    )
    return by_relay.cogroup(responses_df.groupBy("sender")).applyInArrow(
        match_responses, _LOOKUP_RESPONSE_SCHEMA
    )


def levels_in_key_order(responses: pa.Table) -> np.ndarray:
    """Return the levels of all keys requested by one sender, in the order they were packed."""
    return pc.list_flatten(responses.sort_by("route")["levels"]).to_numpy()


def unpack_values(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `FilterLayout.pack` into a ragged array of integers."""
    data, byte_offsets = strings_to_ragged_bytes(packed)
    values = np.empty((len(data) // 8, 8), np.uint8)
    offsets = byte_offsets // 8
    for start, end in pairwise(offsets.tolist()):
        values[start:end] = data[8 * start : 8 * end].reshape(8, -1).T
    return values.view("<u8").ravel(), offsets


def unpack_keys(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the `keys` of `FilterLayout.pack` into a ragged array. Overflow in the prefix sum cancels in the subtraction."""
    deltas, offsets = unpack_values(packed)
    prefix_sums = np.cumsum(deltas)
    starts = offsets[:-1]
    return (
        prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], np.diff(offsets)),
        offsets,
    )


def _encode_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    planes = np.ascontiguousarray(
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    )
    return pa.array(
        [planes[:, start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _bit_positions(
    keys: np.ndarray, seed: int, num_probes: int, filter_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each probe, yield every key's position in a filter of `filter_sizes` bits, using double hashing."""
    hashes = splitmix64(keys + np.uint64(seed))
    steps = hashes << np.uint64(32)
    for _ in range(num_probes):
        yield ((hashes >> np.uint64(32)) * filter_sizes >> np.uint64(32)).view(np.int64)
        hashes += steps


def _group_by_relay(packed_df: DataFrame, relays_per_route: int) -> GroupedData:
    """Hash-partition each route's rows across relays by sender, so a retried task sends each relay the same data."""
    relay_id = F.col("route").cast("long") * relays_per_route + F.pmod(
        F.xxhash64("sender"), F.lit(relays_per_route)
    )
    return (
        packed_df.withColumn("bundle", relay_id)
        .repartition(get_shuffle_partitions(packed_df.sparkSession), "bundle")
        .groupBy("bundle")
    )


def _relay_counts(by_relay: GroupedData, layout: FilterLayout, hop: int) -> DataFrame:
    def merge_and_repack(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_partial_counts(batches)
        order = np.argsort(keys)
        yield pa.record_batch(
            layout.pack(group_key[0].as_py(), keys[order], hop, counts=counts[order])
        )

    return by_relay.applyInArrow(merge_and_repack, COUNTS_SCHEMA)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts one batch at a time, so that a hot key uses no more memory than a rare one."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        key_indices, keys = pd.factorize(
            np.concatenate([keys, unpack_keys(batch["keys"])[0]])
        )
        counts = np.bincount(
            key_indices, np.concatenate([counts, unpack_values(batch["counts"])[0]])
        )
    return keys, counts.astype(np.int64)


def _probe_shards(
    requests_df: DataFrame, shards_df: DataFrame, layout: FilterLayout
) -> DataFrame:
    """Run the final lookup hop. Each shard's filter, if any, sorts before its requests so that they can be streamed."""
    single_shard_layout = FilterLayout(probes=layout.probes)

    def probe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, pa.Array]]:
        filters = {}
        for batch in batches:
            routes = batch["route"].to_numpy()
            for start, end in pairwise(
                np.flatnonzero(np.diff(routes, prepend=-1, append=-2))
            ):
                rows = batch[start:end]
                if rows["bits"][0].is_valid:
                    filters = {routes[start]: rows["bits"][0].as_py()}
                    rows = rows[1:]
                bits = np.frombuffer(filters.get(routes[start], b""), np.uint8)
                keys, offsets = unpack_keys(rows["keys"])
                levels = probe_levels(
                    keys, bits, np.array([0, len(bits)]), single_shard_layout
                )
                level_lists = pa.ListArray.from_arrays(offsets, levels.view(np.int8))
                yield {
                    "sender": rows["sender"],
                    "route": rows["route"],
                    "levels": level_lists,
                }

    colocated_df = (
        requests_df.unionByName(
            shards_df.withColumnRenamed("shard", "route"), allowMissingColumns=True
        )
        .repartitionById(get_shuffle_partitions(requests_df.sparkSession), "route")
        .sortWithinPartitions("route", F.isnull("bits"))
    )
    return map_batches(colocated_df, probe_partition, _LOOKUP_RESPONSE_SCHEMA)
