"""Near-duplicate detection for embeddings, using binary quantisation with double-precision verification.

Each unit vector is randomly rotated and quantised to one sign bit per coordinate. The inner product of this code
with the vector is stored as a correction factor. Dividing a code's inner product with any other vector by that
factor gives an unbiased estimate of the cosine similarity, with a known error bound (Gao and Long 2024, "RaBitQ").
Only pairs whose upper bound reaches the threshold are recomputed exactly.

Vectors with the same label are compared within locality-sensitive hashing (LSH) buckets to avoid quadratic work.
The first pass shuffles only the sign codes and a four-bit quantised copy for the other side of the estimate.
The second pass shuffles full vectors, but only for the few that are in a candidate pair.

LSH cannot split a dense cluster of near duplicates, which produces hot buckets. However, angles obey the triangle
inequality, so all vectors within half the threshold angle of the cluster's centre are linked to each other. Links
within this core are counted without comparison, and its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtape.llm.batches import strings_to_ragged_bytes
from crowdtape.llm.tiles import compare_in_tiles, aggregate_links
from crowdtape.operators.partitioning import top_n_per_group, with_group_aggregates
from crowdtape.scratch import Scratch, materialize

# Zero point of the four-bit quantisation: the lowest level is this many steps below zero.
_LEVEL_MIDPOINT = 7.5
# A bucket is hot if it exceeds this many blocks. Its centre is the median of a sample of the size below.
_HOT_BUCKET_BLOCKS = 4
_CENTRE_SAMPLE_SIZE = 31
_NO_CORE = -1
_ROTATION_CACHE: dict[tuple[int, int], np.ndarray] = {}


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search."""

    threshold: float = 0.98
    confidence: float = 5.0
    """The width of the error bound in standard deviations; at 5, fewer than one in a million true links is pruned."""
    recall: float = 0.9999
    """The probability that a pair exactly at the threshold shares a bucket. It is higher for more similar pairs."""
    bucket_size: int = 1024
    block_size: int = 1280
    """A task compares two blocks of about this many vectors at a time, regardless of bucket skew."""
    seed: int = 0


def find_near_duplicates(
    embeddings_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id`, `label` and `embedding`.

    Two rows are linked if they have the same label and dimension and their cosine similarity reaches the threshold.
    `component_id` is the smallest id in the connected component, and that row is marked `kept`. A row has no links if
    its id or label is null, or its vector is null, empty or zero or contains a null, NaN or infinity. Duplicate rows
    are linked to each other and are all returned. Other columns are ignored; empty input gives an empty result.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    is_valid &= F.exists("embedding", lambda value: value != 0)
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")
    )
    vectors_df = embeddings_df.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )

    with Scratch(embeddings_df.sparkSession) as scratch:
        # Collapse exact duplicates, identified by a 128-bit hash, so that they are compared only once.
        distinct_df = scratch.save(
            vectors_df.filter(F.col("digest").isNotNull())
            .groupBy("digest", "label", "embedding")
            .agg(
                F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
            )
        )
        encoded_df = _assign_cores(
            scratch.save(_add_codes_and_buckets(distinct_df.drop("digest"), search)),
            search,
            scratch,
        )
        code_blocks_df = _assign_bucket_blocks(
            encoded_df.drop("embedding"), search, scratch
        ).drop("table", "buckets")
        candidates_df = scratch.save(
            compare_in_tiles(
                code_blocks_df, partial(_find_candidate_pairs, search)
            ).select("node")
        )
        vector_blocks_df = _assign_bucket_blocks(
            encoded_df.join(candidates_df, "node", "left_semi"), search, scratch
        )
        verified_links_df = compare_in_tiles(
            vector_blocks_df, partial(_find_linked_pairs, search)
        )

        core_members_df = encoded_df.filter(F.col("core") != _NO_CORE).select(
            "node", "copies", "core"
        )
        core_stats_df = with_group_aggregates(
            core_members_df, "core", core_copies=F.sum("copies"), reached=F.min("node")
        )
        core_links_df = core_stats_df.select(
            "node", (F.col("core_copies") - F.col("copies")).alias("links"), "reached"
        )
        links_df = aggregate_links(
            verified_links_df.unionByName(core_links_df), scratch
        )

        results_df = distinct_df.select("digest", "node", "copies").join(
            links_df, "node", "left"
        )
        component_id = F.coalesce("component", "node", "vec_id")
        return materialize(
            vectors_df.join(results_df, "digest", "left").select(
                "vec_id",
                (
                    F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
                ).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of each label into connected components, linking pairs with cosine similarity >= 0.98."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quantise(unit_vectors: np.ndarray, seed: int) -> pa.Table:
    """Quantise unit vectors to a sign `code` with its correction `factor`, and four-bit `levels` with their `step`.

    Dithering with a random offset before rounding down makes the levels unbiased too.
    """
    rotated = unit_vectors @ _get_rotation_matrix(unit_vectors.shape[1], seed)
    steps = np.abs(rotated).max(axis=1) / _LEVEL_MIDPOINT
    dither = np.random.default_rng([seed, 2]).random(rotated.shape[1])
    levels = (rotated / steps[:, None] + _LEVEL_MIDPOINT + dither).astype(np.uint8)
    columns = {
        "code": [row.tobytes() for row in np.packbits(rotated > 0, axis=1)],
        "factor": (np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])).astype(
            np.float32
        ),
        "levels": [row.tobytes() for row in levels[:, ::2] << 4 | levels[:, 1::2]],
        "step": steps.astype(np.float32),
    }
    return pa.table(columns)


def estimate_cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return unbiased pairwise cosine estimates for two `quantise` outputs, using the left codes and right levels."""
    codes = strings_to_ragged_bytes(left["code"].combine_chunks())[0].reshape(
        len(left), -1
    )
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    signs /= left["factor"].to_numpy()[:, None] * math.sqrt(signs.shape[1])
    packed = strings_to_ragged_bytes(right["levels"].combine_chunks())[0]
    levels = (
        np.column_stack([packed >> 4, packed & 15])
        .reshape(len(right), -1)
        .astype(np.float32)
    )
    return signs @ ((levels - _LEVEL_MIDPOINT) * right["step"].to_numpy()[:, None]).T


def _within_error_bound(
    search: SearchConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the pairs whose estimated cosine is at least the threshold minus the error bound."""
    num_bits = 8 * len(left["code"][0].as_py())
    squared_factors = left["factor"].to_numpy() ** 2
    code_variance = (
        np.maximum(1 - squared_factors, 0) * (1 - search.threshold**2) / (num_bits - 1)
    )
    rounding_variance = right["step"].to_numpy().max() ** 2 / 4
    error_bounds = search.confidence * np.sqrt(
        (code_variance + rounding_variance) / squared_factors
    )
    return estimate_cosines(left, right) >= search.threshold - error_bounds[:, None]


def _find_candidate_pairs(
    search: SearchConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the pairs to verify exactly, excluding pairs in the same core, which are known to be linked."""
    pair_mask = _within_error_bound(search, left, right)
    cores = left["core"].to_numpy()
    pair_mask[cores != _NO_CORE] &= (
        cores[cores != _NO_CORE, None] != right["core"].to_numpy()
    )
    return pair_mask


def _find_linked_pairs(
    search: SearchConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the links between two blocks of a bucket, excluding pairs that collide in an earlier LSH table."""
    pair_mask = _find_candidate_pairs(search, left, right)
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    cosines = (
        _to_unit_vectors(left["embedding"])[rows]
        @ _to_unit_vectors(right["embedding"])[columns].T
    )
    verified = cosines >= search.threshold
    left_buckets = _to_matrix(left["buckets"])[rows]
    right_buckets = _to_matrix(right["buckets"])[columns]
    for earlier_table in range(left["table"][0].as_py()):
        verified &= (
            left_buckets[:, earlier_table, None] != right_buckets[:, earlier_table]
        )
    pair_mask[np.ix_(rows, columns)] &= verified
    return pair_mask


def _add_codes_and_buckets(distinct: DataFrame, search: SearchConfig) -> DataFrame:
    """Add the `quantise` columns and the vector's `buckets`, one per LSH table of its label.

    A bucket id encodes which side of each of `planes` random hyperplanes the vector lies on. There are enough planes
    to split a label down to the bucket size (none for a small label), and enough tables to reach the target recall.
    """
    keyed_df = distinct.withColumn(
        "space", F.struct("label", F.size("embedding").alias("dimensions"))
    ).drop("label")
    collision_probability = 1 - math.acos(search.threshold) / math.pi
    num_tables = F.ceil(
        math.log(1 - search.recall)
        / F.log(1 - F.pow(F.lit(collision_probability), "planes"))
    )
    with_lsh_params_df = (
        with_group_aggregates(
            keyed_df,
            "space",
            planes=F.ceil(F.log2(F.ceil(F.count("*") / search.bucket_size))),
        )
        .withColumn("tables", F.coalesce(num_tables, F.lit(1)))
        .withColumn("dimensions", F.col("space.dimensions"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch[name].to_numpy() for name in ("dimensions", "tables", "planes")]
            )
            for shape in np.unique(shapes, axis=0):
                rows = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = _to_unit_vectors(rows["embedding"])
                normals = np.random.default_rng([search.seed, 1]).standard_normal(shape)
                buckets = (np.tensordot(unit_vectors, normals, 1) > 0) @ (
                    1 << np.arange(shape[2])
                )
                columns = [
                    *rows.columns,
                    *quantise(unit_vectors, search.seed).columns,
                    pa.array(list(buckets)),
                ]
                yield from pa.table(columns, schema.names).to_batches()

    added_fields = StructType.fromDDL(
        "code binary, factor float, levels binary, step float, buckets array<long>"
    )
    schema = StructType([*with_lsh_params_df.schema, *added_fields])
    return with_lsh_params_df.mapInArrow(encode, schema).drop(
        "planes", "tables", "dimensions"
    )


def _assign_cores(
    encoded_df: DataFrame, search: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Add `core`, an id shared by the vectors close to the centre of the same dense cluster.

    A dense cluster produces a hot bucket in every table, and a hyperplane may split it. To merge these buckets, each
    vector votes for its largest one, and each bucket is mapped to the most common vote among its members.
    """
    exploded_df = _explode_buckets(encoded_df)
    hot_buckets_df, metrics = scratch.save_and_measure(
        exploded_df.groupBy("group")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > _HOT_BUCKET_BLOCKS * search.block_size)
        .withColumn("crowd", F.monotonically_increasing_id()),
        crowds=F.count("*"),
    )
    if not metrics["crowds"]:
        return encoded_df.withColumn("core", F.lit(_NO_CORE).cast("long"))

    def compute_centre(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "core": sample["core"][:1],
                "centre": [np.median(_to_unit_vectors(sample["embedding"]), axis=0)],
            }
        )

    # The epsilon guards against floating-point rounding errors.
    min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-12

    @F.arrow_udf("boolean")
    def is_near_centre(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        near_centre = np.zeros(len(embeddings), bool)
        for length in np.unique(lengths):
            row_mask = lengths == length
            unit_vectors = _to_unit_vectors(embeddings.filter(row_mask))
            medians = _to_matrix(centres.filter(row_mask))
            near_centre[row_mask] = (unit_vectors * medians).sum(
                axis=1
            ) > min_cosine * np.linalg.norm(medians, axis=1)
        return pa.array(near_centre)

    hot_rows_df = exploded_df.join(hot_buckets_df, "group")
    votes_df = scratch.save(
        hot_rows_df.groupBy("node").agg(
            F.max_by("crowd", F.struct("members", "group")).alias("named")
        )
    )
    bucket_cores_df = scratch.save(
        hot_rows_df.join(votes_df, "node")
        .groupBy("crowd")
        .agg(F.mode("named", True).alias("core"))
    )
    members_df = scratch.save(
        votes_df.join(bucket_cores_df, F.col("named") == F.col("crowd"))
        .join(encoded_df, "node")
        .select("node", "core", "embedding")
    )
    centres_df = scratch.save(
        top_n_per_group(members_df, ["core"], [F.xxhash64("node")], _CENTRE_SAMPLE_SIZE)
        .groupBy("core")
        .applyInArrow(compute_centre, "core long, centre array<double>")
    )
    core_members_df = (
        members_df.join(centres_df, "core")
        .filter(is_near_centre("embedding", "centre"))
        .select("node", "core")
    )
    return scratch.save(
        encoded_df.join(core_members_df, "node", "left").fillna(_NO_CORE, "core")
    )


def _explode_buckets(encoded_df: DataFrame) -> DataFrame:
    """Explode each row into one row per LSH `table`, with a `group` key that identifies its bucket in that table."""
    return (
        encoded_df.select("*", F.posexplode("buckets").alias("table", "bucket"))
        .withColumn("group", F.struct("space.*", "table", "bucket"))
        .drop("space", "bucket")
    )


def _assign_bucket_blocks(
    encoded_df: DataFrame, search: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Split buckets into blocks for `compare_in_tiles`. Blocks of a large bucket's largest core are not compared with each other."""
    exploded_df = _explode_buckets(encoded_df)
    largest_core = F.max(F.when(F.col("core") != _NO_CORE, F.struct("count", "core")))
    core_size = F.coalesce("largest.count", F.lit(0))
    # Few buckets need more than one block. Materialising them lets Spark decide whether to use a broadcast join.
    block_counts_df = scratch.save(
        exploded_df.groupBy("group", "core")
        .count()
        .groupBy("group")
        .agg(F.sum("count").alias("members"), largest_core.alias("largest"))
        .filter(F.col("members") > search.block_size)
        .select(
            "group",
            F.col("largest.core").alias("largest_core"),
            F.ceil(core_size / search.block_size).alias("core_blocks"),
            F.ceil((F.col("members") - core_size) / search.block_size).alias(
                "outer_blocks"
            ),
        )
    )
    in_core = F.col("core") == F.col("largest_core")
    node_hash = F.xxhash64("node")
    outer_blocks = F.coalesce("outer_blocks", F.lit(1))
    core_blocks = F.col("core_blocks")
    return exploded_df.join(block_counts_df, "group", "left").select(
        *exploded_df.columns,
        F.when(in_core, outer_blocks + F.pmod(node_hash, core_blocks))
        .otherwise(F.pmod(node_hash, outer_blocks))
        .alias("block"),
        F.when(in_core, outer_blocks)
        .otherwise(outer_blocks + F.coalesce(core_blocks, F.lit(0)))
        .alias("meets"),
    )


def _get_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation, identical in every task, that pads the dimension to a multiple of 64."""
    if (dimensions, seed) not in _ROTATION_CACHE:
        gaussian = np.random.default_rng([seed, 0]).standard_normal(
            (64 * math.ceil(dimensions / 64), dimensions)
        )
        basis, upper_triangular = np.linalg.qr(gaussian)
        _ROTATION_CACHE[dimensions, seed] = (
            basis * np.sign(np.diag(upper_triangular))
        ).T
    return _ROTATION_CACHE[dimensions, seed]


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise the embeddings, scaling by the largest absolute coordinate first to avoid overflow and underflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
