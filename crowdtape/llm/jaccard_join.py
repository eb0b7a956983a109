"""Find near-duplicate documents with a Chosen Path similarity join on their sets of word shingles.

Implements the method of Christiani, Pagh and Sivertsen (2018, "Scalable and Robust Set Similarity Join").
Two documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.

1. Exact duplicates are collapsed, and a MinHash sketch is computed for each shingle set.
2. All sets start in one bucket. A bucket splits on randomly chosen sketch positions, with one child per value,
   so that a pair at the threshold is expected to share one child. Small buckets are compared by brute force on
   the sketches; large ones split again. Independent runs raise the recall to its target.
3. Leaf buckets yield groups of candidates (cells), whose exact similarities are computed from the shingles.
   Each set is assigned to one home group with its close candidates, and its text is shuffled once per home group
   in its cells. As a result there are no false positives, a link found in several runs is counted once, pairs
   are never materialized as rows, and the cost depends on the cells rather than on their transitive closure.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    hash_strings,
    map_batches,
    lengths_to_offsets,
    ragged_positions,
    splitmix64,
    split_words,
    strings_to_ragged_bytes,
    iter_text_slices,
    text_udf,
)
from crowdtape.llm.tiles import (
    compare_blocks,
    label_connected_components,
    aggregate_links,
)
from crowdtape.operators.graphs import connected_components
from crowdtape.operators.partitioning import (
    top_n_per_group,
    split_by_candidate_keys,
    with_group_aggregates,
)
from crowdtape.scratch import Scratch, materialize
from crowdtape.session import cautious_broadcasts, preferring

SKETCH_SIZE = 128
# A split depends only on the set itself, so several can be applied between shuffles.
SPLITS_PER_LEVEL = 4
# Approximate shingle and byte limits per block, so blocks of long documents have fewer members.
_BLOCK_SHINGLES, _BLOCK_BYTES = 500_000, 2**24
# The centre of a dense cluster consists of the shingles found in a majority of this many sampled members.
_CENTRE_SAMPLE_SIZE = 9
_MATRIX_COLUMNS = 2048
# Groups in a dense cluster that need no internal comparison: all core pairs are linked, and no stranger pairs are.
_CORE, _STRANGERS = "core", "strangers"
# Every step is materialized, so its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Join:
    """Match criteria and tuning parameters for the similarity join."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    """Target recall in the worst case: a pair exactly at the threshold, at the deepest level."""
    bucket_size: int = 256
    """Buckets up to this size are compared by brute force."""
    block_size: int = 512
    """Approximate number of sets per block. A task compares two blocks at a time, regardless of cluster size."""
    seed: int = 0


def find_similar_documents(docs: DataFrame, config: Join = Join()) -> DataFrame:
    """Cluster documents by `text` and return `doc_id`, `class_id`, `n_links` and `kept` for each input row.

    `n_links` counts the other rows whose similarity reaches the threshold, `class_id` is the smallest id in the
    connected component, and `kept` marks the row with that id. Text is lowercased and split on whitespace. A text
    shorter than one shingle is treated as a single shingle. Rows with a null id or no words are never linked.
    Duplicate rows link to each other and are all returned. Other columns are ignored; empty input gives empty output.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketch_udf = text_udf(
        lambda texts: _minhash_sketches(
            *_hash_shingles(texts, config.shingle_words), config.seed
        ),
        "binary",
    )
    with Scratch(spark) as scratch, cautious_broadcasts(spark), preferring(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        digest = F.when(
            F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S"),
            F.unhex(F.sha2("text", 256)),
        )
        sketched = scratch.save(
            docs.select(
                "doc_id", digest.alias("digest"), sketch_udf("text").alias("sketch")
            )
        )
        distinct, metrics = scratch.save_and_measure(
            sketched.where(F.col("digest").isNotNull())
            .groupBy("digest", "sketch")
            .agg(
                F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies")
            ),
            sets=F.count("*"),
        )
        cells, has_dense_clusters = _find_candidate_cells(
            distinct, metrics["sets"], config, scratch
        )
        sets = _assign_home_nodes(docs, distinct, cells, config, scratch)
        members = (
            _resolve_dense_clusters(docs, sets, cells, config, scratch)
            if has_dense_clusters
            else sets
        )
        exact_links = _compute_exact_links(docs, members, cells, config, scratch)

        link_stats = distinct.select("digest", "node", "copies").join(
            aggregate_links(exact_links, scratch), "node", "left"
        )
        class_id = F.coalesce("component", "node", "doc_id")
        return materialize(
            sketched.join(link_stats, "digest", "left").select(
                "doc_id",
                class_id.alias("class_id"),
                (
                    F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
                ).alias("n_links"),
                class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, config: Join = Join()) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Linked rows that share an id are deduplicated to one row. Rows with a null id or no words never match, so they
    are always kept, even if duplicated. Empty input gives empty output.
    """
    classes = (
        find_similar_documents(docs, config)
        .where(F.col("n_links") > 0)
        .select("doc_id", "kept")
    )
    # Only linked rows can be dropped or be duplicates, so most other rows can skip the shuffle.
    candidates, unlinked = split_by_candidate_keys(
        docs, "doc_id", classes.select("doc_id")
    )
    # Force a sort-merge join: ids compress so well that Spark would try to broadcast millions of them.
    classes = classes.hint("merge")
    representatives = candidates.join(
        classes.where(F.col("kept")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    unmatched = candidates.join(classes, "doc_id", "left_anti")
    return unlinked.unionByName(unmatched).unionByName(representatives).to(docs.schema)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def estimate_required_runs(config: Join, levels: int) -> int:
    """Return the number of runs needed to reach the target recall for a pair at the threshold, at the deepest level.

    The buckets that a pair shares form a branching process. Its extinction probability is averaged over the
    number of positions at which the two sketches may agree.
    """
    match_counts = np.arange(SKETCH_SIZE + 1)
    match_probs = np.array([float(math.comb(SKETCH_SIZE, k)) for k in match_counts])
    match_probs *= config.threshold**match_counts * (1 - config.threshold) ** (
        SKETCH_SIZE - match_counts
    )
    extra_child_prob, min_children = math.modf(1 / config.threshold)
    miss_probs = np.zeros(len(match_counts))
    for _ in range(levels * SPLITS_PER_LEVEL):
        child_miss_probs = 1 - match_counts / SKETCH_SIZE * (1 - miss_probs)
        miss_probs = child_miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_probs
        )
    if 1 - match_probs[0] <= config.recall:
        raise ValueError(
            f"a recall of {config.recall} is out of reach at a threshold of {config.threshold}"
        )
    return next(
        runs for runs in count(1) if 1 - match_probs @ miss_probs**runs >= config.recall
    )


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto materialized rows, one per `node`. Prefilters `docs` to limit the shuffle; never broadcasts."""
    candidate_docs, _ = split_by_candidate_keys(docs, "doc_id", nodes.select("node"))
    joined = nodes.hint("merge").join(candidate_docs, F.col("doc_id") == F.col("node"))
    return joined.drop("doc_id").dropDuplicates(["node"])


def _find_candidate_cells(
    distinct: DataFrame, num_sets: int, config: Join, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Return the candidate cells and whether any of them is a dense cluster.

    There is one row per `cell` and `node`, with the cell's smallest node (`first`) and a dense cluster flag
    (`is_crowd`). All runs share the same shuffles.
    """
    sketches = distinct.select("node", "sketch")
    # Use enough levels to split the whole corpus, even if every pair of sets had a similarity of 0.5.
    levels = max(
        1,
        math.ceil(math.log2(max(num_sets / config.bucket_size, 1)) / SPLITS_PER_LEVEL),
    )

    @F.arrow_udf("array<long>")
    def split_buckets(sketch: pa.Array, paths: pa.Array) -> pa.Array:
        return _extend_paths(_sketch_matrix(sketch), paths, config.threshold)

    roots = F.array(
        *(
            F.xxhash64(F.lit(config.seed), F.lit(run))
            for run in range(estimate_required_runs(config, levels))
        )
    )
    # A bucket that retains as much of its parent as sets at the threshold would is a dense cluster of near-duplicates.
    # Splitting it again would only multiply its rows.
    is_small = F.col("size") <= config.bucket_size
    is_dense = (
        F.col("size") >= F.col("parent_size") * config.threshold**SPLITS_PER_LEVEL
    )
    frontier = sketches.withColumns(
        {"paths": roots, "parent_size": F.lit(num_sets).cast("long")}
    )
    leaves = []
    for level in range(1, levels + 1):
        paths = frontier.select(
            "node",
            "parent_size",
            F.explode_outer(split_buckets("sketch", "paths")).alias("path"),
        )
        buckets = paths.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("first")
        )
        is_leaf = is_small | is_dense | F.lit(level == levels)
        bucket_members, metrics = scratch.save_and_measure(
            paths.join(buckets.where(F.col("size") > 1).hint("rebalance"), "path"),
            splitting=F.count_if(~is_leaf),
        )
        leaves.append(bucket_members.where(is_leaf))
        if not metrics["splitting"]:
            break
        # A member of a dense cluster is in dozens of buckets, so group by node to join its sketch only once.
        parent = F.struct(
            F.array("path").alias("paths"), F.col("size").alias("parent_size")
        )
        parents = (
            bucket_members.where(~is_leaf)
            .groupBy("node")
            .agg(F.collect_list(parent).alias("parents"))
        )
        frontier = parents.join(sketches, "node").select(
            "node", "sketch", F.inline("parents")
        )
    leaves = reduce(DataFrame.unionByName, leaves)

    # Different runs often produce the same bucket, so deduplicate before comparing.
    small_buckets = (
        leaves.where(is_small)
        .groupBy("path")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .agg(F.min("path").alias("path"))
        .select("path", F.explode("nodes").alias("node"))
        .join(sketches, "node")
        .groupBy("path")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
    )
    cells = map_batches(
        small_buckets,
        partial(_brute_force_buckets, threshold=config.threshold),
        "cell long, node long, first long",
    )
    # Every member of a dense cluster is passed on to the exact comparison.
    dense_cells = leaves.where(~is_small).select(
        F.col("path").alias("cell"), "node", "first", F.lit(True).alias("is_crowd")
    )
    cells, metrics = scratch.save_and_measure(
        cells.distinct().withColumn("is_crowd", F.lit(False)).unionByName(dense_cells),
        crowded=F.count_if("is_crowd"),
    )
    return cells, metrics["crowded"] > 0


def _assign_home_nodes(
    docs: DataFrame,
    distinct: DataFrame,
    cells: DataFrame,
    config: Join,
    scratch: Scratch,
) -> DataFrame:
    """Return the `size`, `copies`, `home` and text length in `bytes` of each candidate `node`.

    `home` is the smallest node across the set's cells, considering only its dense cells if it has any.
    """
    home = F.coalesce(F.min(F.when(F.col("is_crowd"), F.col("first"))), F.min("first"))
    candidates = (
        cells.groupBy("node")
        .agg(home.alias("home"))
        .join(distinct.select("node", "copies"), "node")
    )
    size_udf = text_udf(
        lambda texts: list(map(len, _shingle_sets(texts, config.shingle_words))), "int"
    )
    candidate_docs, _ = split_by_candidate_keys(docs, "doc_id", cells.select("node"))
    sizes = candidate_docs.groupBy(F.col("doc_id").cast("long").alias("node")).agg(
        F.max(size_udf("text")).alias("size"),
        F.max(F.octet_length("text")).alias("bytes"),
    )
    return scratch.save(
        candidates.join(sizes, "node").withColumn(
            "standing", F.lit(None).cast("string")
        )
    )


def _resolve_dense_clusters(
    docs: DataFrame, sets: DataFrame, cells: DataFrame, config: Join, scratch: Scratch
) -> DataFrame:
    """Label the core and isolated members of each dense cluster in `standing`, and assign them a new `home`.

    Jaccard distance satisfies the triangle inequality, so the sets within half the maximum distance of the cluster
    centre (the core) are all linked. Isolated sets (`_STRANGERS`), such as pages built from one template, each have
    enough unique shingles to account for over half that distance, so no two are linked. Neither group needs a
    quadratic number of comparisons.
    """
    edges = (
        cells.where(F.col("is_crowd"))
        .select("node", "first")
        .distinct()
        .toDF("source", "target")
    )
    shingles_udf = text_udf(
        partial(_shingle_sets, width=config.shingle_words), "array<long>"
    )
    cluster_members = scratch.save(
        _join_texts(connected_components(edges), docs)
        .select(
            "node",
            F.col("component").alias("crowd"),
            shingles_udf("text").alias("shingles"),
        )
        .withColumn("size", F.size("shingles"))
    )
    centres = (
        top_n_per_group(
            cluster_members, ["crowd"], [F.xxhash64("node")], _CENTRE_SAMPLE_SIZE
        )
        .select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
        .where(F.col("count") > _CENTRE_SAMPLE_SIZE / 2)
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    size = F.col("size")
    num_off_centre = F.array_size("off_centre")
    is_central = (size - num_off_centre) / (F.array_size("centre") + num_off_centre) > (
        1 + config.threshold
    ) / 2

    def is_isolated(num_unique: Column) -> Column:
        return (
            2 * config.threshold * num_unique
            > (1 - config.threshold) * (size - num_unique) + 1e-6
        )

    centre_diffs = scratch.save(
        cluster_members.join(centres.hint("rebalance"), "crowd", "left")
        .withColumn(
            "off_centre", F.coalesce(F.array_except("shingles", "centre"), "shingles")
        )
        .select("crowd", "node", "size", "off_centre", is_central.alias("is_central"))
    )
    unique_counts = (
        centre_diffs.where(is_isolated(num_off_centre))
        .select("crowd", "node", F.explode("off_centre").alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(F.count("*").alias("sets"), F.min("node").alias("node"))
        .groupBy("node")
        .agg(F.count_if(F.col("sets") == 1).alias("private"))
    )
    member_type = F.when(F.col("is_central"), _CORE).when(
        is_isolated(F.col("private")), _STRANGERS
    )
    home = F.when(member_type.isNull(), F.col("home")).otherwise(
        F.xxhash64("crowd", member_type)
    )
    member_stats = centre_diffs.select("node", "crowd", "is_central").join(
        unique_counts, "node", "left"
    )
    return sets.join(member_stats, "node", "left").withColumns(
        {"standing": member_type, "home": home}
    )


def _compute_exact_links(
    docs: DataFrame,
    members: DataFrame,
    cells: DataFrame,
    config: Join,
    scratch: Scratch,
) -> DataFrame:
    """Partition each home group of `members` into blocks, and compare each set with the blocks in its cells."""
    block_fraction = F.greatest(
        F.lit(1 / config.block_size),
        F.col("size") / _BLOCK_SHINGLES,
        F.col("bytes") / _BLOCK_BYTES,
    )
    home_aggs = {
        "blocks": F.ceil(F.sum(block_fraction)),
        "all_copies": F.sum("copies"),
        "reached": F.min("node"),
    }
    assignments = with_group_aggregates(
        members.select("node", "copies", "size", "bytes", "home", "standing"),
        "home",
        **home_aggs,
    )
    assignments = scratch.save(
        assignments.withColumn("number", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )

    # A dense cell references each home group as a single block range, so its list doesn't grow with group size.
    block_span = F.struct(
        "home", F.col("number").alias("first"), F.col("number").alias("last")
    )
    home_span = F.struct(
        "home",
        F.lit(0).cast("long").alias("first"),
        (F.col("blocks") - 1).alias("last"),
    )
    spans = F.sort_array(
        F.collect_set(F.when(F.col("is_crowd"), home_span).otherwise(block_span))
    )
    multi_span_cells = (
        cells.join(assignments, "node")
        .groupBy("cell")
        .agg(spans.alias("spans"))
        .where(F.size("spans") > 1)
    )
    node_spans = (
        cells.join(multi_span_cells.hint("rebalance"), "cell")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"))
    )

    def expand_span(span: Column) -> Column:
        return F.transform(
            F.sequence(span["first"], span["last"]),
            lambda number: F.xxhash64(span["home"], number),
        )

    external_spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span["home"] != F.col("home")
    )
    target_spans = F.when(
        F.isnull("standing"), F.array_append(external_spans, home_span)
    ).otherwise(external_spans)
    routes = scratch.save(
        assignments.join(node_spans, "node", "left")
        .select(
            "node",
            "copies",
            F.xxhash64("home", "number").alias("block"),
            target_spans.alias("met"),
        )
        .where(F.size("met") > 0)
    )
    target_blocks = F.array_distinct(F.flatten(F.transform("met", expand_span)))
    replicated = _join_texts(routes, docs).select(
        "node", "copies", "text", "block", F.explode(target_blocks).alias("other")
    )

    def are_linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        return (
            _jaccard_similarities(left, right, config.shingle_words) >= config.threshold
        )

    block_links = compare_blocks(replicated, are_linked)
    core_links = (F.col("all_copies") - F.col("copies")).alias("links")
    return block_links.unionByName(
        assignments.where(F.col("standing") == _CORE).select(
            "node", core_links, "reached"
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle hashes as a ragged array. Every text has at least one shingle."""
    words, indexes, word_offsets = split_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad short texts to the length of one shingle.
    padding = np.maximum(width - lengths, 0)
    hashes = np.insert(
        hash_strings(pc.utf8_lower(words))[indexes],
        np.repeat(word_offsets[1:], padding),
        0,
    )
    windows = np.zeros(len(hashes) - width + 1, np.uint64)
    for position in range(width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += hashes[position : position + len(windows)]
    is_within_text = (
        ragged_positions(lengths_to_offsets(lengths + padding))[width - 1 :]
        >= width - 1
    )
    return splitmix64(windows[is_within_text]), lengths_to_offsets(
        lengths + padding - width + 1
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    shingles, offsets = _hash_shingles(texts, width)
    return list(map(pd.unique, np.split(shingles.view(np.int64), offsets[1:-1])))


def _minhash_sketches(shingles: np.ndarray, offsets: np.ndarray, seed: int) -> pa.Array:
    """Compute each set's MinHash sketch: 16 bits of its minimum under each of `SKETCH_SIZE` random permutations."""
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    sketches = np.empty((len(offsets) - 1, SKETCH_SIZE), np.uint16)
    multipliers = (
        splitmix64(np.arange(SKETCH_SIZE) + seed * SKETCH_SIZE).astype(np.uint32) | 1
    )
    for position, multiplier in enumerate(multipliers):
        sketches[:, position] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1]
        )
    return pa.array([row.tobytes() for row in sketches], pa.binary())


def _sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return strings_to_ragged_bytes(sketches)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)


def _extend_paths(sketches: np.ndarray, paths: pa.Array, threshold: float) -> pa.Array:
    """Return each set's child buckets, one level below its current buckets.

    A bucket is identified by the hash of its path. That hash selects 1 / threshold sketch positions on average,
    so all members of the bucket select the same positions without a shuffle.
    """
    set_indexes = paths.value_parent_indices().to_numpy()
    hashes = paths.flatten().to_numpy().view(np.uint64)
    for _ in range(SPLITS_PER_LEVEL):
        fanouts = (1 / threshold + hashes / 2.0**64).astype(np.int64)
        set_indexes = np.repeat(set_indexes, fanouts)
        split_hashes = splitmix64(
            np.repeat(hashes, fanouts)
            + ragged_positions(lengths_to_offsets(fanouts)).view(np.uint64)
        )
        hashes = splitmix64(
            split_hashes ^ sketches[set_indexes, split_hashes % SKETCH_SIZE]
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(set_indexes, minlength=len(paths))),
        hashes.view(np.int64),
    )


def _brute_force_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    """Compare all sketches within each small bucket, and yield the connected components of candidate pairs as cells.

    A cell's id is a hash of its nodes, so identical cells from different buckets can be deduplicated.
    """
    # 4.5 standard deviations below the expected number of matching positions for a pair at the threshold.
    min_matches = SKETCH_SIZE * threshold - 4.5 * math.sqrt(
        SKETCH_SIZE * threshold * (1 - threshold)
    )
    for batch in batches:
        members = batch["members"].flatten()
        buckets = np.append(batch["members"].value_parent_indices().to_numpy(), -1)
        nodes = members.field("node").to_numpy()
        sketches = _sketch_matrix(members.field("sketch"))
        roots = rows = np.arange(len(members))
        for offset in count(1):
            rows = rows[buckets[rows + offset] == buckets[rows]]
            if not len(rows):
                break
            unmerged = rows[roots[rows] != roots[rows + offset]]
            similar = unmerged[
                (sketches[unmerged] == sketches[unmerged + offset]).sum(axis=1)
                >= min_matches
            ]
            if len(similar):
                roots = label_connected_components(
                    roots[similar], roots[similar + offset], len(nodes)
                )[roots]
        cell_ids = np.zeros(len(nodes), np.int64)
        min_nodes = nodes.copy()
        np.add.at(cell_ids, roots, splitmix64(nodes).view(np.int64))
        np.minimum.at(min_nodes, roots, nodes)
        in_cell = np.bincount(roots)[roots] > 1
        yield {
            "cell": cell_ids[roots[in_cell]],
            "node": nodes[in_cell],
            "first": min_nodes[roots[in_cell]],
        }


def _jaccard_similarities(left: pa.Table, right: pa.Table, width: int) -> np.ndarray:
    """Compute the pairwise Jaccard similarities of the left and right texts by multiplying incidence matrices."""
    tables = [left] if left is right else [left, right]
    slices = (
        texts
        for table in tables
        for texts in iter_text_slices(table["text"].combine_chunks())
    )
    sets = [shingles for texts in slices for shingles in _shingle_sets(texts, width)]
    sizes = np.array(list(map(len, sets)))
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    is_repeat = np.diff(all_shingles[order]) == 0
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order[is_shared]]
    columns = np.cumsum(np.append(True, ~is_repeat)[is_shared], dtype=np.int32) - 1

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(
            *np.searchsorted(
                columns, np.array([start, start + _MATRIX_COLUMNS], np.int32)
            )
        )
        incidence = np.zeros((len(sizes), columns[chunk][-1] + 1 - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )
