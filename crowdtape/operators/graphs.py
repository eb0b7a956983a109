"""Graph operators for the forum: reply trees, clusters of co-mentioned symbols, and member influence.

Reply trees take one record per comment, with its `id` and `parent_id`, and are resolved by pointer doubling.
Each iteration at least doubles the distance covered by every unresolved comment, so a chain of depth d takes
at most log2(d) iterations, over a shrinking set of rows. Every resolvable chain makes progress in every
iteration: if an iteration resolves nothing, the remaining comments are in a cycle or descend from one.

The other graphs are edge lists with `source` and `target` columns. An exact set similarity join builds such
edges and is robust to skew from a few items with very many owners. PageRank partitions its edges once and then
shuffles only the ranks. Each iteration is checkpointed to shared storage, so query plans stay short and a lost
executor causes at most one iteration to be recomputed.
"""

from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtape.functions.text import extract_after_prefix
from crowdtape.operators.partitioning import with_group_aggregates
from crowdtape.operators.records import COMMENT_PREFIX, POST_PREFIX
from crowdtape.scratch import Scratch, materialize
from crowdtape.session import get_shuffle_partitions

# Most comments are shallow and need few jumps. Later iterations are small, so per-iteration overhead dominates.
_FIRST_JUMPS, _LATER_JUMPS = 3, 7

# A well-connected graph converges in about this many iterations. After that, Anderson acceleration combines the last few.
_PLAIN_PASSES, _MEMORY = 20, 4
_MAX_ITERATIONS = 1000


def find_thread_roots(comments: DataFrame) -> DataFrame:
    """Return each comment's `status` and, if it is "rooted", its `post_id`, `top_comment_id` and `depth`.

    The status is "broken" if the parent chain ends anywhere but at a post, and "loop" if it runs into a cycle.
    """
    is_done = F.col("done")
    with Scratch(comments.sparkSession) as scratch:
        edges = scratch.save(_build_reply_edges(comments))
        # `top` is the highest ancestor reached so far. `done` means that it has no known parent comment.
        known_ids = edges.select(
            F.col("id").alias("parent"), F.lit(True).alias("is_known")
        )
        has_parent = F.isnotnull("is_known")
        paths = edges.join(known_ids, "parent", "left").select(
            "id",
            F.when(has_parent, F.col("parent")).otherwise(F.col("id")).alias("top"),
            has_parent.cast("long").alias("steps"),
            "post_id",
            (~has_parent).alias("done"),
        )
        resolved_batches, ancestor_paths, num_jumps = [], paths.limit(0), _FIRST_JUMPS
        while True:
            paths, metrics = scratch.save_and_measure(
                paths, size=F.count("*"), done=F.count_if(is_done)
            )
            resolved_batches.append(paths.filter(is_done))
            unresolved = paths.filter(~is_done)
            if metrics["done"] in (0, metrics["size"]):
                break
            # Only comments that an unresolved path points to are ever looked up again.
            ancestor_ids = unresolved.select(F.col("top").alias("id")).distinct()
            ancestor_paths = scratch.save(
                paths.unionByName(ancestor_paths.filter(is_done)).join(
                    ancestor_ids, "id", "left_semi"
                )
            )
            paths, num_jumps = (
                reduce(_jump_pointers, [ancestor_paths] * num_jumps, unresolved),
                _LATER_JUMPS,
            )

        is_rooted = is_done & F.col("post_id").isNotNull()
        return materialize(
            reduce(DataFrame.unionByName, resolved_batches, unresolved).select(
                "id",
                F.when(is_rooted, "rooted")
                .when(is_done, "broken")
                .otherwise("loop")
                .alias("status"),
                "post_id",
                F.when(is_rooted, F.col("top")).alias("top_comment_id"),
                F.when(is_rooted, F.col("steps") + 1).cast("int").alias("depth"),
            )
        )


def compute_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Return each comment's `direct_replies`, `all_replies` and the `height` of its longest reply chain.

    In the iteration with distance d, each comment holds aggregates for its subtree down to d - 1 levels and
    propagates them to its ancestor d levels up, which then covers 2d - 1 levels. The transitive closure of
    comment-ancestor pairs is never materialized. Cycles and their descendants are excluded.
    """
    with Scratch(comments.sparkSession) as scratch:
        edges, metrics = scratch.save_and_measure(
            _build_reply_edges(comments).drop("post_id"), climbing=F.count("parent")
        )
        active = edges.dropna().withColumnRenamed("parent", "ancestor")
        active = active.withColumns(
            {"size": F.lit(1).cast("long"), "height": F.lit(0).cast("long")}
        )
        contributions, distance, prev_active_count = [], 1, None
        while True:
            contribution = active.select(
                F.col("ancestor").alias("id"),
                F.lit(int(distance == 1)).alias("direct"),
                "size",
                (F.col("height") + distance).alias("height"),
            )
            contributions.append(contribution)
            if metrics["climbing"] in (0, prev_active_count):
                break
            prev_active_count = metrics["climbing"]
            next_ancestors = active.select("id", "ancestor").toDF("ancestor", "next")
            active, metrics = scratch.save_and_measure(
                active.join(next_ancestors, "ancestor")
                .unionByName(contribution, allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    F.max("next").alias("ancestor"),
                    F.sum("size").alias("size"),
                    F.max("height").alias("height"),
                )
                .dropna(),
                climbing=F.count("*"),
            )
            distance *= 2

        # A comment gets +1 for having a record and -1 if it is still active, i.e. in or below a cycle.
        validity_flags = edges.select("id", F.lit(1).alias("standing")).union(
            active.select("id", F.lit(-1))
        )
        return materialize(
            reduce(DataFrame.unionByName, contributions)
            .unionByName(validity_flags, allowMissingColumns=True)
            .fillna(0)
            .groupBy("id")
            .agg(
                F.sum("direct").alias("direct_replies"),
                F.sum("size").alias("all_replies"),
                F.max("height").alias("height"),
                F.sum("standing").alias("standing"),
            )
            .filter(F.col("standing") == 1)
            .select("id", "direct_replies", "all_replies", F.col("height").cast("int"))
        )


def _jump_pointers(walkers: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Extend each path in `walkers` by the path of its current `top` ancestor, looked up in `landmarks`."""
    ancestor_paths = landmarks.select(
        F.col("id").alias("top"),
        F.struct("top", "steps", "post_id", "done").alias("ahead"),
    )
    no_op_jump = F.struct(
        "top", F.lit(0).cast("long").alias("steps"), "post_id", "done"
    )
    total_steps = (F.col("steps") + F.col("ahead.steps")).alias("steps")
    return (
        walkers.join(ancestor_paths, "top", "left")
        .select("id", "steps", F.coalesce("ahead", no_op_jump).alias("ahead"))
        .select("id", "ahead.top", total_steps, "ahead.post_id", "ahead.done")
    )


def _build_reply_edges(comments: DataFrame) -> DataFrame:
    parent_id = F.col("parent_id")
    return comments.select(
        "id",
        extract_after_prefix(parent_id, COMMENT_PREFIX).alias("parent"),
        extract_after_prefix(parent_id, POST_PREFIX).alias("post_id"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with its `component`, the smallest node connected to it.

    Alternating large-star and small-star steps (Kiveris et al. 2014) reduce every component to a star
    in a number of iterations that is logarithmic in its size, and never increase the edge count.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("smallest")
    min_in_neighbourhood = F.least(F.min(neighbour), node)
    symmetric_edges = F.inline(
        F.array(
            F.struct(node, neighbour),
            F.struct(neighbour.alias("node"), node.alias("other")),
        )
    )
    pairs = edges.select(
        F.col("source").alias("node"), F.col("target").alias("other")
    ).filter(node != neighbour)
    with Scratch(edges.sparkSession) as scratch:
        while True:
            adjacency, metrics = scratch.save_and_measure(
                with_group_aggregates(
                    pairs.select(symmetric_edges), "node", smallest=min_in_neighbourhood
                ),
                out_of_place=F.count_if((node != min_node) & (neighbour != min_node)),
            )
            if not metrics["out_of_place"]:
                return materialize(
                    adjacency.select(node, min_node.alias("component")).distinct()
                )
            large_star = adjacency.filter(neighbour > node).select(
                neighbour.alias("node"), min_node.alias("other")
            )
            pairs = (
                with_group_aggregates(large_star, "node", smallest=min_in_neighbourhood)
                .select(
                    F.when(neighbour == min_node, node)
                    .otherwise(neighbour)
                    .alias("node"),
                    min_node.alias("other"),
                )
                .distinct()
            )


def similar_sets(
    members: DataFrame, min_shared: int, one_in: int, max_narrow: int = 32
) -> DataFrame:
    """Return the pairs of owners, `source` < `target`, whose item sets meet the similarity thresholds.

    `members` has the columns `owner` and `item`. A pair must share at least `min_shared` items and have a
    Jaccard similarity of at least 1 / `one_in`.

    A rare item, with at most `max_narrow` owners, yields a bounded number of pairs and is counted directly.
    Frequent items go through prefix filtering (Bayardo et al. 2007) and are then counted exactly
    for the remaining candidates, so there are no false negatives.
    """
    with Scratch(members.sparkSession) as scratch:
        deduplicated = scratch.save(members.select("owner", "item").distinct())
        set_sizes, item_frequencies = scratch.save_all(
            deduplicated.groupBy("owner")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") >= min_shared),
            deduplicated.groupBy("item")
            .agg(F.count("*").alias("width"))
            .filter(F.col("width") > 1),
        )
        memberships, metrics = scratch.save_and_measure(
            deduplicated.join(item_frequencies, "item").join(set_sizes, "owner"),
            wide_links=F.count_if(F.col("width") > max_narrow),
        )

        rare = memberships.filter(F.col("width") <= max_narrow)
        frequent = memberships.filter(F.col("width") > max_narrow)
        pair_columns = ["small", "large", "sizes"]
        overlap_counts = (
            _generate_candidate_pairs(rare, one_in)
            .groupBy(*pair_columns)
            .agg(F.count("*").alias("shared"))
        )
        if metrics["wide_links"]:
            prefix_candidates = _generate_candidate_pairs(
                _apply_prefix_filter(frequent, min_shared, one_in), one_in
            )
            candidates = (
                overlap_counts.select(*pair_columns)
                .unionByName(prefix_candidates)
                .distinct()
            )
            frequent_matches = candidates.join(
                frequent.select(F.col("owner").alias("small"), "item"), "small"
            ).join(
                frequent.select(F.col("owner").alias("large"), "item"),
                ["large", "item"],
                "left_semi",
            )
            partial_counts = overlap_counts.unionByName(
                frequent_matches.select(*pair_columns, F.lit(1).alias("shared"))
            )
            overlap_counts = partial_counts.groupBy(*pair_columns).agg(
                F.sum("shared").alias("shared")
            )

        overlap = F.col("shared")
        similar_pairs = overlap_counts.filter(
            (overlap >= min_shared) & (overlap * one_in >= F.col("sizes") - overlap)
        )
        endpoints = F.least("small", "large").alias("source"), F.greatest(
            "small", "large"
        ).alias("target")
        return materialize(similar_pairs.select(*endpoints))


def _generate_candidate_pairs(memberships: DataFrame, one_in: int) -> DataFrame:
    """Self-join on item to pair owners, smaller set first, dropping pairs too different in size to be similar."""
    smaller = memberships.select("item", "owner", "size").toDF(
        "item", "small", "small_size"
    )
    larger = memberships.select("item", "owner", "size").toDF(
        "item", "large", "large_size"
    )
    return (
        smaller.join(larger, "item")
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(F.col("large_size") <= F.col("small_size") * one_in)
        .select(
            "small", "large", (F.col("small_size") + F.col("large_size")).alias("sizes")
        )
    )


def _apply_prefix_filter(
    frequent: DataFrame, min_shared: int, one_in: int
) -> DataFrame:
    """Drop each owner's k - 1 most frequent items, where k is the minimum overlap required for a match.

    The rarest item that a similar pair shares is retained for both owners. Every item here has many
    owners, so each owner holds only a small fraction of the rows and the window is not skewed.
    """
    min_overlap = F.greatest(F.lit(min_shared), F.ceil(F.col("size") / one_in))
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("width"), F.desc("item")
    )
    return frequent.withColumn("place", F.row_number().over(frequency_window)).filter(
        F.col("place") >= min_overlap
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_chunk: int = 100_000,
) -> DataFrame:
    """Compute each `node`'s `incoming` weight and `rank` from distinct `source`, `target`, `weight` edges.

    Dangling nodes (no outgoing edges) distribute their rank over all nodes, so the ranks sum to 1. Iteration
    stops when no rank's relative change exceeds `tolerance`. A node with more than
    `edges_per_chunk` outgoing edges is salted across several tasks.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        nodes, counts = scratch.save_and_measure(
            _build_nodes(edges, edges_per_chunk),
            size=F.count("*"),
            dead_ends=F.count_if(F.col("chunks") == 0),
        )
        if not counts["size"]:
            return materialize(
                nodes.select("node", "incoming", F.lit(0.0).alias("rank"))
            )
        transitions = _build_transition_edges(edges, nodes).persist()
        try:
            ranks = _iterate_ranks(
                scratch, nodes, transitions, damping, tolerance, **counts
            )
        finally:
            transitions.unpersist()
        normalized_rank = (F.col("rank0") / counts["size"]).alias("rank")
        return materialize(
            nodes.join(ranks, "key").select("node", "incoming", normalized_rank)
        )


def _build_nodes(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return each node with a surrogate `key`, its total weights, and its number of outgoing edge `chunks`."""
    endpoints = edges.select(
        F.col("source").alias("node"),
        F.col("weight").alias("outgoing"),
        F.lit(0).alias("incoming"),
    )
    endpoints = endpoints.union(edges.select("target", F.lit(None), "weight"))
    totals = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"),
        F.sum("incoming").alias("incoming"),
        F.ceil(F.count("outgoing") / edges_per_chunk).alias("chunks"),
    )
    return totals.withColumn("key", F.monotonically_increasing_id())


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges by node key with their transition probability `share`, partitioned and sorted by join key."""
    salt = F.pmod(F.hash("destination"), F.col("chunks"))
    probability = F.col("weight") / F.col("outgoing")
    return (
        edges.join(nodes.select("node", "key").toDF("target", "destination"), "target")
        .join(nodes.withColumnRenamed("node", "source"), "source")
        .select("key", salt.alias("chunk"), "destination", probability.alias("share"))
        .repartition(get_shuffle_partitions(edges.sparkSession), "key", "chunk")
        .sortWithinPartitions("key", "chunk")
    )


def _iterate_ranks(
    scratch: Scratch,
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float,
    tolerance: float,
    size: int,
    dead_ends: int,
) -> DataFrame:
    """Iterate to convergence and return the ranks as `rank0`, scaled to a mean of 1.

    Power iteration needs over a hundred iterations as soon as two members reply only to each other. When it
    converges slowly, rows also keep the `rank` and `change` of the last few iterations, suffixed by lag, and the
    next iteration starts from the combination that minimizes the residual (Anderson acceleration, Anderson 1965).
    """
    state, dangling_mass, lags = (
        nodes.select("key", "chunks", F.lit(1.0).alias("start")),
        float(dead_ends),
        range(1),
    )
    num_chunks = F.col("chunks")
    for iteration in range(_MAX_ITERATIONS):
        sources = state.filter(num_chunks > 0).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
        )
        contributions = transitions.join(sources, ["key", "chunk"]).select(
            F.col("destination").alias("key"),
            (F.col("start") * F.col("share")).alias("flow"),
        )
        rank = (
            1
            - damping
            + damping * dangling_mass / size
            + damping * F.coalesce(F.sum("flow"), F.lit(0))
        )
        passthrough_columns = [
            F.max(name).alias(name)
            for name in state.columns
            if name not in ("key", "start")
        ]
        ranks, metrics = scratch.save_and_measure(
            state.unionByName(contributions, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                *passthrough_columns,
                rank.alias("rank0"),
                (rank - F.max("start")).alias("change0"),
            ),
            largest_change=F.max(
                F.abs("change0") / F.greatest("rank0", F.lit(1 - damping))
            ),
            stranded=F.array(
                *(
                    F.sum(F.when(num_chunks == 0, F.col(f"rank{lag}")).otherwise(0))
                    for lag in lags
                )
            ),
            products=F.array(
                *(
                    F.sum(F.col(f"change{a}") * F.col(f"change{b}"))
                    for a, b in product(lags, lags)
                )
            ),
        )
        if metrics["largest_change"] <= tolerance:
            return ranks

        weights = _solve_extrapolation_weights(
            np.reshape(metrics["products"], (len(lags), len(lags)))
        )
        extrapolated_rank = sum(
            weight * F.col(f"rank{lag}") for lag, weight in zip(lags, weights.tolist())
        )
        retained_lags = lags[: _MEMORY - 1] if iteration >= _PLAIN_PASSES else ()
        history_columns = [
            F.col(f"{name}{lag}").alias(f"{name}{lag + 1}")
            for lag in retained_lags
            for name in ("rank", "change")
        ]
        state = ranks.select(
            "key", "chunks", extrapolated_rank.alias("start"), *history_columns
        )
        dangling_mass, lags = float(weights @ metrics["stranded"]), range(
            len(retained_lags) + 1
        )
    raise ArithmeticError("PageRank did not converge; are all weights positive?")


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination of the vectors with this Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    # A small ridge term keeps the system solvable when the vectors are collinear.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
