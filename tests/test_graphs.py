"""Test reply trees, connected components, PageRank and the similarity join against Python reference results."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.operators import community, graphs
from crowdtape.operators.graphs import connected_components, page_rank, similar_sets
from crowdtape.plans.threads import author_influence
from crowdtape.plans.threads_sql import AUTHOR_VOTES
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    collect_sorted_rows,
)

REPLIES_SCHEMA = "id string, parent_id string"
EDGES_SCHEMA = "source string, target string, weight bigint"


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: k for k, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(zip(nodes, weights.sum(axis=0).astype(int).tolist(), ranks))


def test_reply_trees_handle_deep_chain_high_fanout_and_cycle(spark):
    depth = 70
    chain = [("0", "t3_post")] + [(str(k), f"t1_{k - 1}") for k in range(1, depth)]
    root_replies = [(f"fan{k}", "t1_0") for k in range(200)]
    cycle_replies = [(f"loop{k}", f"t1_loop{(k + 1) % 4}") for k in range(6)]
    comments = make_df(spark, REPLIES_SCHEMA, chain + root_replies + cycle_replies)
    assert_rows_equal(
        graphs.find_thread_roots(comments),
        [(str(k), "rooted", "post", "0", k + 1) for k in range(depth)]
        + [(id, "rooted", "post", "0", 2) for id, _ in root_replies]
        + [(id, "loop", None, None, None) for id, _ in cycle_replies],
    )
    assert_rows_equal(
        graphs.compute_subtree_sizes(comments),
        [("0", 201, depth + 199, depth - 1), (str(depth - 1), 0, 0, 0)]
        + [(str(k), 1, depth - 1 - k, depth - 1 - k) for k in range(1, depth - 1)]
        + [(id, 0, 0, 0) for id, _ in root_replies],
    )


def test_cycle_only_graph_has_no_roots_or_subtrees(spark):
    comments = make_df(spark, REPLIES_SCHEMA, [("a", "t1_b"), ("b", "t1_a")])
    assert {row.status for row in graphs.find_thread_roots(comments).collect()} == {
        "loop"
    }
    assert graphs.compute_subtree_sizes(comments).isEmpty()


def test_empty_graphs(spark):
    assert graphs.find_thread_roots(make_df(spark, REPLIES_SCHEMA, [])).isEmpty()
    assert graphs.compute_subtree_sizes(make_df(spark, REPLIES_SCHEMA, [])).isEmpty()
    assert connected_components(make_df(spark, EDGES_SCHEMA, [])).isEmpty()
    assert page_rank(make_df(spark, EDGES_SCHEMA, [])).isEmpty()


def test_connected_components_on_shuffled_path_clique_and_star(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *combinations(range(100, 106), 2),
        *((209, k) for k in range(200, 209)),
    ]
    expected = [
        (node, node // 100 * 100) for node in {node for edge in edges for node in edge}
    ]
    assert_rows_equal(
        connected_components(
            make_df(spark, "source int, target int", edges + edges[:5])
        ),
        expected,
    )


def test_author_influence_matches_reference_page_rank(spark, data_dir):
    expected = reference_page_rank(
        list(run_duckdb_query(data_dir, AUTHOR_VOTES).itertuples(index=False))
    )
    actual = collect_sorted_rows(author_influence(spark, data_dir))
    assert_rows_equal(actual, expected)
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        {row[0]: row[2] for row in expected}, rel=1e-7
    )


def test_page_rank_with_high_degree_source_split_across_tasks(spark):
    edges = [("bot", f"u{k}", k + 1) for k in range(30)] + [
        ("u0", "u1", 2),
        ("u1", "u2", 1),
    ]
    assert_rows_equal(
        page_rank(make_df(spark, EDGES_SCHEMA, edges), edges_per_chunk=4),
        reference_page_rank(edges),
    )


def test_page_rank_with_two_node_cycle(spark):
    edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)]
    assert_rows_equal(
        page_rank(make_df(spark, EDGES_SCHEMA, edges)), reference_page_rank(edges)
    )


@pytest.mark.parametrize("max_narrow", [1, 4, 100])
def test_similar_sets_finds_all_pairs_for_any_item_frequency_threshold(
    spark, max_narrow
):
    rng, sets = random.Random(7), defaultdict(set)
    for item in range(150):
        for owner in rng.sample(range(40), rng.choice([1, 2, 2, 3, 4, 6, 9])):
            sets[owner].add(item)
    for owner in range(45):
        sets[owner].update([-1, -2] if owner % 2 else [-1])
    expected = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= max(2, len(sets[a] | sets[b]) / 6)
    ]
    members = make_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner in sets for item in sets[owner]] * 2,
    )
    assert 0 < len(expected) < 400
    assert_rows_equal(
        similar_sets(members, min_shared=2, one_in=6, max_narrow=max_narrow), expected
    )


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    # A self-join on the item shared by all owners would produce five billion pairs.
    items = F.array(F.lit(-1), F.greatest("id", F.lit(1)))
    members = spark.range(100_000).select(
        F.col("id").alias("owner"), F.explode(items).alias("item")
    )
    assert collect_sorted_rows(similar_sets(members, min_shared=2, one_in=20)) == [
        (0, 1)
    ]


def test_symbols_with_identical_post_sets_collapse_to_one_node(spark, monkeypatch):
    listed_symbols = [f"S{k:04}" for k in range(5000)]
    posts = {
        "list1": [*listed_symbols, "BUSY"],
        "list2": [*listed_symbols, "BUSY"],
        "own": ["BUSY"],
    }
    # A and B also collapse to one node, but share too few of their 30 posts each to be grouped.
    posts |= {"ab1": ["A", "B"], "ab2": ["A", "B"]} | {
        f"{symbol}{k}": [symbol] for symbol in "AB" for k in range(28)
    }
    links = make_df(
        spark,
        "id string, symbol string",
        [(id, symbol) for id, symbols in posts.items() for symbol in symbols],
    )
    stocks = make_df(
        spark, "symbol string", zip([*listed_symbols, "BUSY", "A", "B", "QUIET"])
    )
    captured_owners = []

    def spy_similar_sets(members, *thresholds):
        captured_owners.extend(collect_sorted_rows(members.select("owner").distinct()))
        return similar_sets(members, *thresholds)

    monkeypatch.setattr(community, "similar_sets", spy_similar_sets)
    grouped = [(symbol, "BUSY", 5001, 5000) for symbol in (*listed_symbols, "BUSY")]
    assert_rows_equal(
        community.find_co_mention_groups(links, stocks),
        grouped + [(symbol, symbol, 1, 0) for symbol in (*"AB", "QUIET")],
    )
    assert captured_owners == [("A",), ("BUSY",), ("S0000",)]
