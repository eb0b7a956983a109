"""Test the shingle and embedding similarity joins against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtape.llm import embedding_duplicates, jaccard_join
from crowdtape.llm.embedding_duplicates import SearchConfig
from crowdtape.llm.jaccard_join import Join
from crowdtape.llm.tiles import compare_blocks, compare_in_tiles
from crowdtape.operators import partitioning
from crowdtape.scratch import Scratch
from crowdtape.session import BROADCAST_THRESHOLD, preferring
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    random_words,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def shingles(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_documents_with_dense_cluster_chain_and_shared_passage(spark):
    rng = random.Random(1)
    base, chain_words, passage, short_words = (
        random_words(rng, count) for count in (150, 300, 60, 9)
    )

    def mutate_base(n_edits):
        edit_positions = set(rng.sample(range(len(base)), n_edits))
        return [
            f"x{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base)
        ]

    word_lists = [
        *(mutate_base(n_edits) for n_edits in [0] * 5 + [1] * 30 + [2, 3, 4, 6] * 6),
        *(chain_words[start : start + 104] for start in range(0, 60, 10)),
        *(passage + random_words(rng, 50) for _ in range(30)),
        # A Jaccard similarity of 4/5 is exactly at the threshold, and 3/4 is below it.
        *(short_words[:count] for count in (9, 8, 7)),
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, "", "two words", "long " * 7]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (900, "a repeated row"),
        (900, "a repeated row"),
        (None, "word"),
    ]
    sets = [shingles(text) if id is not None else set() for id, text in rows]
    expected = brute_force_components(
        [id for id, _ in rows],
        lambda a, b: sets[a]
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]),
    )
    docs = documents(
        spark, rows, clashing="node group sketch digest class_id n_links kept"
    )
    result = jaccard_join.find_similar_documents(
        docs, Join(bucket_size=6, block_size=10)
    )
    assert_rows_equal(result, [(*row, row[0] == row[1]) for row in expected])


@pytest.fixture
def shipped_sets(monkeypatch):
    """Record the number of shingle sets that each join passes to `compare_blocks`."""
    counts = []

    def compare_blocks_spy(blocks_df, are_linked):
        counts.append(blocks_df.count())
        return compare_blocks(blocks_df, are_linked)

    monkeypatch.setattr(jaccard_join, "compare_blocks", compare_blocks_spy)
    return counts


def test_large_document_cluster_is_linked_without_pairwise_comparison(
    spark, shipped_sets
):
    rng, cluster_size = random.Random(5), 1000
    base = " ".join(random_words(rng, 150))
    texts = [f"{base} x{id}" for id in range(cluster_size)] + [
        " ".join(random_words(rng, 9)) for _ in range(2 * cluster_size)
    ]
    result = jaccard_join.find_similar_documents(
        documents(spark, enumerate(texts)), Join(bucket_size=4)
    )
    assert_rows_equal(
        result.filter(F.col("n_links") > 0),
        [(id, 0, cluster_size - 1, id == 0) for id in range(cluster_size)],
    )
    assert shipped_sets == [0]


def test_chain_shuffles_few_shingle_sets_per_document(spark, shipped_sets):
    """An all-pairs comparison of the chain would replicate each shingle set to all 200 blocks."""
    rng, length = random.Random(8), 2000
    chain_words = random_words(rng, 8 * length + 100)
    ids = rng.sample(range(length), length)
    rows = [
        (id, " ".join(chain_words[8 * i : 8 * i + 104])) for i, id in enumerate(ids)
    ]
    result = jaccard_join.find_similar_documents(
        documents(spark, rows), Join(block_size=10, recall=0.9999)
    )
    assert_rows_equal(
        result, [(id, 0, 1 if id in (ids[0], ids[-1]) else 2, id == 0) for id in ids]
    )
    assert shipped_sets[0] < 4 * length


def test_templated_pages_are_compared_only_with_viable_candidates(spark, shipped_sets):
    """Two pages with 10 unique words each are exactly at the threshold. With 11 or more they are below it."""
    rng, n_pages = random.Random(10), 1000
    template = random_words(rng, 84)
    texts = [
        " ".join(template + random_words(rng, count))
        for count in [10, 10, 9, 11, *[14] * n_pages]
    ]
    texts.append(f"{texts[-1]} edited")
    result = jaccard_join.find_similar_documents(
        documents(spark, enumerate(texts)), Join(bucket_size=16, block_size=50)
    )
    expected = [
        (0, 0, 2),
        (1, 0, 2),
        (2, 0, 3),
        (3, 0, 1),
        (n_pages + 3, n_pages + 3, 1),
        (n_pages + 4, n_pages + 3, 1),
    ]
    assert_rows_equal(result.filter(F.col("n_links") > 0).drop("kept"), expected)
    assert shipped_sets[0] < 3 * n_pages


@pytest.fixture
def saved_plans(monkeypatch):
    """Record the physical plan of each DataFrame saved to scratch space."""
    plans, original_save = [], Scratch.save

    def save_spy(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", save_spy)
    return plans


def make_near_duplicate_pairs(count):
    """Return rows in which each odd id is a near-duplicate of the preceding id."""
    rng = random.Random(11)
    texts = [" ".join(random_words(rng, 60)) for _ in range(count)]
    return list(enumerate(text + suffix for text in texts for suffix in ("", " again")))


def test_exploded_buckets_of_small_sketch_table_are_not_broadcast(spark, saved_plans):
    result = jaccard_join.find_similar_documents(
        documents(spark, make_near_duplicate_pairs(5000))
    )
    assert_rows_equal(
        result, [(id, id - id % 2, 1, id % 2 == 0) for id in range(10_000)]
    )
    assert set(re.findall(r"(\w+Join) \[path#", "".join(saved_plans))) == {
        "SortMergeJoin"
    }
    assert spark.conf.get(BROADCAST_THRESHOLD, None) is None


def test_candidates_are_not_force_broadcast_when_filter_is_saturated(
    spark, saved_plans, monkeypatch
):
    monkeypatch.setattr(partitioning, "FILTER_WORDS", 1, raising=False)
    with preferring(spark, {BROADCAST_THRESHOLD: -1}):
        result = jaccard_join.find_similar_documents(
            documents(spark, [*make_near_duplicate_pairs(200), (400, "like no other")])
        )
    assert_rows_equal(
        result,
        [
            *((id, id - id % 2, 1, id % 2 == 0) for id in range(400)),
            (400, 400, 0, True),
        ],
    )
    assert all(
        "_word#" in join
        for join in re.findall("BroadcastHashJoin.*", "".join(saved_plans))
    )


def test_deduplication_does_not_broadcast_ids_and_keeps_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "FILTER_WORDS", 8, raising=False)
    pairs = make_near_duplicate_pairs(200)
    unique_rows = [(id, f"like no other {id}") for id in range(400, 600)]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, pairs + unique_rows)
    )
    assert all(
        "_word#" in join
        for join in re.findall(
            "BroadcastHashJoin.*", get_physical_plan(deduplicated_df)
        )
    )
    assert_rows_equal(deduplicated_df, pairs[::2] + unique_rows)


def test_document_classes_match_exact_join_on_sample_corpus(spark, corpus_dir):
    rows = read_sample_rows(corpus_dir, "documents")
    sets = [shingles(row["text"]) for row in rows]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in permutations(postings, 2)
    )
    links = {
        (a, b)
        for (a, b), count in overlaps.items()
        if 5 * count >= 4 * (len(sets[a]) + len(sets[b]) - count)
    }
    expected = brute_force_components(
        [row["doc_id"] for row in rows], lambda a, b: (a, b) in links
    )
    assert_rows_equal(
        jaccard_join.document_classes(spark, corpus_dir),
        [(*row, row[0] == row[1]) for row in expected],
    )


def test_drops_duplicate_rows_unless_text_is_blank_or_id_is_null(spark):
    rows = [(1, "some words"), (2, None), (3, " "), (None, "some words")]
    deduplicated_df = jaccard_join.drop_near_duplicates(documents(spark, rows * 2))
    assert_rows_equal(deduplicated_df, [rows[0], *rows[1:] * 2])


def test_estimated_runs_achieve_target_recall_at_threshold():
    rng = np.random.default_rng(2)
    config = Join()
    n_pairs = 3000
    n_levels = 2
    tokens = rng.integers(2**63, size=(n_pairs, 100)).astype(np.uint64)
    roots = rng.integers(
        -(2**63), 2**63, jaccard_join.estimate_required_runs(config, n_levels)
    )
    buckets = []
    for side in (tokens[:, :90], tokens[:, 10:]):
        sketches = jaccard_join._sketch_matrix(
            jaccard_join._minhash_sketches(side.ravel(), 90 * np.arange(n_pairs + 1), 0)
        )
        paths = pa.array([roots] * n_pairs)
        for _ in range(n_levels):
            paths = jaccard_join._extend_paths(sketches, paths, config.threshold)
        buckets.append(map(set, paths.to_pylist()))
    assert (
        np.mean([bool(left & right) for left, right in zip(*buckets, strict=True)])
        > 0.98
    )


def test_no_documents(spark):
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, [], clashing="kept")
    )
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (
        ["doc_id", "text", "kept"],
        [],
    )


def test_cosine_estimates_are_unbiased_and_matches_are_within_error_bound():
    rng = np.random.default_rng(3)
    config = SearchConfig()
    bases = np.array([np.linalg.qr(rng.normal(size=(100, 2)))[0] for _ in range(2000)])
    unit_vectors = bases[:, :, 0]
    neighbours = bases @ [0.98, math.sqrt(1 - 0.98**2)]
    estimates = []
    for seed in range(10):
        left, right = (
            embedding_duplicates.quantise(side, seed)
            for side in (unit_vectors, neighbours)
        )
        estimates.append(embedding_duplicates.estimate_cosines(left, right).diagonal())
        assert {len(code) for code in left["code"].to_pylist()} == {16}
        assert (
            embedding_duplicates._within_error_bound(config, left, right)
            == np.eye(2000, dtype=bool)
        ).all()
    assert abs(np.mean(estimates) - 0.98) < 0.001


def test_embeddings_with_dense_cluster_chain_and_invalid_vectors(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=24)
    cluster = [
        (centre + rng.normal(size=24) * rng.uniform(0.05, 0.25)) * rng.uniform(1, 9)
        for _ in range(90)
    ]
    vectors = [
        (1, vector.tolist())
        for vector in [*cluster, *cluster[:3], *rng.normal(size=(40, 24))]
    ]
    vectors += [
        (2, [math.cos(step * 0.19), math.sin(step * 0.19)]) for step in range(9)
    ]
    vectors += [(label, cluster[0].tolist()) for label in (2, None, None)] + [
        (1, [1e200, 1e200]),
        (1, [1e-200, 1e-200]),
    ]
    vectors += [
        (2, vector)
        for vector in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [math.inf, 0.0],
        )
    ] * 2
    rows = [
        (int(id), *vector)
        for id, vector in zip(rng.permutation(len(vectors)), vectors, strict=True)
    ]
    rows += [rows[100], (None, 2, [1.0, 0.0])]

    def normalise(id, label, vector):
        if (
            None in (id, label)
            or not vector
            or None in vector
            or not 0 < math.hypot(*vector) < math.inf
        ):
            return None
        return (label, len(vector)), np.divide(vector, math.hypot(*vector))

    normalised = [normalise(*row) for row in rows]
    expected = brute_force_components(
        [row[0] for row in rows],
        lambda a, b: normalised[a]
        and normalised[b]
        and normalised[a][0] == normalised[b][0]
        and normalised[a][1] @ normalised[b][1] >= 0.98,
    )
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "code", "kept"], F.lit("extra"))
    )
    result = embedding_duplicates.find_near_duplicates(
        embeddings, SearchConfig(bucket_size=16, block_size=25, recall=1 - 1e-7)
    )
    assert_rows_equal(
        result,
        [(id, n_links, min_id, id == min_id) for id, min_id, n_links in expected],
    )


def test_embedding_clusters_with_dense_cores_and_outliers(spark):
    rng, vectors = np.random.default_rng(6), []
    for dimensions in (24, 40):
        base_centre = rng.normal(size=dimensions)
        for centre in (base_centre, base_centre + 0.15 * rng.normal(size=dimensions)):
            noise_scales = [0.03] * 60 + [*rng.uniform(0.08, 0.25, 20)]
            vectors += [
                centre + scale * rng.normal(size=dimensions) for scale in noise_scales
            ]
    vectors += vectors[:3]
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    expected = brute_force_components(
        range(len(unit_vectors)),
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98,
    )
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(id, 1, vector.tolist()) for id, vector in enumerate(vectors)],
    )
    result = embedding_duplicates.find_near_duplicates(
        embeddings, SearchConfig(bucket_size=1, block_size=10, recall=1 - 1e-8)
    )
    assert_rows_equal(
        result,
        [(id, n_links, min_id, id == min_id) for id, min_id, n_links in expected],
    )


def test_large_embedding_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, cluster_size = np.random.default_rng(7), 8000
    near_duplicates = rng.normal(size=32) + 0.02 * rng.normal(size=(cluster_size, 32))
    vectors = np.vstack([near_duplicates, rng.normal(size=(2 * cluster_size, 32))])
    compared_block_counts = []

    def compare_in_tiles_spy(members_df, are_linked):
        compared_block_counts.append(
            members_df.filter(F.col("node") < cluster_size)
            .agg(F.max("meets"))
            .first()[0]
            or 0
        )
        return compare_in_tiles(members_df, are_linked)

    monkeypatch.setattr(embedding_duplicates, "compare_in_tiles", compare_in_tiles_spy)
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(id, 1, vector) for id, vector in enumerate(vectors.tolist())],
    )
    result = embedding_duplicates.find_near_duplicates(embeddings).filter(
        F.col("n_links") > 0
    )
    assert_rows_equal(
        result, [(id, cluster_size - 1, 0, id == 0) for id in range(cluster_size)]
    )
    assert max(compared_block_counts) <= 1


def test_embedding_classes_links_pairs_just_above_threshold_and_none_below(
    spark, corpus_dir, tmp_path
):
    rng = np.random.default_rng(9)
    vectors = [
        (row["label"], row["embedding"])
        for row in read_sample_rows(corpus_dir, "embeddings")
    ]
    for cosine in [0.98 + 1e-9, 0.98 - 1e-9] * 300:
        basis = np.linalg.qr(rng.normal(size=(64, 2)))[0]
        vectors += [
            (0, basis[:, 0].tolist()),
            (0, (basis @ [cosine, math.sqrt(1 - cosine**2)]).tolist()),
        ]
    rows = [(id, *vector) for id, vector in enumerate(vectors)]
    make_df(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    labels = np.array([label for label, _ in vectors])
    unit_vectors = np.array([v / np.linalg.norm(v) for _, v in vectors])
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).tolist()
    expected = brute_force_components(range(len(rows)), lambda a, b: adjacency[a][b])
    result = embedding_duplicates.embedding_classes(spark, str(tmp_path))
    assert_rows_equal(
        result,
        [(id, n_links, min_id, id == min_id) for id, min_id, n_links in expected],
    )


def test_cosine_threshold_is_inclusive(spark):
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(1, 1, [1.0, 1.0, 1.0, 1.0]), (2, 1, [1.0, 0.0, 0.0, 0.0])],
    )
    result = embedding_duplicates.find_near_duplicates(
        embeddings, SearchConfig(threshold=0.5)
    )
    assert_rows_equal(result, [(1, 1, 1, True), (2, 1, 1, False)])


def test_no_embeddings(spark):
    assert (
        embedding_duplicates.find_near_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )
