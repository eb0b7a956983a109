"""Tests for SimHash and its block tables, checked against pure-Python reference implementations."""

import random

import pytest
import xxhash

from crowdtape.llm import fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    random_words,
)
from tests.support import assert_rows_equal, make_df


def signed(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_simhash(text):
    terms = set((text or "").lower().encode().split())
    weights = {
        xxhash.xxh64_intdigest(term, seed=42): min(len(term.decode()), 16)
        for term in terms
    }
    bit_sums = [
        sum(weight if hash >> bit & 1 else -weight for hash, weight in weights.items())
        for bit in range(64)
    ]
    return signed(sum((total > 0) << bit for bit, total in enumerate(bit_sums)))


def test_simhash_matches_reference_on_edge_cases(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "tie one",
                " ".join(random_words(random.Random(1), 3000)),
            ]
        )
    ]
    rows += [
        (None, "no id"),
        (None, "another text without an id"),
        (3, "a second text"),
    ]
    docs = documents(
        spark, rows + rows[3:5], clashing="term hash weight total sums fingerprint"
    )
    assert_rows_equal(
        fingerprints.simhash(docs), [(id, reference_simhash(text)) for id, text in rows]
    )


@pytest.mark.parametrize("radius, size", [(0, 1), (3, 1000), (3, 10**9), (6, 10**6)])
def test_pairs_within_radius_share_a_blocking_key(radius, size):
    rng = random.Random(2)
    masks = fingerprints.block_masks(radius, size)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_neighbours_and_classes_match_brute_force_on_cluster_and_chain(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    start = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(80)
    ]
    chain = [start ^ (2 ** (3 * step) - 1) for step in range(12)]
    bits = [*cluster, *chain, *(rng.getrandbits(64) for _ in range(20))]
    rng.shuffle(bits)
    expected = brute_force_components(
        range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3
    )

    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", enumerate(map(signed, bits))
    )
    neighbour_counts = fingerprints.count_neighbours(fingerprints_df, list_size=8)
    classes = fingerprints.near_duplicate_classes(fingerprints_df, list_size=8)
    assert_rows_equal(
        neighbour_counts.join(classes, "doc_id").select("doc_id", "class_id", "n_near"),
        expected,
    )


def test_handles_null_ids_duplicate_rows_and_empty_texts(spark):
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(1, 0), (2, 0), (3, -1), (3, -1), (None, -2)],
    )
    neighbour_counts = fingerprints.count_neighbours(fingerprints_df)
    classes = fingerprints.near_duplicate_classes(fingerprints_df)
    assert_rows_equal(
        neighbour_counts.select("doc_id", "n_near"),
        [(1, 1), (2, 1), (3, 2), (3, 2), (None, 2)],
    )
    assert_rows_equal(
        classes.select("doc_id", "class_id"), [(1, 1), (2, 1), (3, 3), (3, 3)]
    )


def test_handles_empty_input(spark):
    empty_df = fingerprints.simhash(documents(spark, []))
    assert fingerprints.count_neighbours(empty_df).collect() == []
    assert fingerprints.near_duplicate_classes(empty_df).collect() == []
