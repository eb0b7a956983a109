"""Test that k-means with distance-bound pruning produces the same codes as brute-force k-means."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.llm import vector_codes
from crowdtape.llm.vector_codes import QuantiserConfig
from crowdtape.llm.vector_codes_sql import COMPRESSED_EMBEDDINGS
from tests.llm.corpora import read_sample_rows, fetch_sql_rows
from tests.support import assert_rows_equal, make_df

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def find_nearest_centroids(points, codebook):
    return np.square(points[:, None] - codebook).sum(axis=2).argmin(axis=1)


def means(points, codes, codebook):
    clusters = [points[codes == index] for index in range(len(codebook))]
    return np.array(
        [
            rows.sum(axis=0) // len(rows) if len(rows) else centroid
            for rows, centroid in zip(clusters, codebook)
        ]
    )


def reference_quantise(vectors, config):
    """Return the expected codes, errors and codebooks. The vectors must be sorted by ID."""
    scaled_vectors = np.array(
        [[math.floor(config.scale * x) for x in vector] for vector in vectors]
    )
    codes, errors, codebooks = [], 0, []
    for points in np.split(scaled_vectors, config.parts, axis=1):
        codebook = points[: config.entries]
        for _ in range(config.rounds):
            codebook = means(points, find_nearest_centroids(points, codebook), codebook)
        codes.append(find_nearest_centroids(points, codebook))
        errors += np.square(points - codebook[codes[-1]]).sum(axis=1)
        codebooks.append(codebook)
    return (
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
        np.array(codebooks),
    )


def test_compressed_embeddings_matches_reference_and_drops_invalid_vectors(
    spark, corpus_dir, tmp_path
):
    rows = [
        (row["vec_id"], row["label"] or None, row["embedding"])
        for row in read_sample_rows(corpus_dir, "embeddings")
    ]
    rows = sorted([*rows, (-1, 3, [0.0] * 64), (-2, None, rows[0][2])])
    invalid_vectors = [
        None,
        [],
        *([value] + [0.1] * 63 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    input_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*rows, *((-9 - i, 3, vector) for i, vector in enumerate(invalid_vectors))],
    )
    input_df.withColumn("code", F.lit("extra")).repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    codes, errors, codebooks = reference_quantise(
        [vector for *_, vector in rows], QuantiserConfig()
    )
    error_by_label = Counter()
    for (_, label, _), error in zip(rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    expected = [
        (row[0], code.hex(), error, error_by_label[row[1]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_rows_equal(
        vector_codes.compressed_embeddings(spark, str(tmp_path)), expected
    )


def test_compressed_embeddings_matches_sql(spark, corpus_dir):
    assert_rows_equal(
        vector_codes.compressed_embeddings(spark, corpus_dir),
        fetch_sql_rows(corpus_dir, COMPRESSED_EMBEDDINGS),
    )


@pytest.mark.parametrize("spread, group_size", [(2, 1), (3, 4), (1000, 5), (2**27, 13)])
def test_pruned_assignments_match_brute_force(spread, group_size):
    """Small spreads produce many ties; large spreads exceed the exact integer range of a double."""
    points = np.random.default_rng(spread).integers(-spread, spread, (3000, 4))
    history = points[None, :13]
    codes = np.zeros(len(points), np.int64)
    bounds, bound_rounds = np.zeros(
        (2, len(points), 1 + math.ceil(13 / group_size)), np.int64
    )
    for _ in range(15):
        vector_codes.assign(points, history, codes, bounds, bound_rounds, group_size)
        assert (codes == find_nearest_centroids(points, history[-1])).all()
        history = np.concatenate([history, [means(points, codes, history[-1])]])


def test_oscillating_centroid_does_not_trigger_distance_recomputation():
    """Cumulative drift (1,500) exceeds the gap between the two distances (900), but net drift is at most 300."""
    point, codes, (bounds, bound_rounds) = (
        np.array([[100]]),
        np.zeros(1, np.int64),
        np.zeros((2, 1, 3), np.int64),
    )
    history = np.array([[[0], [1100 - 300 * (step % 2)]] for step in range(6)])
    distance_counts = [
        vector_codes.assign(point, history[:end], codes, bounds, bound_rounds, 1)[0]
        for end in range(1, 7)
    ]
    assert distance_counts == [3, 0, 0, 0, 0, 0] and not bound_rounds.any()


def test_clustered_vectors_have_low_distance_count_and_reconstruction_error(spark):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(64, 16)), (30, 1)) + 0.01 * rng.normal(
        size=(1920, 16)
    )
    input_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(id, 1, vector) for id, vector in enumerate(vectors.tolist())],
    )
    actual = (
        vector_codes.compress(input_df, QuantiserConfig(parts=2, entries=64))
        .decoded()
        .orderBy("vec_id")
        .toPandas()
    )
    assert actual.distances.mean() < 0.25 * (5 * 2 * 64)
    assert np.abs(np.stack(actual.embedding) - vectors).max() < 0.06


def test_compress_handles_duplicates_null_ids_mixed_dimensions_and_column_collisions(
    spark,
):
    rows = [
        (1, 7, [1.0, 2.0, -3.5]),
        (1, 7, [1.0, 2.0, -3.5]),
        (2, None, [4.0, 4.0, 4.0]),
        (None, 8, [0.0, 0.0, 0.5]),
    ]
    colliding_columns = dict.fromkeys(
        ["row", "point", "vector", "record", "error"], F.lit("x")
    )
    input_df = make_df(spark, EMBEDDINGS_SCHEMA, [*rows, (0, 1, [1.0])]).withColumns(
        colliding_columns
    )
    config = QuantiserConfig(parts=2, entries=3, rounds=1, scale=1)
    codes, errors, _ = reference_quantise([[*vector, 0] for *_, vector in rows], config)
    actual = vector_codes.compress(input_df, config).codes.select(
        "vec_id", "label", "row", "point", "code", "error"
    )
    assert_rows_equal(
        actual,
        [
            (*row[:2], "x", "x", code, error)
            for row, code, error in zip(rows, codes, errors)
        ],
    )


@pytest.mark.parametrize("largest", [31, 32, 8191, 8192, 2**28])
def test_max_distance_does_not_overflow_at_any_integer_width(spark, largest):
    """The distance between opposite corners is four times the largest component. The last group has one centroid."""
    corners = np.random.default_rng(largest).choice([-largest, largest], (60, 4))
    vectors = (
        np.vstack([np.full((3, 4), largest), np.full((1, 4), -largest), corners])
        .astype(float)
        .tolist()
    )
    config = QuantiserConfig(parts=1, entries=3, rounds=2, scale=1, group_size=2)
    codes, errors, _ = reference_quantise(vectors, config)
    actual = vector_codes.compress(
        make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors)),
        config,
    )
    assert_rows_equal(
        actual.codes.select("vec_id", "code", "error"),
        list(zip(range(len(vectors)), codes, errors)),
    )


def test_saved_codebooks_encode_new_vectors_and_decode_to_original_dimension(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(300, 7))
    input_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(id, 1, vector) for id, vector in enumerate(vectors.tolist())],
    )
    trained = vector_codes.compress(
        input_df.where("vec_id < 100"), QuantiserConfig(parts=2, entries=20, rounds=1)
    )
    trained.save(str(tmp_path / "codes"))
    loaded = vector_codes.load(spark, str(tmp_path / "codes"))
    assert loaded.digest() == trained.digest() and sorted(
        loaded.codes.collect()
    ) == sorted(trained.codes.collect())

    invalid_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(-1, 1, None), *[(-2, 1, [1.0] * 8)] * 400]
    )
    actual = (
        loaded.encode(input_df.union(invalid_df)).decoded().orderBy("vec_id").collect()
    )
    subvectors = np.split(np.pad(np.floor(1024 * vectors), [(0, 0), (0, 1)]), 2, axis=1)
    codes = [
        find_nearest_centroids(points, codebook)
        for points, codebook in zip(subvectors, trained.codebooks)
    ]
    assert [list(row.code) for row in actual] == np.transpose(codes).tolist()
    centroids = np.hstack(
        [codebook[indices] for codebook, indices in zip(trained.codebooks, codes)]
    )
    assert [row.embedding for row in actual] == (
        (centroids[:, :7] + 0.5) / 1024
    ).tolist()
    with pytest.raises(ValueError, match="lower the scale"):
        loaded.encode(make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, [1e30] * 7)]))


def test_compress_handles_no_valid_vectors_and_rejects_out_of_range_values(spark):
    empty_result = vector_codes.compress(
        make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, None)]), QuantiserConfig(rounds=1)
    )
    assert (empty_result.codes.collect(), empty_result.digest()) == (
        [],
        hashlib.sha256().hexdigest(),
    )
    with pytest.raises(ValueError, match="trained on no vectors"):
        empty_result.encode(make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, [1.0])]))
    with pytest.raises(ValueError, match="lower the scale"):
        vector_codes.compress(make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, [1e30])]))
