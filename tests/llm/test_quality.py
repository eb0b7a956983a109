"""Test the quality classifier against reference counts, a dense solver and held-out labels. Low-quality text is synthetic."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from crowdtape.llm import quality
from crowdtape.llm.quality import TrainingConfig
from crowdtape.llm.supervised import sample_labelled_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def plain_ngrams(text):
    words = text.split()
    char_classes = [
        re.sub("[0-9]", "9", re.sub("[A-Z]", "X", re.sub("[a-z]", "x", word)))
        for word in words
    ]
    shapes = [
        "repeat" if word == prev_word else re.sub(r"(.)\1+", r"\1", word_classes)
        for word, prev_word, word_classes in zip(words, [None, *words], char_classes)
    ]
    ngram_specs = [("word", [word.lower() for word in words], 2), ("shape", shapes, 3)]
    return {
        (kind, *tokens[start : start + length])
        for kind, tokens, max_length in ngram_specs
        for length in range(1, max_length + 1)
        for start in range(len(tokens) - length + 1)
    }


def extract_feature_sets(texts):
    features, offsets = quality.ngram_features(pa.array(texts))
    return [set(doc_features) for doc_features in np.split(features, offsets[1:-1])]


def test_hashed_feature_overlap_matches_ngram_overlap():
    rng = random.Random(1)
    words = ["The", "the", "cat", "sat,", "BUY!!!", "NOW!", "4u", "|"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(30)]
    hashed = extract_feature_sets(texts)
    unhashed = list(map(plain_ngrams, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_ratios_and_weights_match_dense_solver(spark):
    rng = random.Random(2)
    words = ["good", "fine,", "Plain", "and", "BUY!!", "$$$"]
    labels = np.array([id % 3 > 0 for id in range(60)])
    word_weights = {True: [3, 3, 2, 2, 1, 1], False: [1, 1, 2, 2, 3, 3]}
    texts = [" ".join(rng.choices(words, word_weights[label], k=4)) for label in labels]
    docs = documents(spark, enumerate(texts))
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(map(int, labels)))
    model = quality.train(
        docs,
        labels_df,
        TrainingConfig(calibration_share=0, tolerance=0.01, max_rounds=60),
    )

    feature_sets = extract_feature_sets(texts)
    active_features = sorted(set.union(*feature_sets))
    indicators = np.array(
        [
            [feature in doc_features for feature in active_features]
            for doc_features in feature_sets
        ],
        float,
    )
    by_class = indicators[labels], indicators[~labels]
    pos_probs, neg_probs = (
        (rows.sum(axis=0) + 1) / (rows.sum() + quality.NUM_FEATURES)
        for rows in by_class
    )
    np.testing.assert_allclose(
        model.ratios[active_features], np.log(pos_probs / neg_probs), atol=1e-6
    )
    assert np.count_nonzero(model.ratios) == len(active_features)

    scaled = indicators * np.log(pos_probs / neg_probs)
    vectors = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(len(texts))]
    )
    signed = vectors * np.where(labels, 1, -1)[:, None]
    gram = signed @ signed.T
    duals = np.zeros(len(texts))
    for _ in range(20_000):
        duals = np.clip(duals + (1 - gram @ duals) / np.trace(gram), 0, 1)

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    assert objective(model.weights[[*active_features, -1]]) == pytest.approx(
        objective(signed.T @ duals), rel=0.01
    )


@pytest.mark.parametrize("seed", range(5))
def test_line_search_minimises_objective(seed):
    rng = np.random.default_rng(seed)
    signed, (start, end) = rng.normal(0.3, 1, (50, 4)), rng.normal(size=(2, 4))
    (weights, margins), min_objective = quality.line_search(
        (start, signed @ start), (end, signed @ end), cost=0.5
    )
    grid_objectives = [
        w @ w / 2 + 0.5 * np.maximum(1 - signed @ w, 0).sum()
        for w in np.linspace(start, end, 5001)
    ]
    assert min_objective == pytest.approx(min(grid_objectives), rel=1e-4)
    np.testing.assert_allclose(margins, signed @ weights)


def test_multi_block_training_converges_or_logs_non_convergence(
    spark, corpus_dir, monkeypatch, caplog
):
    monkeypatch.setattr(quality, "_MIN_BLOCKS", 7)
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality.train(docs, labels)
    assert "max_rounds" not in caplog.text
    quality.train(docs, labels, TrainingConfig(max_rounds=1))
    assert "max_rounds" in caplog.text


def test_save_and_load_preserves_scores(spark, tmp_path):
    rng = np.random.default_rng(1)
    model = quality.QualityModel(
        rng.normal(size=quality.NUM_FEATURES),
        rng.normal(size=quality.NUM_FEATURES + 1),
        (1, 3),
    )
    quality.save(spark, model, str(tmp_path / "model.npz"))
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    loaded = quality.load(spark, str(tmp_path / "model.npz"))
    assert collect_sorted_rows(quality.score(docs, loaded)) == collect_sorted_rows(
        quality.score(docs, model)
    )


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(3)
    words = "the house with water and light through morning".split()
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(40)]
    texts = [
        text if id % 4 else text.upper().replace(" ", "!! ")
        for id, text in enumerate(texts)
    ]
    labels = [
        *((id, int(id % 4 > 0)) for id in range(40)),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 0),
        (50, 0),
        (99, 1),
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (0, texts[0]), (50, None)],
        clashing="label quality features block",
    )
    model = quality.train(
        docs, make_df(spark, LABELS_SCHEMA, labels), TrainingConfig(max_rounds=3)
    )

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "UNSEEN!! WORDS!! HERE!!", "unseen words here"]),
        (3, "word"),
        (None, "word"),
    ]
    result = quality.score(documents(spark, rows, clashing="score"), model).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[None]
    assert scores[9] < 0.3 < 0.7 < scores[10]


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(id, "text") for id in range(50)] * 2)
    labels = make_df(
        spark, LABELS_SCHEMA, [(id, label) for id in range(500) for label in (0, 1)]
    )
    sample = collect_sorted_rows(sample_labelled_documents(docs, labels, "quality", 20))
    assert len({id for id, *_ in sample}) == len(sample) == 20 and {
        label for _, label, _ in sample
    } == {1}


def test_no_labels_single_class_and_no_documents(spark):
    docs = documents(spark, [(id, f"text {id}") for id in range(10)])
    untrained_model = quality.train(docs, make_df(spark, LABELS_SCHEMA, []))
    assert {row.score for row in quality.score(docs, untrained_model).collect()} == {
        0.5
    }
    assert quality.score(documents(spark, []), untrained_model).collect() == []
    negative_only_model = quality.train(
        docs,
        make_df(spark, LABELS_SCHEMA, [(id, 0) for id in range(10)]),
        TrainingConfig(max_rounds=2),
    )
    assert all(
        row.score < 0.3 for row in quality.score(docs, negative_only_model).collect()
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    result = quality.quality_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
        for row in read_sample_rows(data_dir, "documents")
    }
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in result
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) > 0.95 * len(predicted)
