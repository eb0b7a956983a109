"""Tests for language identification and n-gram scoring, using brute force, exact counts and held-out documents."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtape.llm import bloom_counts, language_id, language_model
from crowdtape.llm.bloom_counts import LEVEL_COUNTS, LEVEL_LOWER_BOUNDS, FilterLayout
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [
        word[:length] for length in range(1, len(word) + 1) if word[:length] in pieces
    ]
    return [
        [pieces[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], pieces)
    ]


def test_lattice_sums_over_all_segmentations(vocabulary):
    trie = language_id.build_trie(vocabulary)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(trie.unknown + 1)) ** 0.2
    words = {"Together!": " together", "123": "", "l'été": " l été", "": "", "a": " a"}
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for count, normalised in enumerate(words.values(), start=1):
        segmentations = enumerate_segmentations(normalised, vocabulary.pieces)
        likelihoods.append(
            sum(probabilities[piece_ids].prod() for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                count * probabilities[piece_ids].prod() / likelihoods[-1],
            )

    lattice = language_id.Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(probabilities)[0] == pytest.approx(
        np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities, np.arange(1, 6)), expected_counts
    )


def reference_forward_backward(word, pieces, probabilities):
    """Return a normalised word's log likelihood and expected piece counts using the forward-backward algorithm."""
    spans = [
        (a, b)
        for a in range(len(word))
        for b in range(a + 1, min(a + 20, len(word)) + 1)
    ]
    edges = [
        (a, b, pieces.get(word[a:b], -1))
        for a, b in spans
        if word[a:b] in pieces or b == a + 1
    ]
    forward, backward = np.full((2, len(word) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    log_probs = np.log(probabilities)
    expected_counts = np.zeros(len(probabilities))
    for start, end, piece in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece])
    for start, end, piece in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + log_probs[piece]
        )
        expected_counts[piece] += math.exp(
            forward[start] + log_probs[piece] + backward[end] - forward[-1]
        )
    return forward[-1], expected_counts


@pytest.mark.parametrize("window", [language_id._WINDOW_CHARACTERS, 1000, 20])
def test_long_words_match_reference_forward_backward(vocabulary, monkeypatch, window):
    monkeypatch.setattr(language_id, "_WINDOW_CHARACTERS", window)
    trie = language_id.build_trie(vocabulary)
    rng = random.Random(1)
    probabilities = np.random.default_rng(2).dirichlet(np.ones(trie.unknown + 1)) + 3e-7
    lowercase_pieces = [
        piece
        for piece in vocabulary.pieces
        if piece.isalpha() and piece == piece.lower()
    ]
    letters = "".join(rng.choices(lowercase_pieces, k=5000))
    words = [
        letters[:length] for length in (*range(29, 36), 44, 63, 64, 65, 1000, 10_000)
    ]
    words += ["", "responsibilities" * 9, "a" * 500, "東京都𠀀" * 50]
    expected = [
        reference_forward_backward(
            word and f" {word}", vocabulary.pieces, probabilities
        )
        for word in words
    ]

    lattice = language_id.Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(probabilities)[0] == pytest.approx(
        [total for total, _ in expected], rel=1e-12
    )
    counts = lattice.expected_counts(probabilities, np.full(len(words), 2))
    np.testing.assert_allclose(
        counts, 2 * sum(piece_counts for _, piece_counts in expected), rtol=1e-6
    )


def test_peak_memory_is_bounded_for_long_word(vocabulary, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW_CHARACTERS", 2048)
    trie = language_id.build_trie(vocabulary)
    word = pa.array(["responsibilities" * 10_000])
    probabilities = np.full(trie.unknown + 1, 1 / (trie.unknown + 1))
    tracemalloc.start()
    try:
        language_id.Lattice(word, trie).expected_counts(probabilities, np.ones(1))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 80 * word.nbytes


def test_applies_training_limits_and_preserves_duplicate_rows(
    spark, vocabulary, caplog
):
    examples = (
        [("en", f"the house number {id}") for id in range(300)]
        + [("de", "das haus")] * 2
        + [("xx", "zzz")]
    )
    labelled = make_df(spark, "lang string, text string", examples)
    models = language_id.train(
        labelled, vocabulary, documents_per_language=20, max_languages=2, iterations=1
    )
    assert (models.languages, list(models.priors)) == (
        ["de", "en"],
        [2 / 302, 300 / 302],
    )
    assert "'xx' and all rarer ones are not learnt" in caplog.text
    predictions = language_id.identify_languages(
        documents(spark, [(1, "das haus"), (2, "the house"), (2, "the house")]), models
    )
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(1, "de"), (2, "en"), (2, "en")]
    )


def test_likelihood_cache_does_not_change_scores(vocabulary, monkeypatch):
    trie = language_id.build_trie(vocabulary)
    rng = random.Random(3)
    probabilities = np.random.default_rng(3).dirichlet(np.ones(trie.unknown + 1), 2)
    models = language_id.LanguageModels(
        ["a", "b"], np.array([0.3, 0.7]), probabilities, trie
    )
    words = ["".join(rng.choices("aehnst", k=3)) for _ in range(40)]
    monkeypatch.setattr(language_id, "_REMEMBERED_LIKELIHOODS", 64)
    scorer = language_id.TextScorer(models)
    for _ in range(20):
        text = " ".join(rng.choices(words, k=9))
        log_joint = [
            reference_forward_backward(f" {text}", vocabulary.pieces, row)[0]
            for row in probabilities
        ] + np.log(models.priors)
        language, score, _ = scorer(pa.array([text]))
        assert language.to_pylist() == [models.languages[log_joint.argmax()]]
        assert score == pytest.approx(
            math.exp(log_joint.max() - np.logaddexp(*log_joint))
        )


def test_identify_languages_handles_edge_cases_and_ties(spark, vocabulary):
    english = "the long word with two words and no break"
    examples = [
        ("en", english),
        ("zz", english),
        ("ja", "東京都 の 天気"),
        (None, "ignored"),
        ("fr", None),
    ]
    models = language_id.train(
        make_df(spark, "lang string, text string", examples), vocabulary, iterations=1
    )
    texts = [*EDGE_CASE_TEXTS, "x" * 100_000, "東京", "word"]
    docs = documents(spark, enumerate(texts), clashing="lang_pred score")
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in language_id.identify_languages(docs, models).collect()
    }
    assert models.languages == ["en", "ja", "zz"]
    assert [id for id in range(len(texts)) if predictions[id] == ("und", 0)] == [
        0,
        1,
        2,
        7,
    ]
    assert all(0 <= score <= 1 for _, score in predictions.values())
    assert (predictions[10][0], predictions[11]) == (
        "ja",
        ("en", pytest.approx(0.5, abs=0.01)),
    )


@pytest.mark.parametrize("languages", [["de", "zh-Hant"], []])
def test_save_load_round_trip_preserves_scores(spark, vocabulary, tmp_path, languages):
    trie = language_id.build_trie(vocabulary)
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    probabilities = np.random.default_rng(3).dirichlet(
        np.ones(trie.unknown + 1), len(languages)
    )
    models = language_id.LanguageModels(
        languages, np.full(len(languages), 0.5), probabilities, trie
    )
    language_id.save(spark, models, str(tmp_path / "languages.npz"))
    loaded = language_id.load(spark, str(tmp_path / "languages.npz"))
    actual, expected = (
        [column.tolist() for column in language_id.TextScorer(model)(texts)]
        for model in (loaded, models)
    )
    assert actual == expected


def test_language_is_undetermined_without_training_data(spark, vocabulary):
    models = language_id.train(
        make_df(spark, "lang string, text string", []), vocabulary
    )
    assert collect_sorted_rows(
        language_id.identify_languages(documents(spark, [(1, "word")]), models)
    ) == [(1, "word", "und", 0, 0)]
    assert language_id.identify_languages(documents(spark, []), models).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(corpus_dir, "documents")
    }
    predictions = language_id.predicted_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        id: zlib.crc32(b"%d" % id) % 3 == 1 for id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(2)
    stored_keys, unseen_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(stored_keys))
    bits = bloom_counts.build_filter(stored_keys, counts, FilterLayout())
    levels = bloom_counts.probe_levels(
        stored_keys, bits, np.array([0, len(bits)]), FilterLayout()
    )
    true_levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.08
    assert np.abs(np.log(LEVEL_COUNTS[true_levels] / counts)).max() < math.log(1.25)
    assert (
        bloom_counts.probe_levels(
            unseen_keys, bits, np.array([0, len(bits)]), FilterLayout()
        )
        > 0
    ).mean() < 0.02


def test_edge_case_scores_are_independent_of_broadcast_threshold(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "the cat sat on the mat",
        "The cat sat down",
        "the cat sat on the mat",
    ]
    rows = [
        *enumerate([*train_texts, "mat the on sat cat the", "unseen École"]),
        (3, "word"),
        (None, "word"),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            id,
            len(token_counts),
            np.count_nonzero(token_counts),
            np.log10((np.array(token_counts) + 0.1) / smoothed_total).sum(),
        )
        for id, text in rows
        for token_counts in [[counts[token] for token in tokens(text)]]
    ]

    model = language_model.train(
        documents(spark, enumerate(train_texts)), order=3, shard_ngrams=10_000
    )
    docs = documents(spark, rows, clashing="row token count score keys rare")
    scores = collect_sorted_rows(language_model.score(docs, model))
    assert_rows_equal(
        [row[:4] for row in scores],
        [(id, n, int(known), float(base)) for id, n, known, base in expected],
    )
    assert_rows_equal(
        language_model.score(docs, model, max_broadcast_bytes=0, frequent_tokens=2),
        scores,
    )
    score_by_id = {row[0]: row[4] for row in scores}
    assert score_by_id[9] > score_by_id[12] + 5


def make_zipf_texts(count, vocabulary_size):
    """Generate Zipf-distributed texts in which each word has a few likely successors."""
    samples = np.random.default_rng(4).zipf(1.3, (count, 30)) % vocabulary_size
    return [
        " ".join(f"w{word}" for word in (row + np.roll(row, 1) % 7) % vocabulary_size)
        for row in samples
    ]


def test_scores_match_bigram_model_on_quantised_exact_counts(spark):
    texts = make_zipf_texts(400, 3000)
    unigrams = Counter(token for text in texts[:300] for token in tokens(text))
    bigrams = Counter(
        pair for text in texts[:300] for pair in pairwise([b"", *tokens(text)])
    )
    exponent = math.log(len(unigrams) + 2) / math.log(unigrams.total() + 2)

    def quantise(count):
        return LEVEL_COUNTS[np.searchsorted(LEVEL_LOWER_BOUNDS, count, side="right")]

    def bigram_probability(context, token):
        unigram_prob = (quantise(unigrams[token]) + 0.1) / (
            unigrams.total() + 0.1 * (len(unigrams) + 1)
        )
        backoff = 5 * max(quantise(unigrams[context]), 1) ** exponent
        return (quantise(bigrams[context, token]) + backoff * unigram_prob) / (
            quantise(unigrams[context]) + backoff
        )

    expected = [
        sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([b"", *tokens(text)])
        )
        for text in texts
    ]
    model = language_model.train(
        documents(spark, enumerate(texts[:300])), error_rate=2**-40
    )
    actual = language_model.score(documents(spark, enumerate(texts)), model)
    assert_rows_equal(
        actual.select("doc_id", "score"), enumerate(expected), tolerance=1e-6
    )


def test_next_token_probabilities_sum_to_about_one(spark):
    texts = make_zipf_texts(5000, 10**6)
    counts = Counter(" ".join(texts).split())
    model = language_model.train(documents(spark, enumerate(texts)))
    bloom_filter = bloom_counts.collect_shards(model.shards, model.layout)
    words = [word for word, _ in counts.most_common()]
    for context in (
        words[rank] for rank in (0, 10, 100, 500, 1000, 2000, 5000, -2, -1)
    ):
        tokenised, offsets = language_model._tokenise(
            pa.array([f"{context} {word}" for word in [*words, ""]])
        )
        ngrams = language_model._ngram_keys(tokenised, 2)
        levels = [
            bloom_counts.probe_levels(keys, *bloom_filter, model.layout)
            for keys in ngrams
        ]
        sizes = model.train_tokens, model.distinct_tokens
        probabilities = language_model.token_probabilities(
            np.array(levels), offsets, *sizes, 1 / 64
        )
        assert 0.75 < probabilities[offsets[:-1] + 1].sum() < 1.35


def test_multi_stage_shuffle_preserves_results_and_bounds_fan_out(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 4000)
    docs = documents(spark, enumerate(make_zipf_texts(300, 3000)))
    single_stage, multi_stage = (
        language_model.train(docs, shard_ngrams=500, fan_out=fan_out)
        for fan_out in (1024, 3)
    )
    assert multi_stage.layout.spans() == [9, 3, 1]
    assert (
        len(
            multi_stage.layout.pack(
                0, np.arange(2**10, dtype=np.uint64) << np.uint64(54)
            )["route"]
        )
        == 3
    )
    assert collect_sorted_rows(multi_stage.shards) == collect_sorted_rows(
        single_stage.shards
    )
    multi_stage_scores = language_model.score(
        docs, multi_stage, max_broadcast_bytes=0, frequent_tokens=100
    )
    assert_rows_equal(
        multi_stage_scores,
        collect_sorted_rows(language_model.score(docs, single_stage)),
    )


@pytest.mark.parametrize("size", [0, 1, 3, 300_000])
def test_packed_keys_and_counts_round_trip_and_compress(size):
    rng = np.random.default_rng(size)
    keys = np.sort(
        np.append(
            np.array([2**64 - 1, 0], np.uint64),
            rng.integers(2**64, size=size, dtype="u8"),
        )[:size]
    )
    counts = rng.zipf(2.5, size)
    packed = FilterLayout(num_shards=50).pack(0, keys, counts=counts)
    unpacked_keys, offsets = bloom_counts.unpack_keys(packed["keys"])
    assert np.array_equal(unpacked_keys, keys) and np.array_equal(
        bloom_counts.unpack_values(packed["counts"])[0], counts
    )
    assert np.array_equal(
        bloom_counts.unpack_keys(packed["keys"][1:])[0], keys[offsets[:2].max() :]
    )
    payload = b"".join([*packed["keys"].to_pylist(), *packed["counts"].to_pylist()])
    assert len(pa.compress(payload, "lz4")) < 100 + 7.5 * size


def test_model_trained_on_empty_corpus(spark):
    model = language_model.train(documents(spark, []))
    assert_rows_equal(
        language_model.score(documents(spark, [(1, "any words")]), model),
        [(1, 3, 0, 0, 0)],
    )
    assert language_model.score(documents(spark, []), model).collect() == []


def test_model_beats_baseline_on_held_out_documents(spark, corpus_dir):
    docs = read_sample_rows(corpus_dir, "documents")
    train_tokens = sum(
        len(tokens(row["text"]))
        for row in docs
        if zlib.crc32(b"%d" % row["doc_id"]) % 10
    )
    held_out = (
        language_model.document_likelihoods(spark, corpus_dir)
        .where(F.col("held_out"))
        .toPandas()
    )
    assert set(held_out.train_tokens) == {train_tokens}
    assert held_out.base_score.sum() < held_out.score.sum() < 0
