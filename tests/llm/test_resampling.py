"""Test importance weights and the parallel sort against pure-Python reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtape.llm import resampling, sample_sort
from crowdtape.llm.resampling import ResamplingConfig
from crowdtape.llm.resampling_sql import RESAMPLED_DOCUMENTS_SQL
from crowdtape.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    fetch_sql_rows,
)
from tests.support import assert_rows_equal, make_df


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_resample(rows, target_texts, config):
    """Return `doc_id`, `n_features`, `weight`, `score` and `rank` for each (id, text) row."""

    def hash_ngrams(text):
        words = tokenize_words(text)
        lengths = range(1, config.max_ngram + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([text for _, text in rows], target_texts)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    result = []
    for id, text in rows:
        features = hash_ngrams(text)
        weight = sum(log_ratios[b] for b in features) // max(len(features), 1)
        hash_key = f"{config.seed}" if id is None else f"{config.seed}:{id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        result.append(
            [
                id,
                len(features),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
    eligible = [
        row
        for row, (_, text) in zip(result, rows)
        if len(tokenize_words(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row[4] = rank
    return result


def test_resampled_documents_match_reference_and_sql_on_sample_corpus(
    spark, corpus_dir
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(corpus_dir, "documents")
    ]
    target_texts = [row["text"] for row in read_sample_rows(corpus_dir, "benchmark")]
    result = resampling.resampled_documents(spark, corpus_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_rows_equal(
        result, reference_resample(rows, target_texts, ResamplingConfig())
    )
    assert_rows_equal(result, fetch_sql_rows(corpus_dir, RESAMPLED_DOCUMENTS_SQL))


@pytest.mark.parametrize("target", [["two words, a_b ÉCOLE", None], []])
def test_edge_case_texts_with_longer_ngrams(spark, target):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "A_b@Z[0`9{x\x7fy"]),
        (3, "word"),
        (None, "no id"),
        (None, "no id"),
        (-5, "a b"),
    ]
    config = ResamplingConfig(percent=75, min_words=1, max_ngram=3, buckets=97, seed=5)
    docs = documents(spark, rows, clashing="score rank row place measured weight")
    result = resampling.resample(
        docs, make_df(spark, "text string", zip(target)), config
    )
    assert_rows_equal(result.drop("n_words"), reference_resample(rows, target, config))


def test_saved_criteria_select_sampled_documents_in_batch_and_streaming(
    spark, corpus_dir, tmp_path
):
    docs, target_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    resampling.save(
        spark,
        resampling.fit_selection_criteria(docs, target_df),
        str(tmp_path / "standard.npz"),
    )
    criteria = resampling.load(spark, str(tmp_path / "standard.npz"))
    rows = read_sample_rows(corpus_dir, "documents")
    target_texts = [row["text"] for row in read_sample_rows(corpus_dir, "benchmark")]
    ranked = reference_resample(
        [(row["doc_id"], row["text"]) for row in rows], target_texts, ResamplingConfig()
    )
    expected = [tuple(row.values()) for row, (*_, rank) in zip(rows, ranked) if rank]

    selected_df = resampling.filter_selected(docs, criteria)
    assert_rows_equal(selected_df, expected)
    plan = selected_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (0, 1)

    docs.repartition(2).write.parquet(str(tmp_path / "crawl"))
    stream_df = (
        spark.readStream.schema(docs.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "crawl"))
    )
    writer = resampling.filter_selected(stream_df, criteria).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "kept"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(str(tmp_path / "kept")), expected)


def test_cutoff_breaks_ties_by_id_and_keeps_duplicate_rows(spark):
    """Identical texts have equal weights, and with this many ids the Gumbel noise produces tied scores."""
    rows = [(id, None) for id in [*range(600), None]]
    config = ResamplingConfig(percent=100, min_words=0)
    ranked = sorted(reference_resample(rows, [], config), key=lambda row: row[4])
    tie_index = next(i for i in range(len(ranked)) if ranked[i][3] == ranked[i + 1][3])
    cutoff_id, _, _, cutoff_score, _ = ranked[tie_index]
    criteria = resampling.SelectionCriteria(
        config, np.zeros(config.buckets, np.int64), cutoff_score, cutoff_id
    )
    selected_df = resampling.filter_selected(
        documents(spark, [*rows, (cutoff_id, None)], clashing="row measured"), criteria
    )
    assert_rows_equal(
        selected_df,
        [
            (row[0], None, "extra", "extra")
            for row in [*ranked[: tie_index + 1], ranked[tie_index]]
        ],
    )


def test_zero_percent_criteria_select_no_documents(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert (
        resampling.filter_selected(
            docs,
            resampling.fit_selection_criteria(docs, docs, ResamplingConfig(percent=0)),
        ).collect()
        == []
    )


def test_no_documents(spark):
    assert (
        resampling.resample(
            documents(spark, []), documents(spark, [(1, "word")])
        ).collect()
        == []
    )


def test_ranks_are_exact_and_segments_balanced_with_skewed_key(spark, monkeypatch):
    rng, materialized = random.Random(1), []
    keys = (
        [7] * 5000
        + [rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(5000)]
        + [None]
    )
    monkeypatch.setattr(
        sample_sort,
        "materialize",
        lambda slices: materialized.append(materialize(slices)) or materialized[0],
    )
    conflicting_cols = dict.fromkeys(["rank", "row"], F.lit("extra"))
    df = (
        make_df(spark, "key long", zip(keys))
        .repartition(5)
        .withColumns(conflicting_cols)
    )
    ranked = (
        sample_sort.rank_rows(df, [F.col("key")], segment_rows=500)
        .orderBy("rank")
        .collect()
    )

    assert [row.key for row in ranked] == [*sorted(keys[:-1]), None]
    assert [(row.rank, row.row) for row in ranked] == [
        (rank, "extra") for rank in range(1, len(keys) + 1)
    ]
    segment_sizes = [
        size
        for _, size in materialized[0].groupBy("segment").agg(F.sum("size")).collect()
    ]
    assert len(segment_sizes) == 20 and max(segment_sizes) <= 2 * 500
