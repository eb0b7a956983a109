"""Test source targets, block quotas and document sampling against a sequential block allocation."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from crowdtape.llm import mixing
from crowdtape.llm.mixing import MixConfig
from tests.llm.corpora import read_sample_rows
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_block_quotas_match_sainte_lague_allocation(spark):
    targets = {1: 53_000.0, 2: 24_000.0, 3: 24_000.0, 4: 5_030.0, 5: 0.0}
    allocated, expected = Counter(), Counter()
    for block in range(10_603):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // 37, next_source] += 1
    sources = make_df(spark, "source_id long, target double", targets.items())
    quotas = mixing.allocate_block_quotas(
        sources, MixConfig(block_words=10, shard_words=370)
    )
    assert_rows_equal(
        quotas.select("shard", "source_id", "blocks"),
        [(*key, blocks) for key, blocks in expected.items()],
    )


def test_tiny_source_does_not_inflate_shard_count(spark):
    targets = {1: 9e11, 2: 4e11, 3: 12.0}
    sources = make_df(spark, "source_id long, target double", targets.items())
    quotas = mixing.allocate_block_quotas(
        sources, MixConfig(min_blocks_per_source=500)
    ).toPandas()
    word_counts = quotas.end_word - quotas.first_word
    assert word_counts.groupby(quotas.source_id).sum().to_dict() == targets
    assert set(word_counts.groupby(quotas.shard).sum().iloc[:-1]) == {
        MixConfig().shard_words
    }


def test_block_size_is_not_reduced_by_default(spark):
    sources = make_df(
        spark, "source_id long, target double", [(1, 5000.0), (2, 2990.0), (3, 10.0)]
    )
    quotas = mixing.allocate_block_quotas(sources, MixConfig(block_words=1000))
    assert_rows_equal(
        quotas.select("source_id", "blocks", "end_word"), [(1, 5, 5000), (2, 3, 3000)]
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources = make_df(
        spark,
        "source string, source_size long",
        [("Z", 10), ("a", 90), ("é", 500), (None, 600)],
    )
    # Z is capped first. The remaining 1170 words would give "a" 292, so it is capped too, leaving 900.
    targets = mixing.compute_source_targets(sources, MixConfig()).select(
        "source", "target"
    )
    assert_rows_equal(targets, [("Z", 30), ("a", 270), ("é", 150), (None, 750)])
    custom_targets = mixing.compute_source_targets(
        sources, MixConfig({"Z": 1, None: 1}, budget=9)
    ).select("source", "target")
    assert_rows_equal(custom_targets, [("Z", 30), ("a", 0), ("é", 0), (None, 1800)])


def test_mix_handles_edge_case_documents_and_skewed_source(spark):
    rng = random.Random(1)
    sources = ["a"] * 5 + ["hot"] * 300 + ["other"] * 60 + [None] * 100
    rows = [
        (id, source, "word\t" * rng.randrange(1, 60))
        for id, source in enumerate(sources)
    ]
    rows += [
        (900, "void", None),
        (901, "void", " "),
        (902, "hot", "long " * 5000),
        (903, "a", "no\xa0break"),
    ]
    conflicting_cols = dict.fromkeys(
        ["size", "shard", "key", "row", "rows"], F.lit("extra")
    )
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, *rows[:2], (None, "a", "no id")]
    ).withColumns(conflicting_cols)
    config = MixConfig(shard_words=2000, min_blocks_per_source=500)
    plan = mixing.plan_mix(docs, config)
    plan_pdf = plan.documents.toPandas()

    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == {
        id: len((text or "").encode().split()) for id, _, text in rows
    }
    assert plan_pdf.taken.sum() == plan_pdf["size"].sum()
    assert plan_pdf.taken.between(0, 3 * plan_pdf["size"]).all()
    for _, source_pdf in plan_pdf.groupby("source_id"):
        assert source_pdf.taken.sum() == pytest.approx(source_pdf.target.iloc[0], abs=1)
        assert (source_pdf.taken % source_pdf["size"].clip(lower=1) > 0).sum() <= 1
    assert collect_sorted_rows(
        mixing.plan_mix(docs.repartition(5), config).documents
    ) == collect_sorted_rows(plan.documents)

    mixed_rows = mixing.apply_mix(docs, plan).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(
        abs(copy_counts[row.doc_id] * row.size - row.taken) <= row.size / 2
        for row in plan_pdf.itertuples()
    )
    assert len({row.shard for row in mixed_rows}) > 5 and {
        row["size"] for row in mixed_rows
    } == {"extra"}
    assert_rows_equal(
        mixing.apply_mix_unsharded(docs.drop("shard"), plan),
        [row[:-1] for row in mixed_rows],
    )


def test_source_mix_meets_targets_on_sample_corpus(spark, corpus_dir):
    rows = read_sample_rows(corpus_dir, "documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(row["text"].encode().split())
    weights, targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        targets |= {
            name: min(words_per_weight * weights.pop(name), 3.0 * sizes[name])
            for name in capped or list(weights)
        }

    result = mixing.source_mix(spark, corpus_dir).toPandas()
    expected = [
        (
            r["doc_id"],
            len(r["text"].encode().split()),
            sizes[r["source"]],
            targets[r["source"]],
        )
        for r in rows
    ]
    assert_rows_equal(result.iloc[:, :4].itertuples(index=False), expected)
    assert result.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, rel=0.002
    )
    assert (result.taken <= 3 * result["size"]).all()


def test_no_documents(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    plan = mixing.plan_mix(empty_df)
    assert (
        mixing.apply_mix(empty_df, plan).collect()
        == mixing.apply_mix_unsharded(empty_df, plan).collect()
        == []
    )
