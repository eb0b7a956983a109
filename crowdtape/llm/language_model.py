"""Score documents with an n-gram language model stored in a log-frequency Bloom filter.

Each order is interpolated with the next lower one, `P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m)`, down to
unigrams with add-0.1 smoothing. As in Witten-Bell smoothing, m scales with the number of distinct words that
follow h. That number is estimated from c(h) using Heaps' law, so the filter only needs to store counts.

False positives give some unseen n-grams a count of 1, and after a rare h they far outnumber the true singletons.
A count of 1 is therefore weighted by its posterior probability, using the lower order as the prior. Level 2 uses
enough probes to limit false positives to about one word in the whole vocabulary, so probabilities sum to about 1.

An exact unigram score is also computed as a baseline. Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtape.llm import bloom_counts
from crowdtape.llm.batches import (
    hash_strings,
    ragged_sums,
    map_batches,
    lengths_to_offsets,
    ragged_positions,
    splitmix64,
    split_words,
    iter_text_slices,
)
from crowdtape.llm.bloom_counts import (
    LEVEL_COUNTS,
    FilterLayout,
    levels_in_key_order,
    probe_levels,
)
from crowdtape.scratch import Scratch, materialize
from crowdtape.session import preferring, get_shuffle_partitions

SMOOTHING_PSEUDOCOUNT = 0.1
# Weight of a context's distinct successor count relative to its total count.
BACKOFF_STRENGTH = 5.0
# Number of n-grams a task buffers and pre-aggregates before the shuffle.
_MAX_BUFFERED_NGRAMS = 2**21
# Bytes of text whose distinct n-grams are batched into one lookup when the filter is not broadcast.
CHUNK_BYTES = 2**21
# Chunks are scored in this many passes. Each pass rescans the texts, but only one pass's lookups are on disk at a time.
_SCORING_PASSES = 3
# The shuffled n-grams are larger than the text, so let Spark delete the shuffle files once a step's result is saved.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BloomModel:
    """A trained language model. Both DataFrames are stored in the shared scratch directory."""

    order: int
    train_tokens: int
    distinct_tokens: int
    token_counts: DataFrame
    """The exact `count` of each `token`."""
    shards: DataFrame
    """The Bloom filter, stored as the `bits` of each n-gram `shard`."""
    layout: FilterLayout
    filter_bytes: int


def train(
    docs: DataFrame,
    order: int = 2,
    error_rate: float = 1 / 64,
    shard_ngrams: int = 2**19,
    fan_out: int = 1024,
) -> BloomModel:
    """Count the n-grams in the full `text` of each row and store them in a Bloom filter sized to fit them all.

    `error_rate` is the maximum false positive rate for unseen n-grams. Each filter shard holds at most about
    `shard_ngrams` n-grams, and each task sends data to at most `fan_out` destinations.

    A text is tokenized into its words, with ASCII letters lowercased, followed by an end-of-text token. A null or
    empty text has only that token. Duplicate rows are counted every time they occur.
    """
    if not (0 < error_rate < 1 and order >= 1 and fan_out >= 2):
        raise ValueError(
            "a model needs an error rate between 0 and 1, a positive order and a fan-out of 2 or more"
        )
    texts = docs.select("text")
    scratch = Scratch(docs.sparkSession)

    def count_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for tokens, counts in _count_ngrams(batches, 1):
            yield {"token": tokens.view(np.int64), "count": counts}

    token_counts, totals = scratch.save_and_measure(
        map_batches(texts, count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count")),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        distinct=F.count("*"),
    )
    level1_probes = math.ceil(-math.log2(error_rate))
    upper_level_probes = max(level1_probes - 2, 1)
    level2_probes = max(
        totals["distinct"].bit_length() - level1_probes, upper_level_probes
    )
    num_shards = (
        1 + (totals["distinct"] + (order - 1) * totals["tokens"]) // shard_ngrams
    )
    layout = FilterLayout(
        num_shards, (level1_probes, level2_probes, upper_level_probes), fan_out
    )

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
        for keys, counts in _count_ngrams(batches, order):
            yield layout.pack(TaskContext.get().partitionId(), keys, counts=counts)

    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shards, metrics = scratch.save_and_measure(
            bloom_counts.build_shards(
                map_batches(texts, pack_ngrams, bloom_counts.COUNTS_SCHEMA), layout
            ),
            bytes=F.coalesce(F.sum(F.length("bits")), F.lit(0)),
        )
    return BloomModel(
        order,
        totals["tokens"],
        totals["distinct"],
        token_counts,
        shards,
        layout,
        metrics["bytes"],
    )


def score(
    docs: DataFrame,
    model: BloomModel,
    max_broadcast_bytes: int = 2**28,
    frequent_tokens: int = 500_000,
) -> DataFrame:
    """Score each (`doc_id`, `text`) row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    Both scores are log10 probabilities of the full text: `base_score` uses the exact unigram counts and `score` uses
    the Bloom filter. A null or empty text is scored as a single end-of-text token. IDs are passed through, so null IDs
    and duplicate rows each produce an output row, and empty input gives empty output. Other columns are ignored.
    A model trained on empty input assigns probability 1 to every text.

    The two limits cap broadcast size and don't affect the result. Counts outside the top `frequent_tokens` are fetched
    with a join. A filter larger than `max_broadcast_bytes` stays distributed, and lookups are shuffled to its shards.
    """
    sc = docs.sparkSession.sparkContext
    order = model.order
    layout = model.layout
    train_tokens = model.train_tokens
    vocab_size = model.distinct_tokens
    smoothed_total = train_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1)
    frequent_bc = sc.broadcast(_top_token_counts(model, frequent_tokens))

    def score_texts(
        ids: pa.Array,
        texts: pa.Array,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> dict:
        """Score a batch of texts. `lookup_levels` is called with their sorted, distinct n-gram keys."""
        tokens, offsets = _tokenise(texts)
        keys, inverse = np.unique(_ngram_keys(tokens, order), return_inverse=True)
        levels = lookup_levels(keys)[inverse].reshape(order, -1)
        probabilities = token_probabilities(
            levels, offsets, train_tokens, vocab_size, 0.5 ** layout.probes[0]
        )
        frequent_index, counts = frequent_bc.value
        positions = frequent_index.get_indexer(tokens.view(np.int64))
        rare_offsets = lengths_to_offsets(positions < 0)[offsets]
        frequent_scores = np.log10(
            (counts[positions[positions >= 0]] + SMOOTHING_PSEUDOCOUNT) / smoothed_total
        )
        return {
            "doc_id": ids,
            "n_tokens": np.diff(offsets),
            "score": ragged_sums(np.log10(probabilities), offsets),
            "frequent_score": ragged_sums(frequent_scores, offsets - rare_offsets),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, tokens[positions < 0].view(np.int64)
            ),
        }

    docs = docs.select("doc_id", "text")
    score_fields = StructType.fromDDL(
        "n_tokens long, score double, frequent_score double, rare array<long>"
    )
    schema = StructType([docs.schema["doc_id"], *score_fields])
    broadcasts = [frequent_bc]
    if model.filter_bytes <= max_broadcast_bytes:
        filter_bc = sc.broadcast(bloom_counts.collect_shards(model.shards, layout))
        broadcasts.append(filter_bc)

        def probe(keys: np.ndarray) -> np.ndarray:
            return probe_levels(keys, *filter_bc.value, layout)

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                ids = batch["doc_id"]
                for texts in iter_text_slices(batch["text"]):
                    yield score_texts(ids[: len(texts)], texts, probe)
                    ids = ids[len(texts) :]

        pass_dfs = [map_batches(docs, score_batches, schema)]
    else:
        pass_dfs = _score_with_sharded_filter(docs, model, score_texts, schema)
    # Materialize the generated row IDs so that task retries can't change them.
    with_row_ids = (
        df.withColumn("row", F.monotonically_increasing_id() * _SCORING_PASSES + i)
        for i, df in enumerate(pass_dfs)
    )
    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        scored = reduce(DataFrame.union, map(materialize, with_row_ids))
    for broadcast in broadcasts:
        broadcast.destroy()

    rare_totals = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.token_counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count_if(F.isnull("count")).alias("n_unknown"),
            F.sum(
                F.log10(
                    (F.coalesce("count", F.lit(0)) + SMOOTHING_PSEUDOCOUNT)
                    / smoothed_total
                )
            ).alias("rare_score"),
        )
    )
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("n_unknown", F.lit(0))).alias("n_known"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0))).alias(
            "base_score"
        ),
        "score",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on the corpus, holding out 10% of documents from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_probabilities(
    levels: np.ndarray,
    offsets: np.ndarray,
    train_tokens: int,
    vocab_size: int,
    error_rate: float,
) -> np.ndarray:
    """Compute each token's smoothed probability from the filter levels of the n-grams of each order ending at it."""
    heaps_exponent = math.log(vocab_size + 2) / math.log(train_tokens + 2)
    backoff_weights = BACKOFF_STRENGTH * np.maximum(LEVEL_COUNTS, 1) ** heaps_exponent
    ngram_levels = levels[0]
    probabilities = (LEVEL_COUNTS[ngram_levels] + SMOOTHING_PSEUDOCOUNT) / (
        train_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1)
    )
    for probed_levels, is_valid in zip(
        levels[1:], _valid_ngram_mask(offsets, len(levels))[1:], strict=True
    ):
        context_levels = np.roll(ngram_levels, 1) * is_valid
        # An n-gram can't be more frequent than its prefix or suffix, so clamping corrects many false positives.
        ngram_levels = np.minimum(
            probed_levels, np.minimum(context_levels, ngram_levels)
        )
        backoff = backoff_weights[context_levels]
        expected = LEVEL_COUNTS[context_levels] * probabilities
        counts = np.where(
            ngram_levels == 1,
            expected / (expected + error_rate),
            LEVEL_COUNTS[ngram_levels],
        )
        probabilities = (counts + backoff * probabilities) / (
            LEVEL_COUNTS[context_levels] + backoff
        )
    return np.minimum(probabilities, 1)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token hashes as a ragged array. The end-of-text token is the empty string."""
    words, indexes, offsets = split_words(pc.ascii_lower(texts))
    tokens = np.insert(
        hash_strings(words)[indexes], offsets[1:], hash_strings(pa.array([""]))
    )
    return tokens, offsets + np.arange(len(offsets))


def _ngram_keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-grams ending at each token, with order n in row n - 1. The previous end token acts as a start token."""
    keys = [tokens]
    while len(keys) < order:
        keys.append(splitmix64(splitmix64(np.roll(keys[-1], 1)) ^ tokens))
    return np.array(keys)


def _valid_ngram_mask(offsets: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the `_ngram_keys` entries that don't extend back past their text's start token."""
    return ragged_positions(offsets) >= np.arange(order)[:, None] - 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's sorted n-gram keys and their counts, in batches of bounded size."""
    buffer = []
    for texts in (
        texts for batch in batches for texts in iter_text_slices(batch["text"])
    ):
        tokens, offsets = _tokenise(texts)
        buffer.append(_ngram_keys(tokens, order)[_valid_ngram_mask(offsets, order)])
        if sum(map(len, buffer)) >= _MAX_BUFFERED_NGRAMS:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _top_token_counts(model: BloomModel, limit: int) -> tuple[pd.Index, np.ndarray]:
    """Return up to `limit` of the most frequent tokens and their counts.

    N tokens have fewer than sqrt(2 N) distinct counts, which bounds the histogram collected to find the cutoff.
    """
    histogram = (
        model.token_counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) > limit
    ]
    top_tokens = model.token_counts.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return pd.Index(top_tokens["token"].to_numpy()), top_tokens["count"].to_numpy()


def _score_with_sharded_filter(
    docs: DataFrame, model: BloomModel, score_texts: Callable, schema: StructType
) -> Iterator[DataFrame]:
    """Apply `score_texts` to document chunks when the filter is too large to broadcast, yielding a DataFrame per pass.

    Each chunk sends its distinct keys to their shards and receives one byte per key. A frequent n-gram is
    therefore looked up only once per chunk, and tokens are never exploded into individual rows.
    """
    order = model.order
    layout = model.layout
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes, num_docs = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    num_chunks = 1 + ((text_bytes or 0) + 8 * num_docs) // CHUNK_BYTES
    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks))
    docs = docs.withColumn("chunk", chunk_id).fillna("", "text")
    num_passes = min(_SCORING_PASSES, num_chunks)

    def build_requests(chunk: pa.Table) -> pa.Table:
        tokens, _ = _tokenise(chunk["text"].combine_chunks())
        keys = np.sort(pd.unique(_ngram_keys(tokens, order).ravel()))
        return pa.table(layout.pack(chunk["chunk"][0].as_py(), keys))

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ids = chunk["doc_id"].combine_chunks()
        texts = chunk["text"].combine_chunks()
        return pa.table(
            score_texts(ids, texts, lambda _: levels_in_key_order(responses))
        )

    for pass_index in range(num_passes):
        chunks = (
            docs.where(F.col("chunk") % num_passes == pass_index)
            .repartition(num_partitions, "chunk")
            .groupBy("chunk")
        )
        requests = chunks.applyInArrow(
            build_requests, bloom_counts.LOOKUP_REQUEST_SCHEMA
        )
        responses = bloom_counts.query_shards(
            requests, math.ceil(num_chunks / num_passes), model.shards, layout
        )
        yield chunks.cogroup(responses.groupBy("sender")).applyInArrow(
            score_chunk, schema
        )
