"""Select corpus documents that resemble a target dataset, using importance resampling on hashed n-grams.

Implements Xie et al. (2023, "Data Selection for Language Models via Importance Resampling"). The first pass hashes
the corpus and target n-grams into a fixed number of buckets and derives an array of log ratios from the counts.
The second pass scores each document by looking up its n-grams in that array. Adding Gumbel noise and taking the top
scores then samples without replacement. Logarithms are scaled by 1000 and floored, so results are exact integers.

Text is never shuffled; ranks come from a parallel sort of ids and scores. The last rank defines a cutoff, which
filters the selected documents without a shuffle and can be reused on later crawls or streams.
"""

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    ragged_sums,
    map_batches,
    lengths_to_offsets,
    ragged_positions,
    split_words,
    iter_text_slices,
    text_udf,
    translate,
)
from crowdtape.llm.model_files import read_arrays, write_arrays
from crowdtape.llm.sample_sort import rank_rows
from crowdtape.scratch import Scratch

# Bounds the log ratio array (eight bytes per bucket), which is sent to every task.
MAX_BUCKETS = 2**22
_FIXED_POINT_SCALE = 1000
_MAX_LONG = 2**63 - 1
# Words consist of ASCII digits, lowercased ASCII letters and any non-ASCII characters.
_WORD_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings."""

    percent: int = 10
    """Percentage of the documents with at least `min_words` words to select. The count is rounded down."""
    min_words: int = 20
    max_ngram: int = 1
    buckets: int = 10_000
    seed: int = 2024

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent <= 100
            and 1 <= self.buckets <= MAX_BUCKETS
            and self.max_ngram >= 1
        ):
            raise ValueError(
                f"{self} needs 0 to 100 percent, 1 to {MAX_BUCKETS} buckets and n-grams of a word or more"
            )


@dataclass(frozen=True)
class SelectionCriteria:
    """Fitted log ratios and score cutoff. The size depends on the number of buckets, not on the corpus."""

    draw: ResamplingConfig
    gains: np.ndarray
    lowest_score: int
    last_id: int
    """The largest selected id among the documents with the lowest score."""


def save(spark: SparkSession, criteria: SelectionCriteria, path: str) -> None:
    """Write the selection criteria to a new file."""
    cutoff = criteria.lowest_score, criteria.last_id
    write_arrays(
        spark, path, draw=astuple(criteria.draw), gains=criteria.gains, cut_off=cutoff
    )


def load(spark: SparkSession, path: str) -> SelectionCriteria:
    """Read selection criteria written by `save`."""
    arrays = read_arrays(spark, path)
    return SelectionCriteria(
        ResamplingConfig(*arrays["draw"].tolist()),
        arrays["gains"],
        *arrays["cut_off"].tolist(),
    )


def bucket_counts(
    docs: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count the n-grams per hash bucket over the `text` of all rows."""

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        counts = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                for buckets, _ in _ngram_buckets(text_slice, config):
                    np.add.at(counts, buckets, 1)
        yield {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(config.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target frequency to corpus frequency, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    return np.floor(
        _FIXED_POINT_SCALE * np.log(target * corpus.sum() / (corpus * target.sum()))
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` (the mean n-gram log ratio) for each row's `text`."""
    return docs.select(
        "doc_id", _importance_stats(log_ratios, config).alias("measured")
    ).select("doc_id", "measured.*")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Compute importance weights against the `text` of `target`, and add a noisy `score` and the sample `rank`.

    The highest score has rank 1, ties go to the smaller id, and unselected rows have a null rank. Null or empty
    text has no words and a weight of 0. Rows with a null id share the same noise and lose ties. Duplicate rows are
    all counted and get consecutive ranks. An empty target favours rare words, and empty input returns no rows.
    Other columns are ignored.
    """
    return _score_and_rank(
        docs,
        bucket_log_ratios(bucket_counts(docs, config), bucket_counts(target, config)),
        config,
    )


def fit_selection_criteria(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> SelectionCriteria:
    """Fit criteria that reproduce the selection of `resample`. If that is empty, they reject every document."""
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, config), bucket_counts(target, config)
    )
    lowest_first = (
        _score_and_rank(docs, log_ratios, config)
        .dropna(subset="rank")
        .orderBy(F.desc("rank"))
        .select("score", _tie_breaker())
    )
    return SelectionCriteria(
        config, log_ratios, *(lowest_first.first() or (_MAX_LONG, 0))
    )


def filter_selected(docs: DataFrame, criteria: SelectionCriteria) -> DataFrame:
    """Return the rows whose `doc_id` and `text` meet the criteria, with all their columns. `docs` may be a stream.

    On the corpus used for fitting, these are the ranked rows plus any duplicates of the last one. Null text is
    treated as empty, and empty input returns no rows. No shuffle is needed.
    """
    config = criteria.draw
    with_stats = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        _importance_stats(criteria.gains, config).alias("measured"),
    )
    sort_key = F.array(
        -(F.col("measured.weight") + _gumbel_noise(config.seed)), _tie_breaker()
    )
    cutoff_key = F.array(F.lit(-criteria.lowest_score), F.lit(criteria.last_id)).cast(
        "array<long>"
    )
    is_selected = (F.col("measured.n_words") >= config.min_words) & (
        sort_key <= cutoff_key
    )
    # A filter would be pushed down below the projection and evaluate the UDF twice per text.
    return with_stats.select(F.inline(F.when(is_selected, F.array("row"))))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and score against the benchmark texts, with a rank for the selected 10%."""
    docs, target = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    return resample(docs, target).select(
        F.col("doc_id").cast("long"), "n_features", "weight", "score", "rank"
    )


def _score_and_rank(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    is_eligible = F.col("n_words") >= config.min_words
    scored, metrics = Scratch(docs.sparkSession).save_and_measure(
        compute_importance_weights(docs, log_ratios, config).withColumn(
            "score", F.col("weight") + _gumbel_noise(config.seed)
        ),
        eligible=F.count_if(is_eligible),
    )
    sample_size = metrics["eligible"] * config.percent // 100
    ranked = rank_rows(
        scored.filter(is_eligible), [-F.col("score"), _tie_breaker()], limit=sample_size
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def _importance_stats(log_ratios: np.ndarray, config: ResamplingConfig) -> Column:
    def compute_stats(texts: pa.Array) -> list[np.ndarray]:
        buckets_by_length = list(_ngram_buckets(texts, config))
        ngram_counts = [np.diff(offsets) for _, offsets in buckets_by_length]
        log_ratio_sums = sum(
            ragged_sums(log_ratios[buckets], offsets)
            for buckets, offsets in buckets_by_length
        )
        return [
            ngram_counts[0],
            sum(ngram_counts),
            log_ratio_sums // np.maximum(sum(ngram_counts), 1),
        ]

    return text_udf(compute_stats, "n_words long, n_features long, weight long")("text")


def _tie_breaker() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id` only, so task retries and reruns are deterministic."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _ngram_buckets(
    texts: pa.Array, config: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the texts' n-grams as one ragged array per n-gram length, starting at 1."""
    words, indexes, offsets = split_words(translate(texts, _WORD_NORMALISATION_TABLE))
    yield _crc32_checksums(words)[indexes] % config.buckets, offsets
    for length in range(2, config.max_ngram + 1):
        ends = np.flatnonzero(ragged_positions(offsets) >= length - 1)
        ngram_words = (
            words.take(indexes[ends - lag]) for lag in reversed(range(length))
        )
        ngrams = pc.binary_join_element_wise(*ngram_words, " ")
        yield _crc32_checksums(ngrams) % config.buckets, lengths_to_offsets(
            np.maximum(np.diff(offsets) - length + 1, 0)
        )


def _crc32_checksums(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.int64, len(encoded))
