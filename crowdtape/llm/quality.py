"""Score document quality with a support vector machine on naive Bayes features (NBSVM).

The model follows Wang and Manning (2012, "Baselines and Bigrams"). Each text is represented as a set of hashed word
n-grams and word shape n-grams; shapes generalize to vocabulary missing from the labelled data. Each n-gram is scaled
by its log-count ratio between positive (high-quality) and negative examples, and the vector is L2-normalized.

A linear model with hinge loss is fitted to these vectors by dual coordinate descent (Hsieh et al. 2008). The
examples stay on the cluster, partitioned into blocks. In each round, every block optimizes its own dual variables and
an exact line search combines their updates (Lee and Roth 2015). Dual weight moves slowly between blocks, so rounds
alternate between two partitionings of the examples. The weights oscillate around the optimum, so the final model comes
from a second line search between the current and best weights. Examples held out from both the counts and the fit are
then used to calibrate the margin to a probability. Scoring takes a single pass with no shuffle.
"""

import logging
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    to_list_array,
    lists_to_matrix,
    broadcasting,
    hash_ragged_bytes,
    hash_strings,
    ragged_sums,
    map_batches,
    lengths_to_offsets,
    ragged_positions,
    splitmix64,
    split_words,
    strings_to_ragged_bytes,
    text_udf,
    translate,
)
from crowdtape.llm.model_files import read_arrays, write_arrays
from crowdtape.llm.supervised import (
    fit_logistic,
    sample_labelled_documents,
    probability,
)
from crowdtape.scratch import Scratch

log = logging.getLogger(__name__)

# Words and shapes are hashed into separate halves of the feature space, whose dimension determines the model size.
NUM_FEATURES = 2**19
WORD_NGRAM, SHAPE_NGRAM = 2, 3
# Target size of each block's features, unless that would produce fewer than `_MIN_BLOCKS` blocks.
_BLOCK_BYTES = 2**23
_MIN_BLOCKS = 2
_EPOCHS_PER_ROUND = 3
# Shrinking heuristic: skip an example for a round if it starts beyond this margin and its dual variable is zero.
_SAFE_MARGIN = 1.1
_BISECTION_STEPS = 20
# Shapes keep punctuation and the lead byte of non-ASCII characters, which indicates their script. Runs are collapsed.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"x" * 26 + b"X" * 26 + b"9" * 10
)

# A weight vector and each example's signed margin under it (positive if correctly classified).
FitState = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality classifier."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to read, sampled by a hash of their ID."""
    calibration_share: float = 0.2
    cost: float = 1.0
    """The SVM C parameter: the weight of the hinge loss relative to half the squared L2 norm of the weights."""
    smoothing: float = 1.0
    """Pseudocount added to each n-gram's count in each class."""
    tolerance: float = 0.05
    """Training stops once the relative duality gap is within this tolerance, or after `max_rounds`."""
    max_rounds: int = 20


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, stored as two arrays whose size is independent of the corpus."""

    ratios: np.ndarray
    """The log-count ratio of each feature."""
    weights: np.ndarray
    """One weight per feature, followed by the bias."""
    calibration: tuple[float, float] = (0.0, 2.0)
    """The intercept and slope that map a margin to log odds."""

    def vectors(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the values of each text's L2-normalized sparse feature vector."""
        values = self.ratios[features].astype(float)
        norms = np.sqrt(ragged_sums(np.square(values), offsets))
        return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's margin. Positive values predict high quality."""
        return (
            ragged_sums(
                self.weights[features] * self.vectors(features, offsets), offsets
            )
            + self.weights[-1]
        )


def save(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new file so that later crawls can be scored consistently."""
    write_arrays(
        spark,
        path,
        ratios=model.ratios,
        weights=model.weights,
        calibration=model.calibration,
    )


def load(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `save`."""
    arrays = read_arrays(spark, path)
    return QualityModel(
        arrays["ratios"], arrays["weights"], tuple(arrays["calibration"])
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the `text` of documents whose `doc_id` has `quality` 0 or 1 in `labels`.

    Null labels and IDs are skipped, null texts are treated as empty, and documents are deduplicated. Conflicting labels
    resolve to positive. With no examples every text scores 0.5; with only one class, scores are close to that class.
    """
    is_calibration = (
        F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(1000))
        < 1000 * config.calibration_share
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(docs, labels, "quality", config.max_examples)
        examples, metrics = scratch.save_and_measure(
            sample.select(
                "doc_id",
                "label",
                text_udf(_extract_packed_features, "binary")("text").alias("features"),
            ),
            bytes=F.sum(F.when(~is_calibration, F.length("features"))),
        )
        num_blocks = max(_MIN_BLOCKS, (metrics["bytes"] or 0) // _BLOCK_BYTES)
        partitionings = [
            scratch.save(
                _partition_into_blocks(
                    examples.filter(~is_calibration), num_blocks, seed
                )
            )
            for seed in range(2)
        ]
        with broadcasting(
            docs.sparkSession, log_count_ratios(partitionings[0], config.smoothing)
        ) as ratios_bc:
            model = fit_svm(partitionings, ratios_bc, config)

        @F.arrow_udf("double")
        def margin(features: pa.Array) -> pa.Array:
            return pa.array(model.margins(*_unpack_features(features)))

        holdout = (
            examples.filter(is_calibration)
            .select("doc_id", "label", margin("features").alias("margin"))
            .toArrow()
        )
    holdout = holdout.sort_by("doc_id")
    design_matrix = np.column_stack(
        [np.ones(len(holdout)), holdout["margin"].to_numpy()]
    )
    intercept, slope = fit_logistic(
        design_matrix, holdout["label"].to_numpy(), model.calibration
    )
    # Require a positive slope so that a small or noisy calibration set can't invert the ranking.
    return replace(model, calibration=(intercept, slope)) if slope > 0 else model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is high quality.

    A null or empty text has no n-grams, so its score depends only on the bias. All rows are kept, including
    duplicates, and empty input gives empty output.
    """
    intercept, slope = model.calibration

    def predict_proba(texts: pa.Array) -> np.ndarray:
        return probability(intercept + slope * model.margins(*ngram_features(texts)))

    return docs.withColumn("score", text_udf(predict_proba, "double")("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of 20% of documents to measure accuracy."""
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score(docs, train(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as a ragged array. A word equal to the previous one gets a special shape."""
    words, indexes, offsets = split_words(texts)
    positions = ragged_positions(offsets)
    is_repeat = (positions > 0) & (indexes == np.roll(indexes, 1))
    word_hashes = hash_strings(pc.utf8_lower(words))[indexes]
    shape_hashes = np.where(is_repeat, 1, _hash_word_shapes(words)[indexes])

    num_buckets, keys = NUM_FEATURES // 2, []
    text_base = np.repeat(np.arange(len(texts)) * NUM_FEATURES, np.diff(offsets))
    for tokens, max_order, feature_base in (
        (word_hashes, WORD_NGRAM, 0),
        (shape_hashes, SHAPE_NGRAM, num_buckets),
    ):
        hashes = np.zeros_like(tokens)
        for lag in range(max_order):
            hashes = splitmix64(hashes + np.roll(tokens, lag))
            keys.append(
                (text_base + feature_base + (hashes.view(np.int64) & num_buckets - 1))[
                    positions >= lag
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return (keys & NUM_FEATURES - 1).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) * NUM_FEATURES
    )


def log_count_ratios(blocks: DataFrame, smoothing: float) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in positive examples to that in negative examples."""

    def count_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for _, labels, features, offsets in _unpack_blocks(batches):
            np.add.at(
                counts, np.repeat(labels, np.diff(offsets)) * NUM_FEATURES + features, 1
            )
        yield {"cell": np.flatnonzero(counts), "examples": counts[counts > 0]}

    partial_counts = map_batches(blocks, count_features, "cell int, examples long")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("examples").alias("examples"))
        .toArrow()
    )
    counts = np.full((2, NUM_FEATURES), float(smoothing))
    counts.ravel()[totals["cell"].to_numpy()] += totals["examples"].to_numpy()
    negative_freq, positive_freq = counts / counts.sum(axis=1, keepdims=True)
    # Set unseen features to 0 so that class imbalance doesn't give them a spurious ratio.
    return np.where(
        counts.sum(axis=0) > 2 * smoothing, np.log(positive_freq / negative_freq), 0
    ).astype(np.float32)


def fit_svm(
    partitionings: Sequence[DataFrame], ratios_bc: Broadcast, config: TrainingConfig
) -> QualityModel:
    """Fit a linear SVM by minimizing the L2-regularized hinge loss. Each partitioning must contain all examples.

    The driver exchanges a dual variable and a margin per example, and one weight update per task, with the executors.
    The dual objective (a lower bound) never decreases, and the primal objective of the best weights never increases.
    """
    model = QualityModel(ratios_bc.value, np.zeros(NUM_FEATURES + 1))
    duals = {}
    best_state = (model.weights, 0.0)
    dual_values = np.zeros(1)
    for round_index in range(config.max_rounds + 1):
        blocks = partitionings[round_index % len(partitionings)]
        with broadcasting(
            blocks.sparkSession, model.weights.astype(np.float32)
        ) as weights_bc:
            results = _run_block_coordinate_descent(
                blocks, ratios_bc, weights_bc, duals, config.cost, round_index
            ).toArrow()
        updates = results.drop_columns("weights_step").drop_null().sort_by("key")
        if not len(updates):
            break
        best_state, primal_objective = line_search(
            best_state, (model.weights, updates["margin"].to_numpy()), config.cost
        )
        dual_objective = dual_values.sum() - model.weights @ model.weights / 2
        log.info(
            "after %d rounds the optimum lies between %.3f and %.3f",
            round_index,
            dual_objective,
            primal_objective,
        )
        if dual_objective >= (1 - config.tolerance) * primal_objective:
            break
        direction = lists_to_matrix(
            results["weights_step"].drop_null().combine_chunks()
        ).sum(axis=0, dtype=float)
        dual_steps = updates["dual_step"].to_numpy()
        step_size = np.clip(
            (dual_steps.sum() - model.weights @ direction)
            / max(direction @ direction, 1e-12),
            0,
            1,
        )
        dual_values = dual_values + step_size * dual_steps
        duals = dict(zip(updates["key"].to_pylist(), dual_values.tolist(), strict=True))
        model = replace(model, weights=model.weights + step_size * direction)
    else:
        log.warning(
            "the fit stopped at max_rounds with an objective of %.3f, which may fall to %.3f",
            primal_objective,
            dual_objective,
        )
    return replace(model, weights=best_state[0])


def line_search(start: FitState, end: FitState, cost: float) -> tuple[FitState, float]:
    """Return the state that minimizes the primal objective between `start` and `end`, and its objective value.

    Margins are linear in the weights, so the examples don't need to be read again.
    """
    (weights, margins), direction, margin_deltas = (
        start,
        end[0] - start[0],
        end[1] - start[1],
    )
    slope = weights @ direction
    curvature = direction @ direction
    low = 0.0
    high = 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        is_decreasing = (
            slope + mid * curvature
            < cost * margin_deltas[margins + mid * margin_deltas < 1].sum()
        )
        low, high = (mid, high) if is_decreasing else (low, mid)
    weights = weights + low * direction
    margins = margins + low * margin_deltas
    return (weights, margins), weights @ weights / 2 + cost * np.maximum(
        1 - margins, 0
    ).sum()


def _partition_into_blocks(
    examples: DataFrame, num_blocks: int, seed: int
) -> DataFrame:
    """Hash-partition the examples into one row per block, with its `examples` sorted by `key`."""
    example = F.struct(F.xxhash64("doc_id").alias("key"), "label", "features")
    return (
        examples.withColumn(
            "block",
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(num_blocks)).cast("int"),
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(example)).alias("examples"))
    )


def _run_block_coordinate_descent(
    blocks: DataFrame,
    ratios: Broadcast,
    start: Broadcast,
    duals: dict[int, float],
    cost: float,
    seed: int,
) -> DataFrame:
    """Return each example's `key`, signed `margin` and `dual_step`, plus one row per task with only `weights_step`."""

    def optimize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, pa.Array]]:
        model = QualityModel(ratios.value, start.value.astype(float))
        weights_step = np.zeros_like(model.weights)
        for keys, labels, features, offsets in _unpack_blocks(batches):
            signs = 2.0 * labels - 1
            old_duals = np.array([duals.get(key, 0.0) for key in keys])
            values = model.vectors(features, offsets)
            margins = signs * model.margins(features, offsets)
            curvatures = ragged_sums(np.square(values), offsets) + 1
            weights, new_duals, rng = (
                model.weights.copy(),
                old_duals.copy(),
                np.random.default_rng(seed),
            )
            active_set = np.flatnonzero((margins < _SAFE_MARGIN) | (old_duals > 0))
            for i in np.concatenate(
                [rng.permutation(active_set) for _ in range(_EPOCHS_PER_ROUND)]
            ):
                span = slice(offsets[i], offsets[i + 1])
                gradient = 1 - signs[i] * (
                    weights[features[span]] @ values[span] + weights[-1]
                )
                dual = min(max(new_duals[i] + gradient / curvatures[i], 0), cost)
                if delta := (dual - new_duals[i]) * signs[i]:
                    new_duals[i] = dual
                    weights[features[span]] += delta * values[span]
                    weights[-1] += delta
            weights_step += weights - model.weights
            yield {"key": keys, "margin": margins, "dual_step": new_duals - old_duals}
        yield {"weights_step": to_list_array(weights_step[None])}

    return map_batches(
        blocks,
        optimize_partition,
        "key long, margin double, dual_step double, weights_step array<float>",
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's keys, labels and ragged feature array (values and offsets)."""
    for batch in batches:
        for examples in batch["examples"]:
            keys, labels, features = examples.values.flatten()
            yield keys.to_pylist(), labels.to_numpy(), *_unpack_features(features)


def _extract_packed_features(texts: pa.Array) -> list[bytes]:
    """Extract each text's features as bytes, which Spark transfers much faster than numeric arrays."""
    features, offsets = ngram_features(texts)
    return [
        text_features.tobytes() for text_features in np.split(features, offsets[1:-1])
    ]


def _unpack_features(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = strings_to_ragged_bytes(packed)
    return data.view(np.int32), offsets // 4


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape. For example, "Hello," has the shape "Xx," and "BUY!!!" has the shape "X!"."""
    data, offsets = strings_to_ragged_bytes(translate(words, _WORD_SHAPE_TABLE))
    is_char_start = data & 0xC0 != 0x80
    data = data[is_char_start]
    offsets = lengths_to_offsets(is_char_start)[offsets]
    is_run_start = (data != np.roll(data, 1)) | (ragged_positions(offsets) == 0)
    return hash_ragged_bytes(
        data[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    )
