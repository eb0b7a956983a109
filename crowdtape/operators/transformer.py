"""Batch inference in Python workers, for models such as a pretrained transformer exported to ONNX.

Spark passes texts to each task as Arrow batches. The model is loaded once per task, from files that
every executor can read: a shared path, or a file distributed with `spark-submit --files`.
"""

import logging
import math
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.operators.classifier import MAX_TOKENS
from crowdtape.session import register_pickle_by_value

# A text's token count, and its three logits or None.
Prediction = tuple[int | None, Sequence[float] | None]
Predictor = Callable[[list[str]], list[Prediction]]

_PREDICTION_TYPE = pa.struct(
    [("num_tokens", pa.int32()), ("logits", pa.list_(pa.float64()))]
)
# Attention computes a weight for every token pair in a sequence. This limit keeps the weights in a core's CPU cache.
_MAX_BATCH_TOKEN_PAIRS = 2**15

register_pickle_by_value(__name__)


class BatchModel(ABC):
    """Base class for three-class models that score batches of texts in Python."""

    max_tokens: int | None = MAX_TOKENS
    harmless_text = "1"
    """A known-good input, used as a health check to distinguish bad input from a broken model."""

    @abstractmethod
    def load(self, truncate: bool) -> Predictor:
        """Load the model. A load error fails the job, whereas an error on one text only leaves it unlabelled."""

    def predict(
        self, df: DataFrame, text: Column, output_column: str, truncate: bool
    ) -> DataFrame:
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictor = self.load(truncate)
            for batch in batches:
                texts = batch.dictionary_encode()
                predictions = _predict_isolating_failures(
                    predictor, texts.dictionary.to_pylist(), self.harmless_text
                )
                yield pa.array(predictions, _PREDICTION_TYPE).take(texts.indices)

        # Mark the UDF non-deterministic so the optimizer does not re-evaluate it for each reference to its result.
        predict_udf = F.arrow_udf(
            predict_batches, "num_tokens int, logits array<double>"
        ).asNondeterministic()
        return df.withColumn(output_column, predict_udf(text))


def _predict_isolating_failures(
    predictor: Predictor, texts: list[str], probe_text: str
) -> list[Prediction]:
    """Score a batch, bisecting on failure to isolate bad texts. Raise if the model also fails on `probe_text`."""
    try:
        return (
            [
                (num_tokens, _sanitize_logits(logits))
                for num_tokens, logits in predictor(texts)
            ]
            if texts
            else []
        )
    except MemoryError:
        raise
    except Exception as exc:
        predictor([probe_text])
        if len(texts) == 1:
            logging.getLogger(__name__).warning("the model failed on a text: %r", exc)
            return [(None, None)]
    halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
    return [
        prediction
        for half in halves
        for prediction in _predict_isolating_failures(predictor, half, probe_text)
    ]


def _sanitize_logits(logits: Sequence[float] | None) -> list[float] | None:
    is_valid = (
        logits is not None and len(logits) == 3 and all(map(math.isfinite, logits))
    )
    return list(map(float, logits)) if is_valid else None


@dataclass(frozen=True)
class OnnxTransformer(BatchModel):
    """A sequence classifier as an ONNX file, with its own tokenizer as a `tokenizer.json`.

    The network takes `input_ids`, `attention_mask` and, if it asks for them, `token_type_ids`. Texts of
    similar length are run together, at most `batch_tokens` with padding, so memory use is bounded. Attention grows
    with the square of the length, so long texts run in still smaller batches, the longest alone.
    """

    model_file: str
    tokenizer_file: str
    max_tokens: int = MAX_TOKENS
    pad_token: str = "<pad>"
    batch_tokens: int = 8192

    def load(self, truncate: bool) -> Predictor:
        return _OnnxPredictor(self, truncate)


class _OnnxPredictor:
    """The per-task inference session and tokenizers for an `OnnxTransformer`."""

    def __init__(self, model: OnnxTransformer, truncate: bool):
        import onnxruntime
        from tokenizers import Tokenizer

        # Spark runs one task per core, so disable library multithreading to avoid oversubscription.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        # A memory pattern applies to a single input shape, and batch shapes vary.
        options.enable_mem_pattern = False
        self._model, self._truncate = model, truncate
        self._network = onnxruntime.InferenceSession(
            _resolve_file_path(model.model_file), options
        )

        self._whole, self._cutting = (
            Tokenizer.from_file(_resolve_file_path(model.tokenizer_file))
            for _ in range(2)
        )
        self._whole.no_padding()
        self._whole.no_truncation()
        self._cutting.no_padding()
        self._cutting.enable_truncation(model.max_tokens)
        if _sanitize_logits(self._logits([self._whole.encode("test").ids])[0]) is None:
            raise ValueError(
                f"{model.model_file} does not give three logits for a text"
            )

    def __call__(self, texts: list[str]) -> list[Prediction]:
        encoded = [encoding.ids for encoding in self._whole.encode_batch_fast(texts)]
        sequences = {
            i: ids
            for i, ids in enumerate(encoded)
            if len(ids) <= self._model.max_tokens
        }
        if self._truncate:
            overlong_indices = set(range(len(texts))) - set(sequences)
            sequences |= {
                i: self._cutting.encode(texts[i]).ids for i in overlong_indices
            }
        logits = {}
        for batch_indices in _batch_by_length(sequences, self._model.batch_tokens):
            logits.update(
                zip(batch_indices, self._logits([sequences[i] for i in batch_indices]))
            )
        return [(len(ids), logits.get(i)) for i, ids in enumerate(encoded)]

    def _logits(self, sequences: list[list[int]]) -> list[list[float]]:
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(
            mask.shape,
            self._whole.token_to_id(self._model.pad_token) or 0,
            dtype=np.int64,
        )
        ids[mask] = list(chain.from_iterable(sequences))
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            model_input.name: inputs[model_input.name]
            for model_input in self._network.get_inputs()
        }
        return self._network.run(None, input_feed)[0].tolist()


def _batch_by_length(
    sequences: dict[int, list[int]], batch_tokens: int
) -> Iterator[list[int]]:
    """Yield batches of sequence keys, longest first, that fit `batch_tokens` and `_MAX_BATCH_TOKEN_PAIRS` padded."""
    sorted_indices = sorted(sequences, key=lambda i: -len(sequences[i]))
    start = 0
    while start < len(sorted_indices):
        padded_length = max(len(sequences[sorted_indices[start]]), 1)
        batch_size = max(
            min(
                batch_tokens // padded_length,
                _MAX_BATCH_TOKEN_PAIRS // padded_length**2,
            ),
            1,
        )
        yield sorted_indices[start : start + batch_size]
        start += batch_size


def _resolve_file_path(path: str) -> str:
    return path if os.path.exists(path) else SparkFiles.get(path)
