"""Tests for batch inference in Python workers, including a minimal synthetic ONNX model."""

import re

import numpy as np
import onnxruntime
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from crowdtape.functions.text import LABELS
from crowdtape.operators.classifier import Classifier
from crowdtape.operators.transformer import BatchModel, OnnxTransformer
from crowdtape.plans.labels import chat_sentiment, transformer_sentiment
from tests.support import assert_rows_equal, run_duckdb_query, make_df

# The padding token has a large logit so that an incorrect attention mask visibly changes the output.
EMBEDDINGS = {
    "<unk>": (0, 0, 0),
    "<pad>": (9, 0, 0),
    "</s>": (0, 0.5, 0),
    "good": (0, 0, 1),
    "bad": (1, 0, 0),
}


def encode_protobuf(*fields):
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


@pytest.fixture(scope="module")
def network_files(tmp_path_factory):
    """Write a tokenizer and an ONNX model that sums unmasked token embeddings.

    Return the model and tokenizer paths. Protobuf field numbers follow onnx.proto.
    """

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    cast_attr = encode_protobuf((1, b"to"), (3, 1), (20, 2))
    einsum_attr = encode_protobuf((1, b"equation"), (4, b"bt,btc->bc"), (20, 3))
    embeddings = np.array(list(EMBEDDINGS.values()), dtype=np.float32)
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, b"attention_mask"), (2, b"mask"), (4, b"Cast"), (5, cast_attr)
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, b"mask"),
                (1, b"vectors"),
                (2, b"logits"),
                (4, b"Einsum"),
                (5, einsum_attr),
            ),
        ),
        (2, b"tiny"),
        (
            5,
            encode_protobuf(
                (1, len(embeddings)),
                (1, 3),
                (2, 1),
                (8, b"table"),
                (9, embeddings.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", 7)),
        (11, encode_value_info(b"attention_mask", 7)),
        (12, encode_value_info(b"logits", 1)),
    )
    model_dir = tmp_path_factory.mktemp("network")
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )

    tokenizer = Tokenizer(
        models.WordLevel({token: i for i, token in enumerate(EMBEDDINGS)}, "<unk>")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="$A </s>", special_tokens=[("</s>", 2)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir / "model.onnx"), str(model_dir / "tokenizer.json")


def classify(spark, model, texts, truncate=False):
    texts_df = make_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    return (
        Classifier(model, LABELS)
        .score(texts_df, "text", "s", truncate)
        .select("text", "s.*")
    )


def test_onnx_model_scores_padded_batches(spark, network_files):
    expected = [
        ("good", 2, "positive", None),
        ("good", 2, "positive", None),
        ("bad http://good bad good", 5, "negative", None),
        ("so so good", 4, "positive", None),
        ("", 1, "neutral", None),
        ("good " * 5, 6, None, "too_long"),
        (None, None, None, "null_text"),
    ]
    model = OnnxTransformer(*network_files, max_tokens=5, batch_tokens=15)
    result_df = classify(spark, model, [row[0] for row in expected])
    assert_rows_equal(
        result_df.select("text", "num_tokens", "label", "error"), expected
    )


def test_short_and_long_texts_are_batched_separately(network_files, monkeypatch):
    batch_shapes = []
    original_run = onnxruntime.InferenceSession.run

    def spy_run(session, output_names, inputs):
        batch_shapes.append(inputs["input_ids"].shape)
        return original_run(session, output_names, inputs)

    predictor = OnnxTransformer(*network_files).load(truncate=False)
    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    predictions = predictor(["bad"] * 20 + ["good " * 499] + ["bad"] * 20)
    assert (
        predictions
        == [(2, [1, 0.5, 0])] * 20 + [(500, [0, 0.5, 499])] + [(2, [1, 0.5, 0])] * 20
    )
    assert batch_shapes == [(1, 500), (40, 2)]


def test_truncation_preserves_eos_token(spark, network_files):
    result_df = classify(
        spark,
        OnnxTransformer(*network_files, max_tokens=2),
        ["bad good good"],
        truncate=True,
    )
    exps = np.exp([1, 0.5, 0])
    assert_rows_equal(
        result_df.select("num_tokens", "neg", "neu", "pos", "over_long"),
        [(4, *exps / exps.sum(), True)],
    )


def test_model_load_error_fails_job(spark, network_files):
    with pytest.raises(PySparkException, match="nowhere.onnx"):
        classify(
            spark, OnnxTransformer("nowhere.onnx", network_files[1]), ["good"]
        ).collect()


def test_prediction_errors_are_isolated_per_row(spark):
    class FloatParsingModel(BatchModel):
        def load(self, truncate):
            return lambda texts: [(1, [0, 0, float(text)]) for text in texts]

    result_df = classify(spark, FloatParsingModel(), ["1", "oops", "0", "nan", "2"])
    assert_rows_equal(
        result_df.select("text", "label", "error"),
        [("1", "positive", None), ("0", "neutral", None), ("2", "positive", None)]
        + [("oops", None, "model_error"), ("nan", None, "model_error")],
    )


def test_job_fails_when_all_predictions_fail(spark):
    class FailingModel(BatchModel):
        def load(self, truncate):
            def predict(texts):
                raise RuntimeError("the device is gone")

            return predict

    with pytest.raises(PySparkException, match="the device is gone"):
        classify(spark, FailingModel(), ["good", "bad"]).collect()


def test_transformer_sentiment_matches_unbatched_inference(spark, data_dir):
    model_files = dict(
        run_duckdb_query(data_dir, "FROM transformer_files").itertuples(index=False)
    )
    tokenizer = Tokenizer.from_str(bytes(model_files["tokenizer.json"]).decode())
    session = onnxruntime.InferenceSession(bytes(model_files["model.onnx"]))
    lines = run_duckdb_query(data_dir, "FROM class_names ORDER BY line_no").line
    class_names = [line.split("\t")[1] for line in lines if "\t" in line]

    def score_text(text):
        ids = np.array(
            [tokenizer.encode(re.sub("(?<![^ ])http[^ ]*", "http", text)).ids]
        )
        if ids.size > 512:
            return ids.size, None, None, None
        exps = np.exp(
            session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[
                0
            ][0].astype(float)
        )
        return ids.size, *(
            exps[class_names.index(label)] / exps.sum() for label in LABELS
        )

    texts = run_duckdb_query(
        data_dir,
        "SELECT id, post_text FROM posts WHERE post_text IS NOT NULL ORDER BY hash(id) LIMIT 300",
    )
    result_df = transformer_sentiment(spark, data_dir).where(
        F.col("id").isin(list(texts.id))
    )
    actual_df = result_df.where(F.col("text_column") == "post_text").select(
        "id", "num_tokens", "neg", "neu", "pos"
    )
    assert_rows_equal(
        actual_df,
        [(id, *score_text(text)) for id, text in texts.itertuples(index=False)],
        tolerance=1e-4,
    )


def test_every_chat_message_has_both_labels_or_an_error(spark, data_dir):
    messages = chat_sentiment(spark, data_dir).toPandas()
    assert sorted(messages.id) == sorted(
        run_duckdb_query(data_dir, "FROM chat_messages").id
    )
    assert (messages.vader_score.isna() == messages.error.notna()).all()
    assert set(messages.roberta_score[messages.error.isna()]) == set(LABELS)
