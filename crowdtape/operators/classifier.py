"""Three-class text classification: mask links, compute logits with a model, and select the label."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.arrays import let, optimizer_barrier, total
from crowdtape.functions.text import (
    mask_links,
    alphanumeric_tokens,
    softmax,
    argmax_label,
)
from crowdtape.operators.vocabulary import MAX_INLINE_TOKENS, Vocabulary

MAX_TOKENS = 512
NULL_TEXT = "null_text"
TOO_LONG = "too_long"
MODEL_ERROR = "model_error"


class TextModel(Protocol):
    """Interface for models that return three logits for a text of up to `max_tokens` tokens (None for no limit)."""

    max_tokens: int | None

    def predict(
        self, df: DataFrame, text: Column, output_col: str, truncate: bool
    ) -> DataFrame:
        """Add the struct column `output_col` with the full text's `num_tokens` and its `logits` (null on failure).

        With `truncate`, a text over the limit is scored on its first `max_tokens`; otherwise its logits are optional.
        """


class BagOfWords:
    """A linear model that adds each token's weights to `bias`, using a table of `token` and `logits`."""

    def __init__(
        self,
        weights: DataFrame,
        bias: Sequence[float] = (0.0, 0.0, 0.0),
        max_tokens: int | None = MAX_TOKENS,
        max_inline_tokens: int = MAX_INLINE_TOKENS,
    ):
        error = F.raise_error(
            F.concat(F.lit("the model needs three logits for the token "), "token")
        )
        is_valid = (F.size("logits") == 3) & (F.size(F.array_compact("logits")) == 3)
        logits = [
            F.when(is_valid, F.col("logits")[k]).otherwise(error).alias(f"logit{k}")
            for k in range(3)
        ]
        self.vocabulary = Vocabulary(
            weights.select("token", *logits), "_model_entries", max_inline_tokens
        )
        self.bias = tuple(bias)
        self.max_tokens = max_tokens

    def predict(
        self, df: DataFrame, text: Column, output_col: str, truncate: bool
    ) -> DataFrame:
        def sum_logits(matched_entries: Column) -> Column:
            return F.array(
                *(
                    bias + total(matched_entries[f"logit{k}"])
                    for k, bias in enumerate(self.bias)
                )
            )

        def build_prediction(entries: Column) -> Column:
            scored_entries = (
                F.slice(entries, 1, self.max_tokens)
                if truncate and self.max_tokens
                else entries
            )
            logits = let(F.array_compact(scored_entries), sum_logits)
            return F.struct(
                F.array_size(entries).alias("num_tokens"), logits.alias("logits")
            )

        tokens = alphanumeric_tokens(text)
        result = optimizer_barrier(
            let(self.vocabulary.entries(tokens), build_prediction)
        )
        return self.vocabulary.prepare(df, tokens).select(
            *df.columns, result.alias(output_col)
        )


@dataclass(frozen=True)
class Classifier:
    """A text model and its class labels, in logit order."""

    model: TextModel
    classes: Sequence[str]

    def score(
        self, df: DataFrame, text: Column | str, output_col: str, truncate: bool = False
    ) -> DataFrame:
        """Add the struct column `output_col`: `num_tokens`, probabilities `neg`, `neu` and `pos`, `label` and `error`.

        A text that can't be classified gets an `error` without affecting other rows. This includes texts over the
        token limit, unless `truncate` is set to score their first tokens; `over_long` flags them either way.
        """
        text = F.col(text) if isinstance(text, str) else text
        predictions = self.model.predict(df, mask_links(text), "_prediction", truncate)
        num_tokens = F.col("_prediction.num_tokens")
        logits = F.col("_prediction.logits")
        is_too_long = (
            num_tokens > self.model.max_tokens
            if self.model.max_tokens
            else F.lit(False)
        )
        error = (
            F.when(text.isNull(), NULL_TEXT)
            .when(is_too_long & F.lit(not truncate), TOO_LONG)
            .when(logits.isNull(), MODEL_ERROR)
        )
        result = F.struct(
            num_tokens,
            *self._verdict,
            error.alias("error"),
            is_too_long.alias("over_long"),
        )
        with_valid_logits = predictions.withColumn(
            "_logits", F.when(error.isNull(), logits)
        )
        return with_valid_logits.select(*df.columns, result.alias(output_col))

    @cached_property
    def _verdict(self) -> list[Column]:
        logits = [
            F.col("_logits")[self.classes.index(label)]
            for label in ("negative", "neutral", "positive")
        ]
        probabilities = [
            prob.alias(name)
            for name, prob in zip(("neg", "neu", "pos"), softmax(*logits))
        ]
        return [*probabilities, argmax_label(*logits).alias("label")]
