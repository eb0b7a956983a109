"""Rule-based sentiment scoring with a valence lexicon, based on VADER (Hutto and Gilbert, ICWSM 2014).

The rules are array expressions over each text's tokens, so they run in the JVM and need no shuffle.
"""

from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.arrays import let, optimizer_barrier, total
from crowdtape.functions.statistics import ZERO_TOLERANCE
from crowdtape.functions.text import is_all_caps, lowercase_tokens, argmax_label, words
from crowdtape.operators.vocabulary import MAX_INLINE_TOKENS, Vocabulary

# Empirical weights from the published rules.
CAPS_EMPHASIS = 0.733
BOOSTER_INCREMENT = 0.293
DISTANCE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
SHARE_DECIMALS = 3

_TEXT = "_lexicon_text"
_WEIGHTS = "_lexicon_weights"


class TokenizedText(NamedTuple):
    """Original (`written`) and lowercase (`lowered`) tokens, their lexicon `entries`, and text-level features (`facts`)."""

    written: Column
    lowered: Column
    entries: Column
    facts: Column


class LexiconScorer:
    """Scores sentiment using a lexicon of `token`, `kind` (word, booster, dampener or negator) and `valence`."""

    def __init__(self, lexicon: DataFrame, max_inline_tokens: int = MAX_INLINE_TOKENS):
        kind = F.col("kind")
        entries = lexicon.select(
            "token",
            "valence",
            F.when(kind == "booster", BOOSTER_INCREMENT)
            .when(kind == "dampener", -BOOSTER_INCREMENT)
            .otherwise(0.0)
            .alias("boost"),
            (kind == "negator").alias("negates"),
        )
        self.vocabulary = Vocabulary(entries, "_lexicon_entries", max_inline_tokens)

    def lookups(self, text: Column) -> dict[Vocabulary, Column]:
        """Map each vocabulary whose lookup depends only on the text to the tokens to look up."""
        return {self.vocabulary: lowercase_tokens(self._split(text))}

    def score(self, df: DataFrame, text: Column | str, output_column: str) -> DataFrame:
        """Add `output_column`, a struct of the text's `neg`, `neu` and `pos` shares and its `label`.

        Null text yields nulls. Text with no tokens has shares of 0 and is labelled neutral.
        """
        text_df = df.withColumn(_TEXT, F.col(text) if isinstance(text, str) else text)
        scored_df = self._prepare(text_df, F.col(_TEXT))
        for step in self._steps:
            scored_df = scored_df.withColumn(_WEIGHTS, step)
        return scored_df.select(*df.columns, F.col(_WEIGHTS).alias(output_column))

    def _prepare(self, df: DataFrame, text: Column) -> DataFrame:
        for vocabulary, tokens in self.lookups(text).items():
            df = vocabulary.prepare(df, tokens)
        return df

    def _split(self, text: Column) -> Column:
        return words(text)

    def _facts(self, text: Column, tokens: Column) -> list[Column]:
        """Return the text-level features used by `_in_context`, computed once per text rather than per token."""
        return [text.rlike(r"\p{IsLowercase}").alias("caps_stand_out")]

    def _in_context(
        self, tokenized: TokenizedText, index: Column, valence: Column
    ) -> Column:
        """Adjust the valence of the token at `index` for capitalisation and the three preceding tokens."""

        def apply_modifier(acc: Column, distance: Column) -> Column:
            previous = F.get(tokenized.entries, index - distance)
            boosted = acc + F.signum(acc) * (
                previous["boost"] * F.lit(list(DISTANCE_DECAY))[distance - 1]
            )
            return (
                F.when(previous.isNull(), acc)
                .when(previous["negates"], acc * NEGATION_FACTOR)
                .otherwise(boosted)
            )

        has_caps_emphasis = tokenized.facts["caps_stand_out"] & is_all_caps(
            tokenized.written[index]
        )
        base_valence = F.when(
            has_caps_emphasis, valence + CAPS_EMPHASIS * F.signum(valence)
        ).otherwise(valence)
        return F.aggregate(F.lit([1, 2, 3]), base_valence, apply_modifier)

    def _weigh(self, tokens: Column, lower_tokens: Column, features: Column) -> Column:
        """Sum the negative, neutral and positive token weights. Each weight is 1 plus the absolute valence."""
        tokenized = TokenizedText(tokens, lower_tokens, features["entries"], features)

        def adjust_valence(entry: Column, index: Column) -> Column:
            valence = self._in_context(
                tokenized, index, entry["valence"]
            ) * _contrast_weight(index, features["but"])
            return F.when(entry["valence"].isNotNull(), valence)

        def sum_by_polarity(valences: Column) -> Column:
            return F.struct(
                total(F.filter(valences, lambda v: v < 0), lambda v: 1 - v).alias(
                    "neg"
                ),
                (F.array_size(tokens) - F.array_size(valences)).alias("neu"),
                total(F.filter(valences, lambda v: v > 0), lambda v: v + 1).alias(
                    "pos"
                ),
            )

        return let(
            F.filter(F.transform(tokenized.entries, adjust_valence), lambda v: v != 0),
            sum_by_polarity,
        )

    @cached_property
    def _steps(self) -> list[Column]:
        """The scoring expressions in order: weights, punctuation emphasis, sentiment. Cached across batches."""
        text, weights = F.col(_TEXT), F.col(_WEIGHTS)

        def compute_weights(tokens: Column, lower_tokens: Column) -> Column:
            features = F.struct(
                self.vocabulary.entries(lower_tokens).alias("entries"),
                *self._facts(text, tokens),
                (F.array_position(lower_tokens, "but") - 1).alias("but"),
            )
            return let(
                features,
                lambda bound_features: self._weigh(
                    tokens, lower_tokens, bound_features
                ),
            )

        raw_weights = let(
            self._split(text),
            lambda tokens: let(
                lowercase_tokens(tokens), partial(compute_weights, tokens)
            ),
        )
        return [
            optimizer_barrier(raw_weights),
            _apply_punctuation_emphasis(weights, text),
            _sentiment_from_weights(weights),
        ]


def _apply_punctuation_emphasis(weights: Column, text: Column) -> Column:
    """Add the emphasis from exclamation and question marks to the weight of the dominant polarity."""
    emphasis = _punctuation_emphasis(text)

    def add_emphasis(polarity: str, opposite: str) -> Column:
        return (
            weights[polarity]
            + (weights[polarity] > weights[opposite] + ZERO_TOLERANCE).cast("int")
            * emphasis
        ).alias(polarity)

    return F.struct(
        add_emphasis("neg", "pos"),
        weights["neu"].alias("neu"),
        add_emphasis("pos", "neg"),
    )


def _sentiment_from_weights(weights: Column) -> Column:
    # Every token has a weight of at least 1, so the lower bound only affects text with no tokens.
    divisor = F.greatest(weights["neg"] + weights["neu"] + weights["pos"], F.lit(1.0))
    shares = {
        polarity: weights[polarity] / divisor for polarity in ("neg", "neu", "pos")
    }
    label = argmax_label(
        *(F.floor(share * 10**SHARE_DECIMALS + 0.5) for share in shares.values())
    )
    return F.struct(
        *(share.alias(polarity) for polarity, share in shares.items()),
        label.alias("label"),
    )


def _contrast_weight(index: Column, but_index: Column) -> Column:
    """Return a token's valence multiplier, which is lower before the text's first "but" and higher after it."""
    return (
        F.when(but_index < 0, 1.0)
        .when(index < but_index, BEFORE_BUT)
        .when(index > but_index, AFTER_BUT)
        .otherwise(1.0)
    )


def _punctuation_emphasis(text: Column) -> Column:
    exclamations, questions = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark)))
        for mark in "!?"
    )
    question_emphasis = (
        F.when(questions <= 1, 0.0)
        .when(questions <= 3, questions * PER_QUESTION)
        .otherwise(MANY_QUESTIONS)
    )
    return (
        F.least(exclamations, F.lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
        + question_emphasis
    )
