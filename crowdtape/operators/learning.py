"""Training on stored labels: valences for forum slang, and a lightweight surrogate for the classifier.

Both need a single pass over the texts, with token counts aggregated map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.text import (
    LABELS,
    is_valid,
    lowercase_tokens,
    mask_links,
    alphanumeric_tokens,
    words,
)
from crowdtape.operators.classifier import BagOfWords, Classifier
from crowdtape.scratch import Scratch

MAX_VALENCE = 4.0
# No tokenizer emits the empty token, so it serves as a sentinel for the total text counts and the model bias.
ALL_TEXTS_TOKEN = ""
# Chi-squared critical value at p = 0.01 for three classes (two degrees of freedom).
CHI2_CRITICAL_VALUE = 9.21


def learn_valences(
    df: DataFrame,
    text_column: str,
    label_column: str,
    lexicon: DataFrame,
    min_texts: int = 5,
) -> DataFrame:
    """Estimate `valence` as a smoothed log ratio for each word in at least `min_texts` positive or negative texts."""
    doc_frequencies, label_counts = _count_document_frequencies(
        df,
        lowercase_tokens(words(F.col(text_column))),
        label_column,
        ("positive", "negative"),
        min_texts,
    )
    log_p_positive, log_p_negative = (
        F.log((F.col(label) + 1) / (label_counts[label] + 2))
        for label in ("positive", "negative")
    )
    return doc_frequencies.join(
        lexicon.select("token", "kind"), "token", "left"
    ).select(
        "token",
        F.col("positive").alias("num_positive"),
        F.col("negative").alias("num_negative"),
        (log_p_positive - log_p_negative).alias("valence"),
        F.isnotnull("kind").alias("in_lexicon"),
    )


def find_new_lexicon_entries(valences: DataFrame) -> DataFrame:
    """Return the `learn_valences` tokens missing from the lexicon, in its schema and clipped to its valence range."""
    clipped = F.greatest(F.lit(-MAX_VALENCE), F.least(F.lit(MAX_VALENCE), "valence"))
    return valences.filter(~F.col("in_lexicon")).select(
        "token", F.lit("word").alias("kind"), clipped.alias("valence")
    )


def train_naive_bayes(
    df: DataFrame, text_column: str, label_column: str, min_texts: int = 3
) -> DataFrame:
    """Train a naive Bayes model and return its weights, `token` and `logits`, for `load_naive_bayes`.

    Chi-squared feature selection keeps only tokens whose frequency differs significantly between labels,
    since the rest only add noise.
    """
    doc_frequencies, label_counts = _count_document_frequencies(
        df,
        alphanumeric_tokens(mask_links(F.col(text_column))),
        label_column,
        LABELS,
        min_texts,
    )
    priors = {
        label: (count + 1) / (sum(label_counts.values()) + len(LABELS))
        for label, count in label_counts.items()
    }
    total_frequency = sum(map(F.col, LABELS))
    chi_squared = sum(
        F.pow(F.col(label) - total_frequency * prior, 2) / (total_frequency * prior)
        for label, prior in priors.items()
    )
    log_lifts = [
        F.log(
            (F.col(label) / priors[label] + len(LABELS))
            / (total_frequency + len(LABELS))
        )
        for label in LABELS
    ]
    weights = doc_frequencies.filter(chi_squared > CHI2_CRITICAL_VALUE).select(
        "token", F.array(*log_lifts).alias("logits")
    )
    bias = F.array(*(F.log(F.lit(priors[label])) for label in LABELS))
    return weights.union(
        df.sparkSession.range(0, 1, 1, 1).select(F.lit(ALL_TEXTS_TOKEN), bias)
    )


def load_naive_bayes(weights: DataFrame) -> Classifier:
    """Build a classifier from `train_naive_bayes` weights. It accepts texts of any length."""
    is_bias = F.col("token") == ALL_TEXTS_TOKEN
    bias = weights.filter(is_bias).first().logits
    return Classifier(
        BagOfWords(weights.filter(~is_bias), bias, max_tokens=None), LABELS
    )


def confusion_counts(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Count texts by true and predicted label, skipping rows whose true label is invalid."""
    return (
        predictions.filter(is_valid(label_column))
        .groupBy(label_column, prediction_column)
        .agg(F.count("*").alias("num_texts"))
    )


def accuracy(
    confusion: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Compute the accuracy and the majority-class baseline from the output of `confusion_counts`."""

    def fraction_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("num_texts")).otherwise(0)) / F.sum(
            "num_texts"
        )

    return confusion.agg(
        F.coalesce(F.sum("num_texts"), F.lit(0)).alias("test_rows"),
        fraction_where(F.col(label_column) == F.col(prediction_column)).alias(
            "accuracy"
        ),
        F.greatest(
            *(fraction_where(F.col(label_column) == label) for label in LABELS)
        ).alias("majority_share"),
    )


def _count_document_frequencies(
    df: DataFrame,
    tokens: Column,
    label_column: str,
    labels: tuple[str, ...],
    min_texts: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Return per-label document frequencies for each `token` in at least `min_texts` texts, and text counts per label."""
    distinct_tokens = F.array_union(tokens, F.array(F.lit(ALL_TEXTS_TOKEN)))
    is_total = F.col("token") == ALL_TEXTS_TOKEN
    doc_frequencies, label_counts = Scratch(df.sparkSession).save_and_measure(
        df.filter(F.col(label_column).isin(*labels))
        .select(label_column, F.explode(distinct_tokens).alias("token"))
        .groupBy("token")
        .agg(
            *(F.count_if(F.col(label_column) == label).alias(label) for label in labels)
        )
        .filter(is_total | (sum(map(F.col, labels)) >= min_texts)),
        **{
            label: F.coalesce(F.max(F.when(is_total, F.col(label))), F.lit(0))
            for label in labels
        },
    )
    return doc_frequencies.filter(~is_total), label_counts
