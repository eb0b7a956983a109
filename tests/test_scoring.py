"""Test the sentiment scorers and symbol tagger against hand-computed examples."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crowdtape.functions.text import mask_links, argmax_label
from crowdtape.operators.classifier import BagOfWords, Classifier
from crowdtape.operators.idioms import IdiomScorer
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.sources.scorers import parse_class_order, read_class_file
from tests.awkward_rows import TEXTS
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, write_lines

# Expected (negative, neutral, positive) weights for each text, before normalisation.
BASIC_RULE_CASES = {
    "a good day": (0, 1, 3),
    "(good), BAD...": (3.733, 0, 3),
    "GOOD DAY": (0, 1, 3),
    "very good": (0, 1, 3.293),
    "very xx yy bad": (3 + 0.293 * 0.9, 3, 0),
    "very xx yy zz bad": (3, 4, 0),
    "barely good": (0, 1, 3 - 0.293),
    "not very good": (1 + 2.293 * 0.74, 2, 0),
    "very not good": (1 + 2 * 0.74 + 0.293 * 0.95, 2, 0),
    "good But bad but great": (4, 2, 2 + 5.5),
    "good day!!!!!!": (0, 1, 3 + 4 * 0.292),
    "bad day??": (3.36, 1, 0),
    "bad day????": (3.96, 1, 0),
    "good bad!": (3, 0, 3),
    "very MEH Naïve": (2 + 0.293 * 0.95, 2, 0),
}
EXTENDED_RULE_CASES = {
    "nice :)": (0, 1, 3),
    "good, (good) good!!!! 'bad": (3, 0, 9 + 4 * 0.292),
    "nice:) :).": (0, 1, 0),
    "VERY good": (0, 1, 3.293 + 0.733),
    "VERY GOOD": (0, 1, 3.293),
    "BARELY good": (0, 1, 3 - 0.293 - 0.733),
    "shouldn't be good": (0, 2, 3),
    "the least good": (1 + 2 * 0.74, 2, 0),
    "at least good": (0, 2, 3),
    "never so good": (0, 2, 1 + 2.293 * 1.5),
    "it was this good": (0, 3, 1 + 2 * 1.25),
    "it is kind of good": (0, 3, 3.4 + 3 - 0.293),
    "kind people": (0, 1, 3.4),
    "that was one bad ass trade": (0, 5, 2.5),
    "the real kiss of death": (2.5, 4, 0),
    "oh yeah right great": (3, 3, 0),
    "not good xx yy zz good": (2 * (1 + 2 * 0.74), 4, 0),
    "good but bad!": (4.292, 1, 2),
}


def make_text_df(spark, texts):
    return make_df(spark, "text string", [(text,) for text in texts])


@pytest.mark.parametrize(
    "rules, examples",
    [(LexiconScorer, BASIC_RULE_CASES), (IdiomScorer, EXTENDED_RULE_CASES)],
)
def test_lexicon_rules(spark, lexicon, rules, examples):
    scored_df = rules(lexicon).score(
        make_text_df(spark, [*examples, "", "! a", None]), "text", "s"
    )
    expected = [
        (text, *(weight / sum(weights) for weight in weights))
        for text, weights in examples.items()
    ]
    expected += [("", 0, 0, 0), ("! a", 0, 0, 0), (None, None, None, None)]
    assert_rows_equal(scored_df.select("text", "s.neg", "s.neu", "s.pos"), expected)


def test_argmax_label_is_neutral_without_unique_maximum(spark):
    examples = [
        (5, 2, 3, "negative"),
        (2, 3, 5, "positive"),
        (4, 2, 4, "neutral"),
        (0, 0, 0, "neutral"),
        (None,) * 4,
    ]
    df = make_df(spark, "neg int, neu int, pos int", examples)
    assert_rows_equal(df.withColumn("label", argmax_label(*df)), examples)


def test_only_plain_spaces_delimit_links(spark):
    examples = {
        "see https://a.b/c now": "see http now",
        "httpd  http://x\nnext word": "http  http word",
        "a\nhttp://x HTTP://X (http://y)": "a\nhttp://x HTTP://X (http://y)",
    }
    masked_col = mask_links(F.col("text"))
    result_df = make_text_df(spark, examples).select(
        "text", masked_col, mask_links(masked_col)
    )
    assert_rows_equal(
        result_df, [(text, expected, expected) for text, expected in examples.items()]
    )


def test_classifier_probabilities_and_errors(spark, scorers):
    scored_df = scorers.classifier.score(
        make_text_df(spark, ["Good-good http://bad", "", None, "bad " * 513]),
        "text",
        "s",
    )
    softmax_denominator = 1 + math.exp(0.5) + math.exp(2)
    assert_rows_equal(
        scored_df.select("s.*").drop("over_long"),
        [
            (
                3,
                1 / softmax_denominator,
                math.exp(0.5) / softmax_denominator,
                math.exp(2) / softmax_denominator,
                "positive",
                None,
            ),
            (0, 1 / 3, 1 / 3, 1 / 3, "neutral", None),
            (None, None, None, None, None, "null_text"),
            (513, None, None, None, None, "too_long"),
        ],
    )


def test_truncation_applies_to_classifier_but_not_lexicon(spark, scorers):
    df = make_text_df(spark, ["bad " * 300 + "good " * 700])
    assert collect_sorted_rows(scorers.score(df, "text", "s").select("s.*")) == [
        (None, None, "too_long", False)
    ]
    truncated_df = scorers.score(df, "text", "s", truncate=True)
    assert collect_sorted_rows(truncated_df.select("s.*")) == [
        ("positive", "negative", None, True)
    ]


def test_joined_and_inlined_vocabularies_give_same_scores(
    spark, lexicon, weights, scorers
):
    join_scorers = Scorers(
        LexiconScorer(lexicon, max_inline_tokens=1),
        Classifier(
            BagOfWords(weights, max_inline_tokens=1), scorers.classifier.classes
        ),
    )

    def score_texts(scorer_pair):
        df = make_text_df(spark, [*TEXTS, *BASIC_RULE_CASES, *BASIC_RULE_CASES])
        return scorer_pair.classifier.score(
            scorer_pair.lexicon.score(df, "text", "a"), "text", "b"
        ).select("text", "a.*", "b.*")

    assert_rows_equal(
        score_texts(join_scorers), collect_sorted_rows(score_texts(scorers))
    )


def test_model_without_three_logits_fails_to_load(spark):
    with pytest.raises(PySparkException, match="three logits for the token up"):
        BagOfWords(
            make_df(spark, "token string, logits array<double>", [("up", [1.0, 2.0])])
        )


def test_parses_and_validates_class_file(spark, tmp_path):
    valid_dir = write_lines(
        tmp_path / "good" / "classes.tsv",
        "classes",
        "0\tneutral",
        "",
        "1\tpositive\tx",
        "2\tnegative",
    )
    assert parse_class_order(read_class_file(spark, valid_dir)) == (
        "neutral",
        "positive",
        "negative",
    )
    incomplete_dir = write_lines(
        tmp_path / "short" / "classes.tsv", "0\tneutral", "1\tpositive"
    )
    with pytest.raises(ValueError, match="class list"):
        parse_class_order(read_class_file(spark, incomplete_dir))


def test_tagger_matches_symbols_and_cashtags(spark):
    stocks_df = make_df(spark, "symbol string", [("AB",), ("ABC",), ("NOW",)])
    examples = {
        "ABC's (ABC) $abc": ["ABC"],
        "abc ABCD AB_ 1AB": [],
        "NOW": [],
        "$now,AB": ["NOW", "AB"],
        None: [],
    }
    tagged_df = SymbolTagger(stocks_df, cashtag_only=["NOW"]).tag(
        make_text_df(spark, examples), ["text"]
    )
    assert_rows_equal(
        tagged_df,
        [(symbol, text) for text, symbols in examples.items() for symbol in symbols],
    )
    assert (
        SymbolTagger(stocks_df, cashtag_only=[])
        .tag(make_text_df(spark, ["NOW"]), ["text"])
        .count()
        == 1
    )
