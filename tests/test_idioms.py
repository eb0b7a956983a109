"""Compare the full lexicon rule set with a pure-Python reference implementation."""

import random
import string

import pytest
from pyspark.sql import functions as F

from crowdtape.operators import idioms
from crowdtape.operators.idioms import DAMPENING_PHRASES, IDIOMS, IdiomScorer
from crowdtape.operators.labelling import Scorers, select_all_texts
from crowdtape.plans.labels import lexicon_sentiment_idioms
from crowdtape.plans.labels_sql import COMMENT_BODIES, post_texts_sql
from crowdtape.schemas import COMMENTS
from tests.support import assert_rows_equal, connect_duckdb, make_df, make_table_df

BOOSTS = {"booster": 1, "dampener": -1}
PHRASES_SCHEMA = "phrase string, kind string, valence double"
PHRASE_ROWS = [
    *(
        (phrase, "idiom", valence)
        for phrase, valence in {
            **IDIOMS,
            "good riddance": 0.0,
            "bad ass kind": -1.0,
        }.items()
    ),
    *(
        (phrase, "hedge", -0.1 * index)
        for index, phrase in enumerate([*DAMPENING_PHRASES, "of sort"])
    ),
    *(
        (phrase, "emoticon", valence)
        for phrase, valence in {":)": 1.1, ":d": 2.3, ":|": 0.0, "x-(": -2.0}.items()
    ),
]


def add_magnitude(value, amount):
    return value + amount * ((value > 0) - (value < 0))


def reference_valence(words, index, has_lower_case, valences, kinds, phrases):
    def word_at(offset):
        return words[index + offset] if 0 <= index + offset < len(words) else ""

    def find_phrase_valence(kind, spans, default):
        candidate_keys = (
            (" ".join(map(word_at, range(first, last + 1))), kind)
            for first, last in spans
        )
        return next((phrases[key] for key in candidate_keys if key in phrases), default)

    def get_caps_boost(offset):
        return 0.733 * (word_at(offset).isupper() and has_lower_case)

    if not valences.get(word_at(0).lower()):
        return 0
    valence = add_magnitude(valences[word_at(0).lower()], get_caps_boost(0))
    for offset, decay in ((-1, 1), (-2, 0.95), (-3, 0.9)):
        preceding_word = word_at(offset).lower()
        if not preceding_word or preceding_word in valences:
            continue
        valence = add_magnitude(
            valence,
            BOOSTS.get(kinds.get(preceding_word), 0)
            * (0.293 + get_caps_boost(offset))
            * decay,
        )
        is_emphatic_never = word_at(offset) == "never" and word_at(offset + 1) in (
            "so",
            "this",
        )
        if offset == -2 and is_emphatic_never:
            valence *= 1.5
        elif offset == -3 and (is_emphatic_never or word_at(-1) in ("so", "this")):
            valence *= 1.25
        elif kinds.get(preceding_word) == "negator":
            valence *= -0.74
        if offset == -3:
            valence = find_phrase_valence(
                "idiom",
                ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)),
                valence,
            )
            valence += find_phrase_valence("hedge", ((-2, -1), (-3, -2)), 0)
    return (
        valence * -0.74
        if word_at(-1).lower() == "least" and word_at(-2).lower() not in ("at", "very")
        else valence
    )


def make_reference_scorer(lexicon_rows, phrase_rows):
    phrases = {(phrase, kind): valence for phrase, kind, valence in phrase_rows}
    emoticons = {
        phrase: valence for phrase, kind, valence in phrase_rows if kind == "emoticon"
    }
    valences = {
        token: valence for token, _, valence in lexicon_rows if valence is not None
    } | emoticons
    kinds = {token: kind for token, kind, _ in lexicon_rows}

    def score_text(text):
        if text is None:
            return None, None, None
        tokens = (
            token if token.lower() in emoticons else token.strip(string.punctuation)
            for token in text.split()
        )
        words = [word for word in tokens if len(word) > 1]
        has_lower_case = any(map(str.islower, text))
        scores = [
            reference_valence(
                words, words.index(word), has_lower_case, valences, kinds, phrases
            )
            for word in words
        ]
        if "but" in (lowercase_words := [word.lower() for word in words]):
            scores = [
                score * (0.5 if index < lowercase_words.index("but") else 1.5)
                for index, score in enumerate(scores)
            ]
        neg = sum(1 - score for score in scores if score < 0)
        pos = sum(1 + score for score in scores if score > 0)
        emphasis = (
            0.292 * min(text.count("!"), 4)
            + (0, 0, 0.36, 0.54, 0.96)[min(text.count("?"), 4)]
        )
        weights = (
            neg + emphasis * (neg > pos + 1e-9),
            scores.count(0),
            pos + emphasis * (pos > neg + 1e-9),
        )
        return tuple(weight / max(sum(weights), 1) for weight in weights)

    return score_text


@pytest.mark.parametrize("max_inline_tokens", [1000, 2])
def test_random_texts_with_special_phrases_match_reference(
    spark, lexicon, max_inline_tokens
):
    lexicon_rows = lexicon.collect()
    rng = random.Random(11)
    phrases = [
        *(row[0] for row in [*lexicon_rows, *PHRASE_ROWS]),
        *"but least at this isn't x sort".split(),
    ]

    def sample_phrase():
        prefix, suffix = rng.choices(["", *"(.!?,;:-'", "!!!!"], [50] + [1] * 10, k=2)
        return (
            prefix
            + rng.choices([str, str.upper, str.title], [8, 2, 1])[0](
                rng.choice(phrases)
            )
            + suffix
        )

    texts = [
        None,
        *(
            " ".join(sample_phrase() for _ in range(rng.randrange(10)))
            for _ in range(3000)
        ),
    ]
    scorer = IdiomScorer(
        lexicon, make_df(spark, PHRASES_SCHEMA, PHRASE_ROWS), max_inline_tokens
    )
    scored_df = scorer.score(make_df(spark, "text string", zip(texts)), "text", "s")
    reference_scorer = make_reference_scorer(lexicon_rows, PHRASE_ROWS)
    assert_rows_equal(
        scored_df.select("text", "s.neg", "s.neu", "s.pos"),
        [(text, *reference_scorer(text)) for text in texts],
    )


def test_all_forum_texts_match_reference(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        queries = (
            "SELECT token, kind, valence FROM lexicon",
            "SELECT phrase, kind, valence FROM lexicon_phrases",
        )
        reference_scorer = make_reference_scorer(
            *(connection.sql(query).fetchall() for query in queries)
        )
        texts = connection.sql(
            f"FROM ({post_texts_sql()}) UNION ALL FROM ({COMMENT_BODIES})"
        ).fetchall()
    expected = [(*key, *reference_scorer(text)) for *key, text in texts]
    assert_rows_equal(lexicon_sentiment_idioms(spark, data_dir).drop("label"), expected)


def test_long_text_avoids_quadratic_first_occurrence_search(spark, lexicon):
    # A linear search for the first "good" at every occurrence would take ten billion comparisons.
    text = "filler " * 100_000 + "good " * 100_000
    scored_df = IdiomScorer(lexicon).score(
        make_df(spark, "text string", [(text,)]), "text", "s"
    )
    assert_rows_equal(scored_df.select("s.neg", "s.neu", "s.pos"), [(0, 0.25, 0.75)])


@pytest.mark.parametrize(
    "step, kind", [("_first_places", "array<int>"), ("_phrases_of", "array<string>")]
)
def test_short_text_skips_sorting_and_ngram_generation(
    spark, lexicon, monkeypatch, step, kind
):
    monkeypatch.setattr(
        idioms, step, lambda words: F.raise_error(F.array_join(words, " ")).cast(kind)
    )
    scored_df = IdiomScorer(lexicon).score(
        make_df(spark, "text string", [("it is the kiss of death death",)]), "text", "s"
    )
    assert_rows_equal(scored_df.select("s.neg", "s.neu", "s.pos"), [(0.5, 0.5, 0)])


def test_edge_cases_and_texts_near_sort_threshold_match_reference(spark, lexicon):
    # These combinations of words and punctuation are synthetic test data.
    rng = random.Random(5)
    max_searched_words = idioms._MAX_SEARCHED_WORDS
    words = "good GOOD (bad) not very kind of the bomb :D it but".split()
    texts = [
        " ".join(rng.choices(words, k=max_searched_words + delta))
        for delta in (-1, 0, 1, 2)
        for _ in range(5)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "!!! ...",
        "a. 🚀! 🚀🚀",
        "«good» naïve! 'naïve",
        ":) :). (:D",
        "good",
        "good",
    ]
    scorer = IdiomScorer(lexicon, make_df(spark, PHRASES_SCHEMA, PHRASE_ROWS))
    scored_df = scorer.score(make_df(spark, "text string", zip(texts)), "text", "s")
    reference_scorer = make_reference_scorer(lexicon.collect(), PHRASE_ROWS)
    assert_rows_equal(
        scored_df.select("text", "s.neg", "s.neu", "s.pos"),
        [(text, *reference_scorer(text)) for text in texts],
    )


def test_scorer_uses_phrase_table_or_published_defaults(spark, lexicon):
    rows = [
        (":(", "emoticon", -2.0),
        ("good riddance", "idiom", -1.0),
        ("a bit", "hedge", -0.293),
    ]
    for phrases, examples in [
        (
            make_df(spark, PHRASES_SCHEMA, rows),
            {"oh :(": 3 / 4, "well then it is good riddance": 2 / 7, "bad :)": 1},
        ),
        (None, {"oh :(": 0, "it is the kiss of death": 2.5 / 7.5, "bad :)": 1 / 2}),
    ]:
        scored_df = IdiomScorer(lexicon, phrases).score(
            make_df(spark, "text string", zip(examples)), "text", "s"
        )
        assert_rows_equal(scored_df.select("text", "s.neg"), examples.items())


def test_labels_rows_when_phrases_exceed_inline_limit(spark, lexicon, scorers):
    join_scorers = Scorers(
        IdiomScorer(lexicon, make_df(spark, PHRASES_SCHEMA, PHRASE_ROWS), 2),
        scorers.classifier,
    )
    comments = make_table_df(
        spark,
        COMMENTS,
        [{"id": "a", "body": ":D"}, {"id": "b", "body": "X-("}, {"id": "c"}],
    )
    labelled_df = join_scorers.label(comments, select_all_texts(["body"])).select(
        "id", "vader_score_body"
    )
    assert_rows_equal(labelled_df, [("a", "positive"), ("b", "negative"), ("c", None)])
