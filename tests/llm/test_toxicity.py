"""Test grammar-based clause weighting and learning new insults from labels. The abusive text is synthetic."""

import math
import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from crowdtape.llm import clause_grammar, toxicity
from crowdtape.llm.clause_grammar import (
    CLAUSE_ENDS,
    GRAMMAR,
    MATCH,
    PRIOR_WEIGHTS,
    SEED_TOKENS,
    WORD,
)
from crowdtape.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Maps each text to its expected (matched clause count, total clause weight).
CLAUSES = {
    "Idiot.": (1, 1),
    "You are an idiot": (1, 1.5),
    "Total IDIOT, you!": (1, 1.5 * 1.5),
    "You are not an idiot.": (1, 1.5 * 0.1),
    "It is not. Idiot! Moron!": (2, 2),
    "Not that it matters much, idiot": (1, 1),
    "Ann said that Bo is an idiot. Moron.": (2, 0.15 + 1),
    'The note read "Idiot. Moron." Loser.': (3, 0.15 + 0.15 + 1),
    'An open "quote\nidiot': (1, 1),
    "I will kill you": (1, 2 * 1.5),
    "You should just die": (1, 2 * 1.5),
    "I will never hurt you": (1, 2 * 1.5 * 0.1),
    "This will kill the old server process": (0, 0),
    "We will. Kill. You.": (0, 0),
    "No, you idiot": (1, 1.5),
    "you,idiot": (1, 1.5),
    "'Idiot'--(you're)": (1, 1.5),
    "I will beat you at chess": (1, 2 * 1.5 * 0.1),
    "They will die of old age": (1, 2 * 1.5 * 0.1),
    "I will kill you at dawn": (1, 2 * 1.5),
}
# Maps each pattern to its label. Both classes use the same words, so only the grammar can distinguish them.
PATTERNS = {
    "you are {insult}": 1,
    "no, you are {insult}": 1,
    "Ann said hello. You are {insult}": 1,
    "I will {harm} you": 1,
    "I will beat you": 1,
    "that mistake was {insult}": 0,
    "you are not {insult}": 0,
    "Ann said you are {insult}": 0,
    '"you are {insult}"': 0,
    "I will never {harm} you": 0,
    "I will beat you at chess": 0,
    "you know frost may {harm} roses": 0,
}


def make_labelled_clauses(insults, harm_verbs):
    return [
        (pattern.format(insult=insult, harm=harm_verb), label)
        for (pattern, label), insult, harm_verb in product(
            PATTERNS.items(), insults, harm_verbs
        )
    ]


TRAINING_CLAUSES = make_labelled_clauses(
    ["stupid", "dumb", "pathetic"], ["kill", "stab", "murder"]
)
HELD_OUT_CLAUSES = make_labelled_clauses(["worthless", "disgusting"], ["strangle"])


def reference_match_clauses(text):
    """Return the matched clause count and total weight by applying each transducer to the tokens in sequence."""
    lexicon = {
        token: symbol
        for symbol, tokens in SEED_TOKENS.items()
        for token in tokens.split()
    }
    symbols = [
        lexicon.get(token, WORD)
        for token in re.findall(r"[\w']+|[«»,.!¶]", f"{text}\n".replace("\n", "¶"))
    ]
    names_by_pos = [set() for _ in symbols]
    for transducer in GRAMMAR:
        state = 0
        for pos, symbol in enumerate(symbols):
            state, symbols[pos], weight_names = transducer(state, symbol)
            names_by_pos[pos].update(weight_names)
    clause_ends, total_weight = set(), 0.0
    for pos in (pos for pos, symbol in enumerate(symbols) if symbol == MATCH):
        clause_ends.add(
            end := next(
                i for i in range(pos, len(symbols)) if symbols[i] in CLAUSE_ENDS
            )
        )
        weight_names = (
            names_by_pos[pos]
            | names_by_pos[end]
            | (set() if symbols[pos + 1] == MATCH else names_by_pos[pos + 1])
        )
        total_weight += math.prod(PRIOR_WEIGHTS[name] for name in weight_names)
    return len(clause_ends), total_weight


def test_composed_transducer_matches_sequential_application_on_random_texts(spark):
    rng = random.Random(2)
    tokens = [
        *"idiot total will will kill beat beat at at you you not said table table « » , . !".split(),
        "\n",
    ]
    texts = [
        " ".join(rng.choices(tokens, k=rng.randrange(40))).replace(" ,", ",")
        for _ in range(2000)
    ]
    result = toxicity.score(documents(spark, enumerate(texts))).select(
        "doc_id", "matched_clauses", "clause_weight"
    )
    assert_rows_equal(
        result, [(id, *reference_match_clauses(text)) for id, text in enumerate(texts)]
    )


def compute_held_out_accuracy(spark, grammar):
    texts, labels = zip(*TRAINING_CLAUSES)
    matches, _, n_words = toxicity.extract_match_features(
        pa.array(texts), clause_grammar.compose(grammar), {}
    )
    model = toxicity.fit_weights(
        ToxicityModel(grammar=grammar), matches, n_words, np.array(labels)
    )
    result = toxicity.score(
        make_df(spark, "text string, toxic int", HELD_OUT_CLAUSES), model
    ).collect()
    return np.mean([(row.score >= 0.3) == row.toxic for row in result])


@pytest.mark.parametrize("removed", [None, *GRAMMAR])
def test_removing_any_transducer_reduces_accuracy(spark, removed):
    accuracy = compute_held_out_accuracy(
        spark, [transducer for transducer in GRAMMAR if transducer is not removed]
    )
    assert accuracy < 0.95 if removed else accuracy == 1


def test_training_learns_quoted_weight_from_labels_and_ignores_duplicate_rows(spark):
    examples = [(text, int(label or '"' in text)) for text, label in TRAINING_CLAUSES]
    rows = [(id, text) for id, (text, _) in enumerate(examples)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(id, label) for id, (_, label) in enumerate(examples)]
    )
    model = toxicity.train(documents(spark, rows), labels)
    assert model.arc_weights["quoted"] > 0.5 > 0.15 > model.arc_weights["reported"]
    assert model.arc_weights["intensified"] == pytest.approx(
        PRIOR_WEIGHTS["intensified"]
    )
    assert toxicity.train(documents(spark, rows + rows[:9] * 20), labels) == model


def test_clause_weights_with_edge_case_texts(spark):
    examples = [
        *CLAUSES.items(),
        *((text, (0, 0)) for text in EDGE_CASE_TEXTS),
        ("idiot " * 50_000, (1, 50_000)),
    ]
    rows = [(id, text) for id, (text, _) in enumerate(examples)]
    docs = documents(spark, [*rows, rows[0]], clashing="score clause_weight n_words")
    result = (
        toxicity.score(docs)
        .select("doc_id", "matched_clauses", "clause_weight", "score")
        .collect()
    )
    expected = [(id, *clause_stats) for id, (_, clause_stats) in enumerate(examples)]
    assert_rows_equal([row[:3] for row in result], [*expected, expected[0]])
    assert all(0 < row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.score >= 0.3} >= {1, 2, 9, 10}
    assert all(row.score < 0.1 for row in result if row.clause_weight < 0.4)


def test_learned_stem_matches_unseen_suffixes(spark):
    rng = random.Random(1)
    insults = {
        id: [f"grolb{rng.randrange(9)}{k}" for k in range(3)] for id in range(0, 200, 8)
    }
    texts = {
        id: " ".join(random_words(rng, 40) + insults.get(id, [])) for id in range(200)
    }
    labels = [
        *((id, int(id in insults)) for id in texts),
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
        (999, 1),
    ]
    docs = documents(spark, [*texts.items(), (500, None)], clashing="toxic")
    model = toxicity.train(docs, make_df(spark, LABELS_SCHEMA, labels))
    unseen_docs = documents(
        spark,
        enumerate(
            ["Grolbish grolbers, grolbing!", "a growl", "no grolbers. Not grolbish."]
        ),
    )
    assert {
        row.doc_id
        for row in toxicity.score(unseen_docs, model).collect()
        if row.score >= 0.3
    } == {0}


def test_no_labels_and_no_documents(spark):
    empty_df = documents(spark, [])
    assert (
        toxicity.train(empty_df, make_df(spark, LABELS_SCHEMA, []))
        == toxicity.ToxicityModel()
    )
    assert toxicity.score(empty_df).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out_ids = {id for id in labels if zlib.crc32(b"%d" % id) % 4 == 2}
    flagged_ids = {
        row.doc_id
        for row in toxicity.toxicity_scores(spark, data_dir).collect()
        if row.predicted
    } & held_out_ids
    toxic_ids = {id for id in held_out_ids if labels[id]}
    assert len(flagged_ids & toxic_ids) > 0.9 * max(len(flagged_ids), len(toxic_ids))
