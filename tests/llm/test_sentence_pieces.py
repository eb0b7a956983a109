"""Test that encoding and decoding exactly match the sentencepiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtape.llm import sentence_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import assert_rows_equal, make_df

TOKENIZER_EDGE_CASES = [
    "▁",
    "a▁▁ b",
    "<s><0x41></s><unk>",
    " " * 47 + "x",
    "a" * 20_001,
    " " * 5003,
    "thethe" * 3000,
    "�",
]


@pytest.fixture(scope="module")
def library():
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_path)


def test_edge_case_texts_and_duplicate_rows(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES),
        (3, "word"),
        (None, "no id"),
    ]
    docs = documents(spark, rows, clashing="ids decoded")
    expected = [
        (id, ids, library.decode(ids))
        for id, text in rows
        for ids in [library.encode(text or "")]
    ]
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(docs, vocabulary), vocabulary
    )
    for result in (decoded_df, sentence_pieces.round_trip(docs, vocabulary)):
        assert_rows_equal(result.select("doc_id", "ids", "decoded"), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeht.\r\né"), min_size=1, max_size=5))
def test_encodes_and_decodes_arbitrary_batches(vocabulary, library, texts):
    ids = sentence_pieces._encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert sentence_pieces._decode_lists(ids, vocabulary).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encodes_repeated_pieces_and_runs_of_spaces(vocabulary, library):
    rng = random.Random(2)
    units = [*rng.sample(sorted(vocabulary.pieces), 1500), *"=-*#_./\\ \t\r"]
    texts = [
        f"{rng.choice(units)}{unit * rng.randrange(2, 40)}{rng.choice(units)}"
        for unit in units
    ]
    texts += [
        prefix + " " * length + suffix
        for length in range(100)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]
    assert sentence_pieces._encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("unit", [None, "a", " ", "=", "thethe", "東京"])
def test_merge_rounds_are_bounded_for_long_words(
    vocabulary, library, monkeypatch, unit
):
    lowercase_pieces = [
        piece
        for piece in vocabulary.pieces
        if piece.isascii() and piece.isalpha() and piece.islower()
    ]
    word = (
        unit * 50_000
        if unit
        else "".join(random.Random(3).choices(lowercase_pieces, k=50_000))
    )
    original_fn = sentence_pieces._simultaneous_merges
    calls = []
    monkeypatch.setattr(
        sentence_pieces,
        "_simultaneous_merges",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    assert sentence_pieces._encode_texts(pa.array([word]), vocabulary).to_pylist() == [
        library.encode(word)
    ]
    assert len(calls) < 150


def test_decodes_id_sequences_the_encoder_never_produces(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [1, *rng.choices([0, *range(3, 400)], k=rng.randrange(12)), 2]
        for _ in range(300)
    ]
    decoded_df = sentence_pieces.decode(
        make_df(spark, "ids array<int>", zip([*id_lists, None, [None, 264]])),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        *map(library.decode, id_lists),
        "",
        "a",
    ]


def test_no_documents(spark, vocabulary):
    assert sentence_pieces.round_trip(documents(spark, []), vocabulary).collect() == []


def test_token_digests_match_library_on_sample_corpus(spark, corpus_dir, library):
    def compute_digests(text):
        ids = library.encode(text)
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(string.encode()).hexdigest() for string in hash_inputs
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"] or ""))
        for row in read_sample_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(sentence_pieces.token_digests(spark, corpus_dir), expected)
