"""End-to-end tests that each stage's results reach the pipeline output. The credential used here is fake."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from crowdtape.llm import sentence_pieces
from tests.llm.corpora import read_sample_rows
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "document",
    "redacted",
    "shard",
    "kept",
    "ids",
]


def test_each_stage_receives_previous_stage_output(
    spark, vocabulary, tmp_path, monkeypatch
):
    rng = random.Random(1)
    words = {
        "en": "the house with water and light through morning",
        "de": "das haus mit wasser und licht für früh",
    }
    languages = ["en", "de"] * 10
    texts = [" ".join(rng.choices(words[lang].split(), k=80)) for lang in languages]
    texts += [
        texts[0],
        f"{texts[1]} und",
        "the house with token=madeup123",
        None,
        "",
        "12 34",
        "mit wasser und licht",
    ]
    languages += ["en", "de", "en", "en", "en", "en", None]
    rows = [
        (id, text, languages[id], "a" if id > 15 else None, len(text or ""))
        for id, text in enumerate(texts)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs.append(input_df.orderBy("doc_id").collect())
            return stage(spark, input_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = (
        sentence_pieces.decode(corpus_pipeline.run(spark, str(tmp_path)), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    _, identified, deduplicated, redacted, mixed = stage_inputs

    assert [row.doc_id for row in identified] == sorted([2, *range(23), 26])
    assert identified[-1].lang == "de"
    assert [row.doc_id for row in deduplicated] == [*range(20), 22, 26]
    changed = [(row.text, row.n_chars) for row in redacted if row not in deduplicated]
    assert changed == [("the house with token=[REDACTED]", 31)]
    assert [row.doc_id for row in mixed if row.source == "a"] == sorted(
        [16, 17, 18, 19, 22, 26] * 3
    )
    assert len([row for row in mixed if row.source is None]) == 8
    assert set(mixed) <= set(redacted) and {
        row[name] for row in mixed for name in CONFLICTING_COLUMNS
    } == {"extra"}
    assert [(row.doc_id, row.decoded) for row in encoded] == [
        (row.doc_id, row.text) for row in mixed
    ]
    assert all(row.lossless for row in encoded)


def test_corrects_mislabelled_language_and_drops_gibberish(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(corpus_dir, "documents")]
    german_text = next(
        text for _, text, lang, *_ in rows if lang == "de" and len(text) > 500
    )
    mislabelled_rows = [
        (-1, german_text, "en"),
        (-2, "xqzj wkvp zzkq jjxw vbnm qwrt", "en"),
        (-3, "это другой язык", "fr"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, *mislabelled_rows])
    lang_by_id = dict(
        corpus_pipeline.keep_known_languages(spark, docs, "unused")
        .select("doc_id", "lang")
        .collect()
    )
    assert [lang_by_id.get(id) for id in (-1, -2, -3)] == ["de", None, None]
    assert all(id in lang_by_id for id, text, *_ in rows if len(text.split()) >= 5)


def test_very_long_text_is_not_truncated(spark, vocabulary, tmp_path):
    text = " ".join(
        random.Random(2).choices(
            "the house with water and light through morning".split(), k=300_000
        )
    )
    rows = [(1, f"{text} token=madeup123", "en", "a", 0), (2, text, "en", "a", 0)]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = sentence_pieces.decode(
        corpus_pipeline.run(spark, str(tmp_path)), vocabulary
    ).collect()
    assert (row.doc_id, row.decoded == f"{text} token=[REDACTED]") == (1, True)


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_keeps_documents_with_letters_when_none_are_labelled(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "words", None, None, None), (2, "42", None, None, None)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]
