"""Pipeline that converts raw documents into token IDs for language model training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Reads `TABLES/documents.parquet` and writes the result to the new directory `OUTPUT`. Each stage's output is
materialized as Parquet and read by the next, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the input schema, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm import (
    jaccard_join,
    language_id,
    mixing,
    secret_scan,
    sentence_pieces,
)
from crowdtape.scratch import Scratch

MIN_LANGUAGE_SCORE = 0.5
# At or above this posterior probability, the predicted language overrides the input `lang`.
LANGUAGE_OVERRIDE_SCORE = 0.999


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents written in one of the corpus languages and correct their `lang`.

    A document is dropped if its text is null or has no letters, if no language reaches `MIN_LANGUAGE_SCORE`, or if
    no language model fits better than a random-token baseline. Models are trained on the input `lang` column. If no
    document has a `lang`, every document containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    models = language_id.train(docs, sentence_pieces.load_vocabulary())
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language_id.identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), models
    )
    original_lang = F.when(
        F.col("score") < LANGUAGE_OVERRIDE_SCORE, F.col("document.lang")
    )
    document = F.col("document").withField(
        "lang", F.coalesce(original_lang, "lang_pred")
    )
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) & (F.col("fit") > 0)
    # Avoid a filter: predicate pushdown would run language identification twice per row.
    return predictions_df.select(F.inline(F.when(is_known_language, F.array(document))))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the smallest ID in each group.

    Rows with a null ID or with null or blank text are never treated as duplicates and are always kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.Join(threshold=0.8, shingle_words=5)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows, including null texts, are unchanged."""
    redacted_df = secret_scan.redact(
        docs.select(F.struct("*").alias("document"), "text")
    )
    n_chars = F.when(F.col("redacted"), F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match source weights that cycle through 5, 2, 1.

    Null is treated as a separate source. Documents with no words or no ID are dropped, and duplicate rows count once.
    """
    return mixing.apply_mix_unsharded(
        docs, mixing.plan_mix(docs, mixing.DEFAULT_MIX_CONFIG)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece `ids` (empty for null text) and flag whether the round trip is lossless."""
    return sentence_pieces.round_trip(docs, sentence_pieces.load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each intermediate table is deleted once the next is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        with previous_scratch:
            current_scratch = Scratch(spark)
            docs = current_scratch.save(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.tables).write.parquet(arguments.output)
