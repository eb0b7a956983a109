"""Scorer loaders. If a scorer can't be loaded, the job fails before any text is processed."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.files import FileSystem
from crowdtape.functions.text import LABELS
from crowdtape.operators.classifier import BagOfWords, Classifier, TextModel
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.transformer import OnnxTransformer
from crowdtape.schemas import CLASS_NAMES, LEXICON, MODEL_WEIGHTS, TRANSFORMER_FILES
from crowdtape.scratch import Scratch
from crowdtape.session import run_concurrently
from crowdtape.sources.tables import TableSource

TRANSFORMER_FILE_NAMES = ("model.onnx", "tokenizer.json")
# Files stored in a table are collected to the driver. Pass larger files to `OnnxTransformer` by path.
MAX_FILE_BYTES = 2**28


def load_classifier(
    source: TableSource, model: TextModel | None = None, class_file: str | None = None
) -> Classifier:
    """Load the classifier from `model_weights` and `class_names`, unless overridden by `model` or `class_file`."""
    class_lines_df = (
        read_class_file(source.spark, class_file)
        if class_file
        else source.read(CLASS_NAMES)
    )
    return Classifier(
        model or BagOfWords(source.read(MODEL_WEIGHTS)),
        parse_class_order(class_lines_df),
    )


def load_scorers(
    source: TableSource,
    model: TextModel | None = None,
    class_file: str | None = None,
    lexicon_factory: Callable[[DataFrame], LexiconScorer] = LexiconScorer,
) -> Scorers:
    """Load both scorers. `lexicon_factory` builds the lexicon scorer from the source's `lexicon` table."""
    lexicon_scorer, classifier = run_concurrently(
        source.spark,
        lambda: lexicon_factory(source.read(LEXICON)),
        lambda: load_classifier(source, model, class_file),
    )
    return Scorers(lexicon_scorer, classifier)


def load_transformer(source: TableSource) -> OnnxTransformer:
    """Load the ONNX model and tokenizer from `transformer_files`. Each executor downloads the two files once."""
    spark = source.spark
    scratch = Scratch(source.spark)
    spark_file_names = []
    for name in TRANSFORMER_FILE_NAMES:
        content = F.when(F.length("content") <= MAX_FILE_BYTES, F.col("content")).alias(
            "content"
        )
        row = (
            source.read(TRANSFORMER_FILES)
            .filter(F.col("file_name") == name)
            .select(content)
            .first()
        )
        if row is None or row.content is None:
            raise FileNotFoundError(
                f"{TRANSFORMER_FILES.name} holds no {name} of up to {MAX_FILE_BYTES} bytes"
            )
        # `addFile` identifies files by name for the lifetime of the application, so names must be unique.
        spark_file_names.append(f"{uuid.uuid4().hex}-{name}")
        path = scratch.path(spark_file_names[-1])
        FileSystem(spark, path).write(path, bytes(row.content))
        spark.sparkContext.addFile(path)
    return OnnxTransformer(*spark_file_names)


def read_class_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a class list, a tab-separated file of class index and name, as `line_no` and `line` rows."""
    text_df = spark.read.text(path, wholetext=True)
    lines_df = text_df.select(
        F.posexplode(F.split("value", r"\r?\n")).alias("position", "line")
    )
    return lines_df.select((F.col("position") + 1).alias("line_no"), "line")


def parse_class_order(lines_df: DataFrame) -> tuple[str, ...]:
    """Return the class names in logit order, taken from the second field of each line that has one.

    Raises `ValueError` unless the names are exactly the three labels, once each.
    """
    names_df = lines_df.select(
        "line_no", F.get(F.split("line", "\t"), 1).alias("name")
    ).dropna()
    names = tuple(row.name for row in names_df.orderBy("line_no").take(len(LABELS) + 1))
    if sorted(names) != sorted(LABELS):
        raise ValueError(
            f"the class list must name each of {LABELS} once, but starts with {names}"
        )
    return names
