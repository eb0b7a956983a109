"""Shared pytest fixtures."""

import contextlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from crowdtape.files import FileSystem
from crowdtape.operators.classifier import BagOfWords, Classifier
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.sources.store import Store
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import INPUT_TABLES, make_arrow_table, make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a SparkSession outside the project directory so that workers can't import crowdtape, as on a cluster."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large, fractional-hour UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def data_dir(sample_data, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case rows to a temporary directory and return its path."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table in INPUT_TABLES:
        edge_cases = make_arrow_table(table, EDGE_CASE_ROWS.get(table, []))
        sample = pq.read_table(sample_data / "sf0.01" / f"{table.name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), tables_dir / f"{table.name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def fail_publishing(monkeypatch):
    """Return a function that simulates a crash just before the n-th subsequent version is published."""
    original_rename = FileSystem.rename

    def inject_failure(nth: int = 1) -> None:
        def failing_rename(fs, source, target):
            nonlocal nth
            nth -= 1
            if nth == 0:
                raise InterruptedError("stopped by the test")
            original_rename(fs, source, target)

        monkeypatch.setattr(FileSystem, "rename", failing_rename)

    return inject_failure


@pytest.fixture(scope="session")
def lexicon(spark):
    words = {
        "good": 2.0,
        "great": 3.0,
        "bad": -2.0,
        "kind": 2.4,
        "death": -2.9,
        "naïve": -1.0,
        "meh": 0.0,
        ":)": 2.0,
    }
    modifiers = {
        "very": "booster",
        "so": "booster",
        "barely": "dampener",
        "not": "negator",
        "never": "negator",
    }
    rows = [(word, "word", valence) for word, valence in words.items()] + [
        (*pair, None) for pair in modifiers.items()
    ]
    return make_df(spark, "token string, kind string, valence double", rows)


@pytest.fixture(scope="session")
def weights(spark):
    """Return per-token logits in the order neutral, positive, negative."""
    rows = [
        ("good", [0.0, 1.0, 0.0]),
        ("bad", [0.0, 0.0, 1.0]),
        ("http", [0.5, 0.0, 0.0]),
    ]
    return make_df(spark, "token string, logits array<double>", rows)


@pytest.fixture(scope="session")
def scorers(lexicon, weights) -> Scorers:
    return Scorers(
        LexiconScorer(lexicon),
        Classifier(BagOfWords(weights), ("neutral", "positive", "negative")),
    )
