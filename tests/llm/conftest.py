"""Fixtures for the corpus operators."""

import pytest

from crowdtape.llm.sentence_pieces import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")
