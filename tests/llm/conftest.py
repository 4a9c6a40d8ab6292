"""Fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> Path:
    """Return the directory containing the tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def docs_of(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames coalesced to three partitions."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)
