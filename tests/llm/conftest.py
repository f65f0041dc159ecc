"""Shared corpus fixtures for the text operator tests."""

import random
from pathlib import Path

import pandas as pd
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> pd.DataFrame:
    """About a thousand realistic documents, sorted by ``doc_id``."""
    return pd.read_parquet(Path(sample_dir, "documents.parquet")).sort_values("doc_id")


@pytest.fixture(scope="session")
def varied_texts(sample_docs: pd.DataFrame) -> list[str | None]:
    """Realistic texts, edge cases, a very long text and a single very long word."""
    long_text = " ".join(made_up.words(random.Random(0), 30_000))
    return [*sample_docs.text[:150], *made_up.EDGE_CASE_TEXTS, long_text, "ab" * 20_000]
