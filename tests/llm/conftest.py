import os

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Path to 500 embeddings and 1,000 documents in four languages, including duplicates, low-quality text and PII."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Path to a corpus ten times the sample size, large enough to evaluate a model on held-out rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
