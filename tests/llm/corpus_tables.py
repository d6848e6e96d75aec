"""Tables that the tests of the corpus operators build."""

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text) pairs; ``n_words`` is a column of its own that only clashes by name."""

    def make(rows, source=None):
        full = [(i, x, "en", source(i) if source else "s", len(x or ""), "own") for i, x in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return make


@pytest.fixture(scope="session")
def corpus(spark):
    """Folder of the smallest test corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
