"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, or from (doc_id, text[, source]) tuples."""
    def make(rows):
        full = []
        for i, r in enumerate(rows):
            doc_id, text, source = (*r, "web")[:3] if isinstance(r, tuple) else (i, r, "web")
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(full, DOCUMENTS)
    return make
