"""Small tables of documents with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, print long, component string, label int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the tests: NULLs, empty and long texts, repeated rows, clashing column names."""
    plain = "The quick brown fox jumps over the lazy dog near the old river bank today. " * 3
    rows = [
        (1, plain, "en", "a", 3, 9, "x", 1),
        (1, plain, "en", "a", 3, 9, "x", 1),
        (2, plain, None, None, None, None, None, None),
        (3, None, "en", "a", None, None, None, None),
        (4, "", "en", "a", 0, None, None, None),
        (5, " \n\t ", "en", "a", 4, None, None, None),
        (6, "word " * 60_000 + "é" * 20_000, "fr", "b", None, None, None, None),
        (None, "a text without a key", "en", "a", None, None, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, ODD_SCHEMA)
