"""A small invented table that the operators' tests share."""

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows with nulls in every column, blank and very long texts, repeated rows and a clashing column."""
    long_text = " ".join(f"word{i % 5000}" for i in range(60_000))
    rows = [(1, "The same short text, twice in the table.", "en", "a", 40, "x"),
            (1, "The same short text, twice in the table.", "en", "a", 40, "x"),
            (2, None, "en", "a", None, None), (3, "", None, None, 0, "x"), (4, " \t\n ", "de", "b", 4, "x"),
            (None, "A text without an id.", "fr", None, 21, "x"), (5, long_text, "en", "b", len(long_text), "x"),
            (6, "The same short text, twice in the table.", "en", "c", 40, "x")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, fp string")
