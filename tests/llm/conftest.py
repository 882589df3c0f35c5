"""Small made-up documents with nulls, blanks, copies and clashing columns."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars int, score string, _row int, size string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of (doc_id, text, source) rows with extra columns named like results."""
    def make(rows):
        return spark.createDataFrame([(*r, None, "x", 7, None) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    prose = "The river rose over night. Nobody in the valley had seen it so high. Two bridges were closed at once. "
    return docs_of([
        (1, prose + "Schools stayed shut.", "a"), (2, prose + "Trains ran late.", "a"), (3, None, "b"), (4, "", None),
        (5, " \t\n", "b"), (6, "word", "c"), (7, "la " * 3000, "c"), (8, prose + "Schools stayed shut.", "b"),
        (9, "ein Wört ünd 🙂 mehr\n\nZeile", "ä"), (9, "ein Wört ünd 🙂 mehr\n\nZeile", "ä"), (None, prose, None)])
