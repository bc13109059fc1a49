"""Small documents for the corpus operators. All texts are made up for these tests."""

from __future__ import annotations

import pytest

LONG = "a long text of many words " * 9000

#: Nulls, empty and blank texts, repeated rows, ties, odd characters and one very long text.
ODD = [
    (1, "The cat sat.\nOn the mat."), (2, "the cat  sat.\non the mat."), (2, "the cat  sat.\non the mat."), (3, None), (4, ""),
    (5, " \t\n\x0b\f\r"), (None, "The cat sat."), (None, None), (6, "née Été 漢字 \U0001f600\u0085x"), (7, LONG), (8, LONG + "!"),
    (9, "a\n\n\nb  c \n d"), (10, "\n"), (11, "The cat sat.\nOn the mat.\nAgain"), (12, " lead and trail "),
]


@pytest.fixture
def odd_documents(spark):
    """The odd rows with a further column whose name the operators also use themselves."""
    rows = [(i, t, "clash") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(3)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, row_key string")
