"""Small made-up texts shared by the tests of the text operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from llm_texts import prose

SCHEMA = "doc_id long, text string, lang string, n_words string, Items string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, an empty and a long text, a repeated row, clashing column names."""
    rows = [
        (1, prose(1, 60), "en", "x", "y"),
        (1, prose(1, 60), "en", "x", "y"),
        (2, prose(1, 60) + " more", "en", None, None),
        (3, "", "en", "x", None),
        (4, None, None, None, None),
        (None, prose(2, 30), "fr", "x", "y"),
        (5, prose(3, 40_000), "de", "x", "y"),
        (6, " \n\t ", "en", "x", "y"),
        (7, "Ünïcode — 漢字 🙂 " * 9, "xx", "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
