"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, id string, hash long"


@pytest.fixture(scope="session")
def table(spark):
    """Build documents with further columns whose names the operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, 0.5, "x", 1) for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long, repeated and tied rows, and a row without id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 60_000), (6, "same text here"),
            (6, "same text here"), (7, "same  text\nhere"), (None, "no id at all"), (8, "é́ ſ K ß\x00 　x")]


@pytest.fixture(scope="session")
def prose():
    """Random sentences over a small vocabulary, from a fixed seed."""
    draw = random.Random(5)

    def words(count: int, vocabulary: int = 50) -> list[str]:
        return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]
    return words
