"""Small tables of texts with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Rows that every operator must take: null and blank texts, repeated rows, a null id.
ODD_ROWS = [(900, None), (901, ""), (902, " \n\t"), (903, "x"), (903, "x"), (None, "a text without an id")]


@pytest.fixture(scope="session")
def documents(spark):
    """Turns ``(doc_id, text)`` rows into a table with other columns whose names operators use too."""

    def make(rows):
        rows = [(key, text, "en", "made-up", -1.0, "clash") for key, text in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, score double, word string"
        )

    return make


@pytest.fixture
def letters():
    """Random texts over few words, so that passages and sets repeat by chance."""
    chance = random.Random(4)

    def make(count, longest, words="ab"):
        rare = lambda: chance.choice("cde") if chance.random() < 0.3 else chance.choice(words)
        return [" ".join(rare() for _ in range(chance.randint(0, longest))) for _ in range(count)]

    return make
