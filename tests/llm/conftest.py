"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, score double, copies int"


def sentence(words: random.Random, n: int) -> str:
    return " ".join("".join(words.choices("abcdefghij", k=words.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, repeated rows, and columns named like results."""
    r = random.Random(3)
    texts = [sentence(r, 60) for _ in range(30)]
    texts += [None, "", " \t\n", "a", "the " * 5000, texts[0], texts[0], "Ünïcode £ " + texts[1], sentence(r, 20_000)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "x", 0.5, 9) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
