"""Small made-up documents that the corpus operators are tested on."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, _rank int"


def prose(seed: int, n: int, alphabet: str = "abcdefgh") -> list[str]:
    """Invented words, drawn from a small vocabulary of their own."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(400)]
    return [rng.choice(vocabulary) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, repeated rows and ids; the last columns clash with made names."""
    text = " ".join(prose(1, 60))
    rows = [
        (1, text, "en", "a", 0.5, 1),
        (1, text, "en", "a", 0.5, 1),
        (2, None, None, None, None, None),
        (3, "", "en", "a", 0.5, 1),
        (None, " \t\n ", None, "a", 0.5, 1),
        (4, "x", "en", None, 0.5, 1),
        (4, " ".join(prose(2, 20000)), "en", "a", 0.5, 1),
        (5, "日本語 ☃ 👍🏽 é", "xx", "a", 0.5, 1),
        (6, "?! 123 --", "en", "a", 0.5, 1),
    ]
    return rows


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
