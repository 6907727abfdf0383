"""Small documents with odd rows. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, kept string, digest string, class_id int, n int, node long"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    long = sentence(1, 120)
    words = long.split()
    return {
        1: long, 2: long.upper(), 3: long, 4: " ".join([*words[:-1], "changed"]), 5: " ".join([*words[:60], *sentence(2, 60).split()]),
        6: None, 7: "", 8: " \n\t ", 9: "one two", 10: "ONE two", 11: "Ünï çödé 日本語のテキスト 🙂🙂 don't  stop\r\n\r\n  12345 ",
        12: sentence(3, 9000), 13: "again and " * 80, 14: f"line one\nline one\n\n{sentence(4, 60)}\nline one", 15: "#" * 300,
        16: sentence(5, 100), 17: " ".join(["first", *sentence(5, 100).split()]), 18: "x" * 5000,
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None, 1, None, 2) for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
