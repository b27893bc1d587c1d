"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

WORDS = {"en": "the house was open and many people came to see it with their friends".split(),
         "de": "das haus war offen und viele menschen kamen um es mit ihren freunden zu sehen".split()}


def prose(seed: int, length: int, lang: str = "en") -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS[lang]) + chosen.choice(["", "", "s", "er", "ing"]) for _ in range(length))


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, prose(i, 20 + i % 50, "en" if i % 3 else "de"), "en" if i % 3 else "de", f"s{i % 4}") for i in range(120)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", "en", None), (203, "12 34 !?", "en", "s1"),
             (204, prose(5, 20_000), "en", "s2"), (205, "  two\n\nlines \t here ", "en", "s2")]
    rows += [(300 + i, prose(7, 60), "en", "s0") for i in range(40)]  # copies
    columns = "doc_id bigint, text string, lang string, source string, size int, score string"
    return spark.createDataFrame([(*row, 9, "x") for row in rows], columns)  # two names clash with results


@pytest.fixture(scope="session")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)
