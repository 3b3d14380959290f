"""Rows made up for the tests of this package: odd texts, repeated rows, clashing column names."""

from __future__ import annotations

import random

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = ("th", "er", "on", "an", "re", "ti", "es", "ou", "é", "ß", "ing", "ha")


def invented_text(rng: random.Random, n_words: int) -> str:
    """Made-up prose with some short lines."""
    said = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in said)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, control characters, a long text and plain ones."""
    rng = random.Random(5)
    plain = [invented_text(rng, n) for n in (3, 5, 6, 12, 40, 90, 300)]
    return [
        None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x\x1fy\x0bz   w", "\\ <| <\\| |> %s $1 {}",
        "same line here\nsame line here\n\nsame line here", plain[4], plain[4], *plain, "word " * 5000,
        " ".join(str(i) for i in range(3000)), "\U0001f600 " * 30,
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Documents of three sources and a null one; the first row's language is null."""
    rows = [
        (i, t, None if i == 0 else "en", (None, "b", "a", "é")[i % 4], None if t is None else len(t))
        for i, t in enumerate(odd_texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(3)
