"""Small tables that the corpus tests build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Words invented for the tests.
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu", "sel", "mor") for b in ("na", "lin", "do", "ves", "") for c in ("ta", "m", "s", "rio", "q")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, blanks, copies, near copies, shared passages, long texts and unusual characters."""
    base, passage = prose(1, 300), prose(2, 60)
    near = base.split()
    near[150] = "changed"
    return [
        base, None, "", "   \t\n ", base, " ".join(near), base.upper(), "one", "one two", "One two", "two one",
        prose(3, 40) + " " + passage + " " + prose(4, 40), passage + "\n" + prose(5, 200), prose(6, 10) + " " + passage,
        " 　x   İ \U0001f600 " * 30, "a" * 70_000, prose(7, 20_000), "x " * 500, "\x0b\x0c\x1c\x1d word\x85" * 20,
        base, prose(8, 51), " ".join(prose(8, 51).split()[1:]), "Ünïcödé ßtraße " * 40,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = odd_texts()
    rows = [(i * 3 + 1, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "sé" if i % 4 == 1 else "b", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
