"""Small documents made up for the tests, with the odd rows that corpora hold."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def made_up_text(seed: int, n_words: int) -> str:
    """Invented prose; the same seed gives the same text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w.capitalize() + "," if i % 9 == 0 else w for i, w in enumerate(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "a", "A a", "É́té", "x" * 50_000, "same " * 9_000, "it's, 'tis! don't…“no”,’s", "   ", "日本語 テキスト", "<|endoftext|> end", "1 22 333"]


@pytest.fixture(scope="session")
def corpus(odd_texts):
    """Rows of (doc_id, text): fresh texts, copies, near copies and odd ones."""
    texts = [made_up_text(i, 30 + 13 * i) for i in range(24)]
    texts += [texts[5], texts[5].upper(), texts[20].replace(" ", "\n", 3)]
    for i in range(12):  # near copies with more and more edits
        words = texts[21].split()
        for at in range(i):
            words[at * 17 + i] = "edited"
        texts.append(" ".join(words))
    return list(enumerate(texts + odd_texts))


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table whose further columns have names that operators use themselves."""
    rows = [(i, text, f"src{i % 3}" if i % 7 else None, i, "x", i) for i, text in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, key string, start long").repartition(3)
