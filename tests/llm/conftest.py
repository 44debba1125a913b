"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, kept string, lang string"


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts; ``kept`` clashes with a result's name."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "ré", "su") for b in ("ne", "ka", "vo", "ß", "12")]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = prose(30)
    texts = [prose(pick.randint(1, 80)) for _ in range(40)]
    texts += texts[:6] + [t + " end" for t in texts[10:16]]
    texts += [f"{prose(8)}\n{passage}\n{prose(8)}" for _ in range(8)]
    texts += [None, "", "", " ", "\n\n", "a", "🙂 ünï  codé\t\n", "x" * 30_000, "ab " * 9_000, prose(6_000)]
    rows = [(i * 3, t, None, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
