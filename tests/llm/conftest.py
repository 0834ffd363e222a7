"""Small document tables, made up for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string, component string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from {doc_id: text}; further columns clash with names that operators use."""

    def make(texts: dict[int, str | None] | list[tuple[int, str | None]], sources=("a", "b", None)):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], 7, "s", None) for i, t in rows], SCHEMA)

    return make
