"""Small made-up documents for the corpus operations, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, key string"


def _documents() -> list[tuple]:
    rng = random.Random(1)
    words = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "knoll"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0]] * 15 + [texts[1] + " extra", texts[1] + " extras", None, "", " \t\n", "?!", "Ünïcode ☃ words\x00 here", "amber " * 20_000]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t) if t else None) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "amber birch", None, "c", None), (900, "cedar delta", None, "c", None)]
    return [(*r, "own size", "own shard", None) for r in rows]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with nulls, copies, a repeated row, a very long text and columns named as results are."""
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
