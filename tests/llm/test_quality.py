"""Word vectors follow neighbours, and held-out documents get the right quality."""

import random

import numpy as np
import pytest

from dcpulse.llm import quality

COMMON = ["the", "of", "and", "to", "in", "is"]


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up documents: good ones mix common and rare words, bad ones are lists or repeat a word."""
    rng, rows = random.Random(2), []
    for i in range(1500):
        rare = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randint(15, 60))]
        good = int(rng.random() < 0.7)
        text = " ".join(w for r in rare for w in (rng.choice(COMMON), r)) if good else rng.choice([" | ".join(rare), " ".join(rare[:2] * 20)])
        rows.append((i, text, good))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_words_are_found_whatever_stands_beside_their_text():
    alone, _ = quality.words(["Éa b!! c".encode()])
    among, text = quality.words([None, b"b", "Éa b!! c".encode(), b"", b" \n", b"c"])
    assert len(alone) == 4 and len(set(alone)) == 4
    assert among.tolist() == [alone[1], *alone, alone[3]] and text.tolist() == [1, 2, 2, 2, 2, 5]
    assert quality.words([])[0].size == quality.words([None, b" "])[0].size == 0


def test_sums_are_those_of_each_text_alone():
    texts = [b"a b c a", b"x y", b"z", b"", None, b"a b"]
    assert (quality.neighbour_sums(texts) == sum(quality.neighbour_sums([t]) for t in texts)).all()
    assert quality.neighbour_sums(texts)[:, -1].sum() == 2 * (3 + 2 + 1 + 1)


def test_held_out_documents(prose):
    taught = prose.where("doc_id % 4 <> 2")
    vectors = quality.word_vectors(prose)
    assert (vectors == quality.word_vectors(prose.repartition(7))).all()
    model = quality.train(taught.drop("quality"), prose.select("doc_id", "quality"), vectors)
    found = quality.with_quality(prose.where("doc_id % 4 = 2"), model).toPandas()
    assert ((found["quality_score"] >= 0.5) == (found["quality"] == 1)).mean() >= 0.97
    sure = found["quality_score"].between(0.2, 0.8)
    assert sure.mean() < 0.2


def test_odd_rows(prose, documents, no_documents):
    labels = prose.select("doc_id", "quality")
    model = quality.train(documents, labels, quality.word_vectors(documents))
    found = quality.with_quality(documents, model)
    assert found.columns == [*documents.columns, "quality_score"] and found.count() == documents.count()
    assert found.where("quality_score is null or not quality_score between 0 and 1").count() == 0
    untaught = quality.train(no_documents, labels, quality.word_vectors(no_documents))
    assert not untaught.vectors.any() and set(quality.with_quality(documents, untaught).toPandas()["quality_score"]) == {0.5}
    assert quality.with_quality(no_documents, model).count() == 0
    one = quality.train(prose, labels.where("quality = 1"), np.zeros_like(untaught.vectors))
    assert quality.with_quality(prose, one).where("quality_score < 0.99").count() == 0
