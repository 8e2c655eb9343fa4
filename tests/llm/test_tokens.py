"""Counts of word pieces are those of cutting each word greedily."""

import random

from dcpulse.llm.tokens import LongestMatch, count_tokens


def cut(word, vocabulary):
    pieces = 0
    while word:
        length = max((n for n in range(1, len(word) + 1) if word[:n] in vocabulary), default=1)
        word, pieces = word[length:], pieces + 1
    return pieces


def test_counts_are_those_of_greedy_cutting():
    rng = random.Random(8)
    for _ in range(60):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        counts = LongestMatch(list(vocabulary))
        for _ in range(60):
            word = bytes(rng.choices(b"abcd", k=rng.randint(0, 20)))
            assert counts[word] == cut(word, vocabulary)


def test_documents(spark, documents, no_documents):
    vocabulary = [b" am", b" amb", b"er", b"birch", " ü".encode()]
    rows = spark.createDataFrame([(1, "amber  birch\n"), (2, None), (3, " "), (4, "ü")], "doc_id long, text string")
    found = sorted(map(tuple, count_tokens(rows, vocabulary).collect()))
    assert found == [(1, 2, 4, 13), (2, 0, 0, 0), (3, 0, 0, 1), (4, 1, 1, 2)]
    assert count_tokens(documents, vocabulary).count() == documents.count()
    assert count_tokens(no_documents, vocabulary).count() == 0
