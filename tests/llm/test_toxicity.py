"""Ratios of words are those of Kneser-Ney models counted one n-gram at a time, wherever the n-grams are held."""

from collections import Counter, defaultdict
from math import log

import pytest

from dcpulse.llm import toxicity


def slow_ratios(rows):
    """Length-normalised log ratio of any word, from dictionaries of all n-grams."""
    counts = Counter(), Counter()
    for text, toxic in rows:
        for word in set(text.encode().split()):
            padded = b" " * 7 + word + b" "
            counts[toxic].update(padded[i: i + 8] for i in range(len(word) + 1))
    longer = set(counts[0]) | set(counts[1])
    levels = {}
    for length in range(7, 0, -1):
        levels[length] = Counter(ngram[1:] for ngram in longer)
        longer = set(levels[length])

    def shared(end):
        if not end:
            return 1 / 256
        same = [n for ngram, n in levels[len(end)].items() if ngram[:-1] == end[:-1]]
        if not same:
            return shared(end[1:])
        return (max(0, levels[len(end)][end] - 0.75) + 0.75 * len(same) * shared(end[1:])) / sum(same)

    def taken(n):
        return 1.4 if n > 2 else 1.1 if n > 1 else n

    contexts = [defaultdict(list), defaultdict(list)]
    for kind in (0, 1):
        for ngram, n in counts[kind].items():
            contexts[kind][ngram[:7]].append(n)

    def probability(kind, ngram):
        same, n = contexts[kind].get(ngram[:7]), counts[kind][ngram]
        return (n - taken(n) + sum(map(taken, same)) * shared(ngram[1:])) / sum(same) if same else shared(ngram[1:])

    def ratio(word):
        padded = b" " * 7 + word + b" "
        return sum(log(probability(1, g) / probability(0, g)) for g in (padded[i: i + 8] for i in range(len(word) + 1))) / (len(word) + 3)

    return ratio


@pytest.mark.parametrize("held", [1 << 21, 40, 0])
def test_same_as_counting_one_by_one(spark, monkeypatch, held):
    monkeypatch.setattr(toxicity, "HELD", held)
    texts = [("karo mitu vilgoth berest", 1), ("vilgo karo vilgoran", 1), ("vilgoth mitumi", 1), ("karo karomi berest naïve", 0),
             ("mitu berestung karo", 0), ("berest mitumi karo schber", 0), ("", 0), ("naïve karo karomi", 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    asked = [t for t, _ in texts] + ["vilgothar", "zzz unheard", "berestvilgo karo", "vilgo " * 3, None]
    found = toxicity.toxic_ratio(spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "doc_id long, text string"), model)
    ratio = slow_ratios(texts)
    expected = {i: sum(sorted([0.0, 0.0, *(ratio(w) for w in set((t or "").encode().split()))])[-2:]) / 2 for i, t in enumerate(asked)}
    assert dict(map(tuple, found.collect())) == pytest.approx(expected, abs=1e-5)
    assert model.others.isEmpty() == (held > 40)
