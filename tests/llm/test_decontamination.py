"""Benchmark passages are found as by comparing every window, and leave no trace once removed."""

import random
import re

import pytest

from dcpulse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            n = min(window, len(parts))
            for i in range(len(parts) - n + 1 if parts else 0):
                for k in range(len(own) - n + 1):
                    if own[k: k + n] == parts[i: i + n]:
                        hit.update(range(k, k + n))
                        found |= {str(item)} - {"None"}
        yield doc_id, len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choices(["A", "b", "c!", "é"], k=n))
    items = [(i, make(rng.randint(1, 14))) for i in range(12)] + [(3, make(9)), (None, make(6)), (50, None), (51, ""), (52, "...")]
    docs = [(i, make(rng.randint(0, 40))) for i in range(80)] + [(90, None), (91, ""), (92, items[0][1]), (92, items[0][1])]
    return docs, items


@pytest.mark.parametrize("block_words", [2_000_000, 30])
def test_same_as_comparing_every_window(spark, passages, monkeypatch, block_words):
    docs, items = passages
    docs = [*docs, (None, items[1][1]), (None, None)]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=5)
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(brute_force(docs, items, 5), key=str)


def test_removal_does_not_depend_on_the_size_of_blocks(spark, passages, monkeypatch):
    docs, items = passages
    frames = [spark.createDataFrame([*docs, (None, docs[5][1])], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]

    def cleaned(block_words):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        return sorted(map(tuple, decontamination.remove_passages(*frames, window=7, most_covered=0.6).collect()), key=str)

    whole = cleaned(2_000_000)
    assert whole == cleaned(40) and 10 < len(whole) < len(docs) and set(whole) - set(docs)


def test_removed_passages_are_gone_and_clean_documents_unchanged(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"word{i}" for i in range(60))
    docs = [(1, f"{filler}, {passage.upper()}! {filler}"), (2, filler), (3, passage), (4, None), (5, ""), (6, "one two three four five " + filler)]
    cleaned = decontamination.remove_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(map(tuple, cleaned.collect())) == [(1, f"{filler}, ! {filler}"), *[d for d in docs if d[0] not in (1, 3)]]


def test_odd_rows(spark, documents, no_documents):
    benchmark = spark.createDataFrame([(1, "amber birch cedar delta")], "item_id long, text string")
    assert decontamination.digest(decontamination.find_passages(documents, benchmark)).count() == documents.count()
    assert decontamination.remove_passages(documents, benchmark.limit(0)).columns == documents.columns
    assert decontamination.remove_passages(documents, benchmark.limit(0)).count() == documents.count()
    assert decontamination.find_passages(no_documents, benchmark).count() == 0
