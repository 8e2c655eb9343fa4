"""Fingerprints follow their definition, and groups are those of comparing every pair."""

import random

import pytest
from xxhash import xxh64_intdigest

from dcpulse.llm import simhash
from dcpulse.llm.links import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, distance):
    """Smallest identifier reachable from each, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    while True:
        new = {i: min(label[j] for j, q in prints if (p ^ q).bit_count() <= distance) for i, p in prints}
        if new == label:
            return label
        label = new


def test_fingerprints_and_groups_of_documents(documents, no_documents):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(rows).collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    expected = groups(list(prints.items()), 3)
    assert found == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(documents).count() == documents.count()
    assert simhash.near_duplicates(no_documents).count() == 0
    kept = simhash.without_near_duplicates(rows)
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values()) and kept.columns == rows.columns


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_fingerprints_within_the_distance(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            for b in rng.sample(range(64), rng.randint(1, distance + 2)):
                p ^= 1 << b
            prints.add(p)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), distance)
    found = {r["member"]: r["component"] for r in connected_components(links).collect()}
    expected = groups([(s, s & (1 << 64) - 1) for s in signed], distance)
    assert {s: found.get(s, s) for s in signed} == expected


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {r["component"] for r in connected_components(links).collect()} == {0}
