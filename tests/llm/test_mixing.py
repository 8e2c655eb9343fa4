"""Sources are taken in their target proportions, the same documents on every run."""

import random

import pytest
from pyspark.sql import functions as F

from dcpulse.llm import mixing


def test_taken_words_meet_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["big"] * 8 + ["B", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    assert sorted(zip(found["doc_id"], found["size"])) == [(i, len(t.split())) for i, t, _ in rows]
    total, left = found["size"].sum(), {"B": 5, "big": 2, "c": 1, None: 5}
    size = {s: sum(len(t.split()) for _, t, source in rows if source == s) for s in left}
    share, target = 1.5 * total, {}
    while over := [s for s in left if share * left[s] / sum(left.values()) > 2 * size[s]]:
        for s in over:
            target[s] = 2 * size[s]
            share -= target[s]
            del left[s]
    target |= {s: share * w / sum(left.values()) for s, w in left.items()}
    found["source"] = found["source"].where(found["source"].notna(), None)
    for source, expected in target.items():
        own = found[found["source"].isna()] if source is None else found[found["source"] == source]
        assert own["target"].unique() == pytest.approx(expected)
        assert own["taken"].sum() == pytest.approx(expected, rel=0.01, abs=5)
    assert (found["taken"] <= 2 * found["size"]).all()


def test_thinly_spread_source_is_taken_whole(spark):
    rare = F.col("doc_id") % 5000 == 0
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(rare, "a few rare words").otherwise(F.repeat(F.lit("w "), 2500)).alias("text"),
        F.when(rare, "rare").otherwise("common").alias("source"),
    )
    found = mixing.mix(docs).where("source = 'rare'").select("size", "taken").collect()
    assert found == [(4, 8)] * 4


def test_odd_rows_and_repeatability(documents, no_documents):
    taken = lambda: sorted(mixing.mix(documents).select("doc_id", "taken").collect(), key=str)
    assert taken() == taken() and len(taken()) == documents.count()
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.where("text is null").count() == 0
    assert mixing.mix(no_documents).count() == 0 and mixing.mixed_documents(no_documents).count() == 0


def test_quotas_are_those_of_the_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 11.5, "d": 0.9}
    frame = spark.createDataFrame(list(votes.items()), "source_key string, votes double")
    found = {r["source_key"]: r["quota"] for r in mixing.block_quotas(frame).collect()}
    seats = dict.fromkeys(votes, 0)
    for _ in range(round(sum(votes.values()))):
        seats[max(votes, key=lambda k: votes[k] / (2 * seats[k] + 1))] += 1
    assert found == seats


def test_shards_share_a_quota_in_whole_blocks(spark):
    rng, block = random.Random(8), mixing.BLOCK_WORDS
    held = [(s, shard, rng.choice([0, 3, most // 2, most])) for s, most in (("thin", 20), ("wide", 5000)) for shard in range(40)]
    size = {s: sum(n for source, _, n in held if source == s) for s in ("thin", "wide")}
    quota = {"thin": 2 * -(-size["thin"] // block), "wide": size["wide"] // block // 3}
    quotas = spark.createDataFrame([(s, size[s], quota[s]) for s in size], "source_key string, source_size long, quota long")
    found = mixing.shard_quotas(spark.createDataFrame(held, "source_key string, shard int, held long"), quotas).toPandas()
    assert found.groupby("source_key")["shard_quota"].sum().to_dict() == quota
    assert found.groupby("source_key")["blocks"].sum().to_dict() == {s: -(-size[s] // block) for s in size}
    assert (abs(found["shard_quota"] - found["blocks"] * found["source_key"].map(lambda s: quota[s] / -(-size[s] // block))) <= 1).all()
    thin = found[found["source_key"] == "thin"].sort_values("shard")
    assert (thin["carried"][thin["before"] > 0] == 2).all()
