"""Shards hold every record once, in gapless slots, with nearly equal bytes."""

import zlib

from dcpulse.llm import sharding


def test_every_record_has_a_slot_and_shards_are_even(spark):
    rows = [(i, "é" * (i * 37 % 900)) for i in range(3000)] + [(5000 + i, "same text") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.place(sharding.measured(docs), shards=8).toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in rows)
    expected = {i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in rows}
    assert all(expected[i] == (size, crc) for i, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"]))
    assert sorted(found["shard"].unique()) == list(range(8))
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert abs(shard["size"].sum() - found["size"].sum() / 8) <= found["size"].max()


def test_odd_rows_keep_their_columns(documents, no_documents):
    found = sharding.place(sharding.measured(documents), shards=4)
    assert found.count() == documents.count()
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "key", "text_crc32", "shard", "slot"]
    assert found.where("text is null").select("size", "text_crc32").distinct().collect() == [(16, 0)]
    assert sharding.place(sharding.measured(no_documents)).count() == 0


def test_placing_is_repeatable(documents):
    place = lambda: sorted(sharding.place(sharding.measured(documents)).select("doc_id", "shard").collect(), key=str)
    assert place() == place()
