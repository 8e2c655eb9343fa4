"""Every record's witness leads to the root that a plainly built tree has."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dcpulse.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def built(nodes):
    """The root over some digests, and each one's runs up to it with ``*`` in its place."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for place in run:
                for i in under[place]:
                    paths[i].append("".join("*" if other == place else nodes[other] for other in run))
        nodes, under = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for doc_id, source, node in rows:
        groups[source].append((doc_id is not None, doc_id, node))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [built([node for *_, node in sorted(groups[name])]) for name in names]
    root, tops = built([subroot for subroot, _ in trees])
    return sorted(
        (node, "/".join(path + top), subroot, root)
        for name, (subroot, paths), top in zip(names, trees, tops) for (*_, node), path in zip(sorted(groups[name]), paths)
    )


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_witnesses_are_those_of_a_plain_tree(spark, levels):
    rows = [(i, ("", "b", None, "ü", "one")[min(i % 7, 3)], digest(str(i))) for i in range(70)]
    rows += [(99, "one", digest("lone")), (3, "b", digest("same id")), (5, "b", digest("5")), (None, "b", digest("null"))]
    records = spark.createDataFrame(rows, "doc_id long, source string, digest string").withColumn("Root", F.lit("own")).repartition(7)
    found = manifest.with_witnesses(records, levels=levels)
    assert found.columns == ["doc_id", "source", "digest", "witness", "subroot", "root"]
    assert sorted(tuple(r)[2:] for r in found.collect()) == expected(rows)
    assert found.where(manifest.folded(F.col("digest"), F.col("witness")) != F.col("root")).count() == 0
    assert found.where(manifest.folded(F.lit(digest("other")), F.col("witness")) == F.col("root")).count() == 0


def test_a_lone_record_is_its_own_root(spark):
    records = spark.createDataFrame([(1, "a", digest("x"))], "doc_id long, source string, digest string")
    (row,) = manifest.with_witnesses(records).withColumn("folded", manifest.folded(F.col("digest"), F.col("witness"))).collect()
    assert (row.witness, row.subroot, row.root, row.folded) == ("", digest("x"), digest("x"), digest("x"))


def test_digests_tell_null_from_empty_and_values_apart(spark, documents, no_documents):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "1", "é"), (11, None, "é")], "a long, b string, c string")
    assert [r[0] for r in rows.select(manifest.record_digest("a", "b", "c")).collect()] == [
        digest("1:1-2:é"), digest("1:10:2:é"), digest("-1:12:é"), digest("2:11-2:é")]
    digested = documents.withColumn("digest", manifest.record_digest("doc_id", "text"))
    found = manifest.with_witnesses(digested)
    assert found.columns == [*digested.columns, "witness", "subroot", "root"]
    assert found.exceptAll(found.dropDuplicates()).count() == 0 and found.count() == documents.count()
    assert found.where(manifest.folded(F.col("digest"), F.col("witness")) != F.col("root")).count() == 0
    assert manifest.with_witnesses(no_documents.withColumn("digest", F.lit("x"))).count() == 0
