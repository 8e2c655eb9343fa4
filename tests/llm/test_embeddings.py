"""Links between vectors are those of comparing all pairs."""

import numpy as np
import pytest

from dcpulse.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def all_pairs(rows, least):
    """Number of links and smallest reachable identifier of each vector."""
    def unit(vector, label):
        v = np.array([np.nan if x is None else x for x in vector or [0.0]], float)
        return v / np.linalg.norm(v) if label is not None and np.isfinite(v).all() and v.any() else None

    units = [unit(v, label) for _, v, label in rows]
    linked = [[j for j, u in enumerate(units) if j != i and own is not None and u is not None and rows[i][2] == rows[j][2] and len(own) == len(u) and own @ u >= least] for i, own in enumerate(units)]
    low = [r[0] for r in rows]
    while (new := [min([low[i], *(low[j] for j in linked[i])]) for i in range(len(rows))]) != low:
        low = new
    return sorted((r[0], len(linked[i]), low[i], low[i] == r[0]) for i, r in enumerate(rows))


@pytest.fixture(scope="module")
def vectors():
    """Vectors apart from each other, groups of near and equal ones, one of them large, and vectors that can't be compared."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = [base[i % 9] + rng.normal(size=16) * 0.12 for i in range(60)] + [base[0] + rng.normal(size=16) * 0.1 for _ in range(150)]
    vectors = [list(map(float, v)) for v in [*base, *near, *[base[5]] * 20, base[6] * 3]]
    rows = [(i, v, i % 2 if i % 31 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_same_as_comparing_all_pairs(spark, vectors):
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA))
    assert sorted(map(tuple, found.collect())) == all_pairs(vectors, 0.98)


def test_many_small_shards_find_nearly_all_links_and_no_others(spark, vectors, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 60)
    found = sorted(map(tuple, embeddings.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()))
    expected = all_pairs(vectors, 0.98)
    assert all(own[1] <= there[1] for own, there in zip(found, expected))
    assert sum(own == there for own, there in zip(found, expected)) >= 0.95 * len(expected)


def test_rare_pairs_are_found_and_the_audit_counts_what_is_missing(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 60)
    rng, least = np.random.default_rng(8), 0.98
    base = rng.normal(size=(4000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    away = rng.normal(size=(200, 64))
    away -= (away * base[:200]).sum(1)[:, None] * base[:200]
    near = 0.982 * base[:200] + np.sqrt(1 - 0.982**2) * away / np.linalg.norm(away, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate([*base, *near])], SCHEMA)
    found = embeddings.near_duplicate_vectors(table).where("n_links = 1").count()
    assert 0.98 * 400 <= found <= 400

    _, nodes = embeddings.distinct_vectors(table)
    linked = nodes.where("first < 100 or first between 4000 and 4099").selectExpr("node", "1L as links", "node as other")
    assert embeddings.audited_recall(nodes, linked, least, audited=10_000) == (0.5, 400)


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_vector_is_reached_from_every_other():
    units = np.random.default_rng(5).normal(size=(300, 12))
    units /= np.linalg.norm(units, axis=1)[:, None]
    neighbours = embeddings.pruned_neighbours(units)
    for goal in range(0, 300, 17):
        at = 0
        while at != goal:
            nearer = neighbours[at][(units[neighbours[at]] @ units[goal]).argmax()]
            assert units[nearer] @ units[goal] > units[at] @ units[goal]
            at = nearer
