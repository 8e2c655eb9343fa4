"""Near-duplicate vectors, found by range search over a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.llm.links import connected_components, spanning_links
from dcpulse.sources.tables import ensure_checkpoint_dir

#: Vectors for each shard centre, vectors that one block of a shard holds, and vectors searched for at a time.
SHARD_ROWS, BLOCK_ROWS, SEARCHED_ROWS = 1000, 4000, 128
#: Numbers that all shard centres together have at most; they are sent to every task.
CENTRE_NUMBERS = 1 << 21
#: Shards that hold each vector at first, and the share of links that must be found.
OVERLAP, LEAST_RECALL = 2, 0.98
#: Vectors that an audit compares with all, and how often that many if fewer than ``AUDITED_LINKED`` of them have links.
AUDITED, AUDITED_AGAIN, AUDITED_LINKED = 200, 16, 30
#: Made-up pairs that must meet in a shard before any search, and the share that must.
TRIED_PAIRS, LEAST_MET = 4000, 0.99
#: Cosines closer than this count as equal where a search looks for nearer nodes.
_TIE = 1e-12


def distinct_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their vector, and one node for each different vector that can be compared.

    Nodes have ``space`` (label and number of components: only vectors of one
    space are compared), ``unit`` (the vector at length 1, in double precision),
    ``first`` (smallest identifier) and ``copies``. Rows have no key if label or
    vector is null, or if the vector is empty, zero or holds a null or non-finite
    component.
    """
    values = F.col(embedding).cast("array<double>")
    largest = F.array_max(F.transform(values, F.abs))
    usable = F.col(label).isNotNull() & (largest > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.when(usable, F.transform(values, lambda x: x / largest)).alias("unit"))
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.select("vec_id", F.concat_ws(":", "label", F.size("unit")).alias("space"), F.transform("unit", lambda x: x / length).alias("unit"))
    key = F.when(F.col("unit").isNotNull(), F.struct(F.xxhash64("space", "unit"), F.xxhash64(F.lit(1), "space", "unit")))
    rows = rows.withColumn("key", key).checkpoint()
    nodes = rows.where("key is not null").groupBy("key").agg(
        F.first("space").alias("space"), F.first("unit").alias("unit"), F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    return rows.select("vec_id", "key"), nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()


def shard_centres(nodes: DataFrame, least: float, seed: int = 5) -> dict[str, np.ndarray]:
    """Centres of shards by space: nodes drawn by hash, without those so near to another that links would cross between them."""
    total, numbers = nodes.agg(F.count("*"), F.max(F.size("unit"))).first()
    rate = min(1 / SHARD_ROWS, CENTRE_NUMBERS / max(1, total * (numbers or 1)))
    chance = F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11) / float(1 << 53)
    drawn = nodes.where(chance < rate).select("space", "unit").toPandas()
    apart, centres = np.cos(3 * np.arccos(least)), {}
    for space, units in drawn.groupby("space")["unit"]:
        kept = []
        for unit in map(np.asarray, units):
            if all(unit @ other < apart for other in kept):
                kept.append(unit)
        centres[space] = np.stack(kept)
    return centres


def _nearest_shards(space: pd.Series, unit: pd.Series, centres: dict[str, np.ndarray], overlap: int, least: float) -> pd.Series:
    """The ``overlap`` nearest centres of each vector's space, or 0 where it has none.

    A centre much further away than the nearest one can't be the nearest of a
    linked vector, but for rare cases, so the nearest stands in its place.
    """
    reach = 2 * overlap * np.sqrt(2 - 2 * least)
    found = pd.Series([[0] * overlap] * len(space), index=space.index, dtype=object)
    for name, rows in unit.groupby(space):
        if name in centres:
            units = np.stack(rows.to_list())
            cosine = units @ centres[name].T
            first = np.argsort(-cosine, axis=1)[:, np.minimum(np.arange(overlap), cosine.shape[1] - 1)]
            near = np.take_along_axis(cosine, first, 1)
            first = np.where(near >= near[:, :1] - reach / np.sqrt(units.shape[1]), first, first[:, :1])
            found[rows.index] = pd.Series(list(first), index=rows.index)
    return found


def share_met(nodes: DataFrame, centres: dict[str, np.ndarray], overlap: int, least: float, seed: int = 7) -> float:
    """Share of pairs with the least cosine that have a shard in common.

    About ``TRIED_PAIRS`` nodes are each paired with a vector that far away in a random
    direction, so that this is known even where links are rare.
    """
    drawn = F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11) / float(1 << 53) < TRIED_PAIRS / max(1, nodes.count())
    sample, rng = nodes.where(drawn).select("space", "unit").toPandas(), np.random.default_rng(seed)

    def step(unit: list[float]) -> np.ndarray:
        unit, away = np.asarray(unit), rng.normal(size=len(unit))
        away -= away @ unit * unit
        return least * unit + np.sqrt(1 - least**2) * away / np.linalg.norm(away) if len(unit) > 1 else unit

    own, other = (_nearest_shards(sample["space"], units, centres, overlap, least) for units in (sample["unit"], sample["unit"].map(step)))
    return float(np.mean([bool(set(a) & set(b)) for a, b in zip(own, other)])) if len(sample) else 1.0


def assign_shards(nodes: DataFrame, centres: dict[str, np.ndarray], overlap: int, least: float) -> DataFrame:
    """Add ``shards``: the nearest centres of each node."""
    held = nodes.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def nearest(space: pd.Series, unit: pd.Series) -> pd.Series:
        return _nearest_shards(space, unit, held.value, overlap, least)

    return nodes.withColumn("shards", nearest("space", "unit"))


def pruned_neighbours(units: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector, such that a walk to ever nearer neighbours reaches any vector from any other.

    The nearest vector becomes a neighbour and takes out all that are nearer to
    it than to the vector itself, then the nearest of the rest, until none is left.
    """
    cosine = units.astype("float32") @ units.astype("float32").T
    open_, rows = cosine.copy(), np.arange(len(units))
    np.fill_diagonal(open_, -np.inf)
    found = []
    while True:
        nearest = open_.argmax(1)
        left = open_[np.arange(len(rows)), nearest] > -np.inf
        found.append(np.stack([rows[left], nearest[left]]))
        if not left.any():
            break
        if left.mean() < 0.8:
            rows, nearest, open_ = rows[left], nearest[left], open_[left]
        open_[cosine[nearest] > open_] = -np.inf
        open_[np.arange(len(rows)), nearest] = -np.inf
    row, neighbour = np.concatenate(found, 1)
    order = np.argsort(row, kind="stable")
    return np.split(neighbour[order], np.cumsum(np.bincount(row, minlength=len(units)))[:-1])


@dataclass
class Graph:
    """Vectors with the places of their neighbours in one flat list, and the nodes where searches start."""

    units: np.ndarray
    starts: np.ndarray
    neighbours: np.ndarray
    medoids: np.ndarray

    def _cosine(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.concatenate([np.einsum("ij,ij->i", self.units[a[i: i + 16384]], self.units[b[i: i + 16384]]) for i in range(0, len(a), 16384)] or [np.zeros(0)])

    def within(self, searched: np.ndarray, least: float, slack: float = _TIE) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched node and another node that have at least this cosine.

        Each search starts at the medoids and follows every neighbour that is
        nearer than all before, or further away by ``slack`` at most. Around the searched node it widens to all
        neighbours within twice the range, since a way between two nodes in range
        doesn't leave that.
        """
        size, wide = len(self.units), np.cos(2 * np.arccos(least))
        seen = np.zeros(len(searched) * size, bool)
        best = np.full(len(searched), -np.inf)
        pairs = []
        place = (np.arange(len(searched))[:, None] * size + self.medoids[None]).ravel()
        while len(place):
            seen[place] = True
            query, node = place // size, place % size
            cosine = self._cosine(searched[query], node)
            hit = (cosine >= least) & (searched[query] != node)
            pairs.append((searched[query[hit]], node[hit]))
            go = cosine >= np.minimum(best[query] - slack, wide)
            np.maximum.at(best, query, cosine)
            query, node = query[go], node[go]
            counts = self.starts[node + 1] - self.starts[node]
            at = np.repeat(self.starts[node] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            place = np.repeat(query, counts) * size + self.neighbours[at]
            place = np.unique(place[~seen[place]])
        return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """One row per node and shard, with the shard's number of blocks and the node's block in it."""
    spread = nodes.select("*", F.explode(F.array_distinct("shards")).alias("shard"))
    sizes = spread.groupBy("space", "shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    return spread.join(sizes, ["space", "shard"]).withColumn("block", F.pmod(F.hash("node"), "blocks"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Neighbours of every node: built block by block in each shard, then united over the shards that hold the node."""
    def build(block: pd.DataFrame) -> pd.DataFrame:
        node = block["node"].to_numpy()
        return pd.DataFrame({"node": node, "neighbours": [node[x] for x in pruned_neighbours(np.stack(block["unit"].to_list()))]})

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _in_blocks(nodes).select("space", "shard", "block", "node", "unit").repartition(parts, "space", "shard", "block")
    built = blocks.groupBy("space", "shard", "block").applyInPandas(build, "node long, neighbours array<long>")
    return built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def _search(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the nodes of one or two blocks: how many each has, and a node that stands for its group here.

    Nodes that share several shards meet in each; only the first one counts.
    """
    rows = rows.sort_values("node", ignore_index=True)
    node, shard, units = rows["node"].to_numpy(), rows["shard"][0], np.stack(rows["unit"].to_list())
    counts = rows["neighbours"].map(len).to_numpy()
    other = np.concatenate(rows["neighbours"].to_list() or [np.zeros(0)]).astype("int64")
    place = np.minimum(np.searchsorted(node, other), len(node) - 1)
    here = node[place] == other
    starts = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(np.arange(len(node)), counts)[here], minlength=len(node)))])
    block, blocks = rows["block"].to_numpy(), np.unique(rows["block"])
    medoids = [own[(units[own] @ units[own].sum(0)).argmax()] for own in (np.flatnonzero(block == b) for b in blocks)]
    graph = Graph(units, starts, place[here], np.array(medoids))
    shards = np.stack([np.asarray(x) for x in rows["shards"]])
    across, copies = rows["low"][0] != rows["high"][0], rows["copies"].to_numpy()
    # A searched node has no neighbours in the other block, so the way to those near it may lead away at times.
    slack = np.sqrt((2 - 2 * least) / units.shape[1]) * 1.5 if across else _TIE
    links, ends = np.zeros(len(node), "int64"), []
    for at in range(0, len(node), SEARCHED_ROWS):
        a, b = graph.within(np.arange(at, min(at + SEARCHED_ROWS, len(node))), least, slack)
        if across:
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        shared = (shards[a][:, :, None] == shards[b][:, None, :]).any(2)
        first = np.where(shared, shards[a], np.iinfo("int32").max).min(1) == shard
        a, b = a[first], b[first]
        np.add.at(links, a, copies[b])
        ends.append(spanning_links(a, b))
    a, b = spanning_links(*map(np.concatenate, zip(*ends)))
    to = np.arange(len(node))
    to[a] = b
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked], "other": node[to[linked]]})


def find_links(nodes: DataFrame, least: float) -> DataFrame:
    """``node``, ``links`` (rows linked to it) and ``other`` (a node of its group), for nodes with ``shards``.

    Where a shard has several blocks, every two of them are searched together, so
    a task holds two blocks at most, however many vectors lie close to each other.
    """
    blocks = _in_blocks(nodes.join(neighbour_graph(nodes), "node"))
    met = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    met = met.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with", "blocks", "first")
    key = ["space", "shard", "low", "high"]
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(parts, *key).groupBy(*key).applyInPandas(lambda rows: _search(rows, least), "node long, links long, other long")


def audited_recall(nodes: DataFrame, links: DataFrame, least: float, audited: int = AUDITED, seed: int = 3) -> tuple[float, int]:
    """Share of its links that was found for a node, on average over the linked ones of about ``audited`` nodes compared with all.

    Also tells how many of these nodes have links; without any, the share is 1.
    """
    total = nodes.count()
    drawn = F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11) / float(1 << 53) < audited / max(1, total)
    sample = nodes.where(drawn).select("space", "node", "unit").toPandas()
    known = {space: (rows["node"].to_numpy(), np.stack(rows["unit"].to_list())) for space, rows in sample.groupby("space")}
    held = nodes.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                if space in held.value:
                    node, units = held.value[space]
                    near = (np.stack(rows["unit"].to_list()) @ units.T >= least) & (rows["node"].to_numpy()[:, None] != node)
                    yield pd.DataFrame({"node": node, "there": rows["copies"].to_numpy() @ near})

    there = nodes.select("space", "node", "unit", "copies").mapInPandas(compare, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    found = links.groupBy("node").agg(F.sum("links").alias("found"))
    shares = there.where("there > 0").join(found, "node", "left").select((F.coalesce("found", F.lit(0)) / F.col("there")).alias("share"))
    return tuple(shares.agg(F.coalesce(F.avg("share"), F.lit(1.0)), F.count("*")).first())


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """Links of every vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per row.

    Vectors of one label link if their cosine, in double precision, is at least
    ``least``. ``component_id`` is the smallest identifier reachable over links,
    and a row is kept if that is its own. Vectors that can't be compared (see
    ``distinct_vectors``) have no links. Equal vectors are searched for once,
    however many there are.

    Every pair reported was compared exactly. Shards overlap so far that made-up
    pairs with the least cosine nearly all meet (``LEAST_MET``). Whether pairs were
    missed is then audited against brute force, with more vectors if few have
    links; below ``LEAST_RECALL`` the shards overlap more and the search is repeated.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows, nodes = distinct_vectors(vectors, vec_id, embedding, label)
    centres = shard_centres(nodes, least)
    overlap, most = OVERLAP, max(map(len, centres.values()), default=1)
    while overlap < most and share_met(nodes, centres, overlap, least) < LEAST_MET:
        overlap *= 2
    while True:
        links = find_links(assign_shards(nodes, centres, overlap, least).checkpoint(), least).checkpoint()
        if overlap >= most:
            break
        recall, linked = audited_recall(nodes, links, least)
        if linked < AUDITED_LINKED:
            recall, linked = audited_recall(nodes, links, least, AUDITED * AUDITED_AGAIN)
        if recall >= LEAST_RECALL:
            break
        overlap *= 2
    groups = connected_components(links, "node", "other").withColumnRenamed("member", "node")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("key", "node", "first", "copies").join(counts, "node", "left").join(groups, "node", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"))
    found = rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))).withColumnRenamed("vec_id", vec_id)
