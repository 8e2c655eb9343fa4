"""Hash-tree manifests: a root that commits to every record, and a witness that proves each one.

The records of a group form a tree: every ``FANOUT`` neighbours become the digest
of their digests, level by level, until one is left. The groups' digests form a
tree of their own in the same way, whose root stands for the whole dataset.

A *witness* holds what a record's digest has to be joined with to reach the root:
for each level, the digests of its run with ``*`` in the record's place, levels
separated by ``/``. :func:`folded` recomputes the root from it.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir

#: Neighbours that share a parent.
FANOUT = 3
#: Levels that one task builds: a block has at most ``FANOUT ** BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 6


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record, in hexadecimal: each value as its length in bytes, a colon and the value; null as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a record's digest leads to along a witness."""
    levels = F.filter(F.split(witness, "/"), lambda level: level != "")
    return F.aggregate(levels, digest, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in one text, level by level from the record up."""
    return F.translate(witness, "*/", "")


class Witnesses:
    """A tree that grows by appending nodes and keeps every node's witness up to date.

    ``open`` holds, for each level, the subtrees that still wait for siblings, each
    with the nodes under it. When a run is complete its members' siblings are known:
    they extend the witnesses of all nodes below, and the run's digest is appended
    to the level above.
    """

    def __init__(self) -> None:
        self.found: list[list[str]] = []
        self.open: list[list[tuple[str, int, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.found.append([])
        self._place(0, digest, len(self.found) - 1, len(self.found))

    def _place(self, level: int, digest: str, first: int, end: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first, end))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            known = "".join([*digests[:place], "*", *digests[place + 1:]])
            for witness in self.found[first:end]:
                witness.append(known)
        self._place(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def close(self, levels: int | None = None) -> tuple[str, list[str]]:
        """Complete what is open, up to a height or until one node is left; returns its digest and all witnesses."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if level < len(self.open) and self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0], ["/".join(witness) for witness in self.found]


def _blocks(nodes: DataFrame, levels: int, carried: bool) -> DataFrame:
    """Build the lowest levels of all trees, one task for each block of neighbours.

    ``nodes`` has ``_tree``, ``_at`` (place in the tree), ``_of`` (the tree's nodes) and
    ``_node``. Returns them with ``_witness`` inside the block or, if not ``carried``, one
    node per block for the level above.
    """
    width = FANOUT ** levels
    blocks = nodes.withColumn("_block", F.floor(F.col("_at") / width))
    upper = blocks.select("_tree", F.col("_block").alias("_at"), F.ceil(F.col("_of") / width).alias("_of"), "_node").schema

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        tree = Witnesses()
        for digest in rows["_node"].to_pylist():
            tree.append(digest)
        root, witnesses = tree.close(levels if rows["_of"][0].as_py() > width else None)
        if carried:
            return rows.append_column("_witness", pa.array(witnesses, pa.string()))
        first = rows.slice(0, 1)
        of = -(-first["_of"][0].as_py() // width)
        return pa.table({"_tree": first["_tree"], "_at": first["_block"], "_of": pa.array([of], pa.int64()), "_node": pa.array([root], pa.string())})

    schema = blocks.withColumn("_witness", F.lit("")).schema if carried else upper
    return blocks.groupBy("_tree", "_block").applyInArrow(build, schema)


def _trees(nodes: DataFrame, largest: int, levels: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add each node's ``_witness`` and what ``crown`` gives its tree.

    The digests of blocks are appended to a tree of blocks in turn, until one node stands
    for each tree. ``crown`` adds ``_witness``, how that node goes on from there, and any
    other columns to these; so they are joined once per tree and handed down by blocks.
    """
    below = _blocks(nodes, levels, carried=True)
    above = _blocks(nodes.select("_tree", "_at", "_of", "_node"), levels, carried=False)
    above = _trees(above, -(-largest // FANOUT ** levels), levels, crown) if largest > FANOUT ** levels else crown(above)
    above = above.drop("_of", "_node").withColumnsRenamed({"_tree": "_t", "_at": "_b", "_witness": "_rest"})
    joined = below.join(above, (F.col("_tree") == F.col("_t")) & (F.col("_block") == F.col("_b")))
    path = F.concat_ws("/", *[F.when(F.col(w) != "", F.col(w)) for w in ("_witness", "_rest")])
    return joined.withColumn("_witness", path).drop("_t", "_b", "_rest", "_block")


def _roots(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """The root of each tree, as its ``_node``."""
    nodes = _blocks(nodes, levels, carried=False)
    return _roots(nodes, -(-largest // FANOUT ** levels), levels) if largest > FANOUT ** levels else nodes


def _numbered(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number the nodes of each tree from 0 in the given order; returns them and the size of the largest tree.

    All nodes are put in order by ranges, whatever tree they are in, so a large tree lies
    on many partitions; only the counts of each tree's partitions are added up.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ranged = nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    ranged = ranged.withColumn("_seen", F.monotonically_increasing_id()).checkpoint()
    placed = ranged.withColumn("_part", F.shiftright("_seen", 33))
    parts = placed.groupBy("_tree", "_part").agg(F.count("*").alias("_rows"), F.min("_seen").alias("_first"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("_of")).checkpoint()
    largest = parts.agg(F.max("_of")).first()[0] or 0
    return placed.join(parts, ["_tree", "_part"]).withColumn("_at", F.col("_seen") + F.col("_shift")).drop("_part", "_seen", "_shift"), largest


def with_witnesses(
    records: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "digest", levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Add ``witness``, ``subroot`` (of the record's group) and ``root`` (of all records) to every record.

    Records of a group stand in ascending ``order``, nulls first and ties by digest, so
    the result doesn't depend on how rows arrive. Groups stand by the bytes of their
    name, null first, and a group of one record has that record's digest as its
    subroot. Repeated rows each have a place and a witness of their own. Without
    records there is nothing to prove and no row. ``digest`` must not be null; other
    columns are carried along, but for those named like the three new ones.

    A tree is cut into aligned blocks of ``FANOUT ** levels`` nodes that tasks build
    independently; the blocks' digests are appended to further blocks, and their
    witnesses extend those below. So no task holds more than a block, however
    large a group is.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = records.select(name.alias("_tree"), F.col(order).alias("_order"), F.col(digest).alias("_node"), F.struct("*").alias("_record"))
    nodes, largest = _numbered(rows, "_order", "_node")
    groups = _roots(nodes.select("_tree", "_at", "_of", "_node"), largest, levels)
    top, count = _numbered(groups.select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_node"), "_group")
    top = _trees(top, count, levels, lambda root: root.select("*", F.lit("").alias("_witness"), F.col("_node").alias("_root")))
    top = top.select("_group", "_witness", F.col("_node").alias("_subroot"), "_root")
    proved = _trees(nodes, largest, levels, lambda subroot: subroot.join(top, F.col("_tree") == F.col("_group")).drop("_group"))
    kept = [F.col(f"_record.`{c}`") for c in records.columns if c.lower() not in ("witness", "subroot", "root")]
    return proved.select(*kept, F.col("_witness").alias("witness"), F.col("_subroot").alias("subroot"), F.col("_root").alias("root"))
