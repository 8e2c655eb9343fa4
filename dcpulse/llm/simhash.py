"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dcpulse.llm.links import connected_components, spanning_links
from dcpulse.sources.tables import ensure_checkpoint_dir

HASH_SEED = 42
#: Variants that one task compares at a time.
TASK_VARIANTS = 3_000_000
_LANES = np.uint64(0x0101010101010101)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the text's shingles.

    Words are what ASCII white space separates, A-Z in lower case; shingles are
    runs of ``shingle_words`` words joined by single spaces, repeats included. A
    text of fewer words is one shingle. Null and wordless texts give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "uint64")
    set_in = np.empty((8, 8), "int64")
    blocks = np.arange(0, len(hashes), 255)  # a lane of 8 bits counts to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        set_in[:, bit] = lanes.astype("<u8").view("uint8").reshape(-1, 8).sum(0)
    return int.from_bytes(np.packbits(set_in.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its identifier and ``bits``, the fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], "uint64").view("int64"))

    return docs.select(doc_id, bits(F.col(text).cast("binary")).alias("bits"))


def ball_masks(distance: int) -> tuple[np.ndarray, int]:
    """Bit flips that lead two fingerprints at most ``distance`` apart to a common middle, and how many are near.

    Both sides flip up to half the distance (rounded down): the near flips,
    which come first. If the distance is odd, two fingerprints exactly that far
    apart differ in parity, so only odd ones need to go one flip further. At
    distance 3, two of three differing bits lie in the same half of the
    fingerprint, so flipping pairs within a half is enough.
    """
    flips = [c for n in range(distance // 2 + 1) for c in combinations(range(64), n)]
    near = len(flips)
    if distance % 2:
        further = combinations(range(64), distance // 2 + 1)
        flips += [c for c in further if distance != 3 or c[0] // 32 == c[1] // 32]
    return np.array([sum(1 << b for b in c) for c in flips], "uint64"), near


def _emit(batches: Iterator[pa.RecordBatch], masks: np.ndarray, near: int, parts: int) -> Iterator[pa.RecordBatch]:
    """All variants of the fingerprints, packed by the part of the key space that compares them."""
    for batch in batches:
        every = batch.column(0).to_numpy(zero_copy_only=False).view("uint64")
        for at in range(0, len(every), 2048):
            prints = every[at: at + 2048]
            odd = prints[np.bitwise_count(prints) % 2 == 1]
            close = prints[:, None] ^ masks[None, :near]
            far = odd[:, None] ^ masks[None, near:]
            variant = np.concatenate([close.ravel(), far.ravel()])
            flip = np.concatenate([
                np.tile(np.arange(near, dtype="uint16"), len(prints)), np.tile(np.arange(near, len(masks), dtype="uint16"), len(odd))
            ])
            part = (((variant * _MIX) >> np.uint64(40)) % np.uint64(parts)).astype("uint16" if parts <= 65536 else "uint32")
            order = np.argsort(part, kind="stable")
            variant, flip = variant[order], flip[order]
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays([
                pa.array(full.astype("int32")),
                pa.array([variant[ends[p]: ends[p + 1]].tobytes() for p in full], pa.binary()),
                pa.array([flip[ends[p]: ends[p + 1]].tobytes() for p in full], pa.binary()),
            ], ["part", "variants", "flips"])


def _collide(batches: Iterator[pa.RecordBatch], masks: np.ndarray, near: int, distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints that share a variant in this part, as few as connect the same groups.

    A variant has at most as many fingerprints as there are flips, whatever the
    data. Those near it are within ``distance`` of each other and of those
    further away, so linking all to one near fingerprint loses no group.
    """
    variants, flips = [], []
    for batch in batches:
        variants += [np.frombuffer(v.as_buffer(), "uint64") for v in batch.column("variants")]
        flips += [np.frombuffer(v.as_buffer(), "uint16") for v in batch.column("flips")]
    if not variants:
        return
    variant, flip = np.concatenate(variants), np.concatenate(flips)
    del variants, flips
    order = np.argsort(variant)
    variant, flip = variant[order], flip[order]
    same = variant[1:] == variant[:-1]
    shared = np.append(same, False) | np.append(False, same)
    variant, flip = variant[shared], flip[shared]
    prints = variant ^ masks[flip]
    is_near = flip < near
    starts = np.flatnonzero(np.append(True, variant[1:] != variant[:-1])) if len(variant) else np.array([], int)
    if not len(starts):
        return
    first = np.minimum.reduceat(np.where(is_near, np.arange(len(variant)), len(variant)), starts)
    hub = np.repeat(first, np.diff(np.append(starts, len(variant))))
    meets = hub < len(variant)
    a, b = prints[meets], prints[hub[meets]]
    close = (a != b) & (np.bitwise_count(a ^ b) <= distance)
    a, b = spanning_links(a[close].view("int64"), b[close].view("int64"))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one column of distinct fingerprints. Each is sent to all its
    variants within half the distance, and where variants of two meet, they are
    compared. Distances from 0 to 3 are supported: beyond, each fingerprint has
    tens of thousands of variants.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    masks, near = ball_masks(distance)
    parts = max(
        int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(prints.count() * (near + (len(masks) - near) / 2) / TASK_VARIANTS),
    )
    packed = prints.mapInArrow(lambda b: _emit(b, masks, near, parts), "part int, variants binary, flips binary")
    return packed.repartitionById(parts, F.col("part")).mapInArrow(lambda b: _collide(b, masks, near, distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Fingerprint and group of every document: its identifier, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest identifier reachable over links, so a
    document without links has its own. ``fingerprint`` has 16 lower-case hex
    digits. Null and wordless texts have fingerprint 0 and link like any other.
    Equal fingerprints are compared once, however many documents share them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    every = fingerprints(docs, shingle_words, doc_id, text).withColumnRenamed(doc_id, "_id").checkpoint()
    first = every.groupBy("bits").agg(F.min("_id").alias("first")).checkpoint()
    groups = connected_components(near_links(first.select("bits"), distance))
    linked = first.join(groups, first["bits"] == groups["member"], "left").select("bits", "first", "component")
    smallest = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "component", "left").select("bits", F.coalesce("smallest", "first").alias("component_id"))
    return every.join(named, "bits").select(
        F.col("_id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest identifier, with all its columns.

    Identifiers must be unique; rows without one are dropped.
    """
    found = near_duplicates(docs, shingle_words, distance, doc_id, text)
    return docs.join(found.where(F.col("component_id") == F.col(doc_id)).select(doc_id), doc_id, "left_semi")
