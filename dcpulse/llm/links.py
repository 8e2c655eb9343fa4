"""Connected components of a distributed set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links ``a[i]``-``b[i]`` connect, each to its group's smallest member.

    Works on the links one task holds, so that what it passes on grows with
    its members and not with their pairs.
    """
    members, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    label = np.arange(len(members))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(members))
    return members[other], members[label[other]]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked member with the smallest member it can reach: ``member, component``.

    ``links`` holds one row per link; direction, repeats and links of a member
    to itself do not matter, and a member without links has no row in the
    result. Each round points every member at the smallest neighbour of its
    neighbours (alternately over larger and smaller ones), which ends in one
    star per component after a few rounds, however long the chains are.
    The minimum per member is taken by a combining aggregate and joined back,
    so a member with very many links is never held by one task. Rounds are cut
    by ``checkpoint()``, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u > v").distinct().checkpoint()
    )
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.where("u > v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u")
        pairs = (
            smaller.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v")))
            .where("u > v").distinct().checkpoint()
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = pairs.select(F.col("u").alias("member"), F.col("v").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("member"), "component").distinct())
