"""Mixing sources of text in target proportions, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir

#: Documents in a shard on average.
SHARD_ROWS = 5000
#: Words in a block, the unit that sources are apportioned in, whatever the size of the corpus.
BLOCK_WORDS = 32


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], epochs: float, most_repeats: int) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per ``source_key`` with its ``source_size``.

    Sources in order of their key weigh ``weights``, repeated, and share
    ``epochs`` times all words. A source's target stops at ``most_repeats``
    times its size and what it leaves is shared by the others by weight: all
    targets below their stop are the same multiple of their weight. Taken in
    order of stop by weight, that multiple is what the first source that
    doesn't reach its stop would get.
    """
    place = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    stop = F.col("source_size") * most_repeats
    sources = sizes.select("*", F.array(*map(F.lit, weights))[place].cast("double").alias("weight"), stop.alias("stop"))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "source_key")
    stopped = F.coalesce(F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(Window.partitionBy()) * epochs - stopped
    multiple = left / F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.select("*", multiple.alias("multiple"))
    free = F.when(F.col("multiple") * F.col("weight") < F.col("stop"), F.struct(F.col("stop") / F.col("weight"), "source_key", "multiple"))
    level = F.min(free).over(Window.partitionBy())["multiple"]
    return sources.select(
        "source_key", "source_size", F.least(F.col("stop").cast("double"), F.coalesce(level * F.col("weight"), F.col("stop"))).alias("target")
    )


def block_quotas(votes: DataFrame) -> DataFrame:
    """Whole blocks for each ``source_key``, by Sainte-Laguë over ``votes`` (blocks wanted, with fractions).

    There are as many blocks as all votes together, rounded. They go to the highest
    quotients votes / (2k + 1), k being the blocks a source already has. A
    divisor slightly too large gives nearly all of them at once, one slightly
    too small tells which further blocks can be meant (two per source on average
    at most), and only those are ranked.
    """
    every = Window.partitionBy()
    counted = votes.select("*", F.sum("votes").over(every).alias("all"), F.count("*").over(every).alias("sources"))
    counted = counted.withColumn("blocks", F.round("all"))
    few = F.col("blocks") - F.col("sources") / 2
    sure = F.when(few > 0, F.floor(F.col("votes") * few / F.col("all") + 0.5 - 1e-9)).otherwise(0)
    possible = F.floor(F.col("votes") * (F.col("blocks") + F.col("sources") / 2) / F.col("all") + 0.5 + 1e-9)
    counted = counted.select("*", F.greatest(sure, F.lit(0)).cast("long").alias("sure"), possible.cast("long").alias("possible"))
    counted = counted.select("*", (F.col("blocks") - F.sum("sure").over(every)).alias("open"))
    more = counted.where("possible > sure").select("*", F.explode(F.sequence("sure", F.col("possible") - 1)).alias("k"))
    rank = F.row_number().over(every.orderBy(F.desc(F.col("votes") / (2 * F.col("k") + 1)), "source_key"))
    won = more.select("source_key", "open", rank.alias("rank")).where("rank <= open")
    return (
        counted.select("source_key", F.col("sure").alias("quota"))
        .unionByName(won.select("source_key", F.lit(1).cast("long").alias("quota")))
        .groupBy("source_key").agg(F.sum("quota").alias("quota"))
    )


def shard_quotas(held: DataFrame, quotas: DataFrame) -> DataFrame:
    """Split each source's ``quota`` over the shards that hold its text, in whole blocks.

    ``held`` has the words a source has in each shard, ``quotas`` one row per
    source with its ``source_size`` and ``quota``. A source's text, shard after
    shard, is cut into blocks of ``BLOCK_WORDS`` words; a block belongs to the shard in which
    it starts. Every shard gives its share of the quota, rounded, and what
    rounding leaves is carried over to the next one, so a source's shards add up to
    its quota. Added are ``before`` (words in earlier shards), ``first`` (the
    shard's first block), ``blocks``, ``shard_quota``, and ``carried``: how often the
    block that reaches in from an earlier shard is taken.
    """
    source = Window.partitionBy("source_key").orderBy("shard")
    earlier = source.rowsBetween(Window.unboundedPreceding, -1)
    first, end = F.ceil(F.col("before") / BLOCK_WORDS), F.ceil((F.col("before") + F.col("held")) / BLOCK_WORDS)
    share = F.col("quota") / F.ceil(F.col("source_size") / BLOCK_WORDS)
    given = lambda blocks: F.coalesce(F.floor(share * blocks + 0.5), F.lit(0))
    placed = held.select("*", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")).join(quotas, "source_key")
    split = placed.select("*", first.alias("first"), (end - first).alias("blocks"), (given(end) - given(first)).alias("shard_quota"))
    last_taken = F.when(F.col("blocks") > 0, F.floor(F.col("shard_quota") / F.col("blocks")))
    return split.select("*", F.coalesce(F.last(last_taken, ignorenulls=True).over(earlier), F.lit(0)).alias("carried"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: float = 1.5, most_repeats: int = 2,
    seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Add how much of each document a mix of sources takes: ``size``, ``source_size``, ``target``, ``taken``.

    Sizes count words. Targets are those of ``source_targets``; sources go by
    code point, null last, and null is a source of its own. The mix consists of
    blocks of ``BLOCK_WORDS`` words, apportioned to the sources by the highest
    quotients, and each source's blocks are split over shards into which documents are
    dealt by a seeded hash. A shard's documents of a source lie in seeded
    order, and its quota is filled with blocks from the start, again and again if the
    quota exceeds them. So a source meets its target to about a block, however thinly
    it is spread, most documents are taken whole or not at all, and the same
    ones on every run. No document is taken more than
    ``most_repeats`` times; one without words has size and ``taken`` 0. Columns
    of these names are replaced; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    new = ("size", "source_size", "target", "taken")
    kept = [c for c in docs.columns if c.lower() not in new]
    shards = max(1, -(-docs.count() // SHARD_ROWS))
    dealt = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_record"), word_count(text).alias("size"),
        F.concat(F.when(F.col(source).isNull(), "1").otherwise("0"), F.coalesce(source, F.lit(""))).alias("source_key"),
        F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
    )
    held = dealt.groupBy("source_key", "shard").agg(F.sum("size").alias("held")).checkpoint()
    targets = source_targets(held.groupBy("source_key").agg(F.sum("held").alias("source_size")), weights, epochs, most_repeats)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    votes = targets.where("source_size > 0").select("source_key", (F.col("target") / F.col("source_size") * blocks).alias("votes"))
    quotas = targets.join(block_quotas(votes), "source_key", "left").withColumn("quota", F.least(F.coalesce("quota", F.lit(0)), blocks * most_repeats))
    plan = shard_quotas(held, quotas).drop("held", "quota")
    order = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(f"_record.{doc_id}", F.lit(seed + 1)), f"_record.{doc_id}", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = F.when(F.col("blocks") > 0, F.floor(F.col("shard_quota") / F.col("blocks"))).otherwise(0)
    # Words of the document before a block of the source: those before the shard's first one belong to an earlier shard's.
    words_before = lambda block: F.greatest(F.lit(0), F.least("size", block * BLOCK_WORDS - F.col("before") - F.col("start")))
    reaching_in = words_before(F.col("first"))
    once_more = words_before(F.col("first") + F.col("shard_quota") - passes * F.col("blocks")) - reaching_in
    taken = F.col("carried") * reaching_in + passes * (F.col("size") - reaching_in) + once_more
    return dealt.select("*", start.alias("start")).join(plan, ["source_key", "shard"]).select(
        *[F.col(f"_record.`{c}`") for c in kept], "size", "source_size", "target", taken.cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it (to the nearest whole), with their own columns."""
    named = docs.select(F.struct("*").alias("record"), F.col(doc_id).alias("id"), F.col(text).alias("words"), F.col(source).alias("from"))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    mixed = mix(named, doc_id="id", text="words", source="from", **options)
    return mixed.select("record", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("record.*")
