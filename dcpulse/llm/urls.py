"""Judging web addresses by rules and by an exact, compact list of unwanted hosts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir

#: Bits for each key in a filter, hashes that set them, and bits in one bitmap of Spark's bitmap functions.
BITS_PER_KEY, HASHES, BITMAP_BITS = 8, 5, 32768
#: Listed keys that one cascade encodes, which bounds what is sent to every task to about this many bytes.
KEYS_PER_CASCADE = 500_000

#: Words in the names of hosts that sell or advertise and have no text worth reading.
UNWANTED_WORDS = ("ad", "ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")

ALLOW, BLOCK = "allow", "block"
#: Verdict, host and start of the path.
RULES = (
    (ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of an address; both are empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})


def hosts_named(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Distinct hosts that have one of the words in their name, between dots and hyphens."""
    return pages.where(F.arrays_overlap(F.split("host", "[-.]"), F.array(*map(F.lit, words)))).select("host").distinct()


def _bits(key: str, level: int, size: int) -> list[Column]:
    """Bits of a filter that a key sets. The level goes first into the hash, so keys that collide in one differ in the next."""
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), F.col(key)), F.lit(size)) for i in range(HASHES)]


def _passes(key: str, level: int, bitmap: bytes) -> Column:
    """Whether all bits of a key are set."""
    held = F.lit(bytearray(bitmap))
    byte = lambda bit: F.conv(F.hex(F.substring(held, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return reduce(lambda a, b: a & b, (F.getbit(byte(bit), (bit % 8).cast("int")) == 1 for bit in _bits(key, level, len(bitmap) * 8)))


def _cascade(keys: DataFrame) -> Iterator[bytes]:
    """Bloom filters that together tell listed from other ``key`` without error, for rows with ``key`` and ``listed``.

    The first filter encodes the listed keys, the second those others that pass
    it by mistake, the third the listed ones that pass the second, and so on until
    no mistake is left.
    """
    level = 0
    while count := keys.where(F.col("listed") == (level % 2 == 0)).count():
        bitmaps = -(-count * BITS_PER_KEY // BITMAP_BITS)
        own = keys.where(F.col("listed") == (level % 2 == 0))
        bits = own.select(F.explode(F.array(*_bits("key", level, bitmaps * BITMAP_BITS))).alias("bit"))
        parts = dict(
            bits.groupBy(F.floor(F.col("bit") / BITMAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS)).collect()
        )
        bitmap = b"".join(bytes(parts.get(i, bytes(BITMAP_BITS // 8))) for i in range(bitmaps))
        yield bitmap
        keys = keys.where(_passes("key", level, bitmap))
        level += 1


def _is_listed(key: str, bitmaps: list[bytes]) -> Column:
    """A key belongs to the class of the last filter that it passes without a break."""
    answer = F.lit(len(bitmaps) % 2 == 1)
    for level in reversed(range(len(bitmaps))):
        answer = F.when(_passes(key, level, bitmaps[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def with_membership(rows: DataFrame, listed: DataFrame, key: str = "host") -> DataFrame:
    """Add ``listed``: whether a row's key is among those of ``listed``, exactly and without joining the two.

    All keys of the rows are known beforehand, so a cascade of Bloom filters can
    be built that errs on none of them. It goes to the tasks as a constant of
    bounded size; longer lists are cut by hash into several cascades, and each
    judges the rows of its own part. A null key is not listed; repeated keys count
    once, and an empty list lists nothing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    every = rows.select(F.col(key).alias("key"), F.lit(False).alias("listed")).unionByName(
        listed.select(F.col(key).alias("key"), F.lit(True).alias("listed"))
    ).where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")).checkpoint()
    parts = max(1, -(-every.where("listed").count() // KEYS_PER_CASCADE))
    part_of = lambda name: F.pmod(F.coalesce(F.hash(name), F.lit(0)), F.lit(parts))
    judged = []
    for part in range(parts):
        cascade = list(_cascade(every.where(part_of("key") == part)))
        judged.append(rows.where(part_of(key) == part).withColumn("listed", F.coalesce(_is_listed(key, cascade), F.lit(False))))
    return reduce(DataFrame.unionByName, judged)


def with_rule(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``; null if none does.

    A rule fits its host and all hosts below it, if the path starts as the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for action, host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, host + start).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def judge(pages: DataFrame, unwanted: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``verdict`` to pages with ``host`` and ``path``: the longest rule decides, else the list of hosts."""
    judged = with_rule(with_membership(pages, unwanted), rules)
    by_list = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("rule_verdict", by_list)).drop("rule_verdict")
