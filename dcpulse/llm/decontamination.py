"""Finding and removing benchmark passages with a suffix automaton of the benchmark's words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir

#: Words that one automaton holds at most; a larger benchmark is searched for in several blocks.
BLOCK_WORDS = 2_000_000

#: ASCII letters in lower case and digits stay, other ASCII separates words, bytes from 0x80 stay.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(i).lower()) if i < 0x80 else i for i in range(256))
)


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text: runs of digits, a-z (A-Z lower-cased) and anything beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


class PassageAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A state stands for the passages that end at the same places of the items;
    ``longest`` is the length of its longest passage and ``link`` the state of
    the longest shorter one that ends elsewhere too. Reading a document word by
    word keeps the longest passage of any item that ends at that word.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Of states that hold a passage of a window's length: the items it occurs in.
        self.items: dict[int, set] = {}
        whole: dict[int, list[tuple[int, object]]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.items.setdefault(self._of_window(state), set()).add(item)
            if len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        #: Of each state: the items shorter than a window that are a suffix of its passages.
        self.short: dict[int, list[tuple[int, object]]] = {}
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            if found := whole.get(state, []) + self.short.get(self.link[state], []):
                self.short[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        follow, link, longest = self.next, self.link, self.longest
        if word in follow[last]:
            known = follow[last][word]
            return known if longest[known] == longest[last] + 1 else self._clone(last, word, known)
        new = len(follow)
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while last >= 0 and word not in follow[last]:
            follow[last][word] = new
            last = link[last]
        if last >= 0:
            known = follow[last][word]
            link[new] = known if longest[known] == longest[last] + 1 else self._clone(last, word, known)
        return new

    def _clone(self, at: int, word: bytes, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.longest.append(self.longest[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _of_window(self, state: int) -> int:
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside benchmark windows (start, end exclusive; joined where they touch) and their items."""
        follow, link, longest, window, short = self.next, self.link, self.longest, self.window, self.short
        root = follow[0]
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = length = 0
        for i, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                length = 1 if state else 0
            else:
                after = follow[state].get(word)
                while after is None and state:
                    state = link[state]
                    length = longest[state]
                    after = follow[state].get(word)
                if after is None:
                    length = 0
                    continue
                state, length = after, length + 1
            hit = 0
            if length >= window:
                hit = window
                found |= self.items[self._of_window(state)]
            if short and state in short:
                for n, item in short[state]:
                    if n <= length:
                        hit = max(hit, n)
                        found.add(item)
            if hit:
                start = i + 1 - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items in blocks of at most ``BLOCK_WORDS`` words (or one item), one block at a time on the driver."""
    block, held = [], 0
    for item, body in benchmark.select(item_id, F.col(text).cast("binary")).toLocalIterator():
        words = words_of(bytes(body) if body is not None else None)
        if block and held + len(words) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((item, words))
        held += len(words)
    yield block


def _search(held: Broadcast):
    """Words, spans inside passages and items found, for texts as UTF-8."""
    @F.pandas_udf("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            words = words_of(body)
            spans, items = held.value.search(words)
            rows.append((len(words), [{"start": s, "end": e} for s, e in spans], sorted({str(x) for x in items if x is not None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Words of each document that lie inside a benchmark passage.

    A passage is any ``window`` consecutive words of an item, or the whole of
    a shorter item. Returns one row per document row: its identifier,
    ``n_words``, ``n_hit`` (words inside any occurrence of a passage), ``spans``
    (word positions, end exclusive) and ``items`` (sorted identifiers, as text,
    of the items with occurring passages). A null or wordless text has no
    words and no hits; items without words occur nowhere; items that share an
    identifier count once and one without identifier marks words but is not
    listed.

    A benchmark beyond ``BLOCK_WORDS`` words is searched for block by block, with
    equal results; the documents are then written to the checkpoint folder once.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("body"))
    blocks = _blocks(benchmark, item_id, item_text)
    block, more = next(blocks), next(blocks, None)
    if more is None:
        search = _search(docs.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window)))
        result = texts.select("id", search("body").alias("found")).select("id", "found.*")
    else:
        texts = _numbered(texts)
        result = texts.select("row", "id").join(_search_blocks(texts, chain([block, more], blocks), window), "row")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return result.select(F.col("id").alias(doc_id), "n_words", n_hit.alias("n_hit"), "spans", "items")


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with a number of their own, ``row``, written so that it stays the same."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def _search_blocks(texts: DataFrame, blocks: Iterable[list], window: int) -> DataFrame:
    """``n_words``, ``spans`` and ``items`` of each ``row`` of ``texts``, over all blocks of the benchmark together."""
    parts = []
    for block in blocks:
        search = _search(texts.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window)))
        parts.append(texts.select("row", search("body").alias("found")).select("row", "found.*"))
    found = reduce(DataFrame.unionByName, parts).groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return found.withColumn("spans", _joined("spans"))


def _joined(spans):
    """Sorted spans with those that overlap or touch made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        touches = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"), add)


def digest(found: DataFrame) -> DataFrame:
    """One comparable row per document: counts, a checksum of the items found, and whether anything was found."""
    items = F.array_join("items", ",")
    return found.withColumns({
        "n_items": F.size("items").cast("long"),
        "items_sha256": F.sha2(items.cast("binary"), 256),
        "contaminated": F.col("n_hit") > 0,
    }).drop("spans", "items")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of these spans."""
    plain, position, kept, at = text.translate(_WORD_BYTES), 0, [], 0
    bounds = {x for span in spans for x in span}
    places = {}
    for i, word in enumerate(plain.split()):
        position = plain.index(word, position)
        if i in bounds:
            places[i] = position
        position += len(word)
        if i + 1 in bounds:
            places[-i - 1] = position
    for start, end in spans:
        kept.append(text[at:places[start]])
        at = places[-end]
    return b"".join([*kept, text[at:]])


def _cut(text: bytes, automaton: PassageAutomaton, most: float) -> bytes | None:
    """The text without benchmark passages, or None if they cover more than ``most`` of its words.

    Words on either side of a cut meet and can form a passage anew, so it is
    searched again until nothing is found.
    """
    total, gone = len(words_of(text)), 0
    while True:
        spans, _ = automaton.search(words_of(text))
        if not spans:
            return text
        gone += sum(end - start for start, end in spans)
        if gone > most * total:
            return None
        text = _without(text, spans)


def _cut_by_blocks(texts: DataFrame, blocks: Callable[[], Iterable[list]], window: int, most: float) -> DataFrame:
    """What ``_cut`` gives for a benchmark in several blocks: ``row`` and ``clean`` (null: to be dropped) of all texts with passages.

    Each round searches the texts that the one before it cut, for all blocks, so it
    doesn't matter how the benchmark is divided.
    """
    @F.pandas_udf("binary")
    def without(bodies: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(body, [(s["start"], s["end"]) for s in found]) for body, found in zip(bodies, spans)], dtype=object)

    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    texts, rounds = texts.select("row", "body", F.lit(0).cast("long").alias("gone"), F.lit(None).cast("long").alias("total")), []
    while True:
        found = _search_blocks(texts, blocks(), window).where(F.size("spans") > 0)
        texts = texts.join(found, "row").select(
            "row", without("body", "spans").alias("body"), (F.col("gone") + n_hit).alias("gone"), F.coalesce("total", "n_words").alias("total"),
        ).checkpoint()
        stays = F.col("gone") <= most * F.col("total")
        rounds.append(texts.select("row", F.struct(F.lit(len(rounds)).alias("round"), F.when(stays, F.col("body")).alias("clean")).alias("last")))
        if texts.isEmpty():
            return reduce(DataFrame.unionByName, rounds).groupBy("row").agg(F.max_by("last.clean", "last.round").alias("clean"))
        texts = texts.where(stays)


def _clean(held: Broadcast, most_covered: float):
    """Texts without passages, and whether the document goes altogether."""
    @F.pandas_udf("clean binary, dropped boolean")
    def clean(texts: pd.Series) -> pd.DataFrame:
        cut = [_cut(body, held.value, most_covered) if body is not None else None for body in texts]
        return pd.DataFrame({"clean": cut, "dropped": [b is not None and c is None for b, c in zip(texts, cut)]})

    return clean.asNondeterministic()  # else a filter on its result would run it a second time


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5,
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Documents without benchmark passages; other text and all columns stay as they are.

    Passages are those of ``find_passages``. A document is dropped if they
    cover more than ``most_covered`` of its words. Null and wordless texts stay.
    """
    blocks = lambda: _blocks(benchmark, item_id, item_text)
    first = blocks()
    block, more = next(first), next(first, None)
    if more is None:
        clean = _clean(docs.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window)), most_covered)
        kept = docs.select(F.struct("*").alias("_record"), clean(F.col(text).cast("binary")).alias("_result"))
    else:
        rows = _numbered(docs.select(F.struct("*").alias("_record"), F.col(text).cast("binary").alias("body")))
        cut = _cut_by_blocks(rows, blocks, window, most_covered).withColumn("cut", F.lit(True))
        result = F.struct(F.when(F.col("cut"), F.col("clean")).otherwise(F.col("body")).alias("clean"), (F.col("cut").isNotNull() & F.col("clean").isNull()).alias("dropped"))
        kept = rows.join(cut, "row", "left").select("_record", result.alias("_result"))
    return kept.where("not _result.dropped").select(*[
        F.col("_result.clean").cast("string").alias(c) if c.lower() == text.lower() else F.col(f"_record.`{c}`")
        for c in docs.columns
    ])
