"""Aligning the tokens that two tokenizers cut the same text into.

Where tokens of both end at the same byte, the text is cut into *groups*. A token of
one tokenizer and one of the other are *linked* where they share bytes. How often two
tokens are linked in the whole corpus tells which tokens stand for each other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dcpulse.sources.tables import work_root

#: The split pattern that byte-level BPE files without one of their own stand for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a worker remembers, and distinct links of documents in a block, at most.
REMEMBERED_WORDS, BLOCK_LINKS = 400_000, 4_000_000
#: Characters of text and new words worked on at once.
SLICE_TEXT, SLICE_WORDS = 4_000_000, 50_000

#: A single space between two other characters: both tokenizers start a token there, whatever stands around it.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = re.compile(r"\s |  | \s|^ | $")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def read_file(spark: SparkSession, path: str) -> bytes:
    """The content of a tokenizer's file."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Groups and links of two token sequences over the same bytes, given where each token ends.

    A group is given by the tokens of both up to its end, a link by its tokens' places.
    As long as the sequences agree at the present shift between their places, stretches
    of doubling length are compared at once, then halving ones up to the first
    difference. A group that isn't one to one is walked through token by token; behind
    it the shift is another.
    """
    groups, links = [], []
    i = j = 0
    while i < len(a):
        step, growing = 1, True
        while step:
            same = a[i:i + step] == b[j:j + step]
            if same and i < len(a):
                step = min(step, len(a) - i)
                links.extend(zip(range(i, i + step), range(j, j + step)))
                i, j = i + step, j + step
                groups.extend(zip(range(i - step + 1, i + 1), range(j - step + 1, j + 1)))
            growing = growing and same and i < len(a)
            step = step * 2 if growing else step // 2
        while i < len(a):
            links.append((i, j))
            end_a, end_b = a[i], b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append((i, j))
                break
    return groups, links


class Vocabularies:
    """Both tokenizers, and how they cut each word met so far.

    The first is a byte-level BPE in JSON form, the second a SentencePiece model that
    marks the start of words. Neither has tokens across the start of a word, so a
    text's tokens are those of its words.
    """

    def __init__(self, a: bytes, b: bytes):
        self.files = a, b
        spec, self.pieces = json.loads(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        model, split = spec["model"], spec["pre_tokenizer"]
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves in the file
        letter = {chr(byte): byte for byte in shown} | {chr(0x100 + n): byte for n, byte in enumerate(sorted({*range(0x100)} - {*shown}))}
        special = {token["content"] for token in spec["added_tokens"]}
        self.bytes_a = {n: bytes(map(letter.__getitem__, entry)) for entry, n in model["vocab"].items() if entry not in special}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or merged != sorted(merged):
            raise ValueError("the first tokenizer must be a plain byte-level BPE whose merges are in the order of their tokens")
        self.encoding = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={v: k for k, v in self.bytes_a.items()}, special_tokens={})
        names = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        self.bytes_b = {
            n: bytes([int(name[3:5], 16)]) if self.pieces.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)}
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b.values()):
            raise ValueError("the second tokenizer must not have pieces across the start of a word")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = np.zeros((0, len(_COUNTS)), "int64")

    def learn(self, words: list[str]) -> None:
        """Cut new words by both tokenizers and align all of them in one sequence.

        A word whose tokens don't spell it is remembered without any.
        """
        spelt, tokens_a, tokens_b, ends = [], [], [], []
        for place, (word, b) in enumerate(zip(words, self.pieces.encode(words, num_threads=1))):
            a, written = self.encoding.encode_ordinary(" " + word), b" " + word.encode()
            if b"".join(map(self.bytes_a.get, a)) == written == b"".join(map(self.bytes_b.get, b)):
                tokens_a += a
                tokens_b += b
                spelt.append(place)
                ends.append(len(tokens_a))
        reach = [np.cumsum([len(size[n]) for n in tokens]).tolist() for tokens, size in ((tokens_a, self.bytes_a), (tokens_b, self.bytes_b))]
        groups, links = align(*reach)
        codes = np.array(links, "int64").reshape(-1, 2)
        first_links = np.searchsorted(codes[:, 0], [0, *ends]) if ends else []
        codes = np.array(tokens_a, "int64")[codes[:, 0]] << 32 | np.array(tokens_b, "int64")[codes[:, 1]]
        start, counts = len(self.known), np.zeros((len(words), len(_COUNTS)), "int64")
        self.known.update(zip(words, range(start, start + len(words))))
        self.groups += [""] * len(words)
        self.links += [b""] * len(words)
        ids_a, ids_b, cuts, i, j = list(map(str, tokens_a)), list(map(str, tokens_b)), iter(groups), 0, 0
        for n, (place, end) in enumerate(zip(spelt, ends)):
            found, before = [], (i, j)
            while i < end:
                next_i, next_j = next(cuts)
                found.append(f"{','.join(ids_a[i:next_i])}|{','.join(ids_b[j:next_j])}")
                i, j = next_i, next_j
            self.groups[start + place] = ";".join(found)
            self.links[start + place] = codes[first_links[n]:first_links[n + 1]].tobytes()
            counts[place] = i - before[0], j - before[1], len(found), first_links[n + 1] - first_links[n]
        self.counts = np.concatenate([self.counts, counts])

    def cut(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """Counts, groups and links of each text; zeros and none where its tokens don't spell it."""
        words = [(_BETWEEN_WORDS.split(t) if _OTHER_SPACES.search(t) else t.split(" ")) if t else [] for t in texts]
        new = list(dict.fromkeys(word for word in chain.from_iterable(words) if word not in self.known))
        for start in range(0, len(new), SLICE_WORDS):
            self.learn(new[start:start + SLICE_WORDS])
        for places in ([self.known[word] for word in some] for some in words):
            counts = self.counts[places]
            if counts.size and counts[:, 0].all():
                yield counts.sum(0), ";".join([self.groups[p] for p in places]), np.frombuffer(b"".join([self.links[p] for p in places]), "int64")
            else:
                yield np.zeros(len(_COUNTS), "int64"), "", np.zeros(0, "int64")


    def __reduce__(self):
        return Vocabularies, self.files


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each has a bounded amount of text, or one document."""
    for batch in batches:
        sizes, start = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()), 0
        while start < len(sizes):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_TEXT, "right")))
            yield batch.slice(start, end - start)
            start = end


def align_documents(docs: DataFrame, a: bytes, b: bytes, text: str = "text", hashed: bool = False) -> DataFrame:
    """How two tokenizers' tokens match in each document; ``a`` and ``b`` are the contents of their files.

    Both read the whole text with a space before it. Adds to the documents, without
    their text: ``n_a`` and ``n_b`` tokens; ``n_groups`` and ``groups`` (``a1,a2|b1;a3|b2,b3``, or
    the SHA-256 of that if ``hashed``); ``n_links``; and two figures that rate the links
    by how often the corpus links the same two tokens: ``count_sum`` over all links, and
    ``n_best``, the links that are their second token's most frequent, ties included.
    Null and empty texts, and texts that the tokens of either don't spell, have no
    tokens: zeros and an empty text. Columns of these names are replaced.

    Tasks gather their documents in blocks and write them down with each block's
    distinct links. Only these are counted over the corpus and handed back to the
    blocks, so a frequent link is one row per block.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(Vocabularies(a, b))
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *_COUNTS, "groups", "n_best", "count_sum")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("record"), F.col(text).cast("string").alias("text"))
    figures = ", ".join(f"{c} long" for c in _COUNTS)

    def written(block: int, records: list[pa.Array], found: list[tuple]) -> Iterator[pa.RecordBatch]:
        counts, groups, codes, times = zip(*found)
        pairs, places = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.zeros(len(pairs), "int64")
        np.add.at(total, places, np.concatenate(times))
        places = np.split(places, np.cumsum([len(c) for c in codes])[:-1])
        links = [np.stack([p, t]).astype("<u4").tobytes() for p, t in zip(places, times)]
        record = pa.concat_arrays(records)
        columns = [np.full(len(found), block), record, *np.stack(counts).T, pa.array(groups, pa.string()), pa.array(links, pa.binary())]
        none = [pa.nulls(len(found), pa.int64())] * 2
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *none], names)
        none = [pa.nulls(len(pairs), kind) for kind in (record.type, *[pa.int64()] * len(_COUNTS), pa.string(), pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), *none, pa.array(pairs), pa.array(total)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, records, found, links = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in _slices(batches):
            if len(held.value.known) > REMEMBERED_WORDS:
                held.value.forget()
            records.append(batch["record"])
            for counts, groups, codes in held.value.cut(batch["text"].to_pylist()):
                found.append((counts, sha256(groups.encode()).hexdigest() if hashed and groups else groups, *np.unique(codes, return_counts=True)))
                links += len(found[-1][2])
            if links > BLOCK_LINKS:
                yield from written(block, records, found)
                block, records, found, links = block + 1, [], [], 0
        if found:
            yield from written(block, records, found)

    found = StructType.fromDDL(f"{figures}, groups string, links binary, pair long, times long")
    schema = StructType([StructField("block", LongType()), StructField("record", rows.schema["record"].dataType), *found])
    names, path = schema.names, f"{work_root(spark, 'alignment')}/blocks"
    rows.mapInArrow(cut, schema).write.parquet(path)
    blocks, asked = (spark.read.schema(schema).parquet(path).where(f"pair is {kind}") for kind in ("null", "not null"))
    asked = asked.select("block", "pair", "times")
    total = asked.groupBy("pair").agg(F.sum("times").alias("total"))
    total = total.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))

    def rate(docs: pa.Table, rates: pa.Table) -> pa.Table:
        rates = rates.sort_by("pair")
        total, best, found = rates["total"].to_numpy(), rates["best"].to_numpy().astype("int64"), []
        for links in docs["links"].to_pylist():
            places, times = np.frombuffer(links, "<u4").reshape(2, -1).astype("int64")
            found.append((best[places] @ times, total[places] @ times))
        found = np.array(found, "int64").reshape(-1, 2)
        return docs.drop_columns(["block", "links"]).append_column("n_best", pa.array(found[:, 0])).append_column("count_sum", pa.array(found[:, 1]))

    rated = StructType([blocks.schema["record"], *StructType.fromDDL(f"{figures}, groups string, n_best long, count_sum long")])
    found = blocks.drop("pair", "times").groupBy("block").cogroup(asked.drop("times").join(total, "pair").groupBy("block"))
    return found.applyInArrow(rate, rated).select(*[F.col(f"record.`{c}`") for c in kept], *rated.names[1:])
