"""Counting word pieces without building them."""

from __future__ import annotations

import base64

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose counts a task remembers at most.
REMEMBERED_WORDS = 300_000


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens of a rank file: one base64 token and its rank on each line."""
    return [base64.b64decode(row[0].split()[0]) for row in spark.read.text(path).collect() if row[0].strip()]


class LongestMatch(dict):
    """Number of pieces that greedy longest match cuts a word into, in time linear in its length.

    The tokens form a trie. Where the trie has no edge for the next byte, the
    failure link of a node leads to the node for what is left after the longest
    tokens at the front are taken off, and ``popped`` holds how many that were;
    so no byte is read twice and no piece is built. Bytes that are no token of
    their own are added as single-byte tokens, so every word can be cut.
    Looking up a word counts it on first sight and remembers the count.
    """

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.edges: list[dict[int, int]] = [{}]
        token = [False]
        for entry in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in entry:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    token.append(False)
                node = self.edges[node][byte]
            token[node] = True
        self.failure, self.popped = [0] * len(self.edges), [0] * len(self.edges)
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in self.edges[parent].items():
                    following.append(node)
                    if token[node]:
                        self.popped[node] = 1
                    else:
                        left, taken = self.failure[parent], self.popped[parent]
                        while byte not in self.edges[left]:
                            taken += self.popped[left]
                            left = self.failure[left]
                        self.failure[node], self.popped[node] = self.edges[left][byte], taken
            level = following

    def __missing__(self, word: bytes) -> int:
        edges, failure, popped = self.edges, self.failure, self.popped
        node = count = 0
        for byte in word:
            while byte not in edges[node]:
                count += popped[node]
                node = failure[node]
            node = edges[node][byte]
        while node:
            count += popped[node]
            node = failure[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: list[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and word pieces of each document: its identifier, ``n_words``, ``n_tokens`` and ``n_bytes``.

    Words are what ASCII white space separates; white space itself is no
    token. A word is cut greedily, always taking the longest token at its
    front, with a space before it as in vocabularies that mark the start of a
    word so. Null and wordless texts have no words and no tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces, rows = held.value.__getitem__, []
        for body in texts:
            words = body.split() if body else []
            rows.append((len(words), sum(map(pieces, [b" " + w for w in words]))))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    counted = docs.select(doc_id, count(F.col(text).cast("binary")).alias("count"), F.octet_length(text).alias("n_bytes"))
    return counted.select(doc_id, "count.*", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"))
