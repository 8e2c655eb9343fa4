"""Telling good documents from bad ones by the company that their words keep.

Word vectors come from random indexing: every word has a few fixed random
directions, and a word's vector adds up those of its neighbours throughout the
corpus. A document is the mean of its words' vectors, which a small neural network
turns into the chance that the document is good. How long that mean is, next to how
long it would be for as many unrelated words, shows texts that repeat themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots that words hash into; words of a slot share a vector. Numbers in a vector, and neighbours that count on each side.
SLOTS, WIDTH, REACH = 1 << 15, 64, 2
#: Labelled documents that the network learns from, at most and on average.
LABELLED_DOCUMENTS = 20_000
#: The network's inputs, a mean vector and two lengths, and its units between these and the answer.
INPUTS, HIDDEN = WIDTH + 2, 32
#: Slots whose sums travel together, and bytes of text worked on at once.
PART, SLICE = 512, 2_000_000

#: What a byte belongs to: 0 white space, 1 a word (letters, digits, all non-ASCII), 2 a run of other signs.
_KIND = np.array([0 if chr(b) in " \t\n\r\v\f\0" else 1 if b >= 0x80 or chr(b).isalnum() else 2 for b in range(256)], "uint8")
_POWERS = np.cumprod(np.full(1 << 12, 0x01000193, "uint64"), dtype="uint64")


def words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in some texts, and the number of the text it is in. Runs of signs are words too."""
    code = np.frombuffer(b"\0".join(text or b"" for text in texts), "uint8")
    if not len(code):
        return np.zeros(0, "uint64"), np.zeros(0, "int64")
    kind = _KIND[code]
    starts = np.flatnonzero(np.diff(kind, prepend=0) & (kind > 0))
    if not len(starts):
        return np.zeros(0, "uint64"), np.zeros(0, "int64")
    place = np.arange(len(code)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(code)]])))
    hashed = np.add.reduceat((code + np.uint64(1)) * _POWERS[place % len(_POWERS)] * (kind > 0), starts)
    hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    return hashed ^ hashed >> np.uint64(32), np.searchsorted(ends, starts, "right")


def slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """The texts in turn, a bounded number of bytes or one text at a time."""
    start = size = 0
    for end, text in enumerate(texts):
        if size and size + len(text or b"") > SLICE:
            yield texts[start:end]
            start, size = end, 0
        size += len(text or b"")
    yield texts[start:]


def neighbour_sums(texts: list[bytes | None]) -> np.ndarray:
    """For each slot, the added directions of its words' neighbours, and in a last column how many there are."""
    hashed, text = words(texts)
    slot, cells, signs = (hashed % np.uint64(SLOTS)).astype("int64"), [], []
    directions = [((hashed >> np.uint64(s) & np.uint64(WIDTH - 1)).astype("int64"), 1 - 2 * (hashed >> np.uint64(s + 8) & np.uint64(1)).astype("int8")) for s in (20, 40)]
    for away in range(1, REACH + 1):
        near = np.flatnonzero(text[away:] == text[:-away])
        for word, other in ((near, near + away), (near + away, near)):
            for place, sign in directions:
                cells.append(slot[word] * (WIDTH + 1) + place[other])
                signs.append(sign[other])
            cells.append(slot[word] * (WIDTH + 1) + WIDTH)
            signs.append(np.ones(len(word), "int8"))
    return np.bincount(np.concatenate(cells), np.concatenate(signs), SLOTS * (WIDTH + 1)).astype("int64").reshape(SLOTS, WIDTH + 1)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A vector for each slot, learnt from every word of all documents.

    What any word would have beside it counts for nothing: the mean of all neighbours is
    taken off, and vectors are scaled to length 1. A slot without neighbours has zeros.
    Sums are whole numbers, so the result doesn't depend on how documents are dealt.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, WIDTH + 1), "int64")
        for batch in batches:
            for some in slices(batch["text"].to_pylist()):
                total += neighbour_sums(some)
        yield from _packed({part: total[part * PART:(part + 1) * PART] for part in range(SLOTS // PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                total[part] = total.get(part, 0) + _unpacked(sums)
        yield from _packed(total)

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(gather, "part int, sums binary")
    rows = parts.repartition("part").mapInArrow(add, "part int, sums binary").collect()
    sums = np.zeros((SLOTS, WIDTH + 1))
    for part, packed in rows:
        sums[part * PART:(part + 1) * PART] = _unpacked(packed)
    vectors = sums[:, :-1] - sums[:, -1:] * (sums[:, :-1].sum(0) / max(1, sums[:, -1].sum()))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype("float32")


def _packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    rows = [(part, zlib.compress(some.tobytes(), 1)) for part, some in sums.items() if some.any()]
    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["part", "sums"])


def _unpacked(sums: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sums), "int64").reshape(-1, WIDTH + 1)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Each text's mean vector, its length, and the length to expect of unrelated words; zeros without words."""
    found = np.zeros((len(texts), INPUTS), "float32")
    done = 0
    for some in slices(texts):
        hashed, text = words(some)
        if len(hashed):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            sums = np.add.reduceat(vectors[(hashed % np.uint64(SLOTS)).astype("int64")], first, dtype="float64")
            count = np.diff(np.append(first, len(text)))[:, None]
            found[done + text[first]] = np.hstack([sums / count, np.linalg.norm(sums / count, axis=1, keepdims=True), count ** -0.5])
        done += len(some)
    return found


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, and two layers of weights whose logit is divided by a temperature."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward(x, self.layers)[1] / self.temperature, -50, 50)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shift, scale, inner, inner_bias, outer, outer_bias = layers
    hidden = np.maximum((x - shift) / scale @ inner + inner_bias, 0)
    return hidden, hidden @ outer + outer_bias


def _fit(x: np.ndarray, y: np.ndarray, epochs: int, seed: int) -> list[np.ndarray]:
    """Gradient descent with running means of the gradients, on batches of 64 documents."""
    rng, shift, scale = np.random.default_rng(seed), x.mean(0), x.std(0) + 1e-6
    weights = [rng.normal(0, INPUTS ** -0.5, (INPUTS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            hidden, logit = _forward(x[rows], [shift, scale, *weights])
            off = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y[rows]) / len(rows)
            back = off[:, None] * weights[2] * (hidden > 0)
            slopes = [((x[rows] - shift) / scale).T @ back, back.sum(0), hidden.T @ off, off.sum(keepdims=True)]
            step += 1
            for w, m, s, slope in zip(weights, mean, square, slopes):
                slope = slope + 1e-4 * w
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return [shift, scale, *weights]


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, label: str = "quality", doc_id: str = "doc_id", text: str = "text", epochs: int = 40, seed: int = 5) -> QualityModel:
    """Fit the network on a bounded sample of labelled documents: about ``LABELLED_DOCUMENTS``.

    The sample is drawn by a hash of the identifier; its documents are pooled where they
    lie. A fifth of it sets the temperature that makes the scores fit best. Rows with a
    null label or identifier teach nothing. With nothing to learn from, or one label
    only, every score is the share of label 1, or one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    drawn = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / float(1 << 53) < LABELLED_DOCUMENTS / max(1, known.count())
    held = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("binary")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in pooled(list(texts), held.value)], dtype=object)

    taught = docs.join(F.broadcast(known.where(drawn)), F.col(doc_id) == F.col("id"))  # the sample is bounded
    sample = taught.select("id", "label", pool(F.col(text).cast("binary")).alias("x")).toPandas().sort_values(["id", "label", "x"])
    x, y = np.frombuffer(b"".join(sample["x"]), "float32").reshape(-1, INPUTS).astype("float64"), sample["label"].to_numpy("float64")
    if len(set(y)) < 2:
        share = y.mean() if len(y) else 0.5
        flat = [np.zeros(INPUTS), np.ones(INPUTS), np.zeros((INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN)]
        return QualityModel(vectors, [*flat, np.array([50.0 * (2 * share - 1)])], 1.0)
    kept = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    layers = _fit(x[~kept], y[~kept], epochs, seed)
    signed = _forward(x[kept], layers)[1] * (2 * y[kept] - 1)
    temperature = min(np.geomspace(0.25, 16, 49), key=lambda t: np.logaddexp(0, -signed / t).sum()) if kept.any() else 1.0
    return QualityModel(vectors, layers, float(temperature))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the chance of label 1, to every document, from its whole text.

    A null text, or one without any word, has the score of a document whose words say
    nothing. A column of this name is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(held.value.scores(pooled(list(texts), held.value.vectors).astype("float64")))

    return docs.withColumn("quality_score", score(F.col(text).cast("binary")))
