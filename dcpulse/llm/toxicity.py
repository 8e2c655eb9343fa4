"""Toxicity scores from class-conditional Kneser-Ney models of words' letters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir, work_root

#: Bytes in the longest n-gram, which is held as one 64-bit number.
ORDER = 8
#: Shared n-grams of at least so many bytes are compared where the longest ones lie; the few shorter ones by themselves.
LONG = 4
#: Taken off counts of 1, 2 and more in favour of unseen n-grams, and off the counts of shorter n-grams.
DISCOUNTS, SHARED_DISCOUNT = (1.0, 1.1, 1.4), 0.75
#: A text is as toxic as this many of its most toxic words on average.
WORDS_COMPARED = 2
#: The most frequent n-grams that every task holds, at most; words with others are looked up by a join.
HELD = 1 << 21
#: Bits that tell which n-grams may be among the others. Where they lie, an absent n-gram is looked up in vain at times.
HINT_BITS = 26
#: Bytes added to a word's length, so that very short words need as much evidence as others.
LENGTH_PRIOR = 3
#: Labelled documents used to turn ratios into probabilities, on average and at most.
CALIBRATION_ROWS = 20_000
#: Words that a task remembers at most, and texts that it reads at a time.
REMEMBERED_WORDS, TEXTS_AT_A_TIME = 300_000, 250

#: A-Z in lower case; other ASCII that is no letter separates words; bytes from 0x80 stay.
_LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in [ord(chr(i).lower()) if i < 0x80 else i for i in range(256)])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of the words and each word's end, behind the 7 bytes before it; and how many of these every word has."""
    gap = b" " * (ORDER - 1)
    letters = np.frombuffer(gap + gap.join(words) + gap, "uint8")
    counts = np.fromiter(map(len, words), "int64", len(words)) + 1
    gaps = np.arange(len(words)) * (ORDER - 2)
    at = np.arange(counts.sum()) + np.repeat(gaps, counts)
    ngrams = np.zeros(len(at), "uint64")
    for place in range(ORDER):
        ngrams = ngrams << np.uint64(8) | letters[at + place]
    return ngrams, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of the words in a task's documents, counted by class; a word counts once in a document."""
    words = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        every = list(words[0].keys() | words[1].keys())
        ngrams, counts = _ngrams(every)
        different, place = np.unique(ngrams, return_inverse=True)
        sums = []
        for kind in words:
            weights = np.repeat(np.fromiter((kind[word] for word in every), "float64", len(every)), counts)
            sums.append(pa.array(np.bincount(place, weights, len(different)).astype("int64")))
            kind.clear()
        return pa.RecordBatch.from_arrays([pa.array(different.view("int64")), *sums], ["ngram", "ordinary", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words[toxic].update(set(text.as_py().translate(_LETTER_BYTES).split()))
            if len(words[0]) + len(words[1]) > REMEMBERED_WORDS:
                yield counted()
    yield counted()


def _end(length: int) -> Column:
    """The last bytes of ``ngram``."""
    return F.col("ngram").bitwiseAND(F.lit((1 << 8 * length) - 1))


def _context(length: int) -> Column:
    """The last bytes of ``ngram`` without the very last."""
    return F.shiftrightunsigned("ngram" if length == ORDER else _end(length), 8)


def _weights(kind: str) -> dict[str, Column]:
    """An n-gram's own probability in a class given its context, and the weight of the shared one."""
    context, count = Window.partitionBy("near", _context(ORDER)), F.col(kind)
    off = F.when(count > 2, DISCOUNTS[2]).when(count > 1, DISCOUNTS[1]).otherwise(DISCOUNTS[0] * count)
    seen = F.sum(kind).over(context)
    return {
        f"{kind}_own": F.when(seen > 0, (count - off) / seen).otherwise(0.0),
        f"{kind}_rest": F.when(seen > 0, F.sum(off).over(context) / seen).otherwise(1.0),
    }


def _with_long_ends(ngrams: DataFrame) -> DataFrame:
    """Add ``own`` and ``rest``: the shared probability is ``own`` + ``rest`` x that of the end shorter than ``LONG``.

    An end counts by how many different n-grams one byte longer have it. ``fresh``
    marks one row for each different end of ``LONG`` bytes.
    """
    ngrams = ngrams.withColumns({"own": F.lit(0.0), "rest": F.lit(1.0), "fresh": F.lit(1)})
    for length in range(ORDER - 1, LONG - 1, -1):
        end, context = Window.partitionBy("near", _end(length)), Window.partitionBy("near", _context(length))
        ngrams = ngrams.withColumns({"n": F.sum("fresh").over(end), "first": (F.row_number().over(end.orderBy("ngram")) == 1).cast("int")})
        ngrams = ngrams.withColumns({"seen": F.sum("fresh").over(context), "kinds": F.sum("first").over(context)}).withColumns({
            "own": F.col("own") + F.col("rest") * (F.col("n") - SHARED_DISCOUNT) / F.col("seen"),
            "rest": F.col("rest") * SHARED_DISCOUNT * F.col("kinds") / F.col("seen"), "fresh": F.col("first"),
        })
    return ngrams.drop("n", "first", "seen", "kinds")


def _short_ends(ngrams: DataFrame) -> DataFrame:
    """``p`` for each ``end`` one byte shorter than the n-grams given, smoothed by ever shorter ends."""
    levels = []
    for length in range(LONG - 1, 0, -1):
        ngrams = ngrams.groupBy(_end(length).alias("ngram")).agg(F.count("*").alias("n")).checkpoint()
        levels.append((length, ngrams))
    shared = None
    for length, level in reversed(levels):
        context = Window.partitionBy(_context(length))
        seen, kinds = F.sum("n").over(context), F.count("*").over(context)
        level = level.select("ngram", ((F.col("n") - SHARED_DISCOUNT) / seen).alias("own"), (SHARED_DISCOUNT * kinds / seen).alias("rest"))
        below = level.withColumn("p", F.lit(1 / 256)) if shared is None else level.join(shared, _end(length - 1) == F.col("end"))
        shared = below.select(F.col("ngram").alias("end"), (F.col("own") + F.col("rest") * F.col("p")).alias("p"))
    return shared


def _stored(rows: DataFrame) -> DataFrame:
    path = work_root(rows.sparkSession, "toxicity")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _hint_places(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the 64-bit numbers of a hint an n-gram belongs to, and its bit there."""
    place = (ngrams * _MIX) >> np.uint64(64 - HINT_BITS)
    return (place >> np.uint64(6)).astype("int64"), np.uint64(1) << (place & np.uint64(63))


def _hint(ngrams: DataFrame) -> np.ndarray:
    """One bit for each n-gram, at a place that others may share."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bit = _hint_places(batch.column(0).to_numpy().view("uint64"))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bit.view("int64"))], ["place", "bits"])

    marks = ngrams.select("ngram").mapInArrow(mark, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    hint = np.zeros(1 << HINT_BITS - 6, "uint64")
    hint[marks["place"].to_numpy()] = marks["bits"].to_numpy().view("uint64")
    return hint


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Count all labelled documents and compare the two classes' probabilities of every n-gram.

    Each class has a Kneser-Ney model of the next letter of a word given the
    ``ORDER`` - 1 before it. Both back off to the same shorter n-grams, byte by byte, counted
    by how many different longer ones they end, so a word that neither class
    knows says nothing about either. What is kept is the log ratio of the two
    probabilities: of each n-gram seen more than once, and of backing off for
    each seen context. All of them are kept: the ``HELD`` most frequent go to every
    task, the others stay in a table. Documents with a null text or
    label teach nothing; without any of either class all ratios are 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    known = known.hint("shuffle_hash")  # whole texts needn't be sorted
    counts = texts.join(known, "id").select("text", "toxic").mapInArrow(_count, "ngram long, ordinary long, toxic long")
    # N-grams with the same three bytes before the last share all contexts and ends of LONG or more bytes: dealt once, they stay.
    counts = counts.withColumn("near", _context(LONG)).repartition("near")
    top = counts.groupBy("near", "ngram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    context = Window.partitionBy("near", _context(ORDER))
    weighed = top.withColumns({
        **_weights("ordinary"), **_weights("toxic"), "context_n": F.sum(F.col("ordinary") + F.col("toxic")).over(context),
        "leads": F.row_number().over(context.orderBy("ngram")) == 1,
    })
    numbers = ["ordinary_own", "ordinary_rest", "toxic_own", "toxic_rest", "own", "rest"]
    weighed = _stored(_with_long_ends(weighed).select(
        "ngram", "ordinary", "toxic", "context_n", "leads", "fresh", *(F.col(c).cast("float").alias(c) for c in numbers)))
    if weighed.where("ordinary > 0").isEmpty() or weighed.where("toxic > 0").isEmpty():
        return ToxicityModel(Ratios(np.zeros(1, "uint64"), np.zeros(1), np.zeros(1 << HINT_BITS - 6, "uint64")), spark.createDataFrame([], "ngram long, ratio float"))

    ends = _stored(_short_ends(weighed.where("fresh = 1").select(_end(LONG).alias("ngram"))))
    shared = F.col("own") + F.col("rest") * F.col("p")
    seen = weighed.where("toxic_own > 0 or ordinary_own > 0").join(ends, _end(LONG - 1) == F.col("end")).select(
        "ngram", (F.col("ordinary") + F.col("toxic")).alias("n"),
        F.log((F.col("toxic_own") + F.col("toxic_rest") * shared) / (F.col("ordinary_own") + F.col("ordinary_rest") * shared)).alias("ratio"))
    backed_off = weighed.where("leads").select(
        _context(ORDER).alias("ngram"), F.col("context_n").alias("n"), F.log(F.col("toxic_rest") / F.col("ordinary_rest")).alias("ratio")).where("ratio != 0")
    often = F.floor(F.log2("n") * 8).cast("int")
    every = _stored(seen.unionByName(backed_off).select("ngram", often.alias("often"), F.col("ratio").cast("float").alias("ratio")))
    least, room = 1 << 30, HELD
    for level, size in sorted(every.groupBy("often").count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        least = level
    held, others = every.where(F.col("often") >= least).select("ngram", "ratio").toArrow(), every.where(F.col("often") < least).select("ngram", "ratio")
    ngrams = np.append(held["ngram"].to_numpy().view("uint64"), np.uint64(0))  # no n-gram is 0, so the table is never empty
    order = np.argsort(ngrams)
    return ToxicityModel(Ratios(ngrams[order], np.append(held["ratio"].to_numpy(), 0)[order], _hint(others)), others)


@dataclass
class Ratios:
    """Log ratios of toxic to ordinary probability of the most frequent n-grams, a hint of the others, and words seen lately."""

    ngrams: np.ndarray
    ratio: np.ndarray
    hint: np.ndarray
    words: dict[bytes, float] = field(default_factory=dict)
    undecided: set[bytes] = field(default_factory=set)

    def _find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ratio of each n-gram (0 if it isn't held), whether it is held, and whether it may be among the others."""
        at = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
        held = self.ngrams[at] == ngrams
        place, bit = _hint_places(ngrams)
        return np.where(held, self.ratio[at], 0.0), held, ~held & (self.hint[place] & bit != 0)

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, pa.Table]:
        """Sum of the ratios held for each word, and the n-grams still to look up.

        These have ``word`` (its place in the list), ``ngram``, ``context`` and ``ratio``: that of the
        context, which counts if the n-gram has none. A context whose ratio is known is null.
        """
        ngrams, counts = _ngrams(words)
        ratio, held, elsewhere = self._find(ngrams)
        context = ngrams >> np.uint64(8)
        behind, context_held, context_elsewhere = self._find(context)
        ratio = np.where(held, ratio, behind)
        open_ = ~held & (elsewhere | context_elsewhere)
        word = np.repeat(np.arange(len(words)), counts)
        left = pa.table({
            "word": word[open_], "ngram": ngrams[open_].view("int64"),
            "context": pa.array(context[open_].view("int64"), mask=~context_elsewhere[open_]), "ratio": ratio[open_],
        })
        return np.bincount(word, np.where(open_, 0.0, ratio), len(words)), left

    def of_texts(self, texts: list[bytes | None]) -> Iterator[tuple[list[float], list[bytes]]]:
        """The highest length-normalised ratios of each text's words, negative ones as 0, and the words still to look up."""
        found = [set(text.translate(_LETTER_BYTES).split()) if text else set() for text in texts]
        every = set().union(*found)
        if len(self.words) + len(every) > REMEMBERED_WORDS:
            self.words.clear()
            self.undecided.clear()
        new = list(every - self.words.keys())
        total, left = self.of_words(new)
        lengths = np.fromiter(map(len, new), "int64", len(new)) + LENGTH_PRIOR
        undecided = np.unique(left["word"].to_numpy())
        total[undecided] = 0
        self.words.update(zip(new, (total / lengths).tolist()))
        self.undecided.update(new[i] for i in undecided)
        for words in found:
            yield nlargest(WORDS_COMPARED, [0.0] * WORDS_COMPARED + [self.words[word] for word in words]), list(words & self.undecided)


@dataclass
class ToxicityModel:
    """Ratios that tasks hold, and the table of all others."""

    ratios: Ratios
    others: DataFrame


def _looked_up(words: DataFrame, model: ToxicityModel, held) -> DataFrame:
    """``key`` and ``word_ratio`` of the distinct words whose length-normalised ratio is positive."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, key = batch.column("word").to_pylist(), batch.column("key").to_numpy()
            total, left = held.value.of_words(own)
            place = np.concatenate([np.arange(len(own)), left["word"].to_numpy()])
            none = pa.nulls(len(own), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(key[place]), pa.array(np.fromiter(map(len, own), "int64", len(own))[place]),
                *(pa.concat_arrays([none, *left[c].chunks]) for c in ("ngram", "context")), pa.array(np.concatenate([total, left["ratio"].to_numpy()])),
            ], ["key", "letters", "ngram", "context", "ratio"])

    parts = words.mapInArrow(split, "key long, letters long, ngram long, context long, ratio double")
    own, behind = (model.others.select(F.col("ngram").alias(c), F.col("ratio").alias(f"{c}_ratio")) for c in ("ngram", "context"))
    parts = parts.join(own, "ngram", "left").join(behind, "context", "left")
    ratio = F.sum(F.coalesce("ngram_ratio", "context_ratio", "ratio")) / (F.first("letters") + LENGTH_PRIOR)
    return parts.groupBy("key").agg(ratio.alias("word_ratio")).where("word_ratio > 0")


def toxic_ratio(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its identifier and ``ratio``, that of its most toxic words.

    A few insults make a long text toxic, so words are compared one by one and
    not averaged over the text. Null and empty texts have ratio 0. Words with
    n-grams that tasks don't hold are looked up once each, by joins.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model.ratios)

    @F.pandas_udf("top array<double>, open array<binary>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        slices = (texts.iloc[at: at + TEXTS_AT_A_TIME].to_list() for at in range(0, len(texts), TEXTS_AT_A_TIME))
        return pd.DataFrame([row for part in slices for row in held.value.of_texts(part)], columns=["top", "open"])

    rows = docs.select(F.col(doc_id).alias("id"), weigh(F.col(text).cast("binary")).alias("words"))
    rows = _stored(rows.select("id", "words.top", "words.open", F.monotonically_increasing_id().alias("row")))
    open_ = rows.select("row", F.explode("open").alias("word")).withColumn("key", F.xxhash64("word"))
    found = _stored(_looked_up(open_.select("word", "key").distinct(), model, held))
    more = open_.select("row", "key").join(found, "key").groupBy("row").agg(F.collect_list("word_ratio").alias("more"))
    top = F.slice(F.sort_array(F.concat("top", F.coalesce("more", F.array().cast("array<double>"))), False), 1, WORDS_COMPARED)
    return rows.select("id", "row", "top").join(more, "row", "left").select(
        F.col("id").alias(doc_id), (F.aggregate(top, F.lit(0.0), lambda total, x: total + x) / WORDS_COMPARED).alias("ratio"))


def calibrate(ratios: DataFrame, toxic: str = "toxic", rounds: int = 60) -> tuple[float, float]:
    """Middle and slope of the logistic curve from ratio to probability, for rows with ``ratio`` and a 0/1 label.

    Fitted by Newton's method on at most about ``CALIBRATION_ROWS`` rows, drawn
    by hash; a weak prior keeps the curve finite where the classes do not overlap,
    and a fixed curve is returned where a class is missing.
    """
    rows = ratios.where(F.col(toxic).isin(0, 1)).select("ratio", F.col(toxic).cast("int").alias("toxic"), F.xxhash64("*").alias("key"))
    total = rows.count()
    drawn = rows.where(F.shiftrightunsigned("key", 11) / float(1 << 53) < CALIBRATION_ROWS / max(1, total)).toPandas()
    x, y = drawn["ratio"].to_numpy("float64"), drawn["toxic"].to_numpy("float64")
    if not 0 < y.sum() < len(y):
        return 1.0, 8.0
    middle = (x[y == 1].mean() + x[y == 0].mean()) / 2
    design = np.stack([np.ones(len(x)), x - middle], 1)
    beta = np.array([0.0, 1.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + beta * [0.01, 0.01]
        bend = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.01
        beta = beta - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(middle - beta[0] / beta[1]), float(beta[1])


def with_score(ratios: DataFrame, middle: float, slope: float) -> DataFrame:
    """Turn ``ratio`` into ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""
    score = 1 / (1 + F.exp(-slope * (F.col("ratio") - middle)))
    return ratios.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
