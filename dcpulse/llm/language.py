"""Language identification from averaged embeddings of hashed subwords."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Slots that subwords hash into, and the length of their embeddings.
SLOTS, WIDTH = 8192, 16
#: Labelled documents drawn for each language, at most and on average, to train and calibrate on.
DOCUMENTS_PER_LANGUAGE = 400
#: Share of rightly labelled calibration documents that rejection may cost.
RIGHT_REJECTED = 0.0005

#: A-Z in lower case; other ASCII that is no letter separates words; bytes from 0x80 stay.
_LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in [ord(chr(i).lower()) if i < 0x80 else i for i in range(256)])
#: Letters, and the other numerals that ``\w`` covers besides digits, such as a half or a Roman four.
_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def subword_counts(text: bytes | None) -> np.ndarray | None:
    """How often each slot is hit by the text's subwords of 2, 3 and 4 bytes, word ends marked by a space.

    None for a null text and one without any letter.
    """
    if not text or not has_letter(text.decode("utf-8", "replace")):
        return None
    code = np.frombuffer(b" %b  " % b" ".join(text.translate(_LETTER_BYTES).split()), "uint8").astype("uint32")
    two = code[:-3] * np.uint32(0x01000193) ^ code[1:-2] * np.uint32(0x9E3779B1)
    three = two * np.uint32(0x85EBCA6B) ^ code[2:-1] * np.uint32(0xC2B2AE35)
    four = three * np.uint32(0x27D4EB2F) ^ code[3:] * np.uint32(0x165667B1)
    counts = np.bincount((two * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=SLOTS)
    counts += np.bincount((three * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=SLOTS)
    return counts + np.bincount((four * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=SLOTS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the logit each slot adds to each, a bias, and the confidence below which to reject."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """The classifier is linear in the averaged embedding, so slots add up to logits directly."""
        logit = counts @ self.logits / max(1, counts.sum()) + self.bias
        e = np.exp(logit - logit.max())
        return e / e.sum()


def _descend(x: np.ndarray, y: np.ndarray, languages: int, epochs: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on embeddings and softmax weights; returns slot logits and bias."""
    rng = np.random.default_rng(seed)
    slots = rng.normal(0, 1, (SLOTS, WIDTH)).astype("float32")
    weights, bias = np.zeros((WIDTH, languages), "float32"), np.zeros(languages, "float32")
    target = np.eye(languages, dtype="float32")[y]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 32)):
            mean = x[rows] @ slots
            logit = mean @ weights + bias
            e = np.exp(logit - logit.max(1, keepdims=True))
            off = (e / e.sum(1, keepdims=True) - target[rows]) / len(rows)
            slots -= rate * 50 * (x[rows].T @ (off @ weights.T))
            weights -= rate * mean.T @ off
            bias -= rate * off.sum(0)
    return slots @ weights, bias


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", epochs: int = 12, seed: int = 11) -> LanguageModel:
    """Fit on a bounded sample of labelled documents: about ``DOCUMENTS_PER_LANGUAGE`` of each language.

    The sample is drawn by a hash of the identifier and its subwords are counted
    where the documents lie. A fifth of it is kept to calibrate: the softmax is
    sharpened or flattened until its confidence fits those documents best, and
    a document is rejected if its confidence is lower than that of all but
    ``RIGHT_REJECTED`` of the rightly labelled ones. Languages are the values of
    ``lang``; documents without one, or without letters, teach nothing. With
    nothing to learn from, every document is undetermined.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0), 0.0)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        def packed(text):
            counts = subword_counts(text)
            return None if counts is None else (counts / counts.sum()).astype("float16").tobytes()
        return texts.map(packed)

    chance = F.create_map(*[F.lit(x) for name in languages for x in (name, DOCUMENTS_PER_LANGUAGE / rows[name])])
    drawn = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / float(1 << 53) < chance[F.col("lang")]
    sample = labelled.where(drawn).select("lang", F.xxhash64("id").alias("id"), counted(F.col("text").cast("binary")).alias("counts"))
    sample = sample.where("counts is not null").toPandas().sort_values(["id", "lang"])
    if sample.empty:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0), 0.0)
    x = np.stack([np.frombuffer(c, "float16") for c in sample["counts"]]).astype("float32")
    y = np.searchsorted(languages, sample["lang"].to_numpy())
    kept = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.ones(len(x), bool)
    learnt = ~kept if len(x) >= 50 else kept
    logits, bias = _descend(x[learnt], y[learnt], len(languages), epochs, seed)

    def confidence(sharpness: float) -> np.ndarray:
        logit = sharpness * (x[kept] @ logits + bias)
        e = np.exp(logit - logit.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    grid = np.geomspace(0.25, 4, 17)
    sharpness = max(grid, key=lambda s: np.log(confidence(s)[np.arange(kept.sum()), y[kept]] + 1e-9).mean())
    sure = confidence(sharpness)
    right = sure.max(1)[sure.argmax(1) == y[kept]]
    least = float(np.quantile(right, RIGHT_REJECTED)) if len(right) else 0.0
    return LanguageModel(languages, logits * sharpness, bias * sharpness, min(least, 0.5))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated probability) and ``accepted`` to every document.

    Whole texts are read. A null text, or one without any letter, is ``und`` with
    score 0 and not accepted; neither is one whose score is below the model's
    least confidence, though it keeps its likeliest language. Columns of these
    names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, rows = held.value, []
        for body in texts:
            counts = subword_counts(body) if model.languages else None
            if counts is None:
                rows.append((UNDETERMINED, 0.0))
            else:
                sure = model.probabilities(counts)
                rows.append((model.languages[int(sure.argmax())], float(sure.max())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    new = ("lang_pred", "score", "accepted")
    predicted = docs.select(F.struct("*").alias("_record"), predict.asNondeterministic()(F.col(text).cast("binary")).alias("_found"))
    return predicted.select(
        *[F.col(f"_record.`{c}`") for c in docs.columns if c.lower() not in new],
        F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
        ((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= model.least)).alias("accepted"),
    )
