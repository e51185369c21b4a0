"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit a linear classifier on character n-grams learns to tell the
languages with a 1 from those with a 0. A text's language is the one whose codeword has the smallest loss over all
bits, each weighted by how well its classifier separates the training texts. As codewords differ in many bits, some
wrong bits do no harm. Texts for which two languages come out nearly alike are flagged as ambiguous.

Training reads a bounded sample: at most ``max_examples`` labelled texts, the same number for every language, chosen
by a hash of the text. Whole texts are used, in training and prediction. A text that is null or has no letter is
``und``, with the score 0, and so is every text if there was none to learn from. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts per text, labelled texts to learn from, bits of a codeword, and the score difference below which a result is ambiguous.
FEATURES, MAX_EXAMPLES, BITS, AMBIGUOUS = 4096, 2400, 24, 0.2
UNKNOWN = "und"
_STEP = 1 << 20
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def features(text: str) -> np.ndarray:
    """Shares of hashed n-grams of 1 to 4 bytes among the letters of a text, as square roots."""
    data = np.frombuffer(_NOT_LETTERS.sub(" ", f" {text} ").lower().encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data), _STEP):
        part = data[start:start + _STEP + 3].astype(np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, 5):
            if len(part) < n:
                break
            gram = gram[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def codewords(languages: int, bits: int = BITS, seed: int = 11) -> np.ndarray:
    """A row of +1 and -1 per language: the best separated of many seeded draws; no bit is the same for all."""
    if languages < 2:
        return np.ones((languages, 1))
    draws = np.random.default_rng(seed)
    best, reached = None, -1
    for _ in range(200):
        codes = np.where(draws.random((languages, bits)).argsort(0) < (languages + 1) // 2, 1.0, -1.0) * draws.choice([-1.0, 1.0], bits)
        apart = min(int((codes[i] != codes[i + 1:]).sum(1).min()) for i in range(languages - 1))
        if apart > reached:
            best, reached = codes, apart
    return best


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, score, and whether it is ambiguous, for each row of features."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        loss = (np.maximum(0, 1 - margins[:, None, :] * self.codes) ** 2 * self.bit_weights).sum(2)
        share = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        second = ranked[:, -2] if share.shape[1] > 1 else 0
        return loss.argmin(1), ranked[:, -1], ranked[:, -1] - second < AMBIGUOUS


def fit(rows: np.ndarray, labels: list[str], ridge: float = 1e-3) -> Model:
    """Least-squares classifiers for all bits at once."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    wanted = codes[[languages.index(x) for x in labels]]
    inputs = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    weights = inputs.T @ np.linalg.solve(inputs @ inputs.T + ridge * len(rows) ** 0.5 * np.eye(len(rows)), wanted)
    right = ((inputs @ weights) * wanted > 0).mean(0)
    bit_weights = np.maximum(right - 0.5, 1e-6)
    return Model(languages, codes, weights.astype(np.float32), bit_weights / bit_weights.sum())


def train(labelled: DataFrame, max_examples: int = MAX_EXAMPLES, text_col: str = "text", label_col: str = "lang") -> Model:
    """Learns from rows with a text and a label. Without any, the model knows no language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(F.col("text").rlike(r"\p{L}") & F.col("label").isNotNull())
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return Model([UNKNOWN], np.ones((1, 1)), np.zeros((FEATURES + 1, 1), np.float32), np.ones(1))
    each = max(1, max_examples // len(sizes))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    wanted = F.lit(False)
    for label, size in sorted(sizes.items()):
        wanted = wanted | ((F.col("label") == label) & (place < int(min(1.0, each / size) * (1 << 30))))
    counts = F.pandas_udf(lambda texts: texts.map(lambda t: features(t).tobytes()), "binary")
    sample = rows.where(wanted).select("label", place.alias("place"), counts("text").alias("counts")).limit(2 * max_examples).collect()
    sample.sort(key=lambda r: (r["label"], r["place"], bytes(r["counts"])))
    return fit(np.stack([np.frombuffer(r["counts"], np.float32) for r in sample]), [r["label"] for r in sample])


def identified(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` from 0 to 1, and ``ambiguous`` for every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for start in range(0, len(whole), 1000):
                frame = whole.iloc[start:start + 1000]
                best, score, ambiguous = model.decode(np.stack([features(t or "") for t in frame["text"]]))
                letters = frame["letters"].to_numpy(bool) & (model.languages != [UNKNOWN])
                yield pd.DataFrame({"id": frame["id"], "lang_pred": np.where(letters, np.array(model.languages, object)[best], UNKNOWN),
                                    "score": np.where(letters, score, 0.0).astype(float), "ambiguous": ambiguous | ~letters})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInPandas(predict, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)


def held_out(key: Column, parts: int = 5) -> Column:
    """Whether a row is kept out of training: one part in ``parts``, by the CRC-32 of its key."""
    return F.crc32(key.cast("string").cast("binary")) % parts == 0
