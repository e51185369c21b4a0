"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

A document's signature holds the minima of its shingle hashes under many hash functions. Documents that agree in all minima
of a band are candidates. Of every minimum only the lowest bits are kept; the share of equal ones, corrected for those that
agree by chance, estimates how similar two candidates are. Those whose estimate leaves room for a link form groups, and only
within a group full sets are compared. Documents are linked when their sets have at least ``min_percent`` of their union in
common; documents that reach each other by links form a component.

Documents with equal sets are compared once, however many there are. A comparison is left out where both documents are known
to be connected already, so a group of near copies takes about one comparison per document. Larger groups are split, and
every two of their parts meet in one task.

With the default bands, a pair at the limit of 85 % is missed with a chance of 1 in 100 million. The margin of the estimate
leaves out fewer than that. Null texts and texts without words have an empty set and are linked with nothing. Rows that share an id are
taken for one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components, smallest_reached
from rivulet.llm.shared import saved

SHINGLE_WORDS, MIN_PERCENT = 5, 85
#: Bands and minima per band, bits kept of each minimum, and how far an estimate may be below the similarity looked for.
BANDS, BAND_ROWS, BITS, MARGIN = 32, 5, 2, 0.27
#: Signatures, and shingles in all, up to which a group stays in one part.
PART_SIGNATURES, PART_SHINGLES = 4096, 2_000_000
_FACTORS = np.random.default_rng(5).integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_WORDS = _WordHashes()


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles. Only A-Z are lower-cased; words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    total = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        total = (total ^ total >> np.uint64(29)) * _MIX + hashes[i:i + len(total)]
    return np.unique(total)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """A hash of each band, and the lowest bits of all minima."""
    minima = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        minima = np.minimum(minima, (_FACTORS[:, None] * shingles[None, start:start + 1024]).min(1))
    minima >>= np.uint64(32)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, BAND_ROWS).T:
        bands = (bands ^ bands >> np.uint64(29)) * _MIX + column
    kept = minima[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
    return bands.view(np.int64), np.packbits(kept.T.astype(np.uint8), axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of the sets behind rows of packed bits: the share of equal minima without those that agree by chance."""
    differ = np.bitwise_or.reduce((a ^ b).reshape(len(a), BITS, -1), axis=1)
    equal = 1 - np.bitwise_count(differ).sum(1) / len(_FACTORS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _spread(rows: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """``rows`` of groups with two rows or more, sorted so that each group, or two parts of a large one, are neighbours.

    ``task`` numbers what belongs together. Every two rows of a group have a task in common.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.sum(weight) / limit).cast("int").alias("parts")).where("n > 1").drop("n")
    part, others = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    return (
        rows.join(sizes, group).withColumn("part", part)
        .withColumn("other", F.explode(F.filter(others, lambda x: (x != F.col("part")) | (F.col("parts") == 1))))
        .withColumn("task", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
        .drop("parts", "part", "other").repartition("task").sortWithinPartitions("task", "node")
    )


def _whole_tasks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in frames that never end within a task."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        task = frame["task"].to_numpy()
        end = int(np.argmax(task == task[-1])) if len(task) else 0
        rest = frame.iloc[end:]
        if end:
            yield frame.iloc[:end]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def forest(task: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows which reach each other within their task. ``linked`` tells which of the given pairs are linked."""
    label, links = np.arange(len(task)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    row, step = np.arange(len(task)), 0
    while len(row):
        step += 1
        row = row[row < len(task) - step]
        row = row[task[row] == task[row + step]]
        open_ = row[label[row] != label[row + step]]
        found = open_[linked(open_, open_ + step)] if len(open_) else open_
        if len(found):
            links.append((found, found + step))
            label = smallest_reached(len(task), np.concatenate([found, label]), np.concatenate([found + step, np.arange(len(task))]))
    return tuple(map(np.concatenate, zip(*links)))


def _may_link(frame: pd.DataFrame, min_percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sizes, bits = frame["n_shingles"].to_numpy(np.int64), np.frombuffer(b"".join(frame["bits"]), np.uint8).reshape(len(frame), -1)

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        alike = 100 * np.minimum(sizes[a], sizes[b]) >= min_percent * np.maximum(sizes[a], sizes[b])
        return alike & (estimated_similarity(bits[a], bits[b]) >= min_percent / 100 - MARGIN)
    return test


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id of the document's component, for every document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(text, shingle_words) for text in frame["text"]]
            signed = [signature(s) if len(s) else (None, None) for s in sets]
            yield pd.DataFrame({"id": frame["id"], "n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                "bands": [s[0] for s in signed], "bits": [s[1] for s in signed]})

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_tasks(frames):
            a, b = forest(frame["task"].to_numpy(), _may_link(frame, min_percent))
            node = frame["node"].to_numpy()
            yield pd.DataFrame({"a": node[a], "b": node[b]})

    def confirmed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_tasks(frames):
            texts, may_link, sets = frame["text"].to_numpy(), _may_link(frame, min_percent), {}

            def shingles(row: int) -> np.ndarray:
                if row not in sets:
                    sets[row] = shingle_set(texts[row], shingle_words)
                return sets[row]

            def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                found = may_link(a, b)
                for i in np.flatnonzero(found):
                    one, other = shingles(a[i]), shingles(b[i])
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    found[i] = 100 * common >= min_percent * (len(one) + len(other) - common)
                return found

            a, b = forest(frame["task"].to_numpy(), linked)
            node = frame["node"].to_numpy()
            yield pd.DataFrame({"a": node[a], "b": node[b]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInPandas(sign, f"id {id_type}, n_shingles long, digest binary, bands array<bigint>, bits binary"))
    distinct = saved(signed.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "bits", "bands")).alias("first"))
                     .select("digest", F.col("first.id").alias("node"), "first.n_shingles", "first.bits", "first.bands"))

    edges = f"a {id_type}, b {id_type}"
    in_band = distinct.select("node", "n_shingles", "bits", F.explode("bands").alias("band"))
    alike = connected_components(_spread(in_band, "band", F.lit(1), PART_SIGNATURES).mapInPandas(candidates, edges))
    groups = alike.unionByName(alike.select(F.col("component").alias("node"), "component").distinct())
    members = distinct.drop("bands", "digest").join(groups, "node").join(texts.withColumnRenamed("id", "node"), "node")
    components = connected_components(_spread(members, "component", F.col("n_shingles"), PART_SHINGLES).mapInPandas(confirmed, edges))

    named = distinct.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, "digest", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
