"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word shingles. Two documents
are linked when their fingerprints differ in few bits, and documents that reach each other by links form a group.

Distinct fingerprints are dealt to shards by a tree of vantage points: at each node, by whether the Hamming distance
to the vantage point is within a radius. By the triangle inequality a fingerprint's partners lie in the other half
only if its own distance is close to that radius, so only then does it visit that half as well. Inside a shard the
same splitting goes on until few fingerprints are left to compare. The result is exact. The share of fingerprints
that visit both halves makes the work grow faster than the number of fingerprints, about as its power 1.6.

A null or empty text has the fingerprint zero and is linked like any other. Copies share a fingerprint and are
compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components, smallest_reached
from rivulet.llm.shared import saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints that a shard holds on average, the most levels of the tree that deals them, and the fingerprints sampled per shard to choose it.
SHARD_SIZE, MAX_LEVELS, SAMPLE_PER_SHARD = 4096, 12, 64
#: Comparisons done at once, and links held before they are merged.
BLOCK, MAX_LINKS = 1 << 18, 4_000_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer. Only A-Z are lower-cased; words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a bigint."""
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64"), "long")(text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Signed numbers would have the bits of their absolute value counted.
    return np.bitwise_count((a ^ b).view(np.uint64))


def vantage_tree(sample: np.ndarray, levels: int) -> list[tuple[int, int]]:
    """Vantage point and radius of each inner node, the children of node i being 2i + 1 and 2i + 2."""
    nodes, parts = [], [sample]
    for _ in range(levels):
        halves = []
        for part in parts:
            point = part[0] if len(part) else np.int64(0)
            near = _distance(part, point)
            radius = int(np.median(near)) if len(part) else 32
            nodes.append((int(point), radius))
            halves += [part[near <= radius], part[near > radius]]
        parts = halves
    return nodes


def _visits(prints: np.ndarray, tree: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Shard, rows, and whether the shard is their home, for each shard in which a row may have partners."""
    def walk(node: int, rows: np.ndarray, home: bool):
        if not len(rows):
            return
        if node >= len(tree):
            yield node - len(tree), rows, home
            return
        point, radius = tree[node]
        far = _distance(prints[rows], np.int64(point)).astype(np.int64)
        yield from walk(2 * node + 1, rows[far <= radius], home)
        yield from walk(2 * node + 2, rows[far > radius], home)
        # Of two partners with different homes, the one whose home lies further right visits the other. A visitor looks on both sides.
        yield from walk(2 * node + 1, rows[(far > radius) & (far <= radius + max_bits)], False)
        if not home:
            yield from walk(2 * node + 2, rows[(far <= radius) & (far > radius - max_bits)], False)
    yield from walk(0, np.arange(len(prints)), True)


def linked(prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the smallest index that it reaches over links which have an end at home."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    label, held = np.arange(len(prints)), 0

    def search(points: np.ndarray, others: np.ndarray) -> None:
        nonlocal label, held
        if not len(points) or not len(others):
            return
        far = _distance(prints[points], prints[points[0]]).astype(np.int64)
        radius = int(np.median(far))
        if len(points) * len(others) <= BLOCK or (far <= radius).all():
            step = max(1, BLOCK // len(points))
            for i in range(0, len(others), step):
                part = others[i:i + step]
                p, o = np.nonzero(_distance(prints[points][:, None], prints[part][None, :]) <= max_bits)
                found.append((points[p], part[o]))
                held += len(p)
                if held > MAX_LINKS:
                    label = smallest_reached(len(prints), *map(np.concatenate, zip(*found, (np.arange(len(prints)), label))))
                    found.clear()
                    held = 0
            return
        other = _distance(prints[others], prints[points[0]]).astype(np.int64)
        search(points[far <= radius], others[other <= radius + max_bits])
        search(points[far > radius], others[other > radius - max_bits])

    search(np.flatnonzero(home), np.arange(len(prints)))
    return smallest_reached(len(prints), *map(np.concatenate, zip(*found, (np.arange(len(prints)), label))))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows ``a``, ``b`` that connect every two rows of ``prints`` (``node``, ``fp``; each fp once) within ``max_bits``, directly or over others."""
    n = prints.count()
    levels = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(n, 1) / SHARD_SIZE)))))
    wanted = SAMPLE_PER_SHARD << levels
    sample = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(min(1.0, wanted / max(n, 1)) * (1 << 30))).select("fp").limit(2 * wanted)
    tree = vantage_tree(np.array(sorted((r[0] for r in sample.collect()), key=lambda x: x * 0x9E3779B97F4A7C15 % 2**64), dtype=np.int64), levels) if levels else []

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fp"].to_numpy(np.int64)
            for shard, rows, home in _visits(values, tree, max_bits):
                yield frame.iloc[rows].assign(shard=shard, home=home)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        label = linked(frame["fp"].to_numpy(np.int64), frame["home"].to_numpy(bool), max_bits)
        node = frame["node"].to_numpy()
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    dealt = prints.select("node", "fp").mapInPandas(deal, "node long, fp long, shard int, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id``, the smallest id of the document's group, for every document."""
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = saved(prints.groupBy("fp").agg(F.min("id").alias("node")))
    groups = connected_components(links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns. Of rows that share this id, the smallest text stays."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where(F.col(id_col) == F.col("component_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(found.select(F.col(id_col).alias("id")), "id", "left_semi")
    order = F.row_number().over(Window.partitionBy("id").orderBy(f"row.{text_col}"))
    return rows.withColumn("place", order).where("place = 1").select("row.*")
