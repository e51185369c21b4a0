"""Exact search for the vectors with the largest inner products, over an index ordered by impact.

Vectors are rounded down to whole numbers. Blocks of them are indexed by dimension, with the entries grouped into
segments by the size of their impact, its power of two. A search goes through the segments of a block from the
largest impact down and adds up scores. After each segment, the entries still to come can change a score by no more
than the length of the query times the length of what is left of the vector. Once at most ``4 * k`` vectors per query
can still be among the best ``k``, the search stops, and these are scored exactly. If that can't be shown, it goes on
to the last segment. Nothing is left out on a guess.

Vectors that are null or hold a null, NaN or infinite component take no part. Shorter vectors count as filled up with
zeros. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.shared import saved

K, SCALE = 20, 64
#: Vectors in a block of the index, and queries searched at once.
BLOCK, QUERIES = 8192, 512
_BLOCK = "ids binary, width int, vectors binary"


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of ``id``, ``vector`` as blocks of at most ``size``, each one row."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), size):
                part = frame.iloc[start:start + size]
                width = max(map(len, part["vector"]))
                block = np.zeros((len(part), width), np.int64)
                for row, vector in zip(block, part["vector"]):
                    row[:len(vector)] = vector
                yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()], "width": [width], "vectors": [block.tobytes()]})
    return rows.mapInPandas(pack, _BLOCK)


def segments(vectors: np.ndarray) -> list[np.ndarray]:
    """The entries of ``vectors`` by size of impact, largest first; each segment has zeros elsewhere."""
    level = np.frexp(np.abs(vectors).astype(np.float64))[1]
    return [np.where(level == x, vectors, 0).astype(np.float64) for x in sorted(set(level[vectors != 0].ravel().tolist()), reverse=True)]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, index: list[np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, ids and exact scores of the best ``k`` vectors of a block for each query, itself left out."""
    q = queries.astype(np.float64)
    length = np.sqrt((q**2).sum(1))[:, None]
    own = query_ids[:, None] == ids[None, :]
    scores = np.zeros(own.shape)
    left = (vectors.astype(np.float64) ** 2).sum(1)
    possible = ~own
    for segment in index:
        scores += q @ segment.T
        left = np.maximum(0, left - (segment**2).sum(1))
        if len(ids) <= k:
            break
        # The margin covers rounding of the floating-point bound; the scores that are returned are whole numbers.
        slack = length * np.sqrt(left)[None, :] + 1e-9 * (np.abs(scores) + 1)
        low = np.where(own, -np.inf, scores - slack)
        sure = np.partition(low, -k, axis=1)[:, -k][:, None]
        possible = (scores + slack >= sure) & ~own
        if possible.sum(1).max() <= 4 * k:
            break
    for row, query_id in enumerate(query_ids):
        found = np.flatnonzero(possible[row])
        exact = vectors[found] @ queries[row]
        first = np.lexsort((ids[found], -exact))[:k]
        yield int(query_id), ids[found][first], exact[first]


def top_k(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the best ``k`` other vectors for each row that ``is_query`` holds for."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.forall("vector", ok) & (F.size("vector") > 0))
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    )
    index = saved(_packed(rows.select("id", "vector"), BLOCK))
    slabs = max(1, index.count())
    asked = _packed(rows.where("asks").select("id", "vector").coalesce(max(1, min(slabs, rows.rdd.getNumPartitions()) // 4)), QUERIES)
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "vectors")], F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"))
    index = index.withColumn("slab", F.pmod(F.xxhash64("ids"), F.lit(slabs)).cast("int"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, block = None, None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if known != row.ids:
                    ids = np.frombuffer(row.ids, np.int64)
                    own = np.frombuffer(row.vectors, np.int64).reshape(len(ids), row.width)
                    known, block = row.ids, (own, ids, segments(own))
                own, ids, parts = block
                query_ids = np.frombuffer(row.q_ids, np.int64)
                queries = np.frombuffer(row.q_vectors, np.int64).reshape(len(query_ids), row.q_width)
                width = max(row.width, row.q_width)
                fill = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m
                found = list(best_of_block(fill(queries), query_ids, fill(own), ids, [fill(p) for p in parts], k))
                yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                                    "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    found = index.join(asked, "slab").drop("slab").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
