"""Clusters vectors around centroids in whole numbers, and skips most distances by bounds from an n-simplex projection.

A few vectors serve as pivots. They span a simplex, and the distances of a point to them fix its apex: its place in the
space of the pivots and its height above it. Two apexes bound the distance of their points: the points are no closer than if
they stood on the same side, and no further than if they stood on opposite sides. The distances to the pivots are computed
once and stored with each vector. In every round only the centroids get new apexes; a centroid whose lower bound is above
another one's upper bound can't be the nearest, and the few that are left are compared exactly.

Vectors that are null, have another width or hold a null, NaN or infinite component take no part. Equal distances go to the
smaller cluster number. Repeated rows count as often as they occur. With fewer vectors than clusters, each vector starts
one; an empty table has no clusters. Squared distances have to fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import saved, whole_vectors

CLUSTERS, ROUNDS, SCALE, WIDTH, SEED = 16, 3, 64, 64, 1
#: Pivots of the projection, and how far each has to stand off the space of those before it, as a share of its distance.
PIVOTS, MIN_HEIGHT = 8, 1e-2
#: Room for rounding in the bounds, as a share of the squared distances that they come from.
MARGIN = 1e-6


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every one of a few others."""
    return np.stack([((points - other) ** 2).sum(1) for other in others], axis=1)


class Simplex:
    """The simplex of some pivots, chosen from ``points`` so that each adds a dimension."""

    def __init__(self, points: np.ndarray, size: int = PIVOTS):
        self.pivots = points[:1]
        self.edges = np.zeros((0, points.shape[1]))
        for point in points[1:]:
            edge = (point - points[0]).astype(float)
            rest = edge - self._axes().T @ (self._axes() @ edge)
            if len(self.pivots) < size and np.linalg.norm(rest) > MIN_HEIGHT * np.linalg.norm(edge):
                self.pivots = np.vstack([self.pivots, point])
                self.edges = np.vstack([self.edges, edge])

    def _axes(self) -> np.ndarray:
        return np.linalg.qr(self.edges.T)[0].T

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Coordinates of points from their squared distances to the pivots, one row per point, the height last."""
        along = (squared[:, :1] - squared[:, 1:] + (self.edges**2).sum(1)) / 2
        place = np.linalg.solve(np.linalg.qr(self.edges.T)[1].T, along.T).T
        height = np.sqrt(np.maximum(0, squared[:, 0] - (place**2).sum(1)))
        return np.column_stack([place, height])


def may_be_nearest(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For every point and centre, whether the bounds leave room for this centre to be the nearest one."""
    apart = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    height, other = apexes[:, None, -1], centres[None, :, -1]
    room = MARGIN * (1 + (apexes**2).sum(1)[:, None] + (centres**2).sum(1)[None, :])
    return apart + (height - other) ** 2 - room <= (apart + (height + other) ** 2 + room).min(1)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every vector."""
    best, far = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    possible = may_be_nearest(apexes, centres)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = distance < far[rows]
        best[rows[closer]], far[rows[closer]] = number, distance[closer]
    return best, far


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH, seed: int = SEED,
              id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Id, ``cluster``, squared ``distance`` to its ``centroid``, and the sum of distances in the cluster and in all (``cluster_inertia``, ``inertia``).

    The first centroids are the vectors whose ids have the smallest SHA-256 with the seed. After each round a centroid
    moves to the mean of its vectors, rounded down; one without vectors stays.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).alias("id"), whole_vectors(F.col(vector_col), scale).alias("vector")).where(F.size("vector") == width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    id_type = whole.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance long"
    if not first:
        sums = "cluster_inertia long, inertia long, centroid array<bigint>"
        return spark.createDataFrame([], f"{result}, {sums}").withColumnRenamed("id", id_col)
    centroids = np.array([row.vector for row in first], np.int64)
    simplex = Simplex(centroids)

    def with_pivot_distances(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(to_pivots=list(squared_distances(np.stack(frame["vector"]), simplex.pivots)))

    rows = saved(whole.mapInPandas(with_pivot_distances, f"id {id_type}, vector array<bigint>, to_pivots array<bigint>"))

    def assigned(frames: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
        centres = simplex.apexes(squared_distances(centroids, simplex.pivots))
        for frame in frames:
            if len(frame):
                points = np.stack(frame["vector"])
                yield frame, points, *nearest(points, simplex.apexes(np.stack(frame["to_pivots"])), centroids, centres)

    for _ in range(rounds):
        def sums_of_task(frames: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            # The last column counts the vectors.
            sums = np.zeros((len(centroids), width + 1), np.int64)
            for _, points, best, _ in assigned(frames, centroids):
                for number in np.unique(best):
                    own = points[best == number]
                    sums[number] += np.append(own.sum(0), len(own))
            cluster, place = np.indices(sums.shape)
            yield pd.DataFrame({"cluster": cluster.ravel(), "place": place.ravel(), "total": sums.ravel()})

        totals = np.zeros((len(centroids), width + 1), np.int64)
        for cluster, place, total in rows.mapInPandas(sums_of_task, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total")).collect():
            totals[cluster, place] = total
        centroids = np.where(totals[:, -1:] > 0, totals[:, :-1] // np.maximum(totals[:, -1:], 1), centroids)

    def final(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, _, best, far in assigned(frames, centroids):
            yield pd.DataFrame({"id": frame["id"], "cluster": best, "distance": far})

    found = saved(rows.mapInPandas(final, result))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    described = spark.createDataFrame([(number, own, sum(inertia.values()), centroids[number].tolist()) for number, own in inertia.items()],
                                      "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return (
        found.join(F.broadcast(described), "cluster")  # One row per cluster.
        .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    )
