"""Clusters of vectors: k-means in which a table of pivot distances saves most distances.

A few fixed pivots are chosen once, and every vector's distances to them are
stored with it.  A round measures only how far the centroids lie from the
pivots.  By the triangle inequality, a vector is at least as far from a centroid
as their distances to any pivot differ, so a centroid whose bound exceeds the best
distance so far is passed over.  The others get exact whole-number distances.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.storage import stored
from ratecast.llm.whole_means import Search, finite, points_of, refine, squared, whole_points

SLACK = 1e-9  # relative; far above the rounding of square roots


def spread_out(candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the candidates, each the farthest from those before it."""
    chosen, gap = [0], squared(candidates - candidates[0])
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(candidates - candidates[chosen[-1]]))
    return candidates[chosen]


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    return np.sqrt(np.stack([squared(points - p) for p in pivots], axis=1))


def nearest_centroids(points: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every point, the smaller number of a tie, and its squared distance.

    ``known`` holds the points' distances to the pivots.
    """
    bounds = np.zeros((len(points), len(centroids)))
    for ours, theirs in zip(known.T, to_pivots(centroids, pivots).T):
        slack = SLACK * (ours[:, None] + theirs)
        np.maximum(bounds, np.abs(ours[:, None] - theirs) - slack, out=bounds)
    best = bounds.argmin(axis=1)
    distance = squared(points - centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] ** 2 <= distance) & (best != number))
        far = squared(points[rows] - centroid)
        better = (far < distance[rows]) | ((far == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, far[better]
    return best, distance


def pivot_search(pivots: np.ndarray) -> Callable[[np.ndarray], Search]:
    """Makes, for given centroids, a search that reads stored pivot distances."""

    def for_centroids(centroids: np.ndarray) -> Search:
        def search(points: np.ndarray, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            best, distance = nearest_centroids(points[:, 0], np.stack(rows["known"].to_numpy()), centroids[0], pivots)
            return best[:, None], distance[:, None]

        return search

    return for_centroids


def cluster_vectors(vectors: DataFrame, *, vector: str = "embedding", length: int = 64, clusters: int = 40, rounds: int = 5,
                    scale: int = 256, seed: int = 2, pivots: int = 8) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of all vectors, and the centroids.

    Components count as floor(scale * x).  Centroids start as the vectors whose
    "seed:vec_id" has the smallest SHA-256 (a null id last, equal ids by components).
    Left out are vectors of another length, null ones, and those that hold a null or
    non-finite component.  Repeated rows count each time.  With fewer vectors than
    clusters there are fewer centroids; without any, both results are empty.
    """
    kept = vectors.where(finite(vector) & (F.size(vector) == length)).select("vec_id", whole_points(vector, scale).alias("point"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(draw), "point").limit(clusters).select("point").toPandas()
    centroids = points_of(first["point"], 1).transpose(1, 0, 2) if len(first) else np.zeros((1, 0, length), np.int64)
    fixed = spread_out(centroids[0], pivots) if len(first) else centroids[0]

    @F.pandas_udf("array<double>")
    def measure(column: pd.Series) -> pd.Series:
        return pd.Series(list(to_pivots(points_of(column, 1)[:, 0], fixed)), dtype=object)

    points = stored(kept.withColumn("known", measure("point")), "pivot-distances")
    searches = pivot_search(fixed)
    if len(first):
        centroids = refine(points.select("point", "known"), centroids, searches, rounds)

    @F.pandas_udf("cluster int, distance long")
    def assign(column: pd.Series, known: pd.Series) -> pd.DataFrame:
        best, distance = searches(centroids)(points_of(column, 1), pd.DataFrame({"known": known}))
        return pd.DataFrame({"cluster": best[:, 0], "distance": distance[:, 0]})

    return points.withColumn("_nearest", assign("point", "known")).select("vec_id", "_nearest.cluster", "_nearest.distance"), centroids[0]
