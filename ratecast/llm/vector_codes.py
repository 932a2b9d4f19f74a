"""Vector compression: each part of a vector is replaced by its nearest codebook entry.

Entries are found by Orchard's search.  Every entry has a list of the others,
nearest first.  A search walks the list of its best entry so far, jumps to the
list of any nearer entry it meets, and never measures an entry twice.  It ends
where the list passes twice the current distance: by the triangle inequality,
no entry from there on can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.storage import stored
from ratecast.llm.whole_means import Search, finite, points_of, refine, squared, usual_length, whole_points


def neighbour_lists(book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, all entries by squared distance from it, and these distances."""
    gaps = ((book[:, None] - book) ** 2).sum(axis=2)
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest_entries(points: np.ndarray, book: np.ndarray, order: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point, the lower index of a tie, and its squared distance.

    All points walk their lists side by side, one list place at a time.
    """
    best, distance = np.zeros(len(points), np.int64), squared(points - book[0])
    seen = np.zeros((len(points), len(book)), dtype=bool)
    seen[:, 0] = True
    place, walking = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(walking):
        here, at = best[walking], place[walking]
        near = gaps[here, at] <= 4 * distance[walking]
        walking, met = walking[near], order[here[near], at[near]]
        place[walking] += 1
        new = ~seen[walking, met]
        rows, met = walking[new], met[new]
        seen[rows, met] = True
        far = squared(points[rows] - book[met])
        better = (far < distance[rows]) | ((far == distance[rows]) & (met < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = met[better], far[better], 0
        walking = walking[place[walking] < len(book)]
    return best, distance


def orchard_search(books: np.ndarray) -> Search:
    """Search in one codebook per part."""
    lists = [neighbour_lists(book) for book in books]

    def search(points: np.ndarray, rows: object) -> tuple[np.ndarray, np.ndarray]:
        found = [nearest_entries(points[:, p], book, *lists[p]) for p, book in enumerate(books)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    return search


def compress_vectors(vectors: DataFrame, *, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",), parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts x entries x size.

    The table has the columns ``keep``, then codes (one entry index per part) and
    error (squared distance to the coded vector, in whole numbers).  Components
    count as floor(scale * x).  Codebooks start from the vectors with the smallest
    vec_id (nulls last, equal ids by components).  Left out are vectors that are
    null, hold a null or non-finite component, or differ in length from most; the
    length must be a multiple of ``parts``.  Repeated rows count each time.  With
    fewer vectors than entries the codebooks are shorter; without any, both results
    are empty.
    """
    length = usual_length(vectors, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = vectors.where(finite(vector) & (F.size(vector) == length) & F.lit(length > 0))
    points = stored(kept.select(*keep, F.col("vec_id").alias("_order"), whole_points(vector, scale).alias("point")), "vector-codes")
    first = points.orderBy(F.asc_nulls_last("_order"), "point").limit(entries).select("point").toPandas()
    books = points_of(first["point"], parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, length // parts), np.int64)
    if len(first):
        books = refine(points.select("point"), books, orchard_search, rounds)

    @F.pandas_udf("codes array<int>, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = orchard_search(books)
        for column in batches:
            codes, distances = search(points_of(column, parts), column)
            yield pd.DataFrame({"codes": list(codes.astype(np.int32)), "error": distances.sum(axis=1)})

    return points.withColumn("_coded", encode("point")).select(*keep, "_coded.codes", "_coded.error"), books
