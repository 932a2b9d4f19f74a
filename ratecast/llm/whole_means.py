"""Rounds of k-means in whole numbers, shared by vector codes and clusters.

Vectors become whole numbers first, so sums and distances are exact and a rerun
gives the same result on any number of machines.  How the nearest centre is
found is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (points of n rows x parts x size, their rows) to nearest centres and squared distances, each n x parts
Search = Callable[[np.ndarray, pd.DataFrame], tuple[np.ndarray, np.ndarray]]
LARGEST = 1 << 27  # a component beyond this could overflow a squared distance


def finite(vector: str) -> Column:
    """True for a vector that is there and holds no null, NaN or infinite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & fine, F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the finite vectors, the longer one of a tie; 0 without vectors."""
    sizes = vectors.where(finite(vector)).groupBy(F.size(vector).alias("size")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def whole_points(vector: str, scale: int) -> Column:
    """Every component x as floor(scale * x); one too large for exact distances fails the query."""

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * F.lit(float(scale)))
        return F.when(F.abs(scaled) > LARGEST, F.raise_error(F.lit("a vector component is too large for exact distances")).cast("long")).otherwise(scaled)

    return F.transform(vector, whole)


def points_of(column: pd.Series, parts: int) -> np.ndarray:
    """A column of whole-number vectors as an array of rows x parts x size."""
    if not len(column):
        return np.zeros((0, parts, 1), np.int64)
    points = np.stack(column.to_numpy()).astype(np.int64)
    return points.reshape(len(points), parts, -1)


def squared(gaps: np.ndarray) -> np.ndarray:
    """Squared length of every row."""
    return np.einsum("ij,ij->i", gaps, gaps)


def refine(points: DataFrame, centres: np.ndarray, search: Callable[[np.ndarray], Search], rounds: int) -> np.ndarray:
    """``centres`` (parts x entries x size) after some rounds over the column ``point``.

    A round replaces every centre by its members' componentwise floor(sum / count);
    one without members stays.  Tasks add up their members, Spark adds up the tasks,
    and only the new centres reach the driver.
    """
    parts, entries, size = centres.shape
    for _ in range(rounds):

        def add_up(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            nearest = search(centres)
            count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
            for rows in batches:
                members = points_of(rows["point"], parts)
                codes, _ = nearest(members, rows)
                for p in range(parts):
                    np.add.at(count[p], codes[:, p], 1)
                    np.add.at(total[p], codes[:, p], members[:, p])
            part, entry = np.nonzero(count)
            yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

        sums = points.mapInPandas(add_up, "part int, entry int, n long, total array<long>")
        sums = sums.select("part", "entry", "n", F.posexplode("total").alias("at", "total")).groupBy("part", "entry", "at")
        centres = centres.copy()
        for row in sums.agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "total")]).collect():
            centres[row["part"], row["entry"], row["at"]] = int(row["total"]) // int(row["n"])
    return centres
