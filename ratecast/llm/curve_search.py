"""Nearest neighbours along shifted space-filling curves, made exact by a final check.

Vectors are projected to a few dimensions at random, shifted, and ordered along
a Hilbert curve, which keeps most neighbours close together.  Several such
orderings are range-partitioned and cut into blocks.  A query is compared with
its own block and the two beside it in every ordering, so what one curve tears
apart another one keeps.

That gives every query a distance within which its neighbours must lie.  A last
pass searches the blocks of the first curve that reach into that distance: each
block lies in a ball, and the triangle inequality rules out those too far away.
Vectors with structure leave few blocks to search; vectors without any leave
nearly all, and then the pass costs as much as comparing queries with all rows.

Equal vectors are merged first, so a vector shared by many rows is searched once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import stored
from ratecast.llm.whole_means import finite, usual_length
from ratecast.operators.joins import entity_join

DIMENSIONS, BITS = 8, 7  # of the projected grid; their product fits a long
QUERY_BLOCKS = 16  # blocks of the first curve whose queries are checked together
SLICE = 256  # queries compared at a time


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every grid cell (rows x dimensions) along the Hilbert curve.

    From the highest bit down, each axis's bit decides whether the lower bits of
    the first axis are mirrored or swapped with the axis's own; the bits left over,
    Gray-decoded and interleaved, are the place (Skilling, 2004).
    """
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flips:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def curve_keys(vectors: np.ndarray, spread: float, curves: int, seed: int) -> np.ndarray:
    """Key of every vector on every curve; each has its own projection and shift."""
    random, keys = np.random.default_rng(seed), []
    for _ in range(curves):
        directions, _ = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))
        placed = np.arctan(vectors @ directions / spread) / np.pi + 0.5 + random.random(directions.shape[1])
        keys.append(hilbert_keys((placed / 2 * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) + 0.0  # -0.0 becomes 0.0


def _distinct_vectors(rows: DataFrame, length: int, k: int, curves: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The query rows (vec_id, digest), and one row per distinct vector.

    A vector comes with its k + 1 smallest ids, which is as many as a query can need.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usual = rows.agg(F.percentile_approx(size, 0.5)).first()[0]
    spread = (usual or 1.0) / length**0.5 if length else 1.0

    @F.pandas_udf("digest string, keys array<long>")
    def place(column: pd.Series) -> pd.DataFrame:
        vectors = _matrix(column)
        return pd.DataFrame({"digest": [hashlib.md5(v.tobytes()).hexdigest() for v in vectors], "keys": list(curve_keys(vectors, spread, curves, seed))})

    placed = stored(rows.withColumn("_placed", place("vector")).select("vec_id", "asked", "vector", "_placed.*"), "curve-keys")
    single = placed.groupBy("digest", "asked", "vec_id").agg(F.first("vector").alias("vector"), F.first("keys").alias("keys"))
    order = F.row_number().over(Window.partitionBy("digest", "asked").orderBy("vec_id"))
    few = single.withColumn("n", order).where(F.col("n") <= k + 1)
    vectors = few.groupBy("digest").agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"), F.bool_or("asked").alias("asked"),
                                        F.first("vector").alias("vector"), F.first("keys").alias("keys"))
    return placed.where("asked").select(F.col("vec_id").alias("query_id"), "digest").distinct(), vectors


def _in_blocks(vectors: DataFrame, block: int) -> DataFrame:
    """Every vector once per curve, in curve order, with the number of its block.

    A block that two curves share counts as a shorter one for each.
    """
    along = vectors.select("digest", "ids", "asked", "vector", F.posexplode("keys").alias("curve", "key"))
    along = along.repartitionByRange("curve", "key", "digest").sortWithinPartitions("curve", "key", "digest")
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in every partition
    along = stored(along.withColumns({"part": F.spark_partition_id(), "row": row}), "curve-order")
    sizes = along.groupBy("part").count()  # one row per partition
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return along.join(F.broadcast(before), "part").withColumn("block", F.floor((F.col("before") + F.col("row")) / block)).drop("part", "row", "before", "key")


def _search(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """digest, vec_id, score: the k + 1 nearest ids of every query in each group it shares with a block.

    Both tables have the columns ``crowd`` and ``block``, which name the group.
    """

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        digests, near_ids, scores = [], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asked) and len(there):
            points, lengths = _matrix(there["vector"]), there["ids"].map(len).to_numpy()
            ids, owner = np.concatenate(there["ids"].to_numpy()), np.repeat(np.arange(len(there)), lengths)
            norms = np.einsum("ij,ij->i", points, points)
            for at in range(0, len(asked), SLICE):
                some = asked.iloc[at:at + SLICE]
                wanted = _matrix(some["vector"])
                rough = norms - 2 * wanted @ points.T  # squared distance less the query's own norm
                most = min(k + 1, len(points))
                cut = np.partition(rough, most - 1, axis=1)[:, most - 1]
                cut += 1e-9 * (norms.max() + np.einsum("ij,ij->i", wanted, wanted))  # far above rounding
                for digest, query, near in zip(some["digest"], wanted, rough <= cut[:, None]):
                    rows = np.flatnonzero(near[owner])
                    score = np.sqrt(((points[owner[rows]] - query) ** 2).sum(axis=1))
                    first = np.lexsort((ids[rows], score))[:k + 1]
                    digests += [digest] * len(first)
                    near_ids.append(ids[rows][first])
                    scores.append(score[first])
        return pd.DataFrame({"digest": np.array(digests, dtype=object), "vec_id": np.concatenate(near_ids), "score": np.concatenate(scores)})

    named = queries.select(*[F.col(c).alias(c) for c in ("crowd", "block", "digest", "vector")])  # both tables may stem from one
    there = blocks.select("crowd", "block", "ids", "vector").groupBy("crowd", "block")
    return named.groupBy("crowd", "block").cogroup(there).applyInPandas(compare, "digest string, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k + 1 nearest ids of every query vector, each id once."""
    order = F.row_number().over(Window.partitionBy("digest").orderBy("score", "vec_id"))
    return found.groupBy("digest", "vec_id").agg(F.min("score").alias("score")).withColumn("n", order).where(F.col("n") <= k + 1)


def _balls(rows: DataFrame, group: str) -> DataFrame:
    """Centre and radius of every group's vectors, and the farthest ``reach`` among them."""

    def enclose(members: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(members["vector"])
        centre = vectors.mean(axis=0)
        radius = np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max()
        return pd.DataFrame({group: members[group].iloc[:1], "centre": [centre], "radius": radius, "reach": members["reach"].max()})

    return rows.select(group, "vector", "reach").groupBy(group).applyInPandas(enclose, f"{group} long, centre array<double>, radius double, reach double")


def nearest_neighbours(vectors: DataFrame, asked: Column, *, vector: str = "embedding", k: int = 10, curves: int = 4,
                       block: int = 4096, seed: int = 0, check: bool = True) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest other rows of every row that ``asked`` holds for.

    score is the Euclidean distance in double precision; of equal ones the smaller
    vec_id comes first.  With fewer than ``k`` others, all are returned.  Rows without
    vec_id take no part, nor do vectors that are null, zero, hold a null or non-finite
    component, or differ in length from most.  Rows with equal vec_id are one entry: a
    query never finds its own id, and an id is found once, at its nearest vector.
    Without ``check`` only the curves are searched, which is faster and approximate.
    """
    length = usual_length(vectors, vector)
    some = F.exists(vector, lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & finite(vector) & (F.size(vector) == length) & some)
    rows = usable.select(F.col("vec_id").cast("long"), F.coalesce(asked, F.lit(False)).alias("asked"), F.col(vector).alias("vector"))
    queries, distinct = _distinct_vectors(rows, length, k, curves, seed)
    blocks = _in_blocks(distinct, block)

    beside = F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1))
    nearby = blocks.where("asked").select("digest", "vector", F.col("curve").alias("crowd"), beside.alias("block"))
    best = stored(_best(_search(nearby, blocks.withColumnRenamed("curve", "crowd"), k), k), "curve-neighbours")

    if check:
        reach = best.groupBy("digest").agg(F.when(F.count("*") == k + 1, F.max("score")).otherwise(float("inf")).alias("reach"))
        once = blocks.where("curve = 0")
        crowds = once.where("asked").withColumn("crowd", F.floor(F.col("block") / QUERY_BLOCKS)).drop("block").join(reach, "digest")
        theirs = _balls(once.withColumn("reach", F.lit(0.0)), "block").drop("reach")
        apart = F.sqrt(F.aggregate(F.zip_with("centre", "there", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
        # One row per crowd of queries and per block, not per vector.
        pairs = _balls(crowds, "crowd").crossJoin(theirs.withColumnsRenamed({"centre": "there", "radius": "around"}))
        pairs = stored(pairs.where(apart - F.col("radius") - F.col("around") <= F.col("reach") * (1 + 1e-9)).select("crowd", "block"), "curve-pairs")
        checked = _search(crowds.join(pairs, "crowd"), once.join(pairs, "block"), k)
        best = _best(best.select("digest", "vec_id", "score").unionByName(checked), k)

    answers = best.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    own = entity_join(queries, stored(answers, "curve-answers"), "digest")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")
