"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target share of all words.  A document is taken a whole number
of times, plus once more with the fractional rest as its inclusion probability.
The cube method settles those fractions: within a group it moves the
probabilities of three documents at a time along the null space of the balancing
constraints, so that expected words and expected documents stay exact, until one
of the three is decided.  Groups leave at most two open documents each; these are
grouped again, level by level, until only a small landing problem remains in each
source.  A dozen documents are held back for it, so that among all ways to settle
them one comes close to the target.

All chance comes from hashes of doc_id: reruns agree.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import stored

WORDS = r"[^ \t-\r]+"
CLOSE = 1e-9
LANDING = 12  # documents of a source held back for the landing problem


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """source, source_size, target: shares of all words by weight, capped.

    ``sizes`` has columns source and size.  Sources in code-point order, null
    last, take ``weights`` in turn.  No target exceeds ``most`` times its source;
    what a cap leaves over is shared among the others by weight.  The caps that
    bind are those with the smallest cap per weight, so one running sum over the
    list of sources settles all of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sources.select("source", "source_size", turn.alias("weight")).withColumn("cap", F.col("source_size") * F.lit(most))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / rest)
    bound = F.col("cap") < F.col("level") * F.col("weight")
    shared = F.max(F.when(~bound, F.col("level"))).over(everything)
    return level.withColumn("shared", shared).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def with_source(rows: DataFrame, facts: DataFrame, small: int = 100_000) -> DataFrame:
    """``rows`` with the columns of ``facts``, one row per source; broadcast if there are few sources."""
    facts = facts.withColumnRenamed("source", "source_")
    facts = F.broadcast(facts) if facts.count() <= small else facts
    return rows.join(facts, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")


def cube_flight(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move ``chance`` to 0 or 1, three at a time, keeping its sum and its sum of sizes.

    Two constraints over three open documents leave one direction, in which the
    first bound reached decides a document.  At most two stay open.
    """
    out, open_ = chance.astype(float).tolist(), []
    x, u = size.astype(float).tolist(), draws.tolist()
    for k in range(len(out)):
        if not CLOSE < out[k] < 1 - CLOSE:
            out[k] = float(round(out[k]))
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        i, j, _ = open_
        way = (x[j] - x[k], x[k] - x[i], x[i] - x[j])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - out[m]) / w if w > 0 else -out[m] / w for m, w in zip(open_, way) if w)
        down = min(out[m] / w if w > 0 else (out[m] - 1) / w for m, w in zip(open_, way) if w)
        move = up if u[k] * (up + down) < down else -down  # keeps every probability's expectation
        for m, w in zip(open_, way):
            out[m] = min(1.0, max(0.0, out[m] + move * w))
        still = [m for m in open_ if CLOSE < out[m] < 1 - CLOSE]
        for m in open_:
            if m not in still:
                out[m] = float(round(out[m]))
        open_ = still
    return np.array(out)


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The 0/1 choice whose words, then documents, come closest to their expectation."""
    choices = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    words = np.abs(choices @ size - size @ chance)
    documents = np.abs(choices.sum(axis=1) - chance.sum())
    return choices[np.lexsort((documents, words))[0]].astype(float)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """One group's flight; a source that fits one group also lands."""
    rows = rows.sort_values(["draw", "doc_id", "part"])
    last = rows["groups"].iloc[0] == 1
    size, chance = rows["size"].to_numpy(float), rows["chance"].to_numpy(float).copy()
    held = np.flatnonzero((chance > CLOSE) & (chance < 1 - CLOSE))[-LANDING:] if last else np.empty(0, int)
    flying = np.setdiff1d(np.arange(len(size)), held)
    chance[flying] = cube_flight(chance[flying], size[flying], rows["draw"].to_numpy()[flying])
    if last:
        open_ = np.flatnonzero((chance > 0) & (chance < 1))
        chance[open_] = land(size[open_], chance[open_])
    return rows.assign(chance=chance)


def balanced_sample(units: DataFrame, group_rows: int = 20_000) -> DataFrame:
    """source, doc_id, part, size, draw, chance (0 or 1): the cube method over all ``units``.

    ``chance`` comes in as inclusion probability; ``draw`` is uniform in [0, 1).
    A level splits every source into groups of about ``group_rows`` and passes on
    what they leave open, so no task holds a large source whole.  A source lands at
    the level where it fits one group, whatever the others hold.
    """
    names = units.columns
    settled = []
    level = 0
    while True:
        counts = stored(units.groupBy("source").agg(F.ceil(F.count("*") / F.lit(group_rows)).alias("groups")), "cube-groups")
        most = counts.agg(F.max("groups")).first()[0]
        if not most:
            break
        place = F.pmod(F.xxhash64("doc_id", "part", F.lit(level)), F.col("groups"))
        dealt = with_source(units, counts).select(*names, "groups", place.alias("bucket"))
        moved = stored(dealt.groupBy("source", "bucket").applyInPandas(_settle, dealt.schema).select(names), "cube-level")
        if most == 1:
            settled.append(moved)
            break
        fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(moved.where(~fractional))
        units, level = moved.where(fractional), level + 1
    if not settled:
        return units
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3) -> DataFrame:
    """doc_id, source, size, source_size, target, copies: how often each document is taken.

    Size is the number of words; null texts have none.  A document is taken at
    most ``most`` times.  Repeated rows are separate units.  Rows without source
    form a source of their own.  Empty input gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size"))
    # Repeated rows get a number each, so that chance can tell them apart.
    rows = rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("parts"))
    sizes = stored(rows.withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), "parts"))).drop("parts"), "document-sizes")
    targets = stored(source_targets(sizes, weights, float(most)), "source-targets")
    rate = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(float(most))), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", "part", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    units = with_source(sizes, targets).select("source", "doc_id", "part", "size", draw.alias("draw"), (rate - F.floor(rate)).alias("chance"))
    moved = balanced_sample(units)
    chosen = with_source(moved, targets)
    return chosen.select("doc_id", "source", "size", "source_size", "target", (F.floor(rate) + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as often as they are taken, columns unchanged.

    Rows that share a doc_id are repeated by their mean number of copies, rounded;
    rows without doc_id are taken once.
    """
    taken = mix_sources(docs.where(F.col("doc_id").isNotNull()), weights, most).groupBy("doc_id").agg(F.round(F.avg("copies")).cast("int").alias("copies_"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("d")).join(
        taken, F.col("d.doc_id") == F.col("doc_id"), "left")
    times = F.coalesce("copies_", F.when(F.col("d.doc_id").isNull(), 1).otherwise(0))
    return rows.where(times > 0).select("d", F.explode(F.array_repeat(F.lit(1), times))).select("d.*")
