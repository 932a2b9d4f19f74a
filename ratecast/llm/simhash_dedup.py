"""Near-duplicate documents: SimHash fingerprints searched with vantage-point trees.

A fingerprint has 64 bits, one vote of all word shingles each.  Two fingerprints
that differ in at most three bits have a 32-bit half in which they differ in at
most one.  So each half gets a vantage-point tree over its own Hamming distance:
a node splits fingerprints by their distance to a vantage point, and a search
with radius one leaves out a side that the triangle inequality rules out.  The
top of each tree, learned from a bounded sample, deals fingerprints to shards; a
fingerprint near a boundary also visits the shards across it.  Inside a shard the
tree goes on down to small leaves, where all 64 bits are compared.  Every pair
within the distance meets in the home shard of either one, so none is lost.

Equal fingerprints are merged before the search, and shards return a spanning
forest of their links rather than all pairs, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.components import connected_components, smallest_labels
from ratecast.llm.storage import stored

HALVES = (0, 32)
BLOCK = 1 << 16  # hashes that vote, or pairs of rows compared, at a time


def simhash(text: str | None, width: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both act on ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)])) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        votes += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, key (a hash of the text) and the text's fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([simhash(t, width) for t in rows["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "key": rows["key"], "fingerprint": prints.view(np.int64)})

    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"), "text")
    return known.mapInPandas(run, "doc_id long, key long, fingerprint long")


def _half(prints: np.ndarray, shift: int) -> np.ndarray:
    return ((prints.view(np.uint64) >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _split(halves: np.ndarray, random: np.random.Generator) -> tuple[np.uint32, int] | None:
    """The vantage point among a few, and distance, that split ``halves`` most evenly."""
    best = None
    for point in random.choice(halves, size=min(4, len(halves)), replace=False):
        far = np.bitwise_count(halves ^ point)
        cut = int(np.median(far))
        for t in (cut - 1, cut):
            inside = int((far <= t).sum())
            uneven = abs(2 * inside - len(halves))
            if 0 < inside < len(halves) and (best is None or uneven < best[0]):
                best = (uneven, point, t)
    return best and best[1:]


def shard_tree(halves: np.ndarray, depth: int, seed: int = 0) -> dict | None:
    """Top of a vantage-point tree from sampled halves; None is a shard."""
    split = _split(halves, np.random.default_rng(seed)) if depth and len(halves) >= 16 else None
    if split is None:
        return None
    near = np.bitwise_count(halves ^ split[0]) <= split[1]
    return {"point": split[0], "cut": split[1],
            "in": shard_tree(halves[near], depth - 1, 2 * seed + 1), "out": shard_tree(halves[~near], depth - 1, 2 * seed + 2)}


def _visits(tree: dict | None, halves: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, at home) for every shard that a search from these rows touches."""
    stack = [(tree, 1, np.arange(len(halves)), np.ones(len(halves), dtype=bool))]
    while stack:
        node, name, rows, home = stack.pop()
        if not len(rows):
            continue
        if node is None:
            yield name, rows, home
            continue
        far = np.bitwise_count(halves[rows] ^ node["point"]).astype(int)
        near = far <= node["cut"]
        for side, there, reach in (("in", near, far - radius <= node["cut"]), ("out", ~near, far + radius > node["cut"])):
            stack.append((node[side], 2 * name + (side == "out"), rows[reach], (home & there)[reach]))


def shard_links(prints: np.ndarray, home: np.ndarray, shift: int, bits: int, leaf: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard within ``bits``, at most one per row.

    Rows at home are searched for; all rows search.  The tree goes on until a
    leaf has few rows at home or can't be split; leaves are compared in blocks.
    """
    halves, radius, random = _half(prints, shift), bits // 2, np.random.default_rng(len(prints))
    wide = prints.view(np.uint64)
    found = [(np.empty(0, int), np.empty(0, int))]
    stack = [(np.flatnonzero(home), np.arange(len(prints)))]
    while stack:
        own, all_rows = stack.pop()
        if not len(own):
            continue
        split = _split(halves[own], random) if len(own) > leaf else None
        if split is not None:
            point, cut = split
            a, b = (np.bitwise_count(halves[x] ^ point).astype(int) for x in (own, all_rows))
            stack += [(own[a <= cut], all_rows[b - radius <= cut]), (own[a > cut], all_rows[b + radius > cut])]
            continue
        step = max(1, 16 * BLOCK // len(all_rows))
        for i in range(0, len(own), step):
            x, y = np.nonzero(np.bitwise_count(wide[own[i:i + step], None] ^ wide[None, all_rows]) <= bits)
            x, y = own[i + x], all_rows[y]
            x, y = x[x != y], y[x != y]
            if len(x) > len(all_rows):  # a dense group: keep a spanning forest of this block
                names, at = np.unique(np.concatenate([x, y]), return_inverse=True)
                root = smallest_labels(at[:len(x)], at[len(x):], len(names))
                x, y = names, names[root]
            found.append((x, y))
    a, b = (np.concatenate(side) for side in zip(*found))
    root = smallest_labels(a, b, len(prints))
    child = np.flatnonzero(root != np.arange(len(prints)))
    return child, root[child]


def near_links(prints: DataFrame, bits: int = 3, shard_rows: int = 16_000, sample_rows: int = 50_000) -> DataFrame:
    """Links a, b between the ids of distinct fingerprints within ``bits``.

    ``prints`` has one row per fingerprint: id, fingerprint.  At most
    ``sample_rows`` of them shape the shards; all are searched.
    """
    rows = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, rows // (sample_rows // 2)))) == 0)
    seen = np.array([r[0] for r in sample.select("fingerprint").limit(sample_rows).collect()], dtype=np.int64)
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / shard_rows))))
    trees = [shard_tree(_half(seen, shift), depth) for shift in HALVES]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            own = part["fingerprint"].to_numpy()
            for k, shift in enumerate(HALVES):
                for shard, at, home in _visits(trees[k], _half(own, shift), bits // 2):
                    yield part.iloc[at].assign(half=k, shard=shard, home=home)

    def search(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        ids = part["id"].to_numpy()
        a, b = shard_links(part["fingerprint"].to_numpy(), part["home"].to_numpy(), HALVES[key[0]], bits)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    dealt = prints.select("id", "fingerprint").mapInPandas(deal, "id long, fingerprint long, half int, shard long, home boolean")
    return dealt.groupBy("half", "shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, key, fingerprint, component_id (smallest doc_id reachable over links).

    Links join fingerprints that differ in at most ``bits`` bits (0 to 3).  Null
    and blank texts have fingerprint 0, which links like any other.  Rows without
    ``doc_id`` get no result; repeated rows give repeated results.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    own = stored(fingerprints(docs, width), "fingerprints")
    firsts = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(firsts, bits))
    named = firsts.join(groups, firsts["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return own.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest doc_id of a group stays.

    Columns are unchanged.  Rows that share a doc_id but not a text are documents of
    their own; of exact repeats one row stays.  Rows without doc_id can't be told
    apart by it and all stay.
    """
    found = stored(near_duplicates(docs, width, bits), "near-duplicates")
    copies = found.where("component_id <> doc_id").select("doc_id", "key").distinct()
    # Where one id names several texts of a group, the one with the smallest key stays.
    first = Window.partitionBy("doc_id").orderBy("key")
    twins = found.where("component_id = doc_id").select("doc_id", "key").distinct().withColumn("n", F.row_number().over(first)).where("n > 1").drop("n")
    key = F.xxhash64("text")
    name = "_key" + "_" * max(map(len, docs.columns))
    known = docs.where(F.col("doc_id").isNotNull()).withColumn(name, key)
    gone = copies.unionByName(twins).withColumnRenamed("key", name)
    known = known.join(gone, ["doc_id", name], "left_anti").dropDuplicates(["doc_id", name])
    return known.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
