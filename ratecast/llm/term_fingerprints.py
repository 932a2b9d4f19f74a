"""Document fingerprints from mid-frequency terms and random lexicon subsets (I-Match).

The lexicon holds the terms whose inverse document frequency lies in a band:
common words say little, and rare ones are often typing errors.  Of a document's
distinct lexicon terms, sorted, each random subset of the lexicon keeps some, and
their hash is one part of the fingerprint.  An edit changes only the subsets that
hold a changed term, so the share of equal parts tells how alike two texts are.

Subsets come in sizes that halve from level to level.  A document uses the two
levels at which a subset holds about one of its terms or fewer, so short and long
texts are compared equally finely.

The band has a lower share of documents, which bounds the lexicon whatever the
corpus size: no more than (mean distinct terms) / (lower share) terms can reach it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

TERM = re.compile(r"\w+")
SUBSETS = 64
LEVELS = 2
SLICE = 200  # texts held as Python strings at a time
COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                      ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
ODD = np.random.default_rng(11).integers(0, 2**31, SUBSETS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def term_hash(term: str) -> int:
    return xxhash.xxh64_intdigest(term.encode("utf-8", "replace"), 42)


def build_lexicon(docs: DataFrame, low: float = 2e-4, high: float = 0.1) -> dict[str, int]:
    """The terms that between ``low`` and ``high`` of all documents contain, with their hashes."""
    total = docs.count()
    terms = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("t"))
    band = terms.groupBy("t").agg(F.count("*").alias("n")).where(F.col("n").between(max(2, low * total), max(2, high * total)))
    return {r[0]: term_hash(r[0]) for r in band.select("t").collect()}


def fingerprint(text: str, lexicon: dict[str, int]) -> str:
    """``level:parts`` for two levels; a part is four hex digits, or a dot for an empty subset.

    A text without any lexicon term is told apart by all its terms.
    """
    found = set(TERM.findall(text.lower()))
    known = {t: h for t in found if (h := lexicon.get(t))} or {t: term_hash(t) for t in found}
    terms = sorted(known)
    hashes = np.array([known[t] for t in terms], dtype=np.uint64)
    # Multiplying by an odd number reshuffles the high bits: one random order per subset.
    mixed = ODD[:, None] * (hashes >> np.uint64(32)).astype(np.uint32)[None, :]
    first = int(np.log2(len(terms))) + 1 if terms else 1
    chosen = np.flatnonzero(mixed < np.uint32(max(1, (1 << 32) >> first)))
    subset, term = np.divmod(chosen, max(1, len(terms)))  # by subset, terms sorted
    out = []
    for level in range(first, first + LEVELS):
        if level > first:  # subsets of a level lie within those of the one before
            inside = mixed[subset, term] < np.uint32(max(1, (1 << 32) >> level))
            subset, term = subset[inside], term[inside]
        parts, held = ["."] * SUBSETS, np.unique(subset, return_index=True)
        data, ends = hashes[term].tobytes(), [*held[1][1:].tolist(), len(term)]
        for k, start, end in zip(held[0].tolist(), held[1].tolist(), ends):
            parts[k] = f"{xxhash.xxh32_intdigest(data[8 * start:8 * end]) & 0xFFFF:04x}"
        out.append(f"{level}:" + "".join(parts))
    return ";".join(out)


def _parts(print_: str) -> dict[str, list[str]]:
    return {level: re.findall(r"\.|[0-9a-f]{4}", parts) for level, _, parts in (x.partition(":") for x in print_.split(";"))}


def likeness(a: str | None, b: str | None) -> float:
    """0 to 1: estimated share of terms in common, from the subsets that either text fills.

    Equal fingerprints are 1; texts without a common level are 0.
    """
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    one, two, same, seen = _parts(a), _parts(b), 0, 0
    for level in one.keys() & two.keys():
        for x, y in zip(one[level], two[level]):
            seen += x != "." or y != "."
            same += x == y != "."
    overlap = same / seen if seen else 0.0
    return 2 * overlap / (1 + overlap)


def add_fingerprints(docs: DataFrame, lexicon: dict[str, int], columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by a fingerprint of the given name.

    Null texts are read as empty.  Equal texts have equal fingerprints.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [f for f in docs.schema.fields if f.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, SLICE):
                some = rows.slice(i, SLICE)
                made = [pa.array([fingerprint(t or "", shared.value) for t in some.column(c).to_pylist()], pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*some.columns[:len(kept)], *made], names)

    names = [*(f.name for f in kept), *columns.values()]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` string" for n in columns.values()])
    return docs.select(*[f"`{f.name}`" for f in kept], *columns).mapInArrow(run, schema)


def compare_in_order(rows: DataFrame, lexicon: dict[str, int]) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike neighbours are.

    ``rows`` has the columns run, doc_id, n_chars, text, edited and edited_sha256, and
    lies in order in its partitions.  A text is followed by the next row of its run;
    the last row of a run only follows others, and gives no result.  near_edited and
    near_next compare a text with its edited version and with the text that follows.
    Each text is fingerprinted once, and only short values leave the pass.
    """
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, names = None, COMPARED.names
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE):
                out = []
                for row in batch.slice(i, SLICE).to_pylist():
                    own = fingerprint(row["text"] or "", shared.value)
                    if before and before[0] == row["run"]:
                        out.append((*before[1:], likeness(before[4], own)))
                    before = None
                    if row["edited"] is not None:
                        edited = fingerprint(row["edited"], shared.value)
                        before = (row["run"], row["doc_id"], row["n_chars"], row["edited_sha256"], own, edited, likeness(own, edited))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], COMPARED)

    return rows.select("run", "doc_id", "n_chars", "text", "edited", "edited_sha256").mapInArrow(run, from_arrow_schema(COMPARED))
