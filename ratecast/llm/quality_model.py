"""Text quality by a factorisation machine over words, structure and metadata.

Features are hashed words, binned statistics of the text's structure, and binned
metadata.  Each feature has a weight and a short vector; a pair of features
interacts by the product of their vectors.  All pairs together are scored in
linear time: half of (sum of vectors) squared minus the sum of squared vectors.

The model is fitted on a bounded sample and scores every whole text.  Defined
results: a null text is read as empty and scored from its structure alone, as are
missing metadata from a bin of their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_SLOTS = 1 << 15
BINS = 16
MARKS = re.compile(r"[^\w\s.,;:'\"()-]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
STATISTICS = 10
SLOTS = WORD_SLOTS + STATISTICS * BINS


def _bin(share: float, finest: float = 0.002) -> int:
    """Shares on a doubling scale: 0 for none, then finer near zero."""
    return 0 if share <= 0 else min(BINS - 1, 1 + max(0, int(np.log2(share / finest) + 1)))


def features(text: str, size: float | None) -> np.ndarray:
    """Slots of the distinct hashed words, followed by one slot per statistic."""
    words = text.split()
    distinct = set(words)
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    statistics = (
        min(BINS - 1, int(np.log2(len(words) + 1))),
        min(BINS - 1, chars // n),
        min(BINS - 1, int(len(distinct) / n * (BINS - 1))),
        _bin(len(MARKS.findall(text)) / chars),
        _bin(len(CAPITALS.findall(text)) / chars),
        _bin(sum(map(text.count, "0123456789")) / chars),
        _bin(1 - len(set(lines)) / max(len(lines), 1)),
        min(BINS - 1, int(np.log2(len(lines) + 1))),
        min(BINS - 1, int((sum(map(text.count, ".!?")) / n) * 2 * BINS)),
        BINS - 1 if size is None or not size >= 0 else min(BINS - 2, int(np.log2(size + 1) / 1.5)),
    )
    slots = [zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS for w in distinct]
    return np.array(slots + [WORD_SLOTS + i * BINS + b for i, b in enumerate(statistics)], dtype=np.int64)


def values(counts: np.ndarray) -> np.ndarray:
    """Feature values: words share a total length of one, statistics count fully."""
    out = np.repeat(1 / np.sqrt(np.maximum(counts - STATISTICS, 1)), counts)
    ends = np.cumsum(counts)
    out[(ends[:, None] - 1 - np.arange(STATISTICS)).ravel()] = 1.0
    return out


@dataclass(frozen=True)
class FactorModel:
    """Bias, and per slot a weight (column 0) and an interaction vector."""

    bias: float
    table: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality for each feature row."""
        counts = np.array([len(r) for r in rows])
        parts = self.table[np.concatenate(rows)] * values(counts)[:, None]
        starts = np.cumsum(counts) - counts
        total, squares = np.add.reduceat(parts, starts), np.add.reduceat(parts[:, 1:] ** 2, starts)
        z = self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_factors(rows: list[np.ndarray], good: np.ndarray, *, width: int = 8, steps: int = 280, batch: int = 256,
                rate: float = 0.02, decay: float = 1e-4) -> FactorModel:
    """Fit by about ``steps`` Adam steps over mini-batches in a fixed order; ``decay`` shrinks what is used."""
    random = np.random.default_rng(7)
    table = random.normal(0, 0.02, (SLOTS, width + 1)).astype(np.float32)
    table[:, 0] = 0
    share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
    bias = float(np.log(share / (1 - share)))
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    epochs = -(-steps // max(1, -(-len(rows) // batch)))
    for _ in range(epochs if len(set(good.tolist())) == 2 else 0):
        order = random.permutation(len(rows))
        for i in range(0, len(order), batch):
            picked = order[i:i + batch]
            own = [rows[k] for k in picked]
            counts = np.array([len(r) for r in own])
            slots, x = np.concatenate(own), values(counts)[:, None]
            parts = table[slots] * x
            total = np.add.reduceat(parts, np.cumsum(counts) - counts)
            miss = np.repeat(good[picked] - FactorModel(bias, table).score(own), counts)[:, None] / len(picked)
            slope = np.repeat(total, counts, axis=0) - parts  # of the pairs: x * (sum of the others)
            slope[:, 0] = 1
            slope *= x * miss
            used, at = np.unique(slots, return_inverse=True)
            moved = np.stack([np.bincount(at, slope[:, c], len(used)) for c in range(width + 1)], axis=1) - decay * table[used]
            step += 1
            first[used] = 0.9 * first[used] + 0.1 * moved
            second[used] = 0.99 * second[used] + 0.01 * moved**2
            table[used] += rate * first[used] / (np.sqrt(second[used] / (1 - 0.99**step)) + 1e-6)
    return FactorModel(bias, table)


def score_quality(docs: DataFrame, model: FactorModel) -> DataFrame:
    """doc_id and score, the probability of good quality, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts, sizes, scores = rows["text"].fillna("").tolist(), rows["size"].tolist(), []
            for i in range(0, len(texts), 128):
                scores.append(shared.value.score([features(t, s) for t, s in zip(texts[i:i + 128], sizes[i:i + 128])]))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": np.concatenate(scores) if scores else np.empty(0)})

    return docs.select(F.col("doc_id").cast("long"), "text", size.alias("size")).mapInPandas(run, "doc_id long, score double")
