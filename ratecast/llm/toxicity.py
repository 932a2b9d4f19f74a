"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A document is a bag of sentences and is toxic if any of them is.  A logistic model
scores each sentence from its words, and the scores are combined by noisy-or:
P(toxic) = 1 - product of (1 - p(sentence)).  Only document labels are needed to
fit it, and the fitted model says which sentence gives offence.

The model is fitted on a bounded sample and scores every whole text.  Defined
results: a null or blank text has no sentence and scores 0.  Without labels of
both kinds the model scores everything 0.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SentenceModel:
    """Word weights and the bias of a sentence; words without a weight don't count."""

    weights: dict[str, float]
    bias: float

    def sentence_scores(self, text: str) -> list[tuple[float, int, int]]:
        """(probability, start, end) of each sentence with a weighted word."""
        found = []
        known = self.weights
        for m in SENTENCE.finditer(text):
            hits = known.keys() & WORD.findall(m.group().lower())
            if hits:
                z = self.bias + sum(sorted(known[w] for w in hits))
                found.append((1 / (1 + np.exp(-z)), m.start(), m.end()))
        return found

    def score(self, text: str) -> tuple[float, int, int, float]:
        """P(toxic) of the text, and span and probability of its worst sentence (-1 if none)."""
        # Most texts hold no weighted word at all: one look at their words settles them.
        if self.weights.keys().isdisjoint(WORD.findall(text.lower())):
            return 0.0, -1, -1, 0.0
        found = self.sentence_scores(text)
        if not found:
            return 0.0, -1, -1, 0.0
        p, start, end = max(found, key=lambda x: (x[0], -x[1]))
        return float(1 - np.prod([1 - x[0] for x in found])), start, end, float(p)


def fit_sentences(texts: list[str], toxic: np.ndarray, *, min_sentences: int = 5, vocabulary: int = 100_000,
                  steps: int = 120, sparse: float = 2e-4) -> SentenceModel:
    """Fit by gradient ascent on the documents' noisy-or likelihood.

    ``sparse`` shrinks weights to zero where the evidence is thin, so that the
    model keeps few words and says nothing about the rest.  Weights are never
    negative: no word makes up for an insult beside it.
    """
    if len(set(toxic.tolist())) < 2:
        return SentenceModel({}, 0.0)
    # Words are numbered as they come: plain arrays hold the sample in little more room than its text.
    number: dict[str, int] = {}
    every, sizes, owner, fresh, known = array("i"), array("i"), array("i"), array("b"), set()
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text):
            own = array("i", sorted({number.setdefault(w, len(number)) for w in WORD.findall(s.lower())}))
            if own:
                mark = xxhash.xxh64_intdigest(own.tobytes())
                fresh.append(mark not in known)
                known.add(mark)
                every += own
                sizes.append(len(own))
                owner.append(d)
    if not every:
        return SentenceModel({}, 0.0)
    every, sizes = np.array(every, dtype=np.int32), np.array(sizes, dtype=np.int32)
    # Copies of a text are no further evidence: a word counts once per different sentence.
    seen = np.bincount(every[np.repeat(np.array(fresh, dtype=bool), sizes)], minlength=len(number))
    chosen = np.argsort(-seen, kind="stable")[:vocabulary]
    chosen = chosen[seen[chosen] >= min_sentences]
    place = np.full(len(number), -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))
    names = list(number)
    words = [names[i] for i in chosen.tolist()]
    word = place[every]
    used, sentence = np.unique(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[word >= 0], return_inverse=True)
    word, doc, n = word[word >= 0], np.array(owner, dtype=np.int32)[used], len(used)
    if not n:
        return SentenceModel({}, 0.0)
    y = toxic.astype(float)
    weights, bias = np.zeros(len(words)), -4.0
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weights[word], n), -30, 30)))
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts))  # log of no toxic sentence
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-6)
        pull = np.where(y[doc] == 1, odds[doc], -1.0) * p  # of the log-likelihood on each sentence's logit
        slope = np.append(np.bincount(word, pull[sentence], len(words)), pull.sum()) / len(texts)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        rate = 0.2 / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
        move = rate * first / (1 - 0.9**step)
        weights, bias = weights + move[:-1], bias + move[-1]
        weights = np.maximum(weights - rate[:-1] * sparse, 0)
    kept = np.flatnonzero(weights > 0.05)
    return SentenceModel({words[i]: float(weights[i]) for i in kept}, float(bias))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """doc_id, score, and the worst sentence: worst_start, worst_end (code points), worst_score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [shared.value.score(t) for t in rows["text"].fillna("")]
            yield pd.DataFrame(found, columns=["score", "worst_start", "worst_end", "worst_score"]).assign(doc_id=rows["doc_id"].to_numpy())[
                ["doc_id", "score", "worst_start", "worst_end", "worst_score"]]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, score double, worst_start long, worst_end long, worst_score double")
