"""Quality rules: text statistics and a learned, ordered list of threshold rules.

``text_statistics`` counts words, symbols, repeated lines and repeated word
windows with built-in expressions only.  ``learn_decision_list`` grows and
prunes conjunctions of thresholds on such statistics by sequential covering;
every step uses all labelled rows.  Of many rows only counts per threshold reach
the driver.  The result is an ordered list of readable rules
that becomes one conditional column expression.

Defined results: a null or blank text has no words, fails the base rule and is
not kept.  Repeated rows are judged alike.  Without labelled rows of both
classes the list is empty and the base rule alone decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.storage import stored

SPACES = r"[ \t-\r]+"
HAS_WORD = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"

FINEST = 1e-4  # smallest share of the rows at hand that one test can cut off; the next test cuts on inside it
PURE = 0.95  # share of rejects from which a test can stand alone

# What the rules may test, as shares so that long and short texts compare.
FEATURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
    "digits_share": "n_digits / word_chars",
}


def text_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` plus a struct column ``into`` of whole-text statistics.

    Fields: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words inside three-word windows
    found at least twice), n_distinct_words, n_capitals, n_marks (``!`` and
    ``?``) and n_digits.  Columns of ``docs`` are kept as they are; ``into``
    must be a free name.
    """
    kept = [F.col(f"d.`{c}`") for c in docs.columns]
    body = F.coalesce(docs[text], F.lit(""))
    # Steps are separate projections: an array that is used twice is built once.
    step = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("d"), body.alias("body"))
    step = step.select("d", "body", F.filter(F.split("body", SPACES), lambda w: w != "").alias("w"),
                       F.filter(F.split("body", "\n"), lambda x: x.rlike(HAS_WORD)).alias("lines"))
    pairs = F.zip_with("w", F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice("w", F.lit(3), F.size("w")), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(triples, F.lit(1), F.greatest(F.size("w") - 2, F.lit(0)))
    counts = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": F.regexp_count("body", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_distinct_words": F.size(F.array_distinct("w")),
        "n_capitals": F.regexp_count("body", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("body", F.lit(r"[!?]")),
        "n_digits": F.regexp_count("body", F.lit("[0-9]")),
    }
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    step = step.select("d", *[c.cast("long").alias(n) for n, c in counts.items()], F.sort_array(placed).alias("q"))
    # Equal windows are neighbours after sorting: mark both sides of each equality.
    same = F.zip_with("q", F.slice("q", F.lit(2), F.size("q")), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    step = step.select("d", *counts, "q", same.alias("same"))
    either = F.zip_with("same", F.concat(F.array(F.lit(False)), "same"), lambda a, b: F.coalesce(a, F.lit(False)) | b)
    places = F.zip_with("q", either, lambda x, y: F.when(y, x["i"]))
    step = step.select("d", *counts, F.sort_array(F.filter(places, lambda p: p.isNotNull())).alias("p"))
    reach = F.zip_with("p", F.slice("p", F.lit(2), F.size("p")), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)
    return step.select(*kept, F.struct(*counts, covered.alias("n_repeat_words")).alias(into))


def base_failed(stats: str = "stats") -> Column:
    """Too short, or more than half of the words repeat."""
    n = F.col(f"{stats}.n_words")
    return (n < 50) | (F.col(f"{stats}.n_repeat_words") * 100 > n * 50)


@dataclass(frozen=True)
class Condition:
    """One threshold test on a feature."""

    feature: str
    at_most: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'<=' if self.at_most else '>'} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first one whose conditions all hold rejects the row."""

    rules: tuple[tuple[Condition, ...], ...] = field(default=())

    def sql(self) -> str:
        """The list as an ordered SQL conditional: true keeps the row."""
        whens = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in self.rules)
        return f"CASE {whens} ELSE true END" if whens else "true"


def feature_columns(stats: str = "stats") -> list[Column]:
    """The features of ``FEATURES`` from a statistics struct; 0 for texts without words."""
    source = F.col(stats)
    out = []
    for name, sql in FEATURES.items():
        top, _, below = sql.partition(" / ")
        value = source[top].cast("double") / F.nullif(source[below], F.lit(0)) if below else source["n_words"].cast("double")
        out.append(F.coalesce(value, F.lit(0.0)).alias(name))
    return out


@dataclass(frozen=True)
class _Cut:
    """A threshold test with the rows it covers among those a rule grows on and those held back."""

    condition: Condition
    score: float
    bad: int
    rows: int
    held_bad: int
    held_rows: int

    @property
    def held_precision(self) -> float:
        return self.held_bad / (self.held_rows + 0.5)


def _shares(bins: int) -> list[float]:
    """Even steps of 1 / ``bins``, and in both tails steps that shrink by a fifth down to ``FINEST``."""
    tail = [1 / bins]
    while tail[-1] > FINEST:
        tail.append(tail[-1] * 0.8)
    return sorted({i / bins for i in range(1, bins)} | set(tail) | {1 - x for x in tail})


def _between(quantiles: list[float]) -> list[float]:
    """The lowest quantile and the middles between neighbours: unseen rows beside a seen one fall on its side."""
    return sorted({quantiles[0], *((a + b) / 2 for a, b in zip(quantiles, quantiles[1:]))})


def _counts(rows: DataFrame | pd.DataFrame, names: list[str], bins: int) -> dict[str, tuple[list[float], np.ndarray]]:
    """Per feature its thresholds, by quantiles of just these rows, and the counts between them.

    A line of counts has the rejects and all rows to grow on, then those held back.
    """
    if isinstance(rows, pd.DataFrame):
        found = {}
        marks = np.stack([rows["bad"] * ~rows["prune"], ~rows["prune"], rows["bad"] * rows["prune"], rows["prune"]], axis=1).astype(np.int64)
        for name in names:
            values = rows[name].to_numpy(float)
            known = ~np.isnan(values)
            if known.any():
                cuts = _between(np.unique(np.quantile(values[known], _shares(bins), method="inverted_cdf")).tolist())
                counts = np.zeros((len(cuts) + 1, 4), np.int64)
                np.add.at(counts, np.searchsorted(cuts, values[known]), marks[known])
                found[name] = cuts, counts
        return found
    quantiles = rows.approxQuantile(names, _shares(bins), FINEST / 4)
    cuts = {n: _between(sorted(set(q))) for n, q in zip(names, quantiles) if q}
    if not cuts:
        return {}
    # Buckets hold their lower edge; the next larger number makes a threshold belong to the bucket below.
    edges = [[-math.inf, *(math.nextafter(c, math.inf) for c in q), math.inf] for q in cuts.values()]
    bucketed = Bucketizer(splitsArray=edges, inputCols=list(cuts), outputCols=[f"bin_{n}" for n in cuts], handleInvalid="keep").transform(rows)
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("f"), F.col(f"bin_{n}").cast("int").alias("b")) for n in cuts])).alias("c")
    held = F.col("prune").cast("int")
    found = {n: (q, np.zeros((len(q) + 1, 4), np.int64)) for n, q in cuts.items()}
    for name, b, *n in bucketed.select("bad", "prune", cells).groupBy("c.f", "c.b").agg(
            F.sum(F.col("bad") * (1 - held)), F.sum(1 - held), F.sum(F.col("bad") * held), F.sum(held)).collect():
        if b is not None and b < len(found[name][1]):  # rows without a value pass no test
            found[name][1][b] = n
    return found


def _cuts(rows: DataFrame | pd.DataFrame, names: list[str], min_rows: int, bins: int) -> list[_Cut]:
    """The best cuts of each feature and side, best first."""
    out = []
    for name, (thresholds, table) in _counts(rows, names, bins).items():
        below = np.cumsum(table, axis=0)
        bad_all = max(int(below[-1][0]), 1)
        for at_most in (True, False):
            side = []
            for threshold, n in zip(thresholds, below if at_most else below[-1] - below):
                bad, total, held_bad, held_rows = map(int, n)
                if bad >= min_rows:
                    # Purity dominates, coverage decides between equally pure cuts.
                    score = (bad / (total + 2.0)) ** 4 * (bad / bad_all) ** 0.5
                    side.append(_Cut(Condition(name, at_most, threshold), score, bad, total, held_bad, held_rows))
            # A wide cut that must grow on can hide a smaller one that is pure already.
            best = lambda some: max(some, key=lambda c: c.score, default=None)
            out += {best(side), best(c for c in side if c.bad >= PURE * c.rows)} - {None}
    return sorted(out, key=lambda c: (-c.score, c.condition.sql()))


def _by_chance(cut: _Cut, share: float) -> float:
    """Bound on the chance that a rule finds so many rejects where their share is ``share`` (Chernoff)."""
    p, q = cut.held_bad / cut.held_rows, min(max(share, 1e-9), 0.5)
    if p <= q:
        return 1.0
    gain = p * math.log(p / q) + ((1 - p) * math.log((1 - p) / (1 - q)) if p < 1 else 0.0)
    return math.exp(-cut.held_rows * gain)


def _covered(rows: DataFrame | pd.DataFrame, rule: list[_Cut], inside: bool = True) -> DataFrame | pd.DataFrame:
    """The rows that pass all tests of the rule, or the others."""
    if isinstance(rows, pd.DataFrame):
        tests = [rows[c.feature] <= c.threshold if c.at_most else rows[c.feature] > c.threshold for c in (x.condition for x in rule)]
        return rows[np.logical_and.reduce(tests) == inside]
    return rows.where(f"coalesce({' AND '.join(c.condition.sql() for c in rule)}, false) = {str(inside).lower()}")


def learn_decision_list(labelled: DataFrame, names: list[str], good: str, *, max_conditions: int = 3,
                        min_precision: float = 0.9, min_rows: int = 5, bins: int = 64,
                        driver_rows: int = 200_000) -> DecisionList:
    """Learn ordered reject rules from all rows of ``labelled``.

    ``names`` are numeric feature columns and ``good`` is a 0/1 column (1: keep;
    rows with null there are left out).  Thresholds lie between quantiles of the
    rows that are still covered, taken anew for every rule and condition, so that
    rare kinds of rows can be told apart as well as common ones.

    Rules grow on two thirds of the rows.  On the last third, trailing conditions
    that do not raise precision are pruned, and a rule needs ``min_precision`` and
    more rejects than chance would give the rules tried.  If one fails, the next
    best start is tried; learning ends when none passes.  Up to ``driver_rows`` rows
    of plain numbers are worked on in the driver, where many short passes cost
    little; more rows stay distributed and take the same steps.
    """
    rows = labelled.where(F.col(good).isNotNull())
    rest = stored(rows.select((1 - F.col(good).cast("int")).alias("bad"), (F.pmod(F.xxhash64(*names), F.lit(3)) == 0).alias("prune"),
                              *[F.col(n).cast("double").alias(n) for n in names]), "rule-rows")
    if rest.count() <= driver_rows:
        rest = rest.toArrow().to_pandas()
    rules = []
    while True:
        starts = _cuts(rest, names, min_rows, bins)
        if not starts:
            break
        if isinstance(rest, pd.DataFrame):
            share = rest["bad"][rest["prune"]].mean()
        else:
            share = rest.where("prune").agg(F.avg("bad")).first()[0] or 0.0
        for start in starts:
            rule = [start]
            while len(rule) < max_conditions and rule[-1].bad < rule[-1].rows:
                more = _cuts(_covered(rest, rule), names, min_rows, bins)
                if not more or more[0].score <= (rule[-1].bad / (rule[-1].rows + 2.0)) ** 4 * 1.001:
                    break
                rule.append(more[0])
            keep = max(range(len(rule)), key=lambda k: (round(rule[k].held_precision, 3), -k)) + 1
            last = rule[keep - 1]
            if last.held_rows and last.held_bad >= min_precision * last.held_rows and _by_chance(last, share) <= 0.05 / len(starts):
                break
        else:
            break
        rules.append(tuple(c.condition for c in rule[:keep]))
        rest = _covered(rest, rule[:keep], inside=False)
    return DecisionList(tuple(rules))


def learn_from_documents(judged: DataFrame, labels: DataFrame, stats: str = "stats") -> DecisionList:
    """Learn from the labelled documents that pass the base rule."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"))
    rows = judged.where(~base_failed(stats)).select("doc_id", *feature_columns(stats)).join(marks, "doc_id")
    return learn_decision_list(stored(rows, "rule-examples"), list(FEATURES), "good")


def verdict(judged: DataFrame, rules: DecisionList, stats: str = "stats", into: str = "kept") -> DataFrame:
    """Add the boolean ``into``: passes the base rule and no learned rule rejects it."""
    own = [F.col(f"d.`{c}`") for c in judged.columns]
    flat = judged.select(F.struct(*[judged[c] for c in judged.columns]).alias("d"), base_failed(stats).alias("failed"), *feature_columns(stats))
    return flat.select(*own, (~F.col("failed") & F.expr(rules.sql())).alias(into))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, stats, kept."""
    judged = stored(text_statistics(docs.select("doc_id", "text")).select("doc_id", "stats"), "text-statistics")
    return verdict(judged, learn_from_documents(judged, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    name = "stats_"
    while name in docs.columns:
        name += "_"
    # Stored with the texts: the rules then read plain numbers, and texts are measured once.
    measured = stored(text_statistics(docs, into=name), "text-statistics")
    rules = learn_from_documents(measured, labels, name)
    flag = f"kept{name}"
    return verdict(measured, rules, name, flag).where(F.col(flag)).select(*[F.col(f"`{c}`") for c in docs.columns])
