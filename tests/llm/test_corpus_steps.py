"""Steps that keep, drop and repeat whole documents, also beside large or odd neighbours.

All texts are made up for the tests.
"""

import numpy as np
from pyspark.sql import functions as F

from ratecast.llm.simhash_dedup import keep_one_of_each
from ratecast.llm.source_mixing import balanced_sample, mixed_documents

DOCS = "doc_id long, text string, source string, key string, n long"  # the last two clash with names used inside
UNITS = "source string, doc_id long, part long, size long, draw double, chance double"


def test_texts_that_share_an_id_stay_apart(spark):
    same = " ".join(f"a{k}" for k in range(60))
    other = " ".join(f"b{k}" for k in range(60))
    rows = [(1, same, "s"), (2, same, "s"), (2, other, "s"), (3, "", "s"), (4, None, "s"), (5, other + " ", "s"), (2, other, "s"), (None, same, "s")]
    kept = keep_one_of_each(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS))
    assert kept.columns == ["doc_id", "text", "source", "key", "n"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, same), (1, same), (2, other), (3, "")])
    assert keep_one_of_each(spark.createDataFrame([], DOCS)).count() == 0


def test_a_small_source_lands_finely_beside_a_large_one(spark):
    random = np.random.default_rng(4)
    small = [("small", k, 1, int(s), float(random.random()), 0.37) for k, s in enumerate(random.integers(50, 3000, 300))]
    large = spark.range(2100).select(F.lit("large").alias("source"), (F.col("id") + 1000).alias("doc_id"), F.lit(1).cast("long").alias("part"),
                                     (F.col("id") % 90 + 10).alias("size"), F.rand(1).alias("draw"), F.lit(0.5).alias("chance"))
    units = spark.createDataFrame(small, UNITS)
    want = sum(r[3] * r[5] for r in small)
    for beside in (units, units.unionByName(large)):
        found = balanced_sample(beside, group_rows=1000).where("source = 'small'").collect()
        assert len(found) == len(small) and {r.chance for r in found} == {0.0, 1.0}
        assert abs(sum(r["size"] * r.chance for r in found) - want) < 5


def test_mixing_keeps_columns_and_copes_with_nothing(spark):
    rows = [(1, "one two three", "a", "x", 1), (2, None, None, "y", 2), (3, "four", "b", None, None), (None, "five", "b", "z", 3)]
    mixed = mixed_documents(spark.createDataFrame(rows, DOCS))
    assert mixed.columns == ["doc_id", "text", "source", "key", "n"] and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixed_documents(spark.createDataFrame([], DOCS)).collect() == []
