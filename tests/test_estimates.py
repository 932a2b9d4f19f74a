"""Approximate reports against exact answers computed from the same rows."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from datasets import data_folder
from ratecast.operators import quality as Q
from ratecast.plans.inputs import RatingInputs
from ratecast.schemas import FEATURES


def test_distinct_ids_within_five_percent(spark):
    i = RatingInputs(spark, data_folder("sf0.01"))
    got = {r.column_name: r.approx_distinct for r in Q.approx_distinct_ids(i.ratings, i.pairs).collect()}
    for table, df in (("ratings", i.ratings), ("pairs", i.pairs)):
        for col in ("user_id", "business_id"):
            exact = df.select(col).distinct().count()
            assert abs(got[f"{table}.{col}"] - exact) <= 0.05 * exact


def test_quantiles_within_one_percent_of_rank(spark):
    i = RatingInputs(spark, data_folder("odd"))
    matrix = i.training_matrix.cache()
    rows = Q.approx_feature_quantiles(matrix).collect()
    assert len(rows) == len(FEATURES) * 9
    n = matrix.count()
    for f in FEATURES:
        values = sorted(r[0] for r in matrix.select(F.col(f).cast("double")).collect())
        qs = sorted((r.p, r.value) for r in rows if r.feature == f)
        assert [v for _, v in qs] == sorted(v for _, v in qs)
        for p, v in qs:
            lo = bisect.bisect_left(values, v)
            hi = bisect.bisect_right(values, v)
            target = p * n
            # Some rank held by the value lies within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (f, p, v)
