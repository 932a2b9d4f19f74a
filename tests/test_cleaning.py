"""Sorting rows into clean tables and a quarantine, and comparing distributions."""

from __future__ import annotations

import math

import pytest
from ratecast.operators.drift import feature_drift


def plain_gap(train, score):
    return max(abs(sum(t <= v for t in train) / len(train) - sum(s <= v for s in score) / len(score)) for v in train + score)


@pytest.mark.parametrize("train,score", [
    ([1.0, 1.0, 2.0, 3.0], [1.0, 2.0, 2.0, 9.0, 9.0]),
    ([1.0, 2.0], [3.0, 4.0]),
    ([5.0, 5.0], [5.0]),
])
def test_drift_is_the_largest_gap_between_shares(spark, train, score):
    frames = [spark.createDataFrame([(v, 0) for v in side], "x double, y int") for side in (train, score)]
    rows = {r.feature: r for r in feature_drift(*frames, features=["x", "y"]).collect()}
    assert math.isclose(rows["x"].max_gap, plain_gap(train, score)) and rows["y"].max_gap == 0
    assert (rows["x"].n_train, rows["x"].n_score) == (len(train), len(score))
    assert math.isclose(rows["x"].mean_train, sum(train) / len(train))
    swapped = {r.feature: r for r in feature_drift(frames[1], frames[0], features=["x", "y"]).collect()}
    assert swapped["x"].max_gap == rows["x"].max_gap


def test_drift_of_an_empty_side_is_unknown(spark):
    some, none = spark.createDataFrame([(1.0,)], "x double"), spark.createDataFrame([], "x double")
    row = feature_drift(some, none, features=["x"]).first()
    assert (row.n_train, row.n_score, row.mean_train, row.mean_score, row.max_gap) == (1, 0, 1.0, None, None)
    assert feature_drift(none, none, features=["x"]).first().n_train == 0
