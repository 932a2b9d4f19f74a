"""Explanations, intervals, ranking quality, splits, factors and attribute values."""

from __future__ import annotations

import itertools
import json
import math

import pytest
from pyspark.sql import functions as F

from datasets import data_folder
from ratecast.operators import attributes
from ratecast.operators.split import split_ratings, write_split
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs
from ratecast.sources import tables as S

SMALL = M.BoostParams(n_trees=20, max_depth=5, learning_rate=0.3)
RATINGS = "user_id string, business_id string, stars double"


@pytest.fixture(scope="module")
def inputs(spark):
    return RatingInputs(spark, data_folder("sf0.01")).materialise_entities()


@pytest.fixture(scope="module")
def model(inputs):
    return J.train(inputs, SMALL)


def test_intervals_hold_the_promised_share_of_labels(spark, inputs, model):
    widths = []
    for coverage in (0.6, 0.9):
        rows = J.prediction_intervals_job(inputs, model, coverage, SMALL)
        assert rows.filter("not (lower <= prediction and prediction <= upper)").count() == 0
        row = rows.filter("stars is not null").agg(F.count("*").alias("n"), F.avg(F.col("stars").between(F.col("lower"), F.col("upper")).cast("int")).alias("inside"),
                                                   F.avg(F.col("upper") - F.col("lower")).alias("width")).first()
        assert abs(row.inside - coverage) <= 0.03 + 1 / math.sqrt(row.n)
        widths.append(row.width)
    assert widths[0] <= widths[1]


def test_a_split_is_repeatable_and_keeps_pairs_together(spark, inputs, scratch_dir):
    def held(ratings, share, seed=42):
        rows = split_ratings(ratings, share, seed).collect()
        parts = {}
        for r in rows:
            assert parts.setdefault((r.user_id, r.business_id), r.part) == r.part
        return {pair for pair, part in parts.items() if part == "holdout"}, len(parts)

    some, n = held(inputs.ratings, 0.2)
    assert abs(len(some) / n - 0.2) <= 0.01 + 2 / math.sqrt(n)
    assert some <= held(inputs.ratings, 0.3)[0]
    assert held(inputs.ratings.filter("stars > 2"), 0.2)[0] <= some
    other = held(inputs.ratings, 0.2, seed=7)[0]
    assert abs(len(other & some) / len(some) - 0.2) < 0.05
    for _ in range(2):
        rows = write_split(inputs.ratings, scratch_dir)
    pairs = S.read_pairs(S.read_ratings_csv(spark, f"{scratch_dir}/holdout"))
    assert pairs.count() == rows.filter("part = 'holdout'").count()
    assert S.read_ratings(S.read_ratings_csv(spark, f"{scratch_dir}/train")).exceptAll(rows.drop("part")).count() == 0


def leaves(value, path=()):
    """(attribute, type, value) of every value in nested objects."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from leaves(inner, (*path, key))
        return
    kind = {str: "string", bool: "boolean", type(None): "null", list: "array"}.get(type(value), "number")
    text = "" if kind in ("null", "array") else str(value).lower() if kind == "boolean" else format(value, "g") if kind == "number" else value
    yield ".".join(path), kind, text


def test_attribute_values_match_a_plain_walk(spark):
    invented = [{"a": "x", "b": {"c": {"d": "True", "e": {}}, "f": True}, "g": [1, {"h": 2}]}, {"a": "x", "b": {"f": 2.50}, "k": None, "z": 100}, {"a": "{'q': 1}"}, {}, None]
    rows = [(f"b{k}", float(k), json.dumps(v) if v is not None else None) for k, v in enumerate(invented)]
    stored = spark.read.parquet(f"{data_folder('odd')}/businesses.parquet").select("business_id", "stars", "attributes").collect()
    for case in (rows, [tuple(r) for r in stored]):
        want: dict = {}
        for _, stars, text in case:
            for leaf in set(leaves(json.loads(text) or {}) if text else []):
                want.setdefault(leaf, []).append(stars)
        frame = spark.createDataFrame(case, "business_id string, stars double, attributes string")
        found = attributes.attribute_values(frame.withColumn("attributes", F.parse_json("attributes"))).collect()
        assert {(r.attribute, r.value_type, r.value): r.n_businesses for r in found} == {k: len(v) for k, v in want.items()}
        assert all(math.isclose(r.mean_stars, sum(v) / len(v)) for r in found for v in [want[r.attribute, r.value_type, r.value]])
