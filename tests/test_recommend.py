"""Recommendations and blends: the laws their readers rely on."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from datasets import data_folder
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs

SMALL = M.BoostParams(n_trees=15, max_depth=5, learning_rate=0.3)


@pytest.fixture(scope="module")
def inputs(spark):
    return RatingInputs(spark, data_folder("sf0.001")).materialise_entities()


@pytest.fixture(scope="module")
def model(inputs):
    return J.train(inputs, SMALL)


def test_training_again_gives_a_new_model_and_changed_features_another_key(spark, scratch_dir):
    tiny, store = M.BoostParams(n_trees=2, max_depth=2), M.ModelStore(spark, f"{scratch_dir}/store")
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    first, second = J.train(inputs, tiny, store), J.train(inputs, tiny, store)
    assert first is not second and J.trained_model(inputs, store, tiny) is second
    changed = RatingInputs(spark, data_folder("sf0.001"))
    changed.__dict__["training_matrix"] = inputs.training_matrix.withColumn("num_photos", F.col("num_photos") + 1)
    assert J.model_key(changed, tiny) != J.model_key(inputs, tiny)
