"""Stored predictions: only new and changed rows are scored, and a stop leaves the earlier set."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from datasets import data_folder
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs
from ratecast.plans.refresh import PredictionStore

SMALL = M.BoostParams(n_trees=5, max_depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def inputs(spark):
    return RatingInputs(spark, data_folder("sf0.001")).materialise_entities()


@pytest.fixture(scope="module")
def model(inputs):
    return J.train(inputs, SMALL)


def changes(df):
    return Counter(r.change for r in df.collect())


def test_only_new_and_changed_rows_are_scored(spark, inputs, model, scratch_dir):
    store = PredictionStore(spark, scratch_dir)
    matrix = inputs.scoring_matrix
    gone = matrix.limit(1).withColumn("user_id", F.lit("someone who left"))  # made up for the test
    unseen, moved = F.crc32("user_id") % 5 == 0, F.crc32("business_id") % 3 == 0
    before = matrix.filter(~unseen).withColumn("num_photos", F.col("num_photos") + F.when(moved, 1).otherwise(0)).unionByName(gone)
    assert set(changes(store.refresh(model, before))) == {"new"}

    got = J.refresh_predictions_job(inputs, model, store)
    want = M.predict(model, matrix).select(
        "user_id", "business_id", F.when(unseen, "new").when(moved, "rescored").otherwise("kept").alias("change"), "prediction")
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert len(changes(got)) == 3

    again = J.refresh_predictions_job(inputs, model, store)
    assert set(changes(again)) == {"kept"}
    assert sorted(map(tuple, again.drop("change").collect())) == sorted(map(tuple, got.drop("change").collect()))


def test_another_model_scores_everything_again(spark, inputs, model, scratch_dir):
    store = PredictionStore(spark, f"{scratch_dir}/store")
    store.refresh(model, inputs.scoring_matrix)
    model.save(f"{scratch_dir}/model")
    loaded = M.PipelineModel.load(f"{scratch_dir}/model")
    assert set(changes(store.refresh(loaded, inputs.scoring_matrix))) == {"kept"}  # the same model, read back
    assert set(changes(store.refresh(J.train(inputs, SMALL), inputs.scoring_matrix))) == {"rescored"}


def test_repeated_and_no_rows(spark, inputs, model, scratch_dir):
    store = PredictionStore(spark, scratch_dir)
    twice = inputs.scoring_matrix.limit(3).unionByName(inputs.scoring_matrix.limit(3))
    assert store.current().count() == 0
    assert changes(store.refresh(model, twice)) == {"new": 6}
    assert changes(store.refresh(model, twice)) == {"kept": 6}
    assert store.refresh(model, twice.limit(0)).count() == 0
    assert changes(store.refresh(model, twice)) == {"new": 6}


def test_an_interrupted_refresh_leaves_the_earlier_predictions(spark, inputs, model, scratch_dir):
    store = PredictionStore(spark, scratch_dir)
    store.refresh(model, inputs.scoring_matrix)
    want = sorted(map(tuple, store.current().collect()))
    broken = inputs.scoring_matrix.withColumn("num_photos", F.expr("raise_error('stopped')").cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        store.refresh(model, broken)
    assert sorted(map(tuple, store.current().collect())) == want
