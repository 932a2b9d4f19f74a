"""The boosted rating model: quality, determinism, save/load, tuning helpers."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from datasets import data_folder
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs
from ratecast.schemas import FEATURES

# A small configuration keeps the suite fast; the full one is the library default.
SMALL = M.BoostParams(n_trees=15, max_depth=5, learning_rate=0.3)


@pytest.fixture(scope="module")
def inputs(spark):
    return RatingInputs(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def fitted(inputs):
    return M.fit_rating_model(inputs.training_matrix, SMALL)


def test_predictions_keep_their_rows(inputs, fitted):
    preds = M.predict(fitted, inputs.scoring_matrix)
    assert preds.count() == inputs.scoring_matrix.count()
    assert preds.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    keys = sorted((r.user_id, r.business_id, r.stars) for r in
                  inputs.scoring_matrix.select("user_id", "business_id", "stars").collect())
    got = sorted((r.user_id, r.business_id, r.stars) for r in preds.collect())
    assert keys == got


def test_save_and_reload_scores_the_same(spark, inputs, fitted, scratch_dir):
    path = f"{scratch_dir}/model"
    fitted.save(path)
    again = PipelineModel.load(path)
    a = {(r.user_id, r.business_id, r.stars, r.prediction) for r in
         M.predict(fitted, inputs.scoring_matrix).collect()}
    b = {(r.user_id, r.business_id, r.stars, r.prediction) for r in
         M.predict(again, inputs.scoring_matrix).collect()}
    assert a == b
    assert again.stages[0].getInputCols() == FEATURES


def test_equal_features_equal_predictions(inputs, fitted):
    scored = fitted.transform(M.model_input(inputs.training_matrix))
    spread = scored.groupBy(*FEATURES).agg(F.countDistinct("prediction").alias("k"))
    assert spread.filter("k > 1").count() == 0


@pytest.mark.parametrize("curve,expected", [
    ([5, 4, 3, 2, 1], 5),
    ([1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2], 1),
    ([3, 2, 1] + [1.5] * 10 + [0.5], 3),
    ([3, 2] + [2.5] * 5, 7),
])
def test_stop_round(curve, expected):
    assert M.stop_round(curve, 10) == expected


def test_tuning_reports_every_point(inputs):
    grid = M.tune_rating_model(inputs.training_matrix, inputs.scoring_matrix,
                               trees=(3, 6), depths=(2, 3), rates=(0.1,), parallelism=4)
    rows = grid.collect()
    assert len(rows) == 4
    assert sum(r.is_best for r in rows) == 1
    best = min(rows, key=lambda r: (r.mean_cv_mse, r.n_trees, r.max_depth, r.learning_rate))
    assert best.is_best
    assert all(0 < r.mean_cv_mse < float("inf") for r in rows)


def test_model_store_reuses_fits(spark, inputs, scratch_dir):
    store = M.ModelStore(spark, f"{scratch_dir}/store")
    calls = []

    def fit():
        calls.append(1)
        return M.fit_rating_model(inputs.training_matrix, M.BoostParams(n_trees=2, max_depth=2))
    key = store.key("test", [1, 2, 3])
    store.fit_or_load(key, fit)
    M.ModelStore._loaded.clear()
    again = M.ModelStore(spark, f"{scratch_dir}/store").fit_or_load(key, fit)
    assert len(calls) == 1 and isinstance(again, PipelineModel)


def test_feature_importances_cover_every_feature(fitted):
    weights = M.feature_importances(fitted)
    assert [n for n, _ in weights] == FEATURES
    assert math.isclose(sum(w for _, w in weights), 1.0, rel_tol=1e-9)
    assert all(w >= 0 for _, w in weights)


def test_tuning_equals_separate_fits_per_tree_count(inputs):
    trees, depth, rate, patience = (4, 12), 2, 0.3, 2
    grid = M.tune_rating_model(inputs.training_matrix, inputs.scoring_matrix, trees=trees,
                               depths=(depth,), rates=(rate,), patience=patience, parallelism=2)
    got = {r.n_trees: r.mean_cv_mse for r in grid.collect()}
    folded = inputs.training_matrix.withColumn("_fold", M.fold_column(3)).cache()
    for n in trees:
        scores = []
        for k in range(3):
            params = replace(M.GRID_BASE, n_trees=n, max_depth=depth, learning_rate=rate)
            model = M.fit_rating_model(folded.filter(F.col("_fold") != k), params)
            stop = M.stop_round(M.loss_curve(model, inputs.scoring_matrix), patience)
            scores.append(M.loss_curve(model, folded.filter(F.col("_fold") == k))[stop - 1])
        assert math.isclose(got[n], sum(scores) / 3, rel_tol=1e-9), (n, got[n], scores)
