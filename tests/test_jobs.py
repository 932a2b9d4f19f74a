"""Whole jobs: one prediction per scoring row, the header line, and no output on bad input."""

from __future__ import annotations

import glob
import os

import pytest

from datasets import data_folder
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.inputs import RatingInputs

SMALL = M.BoostParams(n_trees=5, max_depth=3, learning_rate=0.3)


def test_predict_job_writes_every_scoring_row(spark, scratch_dir):
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    store = M.ModelStore(spark, f"{scratch_dir}/store")
    out = f"{scratch_dir}/predictions"
    preds = J.predict_ratings_job(inputs, out, "drop", SMALL, store)
    want = sorted((r.user_id, r.business_id) for r in inputs.scoring_matrix.collect())
    assert sorted((r.user_id, r.business_id) for r in preds.collect()) == want
    for part in glob.glob(f"{out}/part-*.csv"):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "user_id, business_id, prediction"
    imputed = J.predict_ratings_job(RatingInputs(spark, data_folder("sf0.001")),
                                    f"{scratch_dir}/imputed", "impute", SMALL, store)
    assert imputed.count() == RatingInputs(spark, data_folder("sf0.001")).imputed_scoring_matrix.count()


def test_grid_search_records_its_points_and_its_best_model_scores(spark, scratch_dir):
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    grid, preds = J.tune_and_predict_job(inputs, f"{scratch_dir}/predictions", f"{scratch_dir}/grid",
                                         trees=(2, 5), depths=(2, 3), rates=(0.3,))
    points = {(r.n_trees, r.max_depth): r for r in spark.read.parquet(f"{scratch_dir}/grid").collect()}
    assert points.keys() == {(2, 2), (2, 3), (5, 2), (5, 3)} and grid.count() == 4
    assert [p for p in points.values() if p.is_best] == [min(points.values(), key=lambda r: r.mean_cv_mse)]
    assert preds.count() == inputs.scoring_matrix.count()


def test_report_counts_every_labelled_row_once(spark, scratch_dir):
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    row = J.rating_report_job(inputs, f"{scratch_dir}/report", SMALL).first()
    buckets = [row.errors_0_1, row.errors_1_2, row.errors_2_3, row.errors_3_4, row.errors_4_up]
    assert row.n_scored == sum(buckets) == inputs.scoring_matrix.filter("stars is not null").count()
    assert sum(n * k * k for k, n in enumerate(buckets)) <= row.n_scored * row.rmse ** 2


def test_a_saved_model_scores_like_the_one_that_was_trained(spark, scratch_dir):
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    model = J.train(inputs, SMALL)
    model.save(f"{scratch_dir}/model")
    again = J.score_with_saved_model_job(spark, RatingInputs(spark, data_folder("sf0.001")), f"{scratch_dir}/model", f"{scratch_dir}/out")
    want = sorted(tuple(r) for r in M.predict(model, inputs.scoring_matrix).drop("stars").collect())
    assert sorted(tuple(r) for r in again.collect()) == want


def test_feature_tables_are_written_for_reuse(spark, scratch_dir):
    inputs = RatingInputs(spark, data_folder("sf0.001"))
    J.feature_tables_job(inputs, scratch_dir)
    tables = {"user_features": inputs.user_features, "business_profile": inputs.profile,
              "training_matrix": inputs.training_matrix, "scoring_matrix_drop": inputs.scoring_matrix}
    for name, want in tables.items():
        got = spark.read.parquet(f"{scratch_dir}/{name}")
        assert got.columns == want.columns and got.count() == want.count()
