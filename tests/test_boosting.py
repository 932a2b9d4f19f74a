"""Growing boosted trees: same model however rows are dealt, few jobs for small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.plans import boosting
from ratecast.plans import model as M

PARAMS = M.BoostParams(n_trees=6, max_depth=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up ratings that depend on two of three features."""
    noise = F.pmod(F.xxhash64("id"), F.lit(100)) / 100
    return spark.range(4000).select(
        (1 + F.col("id") % 4 + (F.col("id") % 7 > 3).cast("int") * noise).alias("stars"),
        (F.col("id") % 4).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"), noise.alias("c")).checkpoint()


def fit(rows, params=PARAMS):
    return M.fit_rating_model(rows, params, ["a", "b", "c"])


def test_small_tables_need_no_job_per_level(spark, rows):
    context = spark.sparkContext
    context.setJobGroup("few-jobs", "")
    try:
        fit(rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("few-jobs")) < PARAMS.n_trees * PARAMS.max_depth


def test_model_does_not_depend_on_tasks(rows, monkeypatch):
    held = M.predict(fit(rows), rows, ("a", "b", "c")).collect()
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    monkeypatch.setattr(boosting, "SPREAD_ROWS", 2000)
    monkeypatch.setattr(boosting, "STORED_TREES", 2)
    spread = M.predict(fit(rows), rows, ("a", "b", "c")).collect()
    assert sorted(held) == sorted(spread)


def test_error_falls_with_every_tree(rows):
    curve = M.loss_curve(fit(rows, M.BoostParams(n_trees=6, max_depth=4, row_subsample=1.0, feature_subsample=1.0)), rows)
    assert all(b <= a + 1e-6 for a, b in zip(curve, curve[1:]))


def test_missing_numbers_are_refused(rows):
    with pytest.raises(Exception, match="a has rows without a number"):
        fit(rows.withColumn("a", F.when(F.col("b") > 5, F.col("a"))))


def test_tables_of_medium_size_are_fitted(rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    curve = M.loss_curve(fit(rows), rows)
    assert len(curve) == PARAMS.n_trees and curve[-1] < curve[0]


def test_tasks_together_grow_the_model_of_one_task(spark, rows, monkeypatch):
    held = M.predict(fit(rows), rows, ("a", "b", "c")).collect()
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    context = spark.sparkContext
    context.setJobGroup("together", "")
    try:
        model = fit(rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("together")) < PARAMS.n_trees * PARAMS.max_depth
    assert sorted(held) == sorted(M.predict(model, rows, ("a", "b", "c")).collect())


def test_features_counted_together_give_the_sums_of_each():
    random, widths = np.random.default_rng(3), np.array([2, 60, 2, 9, 1, 40, 2, 256])
    bins = np.stack([random.integers(0, w, 3000) for w in widths]).astype(np.uint8)
    chunk = boosting._Chunk(bins, random.integers(1, 6, 3000).astype(float), random.integers(0, 1 << 63, 3000, np.uint64))
    chunk.start_tree(5.0, 12345678901234567, 0.8)
    chunk.at = random.integers(0, 20, 3000)
    columns = boosting._Columns(np.array([0, 1, 2, 3, 4, 6, 7]), widths)
    assert len(columns.packs[max(columns.packs)]) <= 3
    for n_slots in (3, 12):
        slot = np.where(np.arange(20) < n_slots, np.arange(20), -1)
        rows = np.flatnonzero((chunk.at < n_slots) & chunk.sampled)
        steps = chunk.weights[rows] - 2.0 ** boosting.CHUNK_BITS
        for values, found in zip((np.ones(len(rows)), steps), chunk.sums(slot, n_slots, columns)):
            each = [np.histogram2d(chunk.at[rows], bins[f][rows], [np.arange(n_slots + 1), np.arange(widths[f] + 1)], weights=values)[0]
                    for f in columns.features]
            assert (found == np.concatenate(each, axis=1)).all()


def test_scores_and_errors_are_those_of_the_fitted_trees(rows):
    model = fit(rows)
    found = {r[:3]: r[3] for r in M.predict(model, rows, ("a", "b", "c")).select("a", "b", "c", "prediction").collect()}
    scored = model.transform(rows).select("a", "b", "c", "prediction").collect()
    assert all(found[r[:3]] == pytest.approx(r[3], abs=1e-9) for r in scored)
    errors = model.stages[-1].evaluateEachIteration(model.stages[0].transform(rows), "squared")
    assert M.loss_curve(model, rows) == pytest.approx(errors, abs=1e-9)
