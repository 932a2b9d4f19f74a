"""Predictions CSV format, and the physical plans of the feature joins."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from datasets import data_folder
from plans_util import plan_text
from ratecast.operators import joins
from ratecast.plans.inputs import RatingInputs
from ratecast.sources import tables as S


def test_entity_tables_are_broadcast_after_a_size_check(spark):
    i = RatingInputs(spark, data_folder("sf0.01"))
    text = plan_text(i.training_matrix)
    assert text.count("BroadcastHashJoin") >= 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_large_entity_side_falls_back_to_a_shuffled_join(spark):
    i = RatingInputs(spark, data_folder("sf0.01"))
    df = joins.entity_join(i.ratings, i.user_features, "user_id", budget=1024)
    text = plan_text(df)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    assert df.count() == i.ratings.join(i.user_features, "user_id").count()


def test_scans_read_only_needed_columns(spark):
    i = RatingInputs(spark, data_folder("sf0.01"))
    text = plan_text(i.training_matrix)
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema:")]
    assert scans
    for line in scans:
        for unused in ("name", "elite", "caption", "label", "city", "state"):
            assert f"{unused}:" not in line, line


def test_profile_filters_reach_the_scan(spark):
    raw = S.load_table(spark, data_folder("sf0.01"), "users")
    text = plan_text(raw.filter("user_id = 'x'").select("user_id"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,x)]" in text


def test_hot_keys_split_off_and_joined_by_broadcast(spark):
    i = RatingInputs(spark, data_folder("odd"))
    keys = joins.hot_keys(i.ratings, "business_id", fraction=1.0)
    assert keys and len(keys) <= 1 / joins.HOT_SHARE
    for how in ("inner", "left"):
        split = joins.split_hot_join(i.ratings, i.profile, "business_id", how, keys)
        plain = i.ratings.join(i.profile, "business_id", how)
        assert sorted(map(tuple, split.select(plain.columns).collect()), key=str) == \
            sorted(map(tuple, plain.collect()), key=str)
        text = plan_text(split)
        assert "BroadcastHashJoin" in text and ("SortMergeJoin" in text or "ShuffledHashJoin" in text)


def test_hot_business_found_by_the_default_sample(spark):
    i = RatingInputs(spark, data_folder("sf0.01"))
    top = i.ratings.groupBy("business_id").count().orderBy(F.desc("count")).first()
    assert top["count"] >= 0.05 * i.ratings.count()
    keys = joins.hot_keys(i.ratings, "business_id")
    assert top["business_id"] in keys and len(keys) <= 1 / joins.HOT_SHARE
    split = joins.split_hot_join(i.ratings, i.profile, "business_id", "inner", keys)
    assert split.count() == i.ratings.join(i.profile, "business_id").count()
