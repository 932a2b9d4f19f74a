"""The whole job from line-oriented export files to a predictions folder."""

from __future__ import annotations

import json
import os

import pytest

from ratecast.operators import features as X
from ratecast.plans import jobs as J
from ratecast.plans import model as M
from ratecast.plans.inputs import ExportInputs
from ratecast.sources import tables as S

TINY = M.BoostParams(n_trees=3, max_depth=2, learning_rate=0.3)


def write(path, lines):
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


@pytest.fixture()
def exports(scratch_dir):
    """A small invented export: three users, three businesses, one photo."""
    users = [{"user_id": f"u{k}", "name": "x", "review_count": str(k), "member_since": "2019-1-5", "useful": 1, "funny": 0,
              "cool": 2, "fans": 0, "average_stars": 3.5} for k in range(3)]
    businesses = [
        {"business_id": "b0", "stars": 4.0, "review_count": 3, "is_open": 1, "attributes": {"NoiseLevel": "quiet", "Parking": {"lot": "True"}},
         "categories": ["Food", "Bars", "Food"]},
        {"business_id": "b1", "stars": "2.5", "review_count": 3, "is_open": 0, "attributes": None, "categories": "Füd, Bars"},
        {"business_id": "b2", "stars": 2, "review_count": 0, "is_open": 1, "attributes": {}, "categories": None}]
    write(f"{scratch_dir}/ratings.csv", ["user_id,business_id,stars"] + [f"u{k % 3},b{k // 3},{k % 5 + 1}.0" for k in range(9)] + ["user_id,business_id,stars"])
    write(f"{scratch_dir}/users.json", map(json.dumps, users))
    write(f"{scratch_dir}/businesses.json", map(json.dumps, businesses))
    write(f"{scratch_dir}/checkins.json", [json.dumps({"business_id": "b0", "time": {"Mon-1": 2, "Sun-3": 4}})])
    write(f"{scratch_dir}/photos.json", [json.dumps({"photo_id": "p", "business_id": "b1", "caption": "", "label": "food"})])
    write(f"{scratch_dir}/pairs.csv", ["user_id,business_id", "u0,b1", "u0,b1", "u2,b2", "unknown,b1"])
    return scratch_dir


def test_predicts_from_separate_files(spark, exports):
    inputs = ExportInputs(spark, exports, f"{exports}/pairs.csv")
    rows = J.predict_ratings_job(inputs, f"{exports}/out", params=TINY).collect()
    assert sorted((r.user_id, r.business_id) for r in rows) == [("u0", "b1"), ("u0", "b1"), ("u2", "b2")]
    write(f"{exports}/labelled.csv", ["u0,b1,4.0", "u2,b2,x,business_id of a header", "u2,b2,"])
    again = J.predict_ratings_job(ExportInputs(spark, exports, f"{exports}/labelled.csv"), f"{exports}/out", params=TINY).collect()
    assert sorted((r.user_id, r.business_id) for r in again) == [("u0", "b1"), ("u2", "b2")]


def test_categories_count_list_elements_or_characters(spark, exports):
    businesses = S.read_business_profiles(S.read_profiles_json(spark, f"{exports}/businesses.json", "businesses"))
    rows = {r.business_id: r for r in X.business_features(businesses).collect()}
    assert [rows[f"b{k}"].num_categories for k in range(3)] == [3, 9, 0]
    assert (rows["b0"].is_quiet, rows["b0"].num_attributes, rows["b0"].num_true_attributes, rows["b1"].stars_biz) == (1, 2, 1, 2.5)
