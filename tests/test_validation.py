"""Inputs the rating jobs refuse: they fail, and the report lists them."""

from __future__ import annotations

import pytest
from ratecast.operators import features as X
from ratecast.sources import tables as S

RATINGS = "user_id string, business_id string, stars string"
USERS = ("user_id string, review_count bigint, member_since string, useful bigint, "
         "funny bigint, cool bigint, fans bigint, average_stars double")
BUSINESSES = ("business_id string, stars double, review_count bigint, is_open bigint, "
              "attributes string, categories string")
CHECKINS = "business_id string, time map<string,bigint>"


def frames(spark, ratings=None, users=None, businesses=None, checkins=None):
    return (
        spark.createDataFrame(ratings or [("u1", "b1", "4.0")], RATINGS),
        spark.createDataFrame(users or [("u1", 3, "2019-1-1", 0, 0, 0, 0, 4.0)], USERS),
        spark.createDataFrame(businesses or [("b1", 4.0, 3, 1, "{}", "Bars")], BUSINESSES),
        spark.createDataFrame(checkins or [("b1", {"Mon-1": 2})], CHECKINS),
    )


# Each case is a made-up offending row and the problem it must be reported as.
CASES = [
    ("ratings", [("user_id", "business_id", "stars"), ("u1", "b1", "four")], "stars_not_number"),
    ("users", [("u1", 3, "2019-01-01 10:00", 0, 0, 0, 0, 4.0)], "bad_date"),
    ("users", [("u1", 3, "2019-02-30", 0, 0, 0, 0, 4.0)], "bad_date"),
    ("users", [("u1", 3, "2019-02-03\n", 0, 0, 0, 0, 4.0)], "bad_date"),
    ("users", [("u1", 3, "2019-1-1", 0, 0, 0, None, 4.0)], "missing_field"),
    ("businesses", [("b1", 4.0, 3, 1, '{"RestaurantsPriceRange2":"None"}', "Bars")], "bad_price"),
    ("businesses", [("b1", 4.0, 3, 1, '{"RestaurantsPriceRange2":2.5}', "Bars")], "bad_price"),
    ("businesses", [("b1", 4.0, 3, 1, '{"RestaurantsPriceRange2":"99999999999"}', "Bars")], "bad_price"),
    ("businesses", [("b1", 4.0, 3, 1, '{"RestaurantsPriceRange2":3000000000}', "Bars")], "bad_price"),
    ("businesses", [("b1", 4.0, 3, 1, '{"a":', "Bars")], "bad_attributes"),
    ("businesses", [("b1", 4.0, 3, 1, '["a"]', "Bars")], "bad_attributes"),
    ("businesses", [("b1", None, 3, 1, "{}", "Bars")], "missing_field"),
    ("checkins", [("b1", None)], "missing_field"),
]


@pytest.mark.parametrize("table,rows,problem", CASES)
def test_feature_readers_fail(spark, table, rows, problem):
    r, u, b, c = frames(spark, **{table: rows})
    plans = {
        "ratings": lambda: S.read_ratings(r),
        "users": lambda: X.user_features(S.read_user_profiles(u)),
        "businesses": lambda: X.business_features(S.read_business_profiles(b)),
        "checkins": lambda: X.checkin_totals(S.read_checkins(c)),
    }
    with pytest.raises(Exception):
        plans[table]().collect()


def test_pairs_label_is_optional(spark):
    raw = spark.createDataFrame([("u1", "b1", None), ("u1", "b1", "x"), ("u2", "b2", "2")], RATINGS)
    assert [r.stars for r in S.read_pairs(raw).collect()] == [None, None, 2.0]


def test_repeated_checkins_double_rows(spark):
    r, u, b, _ = frames(spark)
    c = spark.createDataFrame([("b1", {"Mon-1": 2}), ("b1", {"Tue-3": 1})], CHECKINS)
    profile = X.business_profile(S.read_business_profiles(b), S.read_checkins(c),
                                 spark.createDataFrame([], "photo_id string, business_id string"))
    matrix = X.training_matrix(S.read_ratings(r), X.user_features(S.read_user_profiles(u)), profile)
    assert sorted(x.num_checkin for x in matrix.collect()) == [1, 2]


def test_profile_exports_accept_quoted_numbers(spark, scratch_dir):
    # Invented JSON-lines profiles; the second user writes its average as text.
    lines = ['{"user_id":"u1","average_stars":4.0,"review_count":10,"useful":5,"fans":1,'
             '"funny":2,"cool":3,"member_since":"2019-12-31"}',
             '{"user_id":"u2","average_stars":"3.0","review_count":20,"useful":0,"fans":0,'
             '"funny":0,"cool":0,"member_since":"2019-1-1"}']
    path = f"{scratch_dir}/users.json"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    users = S.read_user_profiles(S.read_profiles_json(spark, path, "users")).collect()
    assert sorted((u.user_id, u.average_stars, u.review_count) for u in users) == [
        ("u1", 4.0, 10), ("u2", 3.0, 20)]
