"""Golden rows: small invented inputs with results derived by hand."""

from __future__ import annotations

import math

import pytest

from ratecast.operators import features as X
from ratecast.sources import tables as S
from test_columns import BUSINESSES, SCHEMA as BUSINESS_SCHEMA

AS_OF = "2020-01-01 12:00:00"
USERS = [  # invented profiles; u2 signed up with an unpadded date
    ("u1", 10, "2019-12-31", 5, 2, 3, 1, 4.0),
    ("u2", 20, "2019-1-1", 0, 0, 0, 0, 3.0),
    ("u3", 60, "2016-01-01", 10, 4, 6, 5, 2.0),
]
USER_SCHEMA = ("user_id string, review_count bigint, member_since string, useful bigint, "
               "funny bigint, cool bigint, fans bigint, average_stars double")
CHECKINS = [("b1", {"Fri-1": 2, "Sat-2": 5}), ("b3", {}), ("b9", {"Mon-0": 4})]  # b9 is an orphan
PHOTOS = [("p1", "b1"), ("p2", "b1"), ("p3", "b2"), ("p4", "b9")]
RATINGS = [  # a repeated header, a repeated pair and two unknown ids
    ("user_id", "business_id", "stars"), ("u1", "b1", "5.0"), ("u2", "b3", "3.0"),
    ("u3", "b2", "1.0"), ("user_id", "business_id", "stars"), ("u1", "b1", "4.0"),
    ("u9", "b1", "2.0"), ("u2", "b9", "4.0"),
]
PAIRS = [("user_id", "business_id", "stars"), ("u2", "b1", "4.0"), ("u3", "b5", "2.0"),
         ("u9", "b1", "3.0"), ("u1", "b9", "5.0")]
TEXT = "user_id string, business_id string, stars string"


@pytest.fixture(scope="module")
def tables(spark):
    businesses = S.read_business_profiles(
        spark.createDataFrame([b for b in BUSINESSES if b[0] in {"b1", "b2", "b3", "b4", "b5"}],
                              BUSINESS_SCHEMA))
    users = X.user_features(S.read_user_profiles(spark.createDataFrame(USERS, USER_SCHEMA)), AS_OF)
    checkins = S.read_checkins(spark.createDataFrame(CHECKINS, "business_id string, time map<string,bigint>"))
    photos = S.read_photos(spark.createDataFrame(PHOTOS, "photo_id string, business_id string"))
    profile = X.business_profile(businesses, checkins, photos)
    return {
        "users": users, "businesses": businesses, "profile": profile,
        "ratings": S.read_ratings(spark.createDataFrame(RATINGS, TEXT)),
        "pairs": S.read_pairs(spark.createDataFrame(PAIRS, TEXT)),
        "user_means": X.user_means(users),
        "business_means": X.business_means(X.business_features(businesses)),
    }


def test_profile_counts(tables):
    got = {r.business_id: (r.num_checkin, r.num_photos) for r in tables["profile"].collect()}
    assert got == {"b1": (7, 2), "b2": (0, 1), "b3": (0, 0), "b4": (0, 0), "b5": (0, 0)}


def test_means(tables):
    u = tables["user_means"].first().asDict()
    assert u == pytest.approx({"avg_stars_user": 3.0, "num_reviews_user": 30.0, "num_useful_user": 5.0,
                               "num_fans_user": 2.0, "num_funny_user": 2.0, "num_cool_user": 3.0,
                               "days_since_joining": 609.5})
    b = tables["business_means"].first().asDict()
    assert b == pytest.approx({"stars_biz": 3.6, "num_reviews_biz": 36.0, "is_open": 0.8,
                               "num_attributes": 3.0, "num_true_attributes": 0.6,
                               "num_categories": 4.8})


def test_training_rows(tables):
    assert tables["ratings"].count() == 6
    rows = X.training_matrix(tables["ratings"], tables["users"], tables["profile"]).collect()
    assert sorted((r.user_id, r.business_id, r.stars) for r in rows) == [
        ("u1", "b1", 4.0), ("u1", "b1", 5.0), ("u2", "b3", 3.0), ("u3", "b2", 1.0)]


def test_scoring_rows_drop_and_impute(tables):
    drop = X.scoring_matrix(tables["pairs"], tables["users"], tables["profile"], "drop").collect()
    assert sorted((r.user_id, r.business_id) for r in drop) == [("u2", "b1"), ("u3", "b5")]
    imputed = {(r.user_id, r.business_id): r for r in X.scoring_matrix(
        tables["pairs"], tables["users"], tables["profile"], "impute",
        tables["user_means"], tables["business_means"]).collect()}
    assert len(imputed) == 4
    u9 = imputed[("u9", "b1")]
    assert (u9.avg_stars_user, u9.num_reviews_user, u9.days_since_joining) == pytest.approx((3.0, 30.0, 609.5))
    assert (u9.stars_biz, u9.pricing_biz, u9.num_checkin) == (4.0, 3.0, 7.0)
    b9 = imputed[("u1", "b9")]
    assert (b9.stars_biz, b9.num_reviews_biz, b9.pricing_biz, b9.is_open) == pytest.approx((3.6, 36.0, 2.0, 0.8))
    assert (b9.num_attributes, b9.num_true_attributes, b9.num_categories) == pytest.approx((3.0, 0.6, 4.8))
    assert (b9.is_quiet, b9.is_casual, b9.num_checkin, b9.num_photos) == (0.0, 0.0, 0.0, 0.0)
    assert (b9.avg_stars_user, b9.days_since_joining) == pytest.approx((4.0, 1.5))
    impute_only = X.impute_means(tables["pairs"], tables["users"], tables["profile"],
                                 tables["user_means"], tables["business_means"]).collect()
    assert sorted((r.user_id, r.business_id) for r in impute_only) == [("u1", "b9"), ("u9", "b1")]
