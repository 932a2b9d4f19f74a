"""Feature columns on hand-made rows covering the edge cases of each rule."""

from __future__ import annotations

import pytest

from plans_util import plan_text
from ratecast.functions import columns as C
from ratecast.operators import features as X
from ratecast.sources import tables as S

# Invented business rows: plain, nulls, nesting, empties, and values that must
# not count (other case, quoted levels, booleans, arrays, JSON inside text).
BUSINESSES = [
    ("b1", 4.0, 120, 1,
     '{"RestaurantsPriceRange2":"3","NoiseLevel":"quiet","RestaurantsAttire":"dressy",'
     '"HasTV":"True","Caters":"False"}', "Pizza, Bars"),
    ("b2", 2.5, 8, 0, None, None),
    ("b3", 3.5, 40, 1,
     '{"NoiseLevel":"very_loud","RestaurantsAttire":"casual",'
     '"Parking":{"lot":"True","street":{"free":"True","paid":"False"}},'
     '"Ambience":"{\'cozy\': True}","WiFi":true}', "Cafes, Tea"),
    ("b4", 5.0, 3, 1, "{}", ""),
    ("b5", 3.0, 9, 1,
     '{"NoiseLevel":"Loud","RestaurantsAttire":"formal","Tags":[{"a":"True"}],'
     '"Raw":"{\\"a\\":\\"True\\"}","Note":null}', "Spa"),
    ("b6", 3.0, 9, 1, "null", "Crêperies"),
    ("b7", 3.0, 9, 1,
     '{"RestaurantsPriceRange2":4,"NoiseLevel":" average","RestaurantsAttire":"u\'casual\'"}',
     "Pizza,,Bars , "),
    ("b8", 3.0, 9, 1,
     '{"RestaurantsPriceRange2":" +1 ","NoiseLevel":"average","RestaurantsAttire":"Casual"}',
     "Pizza,  Bars"),
    ("b9", 3.0, 9, 1, '{"RestaurantsPriceRange2":null,"NoiseLevel":"loud"}', None),
]
SCHEMA = ("business_id string, stars double, review_count bigint, is_open bigint, "
          "attributes string, categories string")

EXPECTED = {
    # id: price, noise flags, attributes, true attributes, categories, attire flags
    "b1": (3, (1, 0, 0, 0), 5, 1, 11, (0, 1, 0)),
    "b2": (2, (0, 0, 0, 0), 0, 0, 0, (0, 0, 0)),
    "b3": (2, (0, 0, 0, 1), 5, 2, 10, (1, 0, 0)),
    "b4": (2, (0, 0, 0, 0), 0, 0, 0, (0, 0, 0)),
    "b5": (2, (0, 0, 0, 0), 5, 0, 3, (0, 0, 1)),
    "b6": (2, (0, 0, 0, 0), 0, 0, 9, (0, 0, 0)),
    "b7": (4, (0, 0, 0, 0), 3, 0, 14, (0, 0, 0)),
    "b8": (1, (0, 1, 0, 0), 3, 0, 12, (0, 0, 0)),
    "b9": (2, (0, 0, 1, 0), 2, 0, 0, (0, 0, 0)),
}


@pytest.fixture(scope="module")
def features(spark):
    raw = spark.createDataFrame(BUSINESSES, SCHEMA)
    rows = X.business_features(S.read_business_profiles(raw)).collect()
    return {r["business_id"]: r for r in rows}


def test_business_features_golden(features):
    for bid, (price, noise, n_attr, n_true, n_cat, attire) in EXPECTED.items():
        r = features[bid]
        assert r["pricing_biz"] == price, bid
        assert (r["is_quiet"], r["is_average"], r["is_loud"], r["is_very_loud"]) == noise, bid
        assert r["num_attributes"] == n_attr, bid
        assert r["num_true_attributes"] == n_true, bid
        assert r["num_categories"] == n_cat, bid
        assert (r["is_casual"], r["is_dressy"], r["is_formal"]) == attire, bid


def test_true_count_through_nesting(spark):
    text = ('{"a":"True","b":{"c":"True","d":{"e":"True"}},"f":["True"],'
            '"g":true,"h":"true"}')
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(C.true_attribute_count(C.parse_attributes("t")).alias("n")).first()["n"]
    assert got == 3


def test_attire_ordinal_law(spark):
    raw = spark.createDataFrame(BUSINESSES, SCHEMA)
    typed = S.read_business_profiles(raw)
    rows = typed.select(C.attire_ordinal("attributes").alias("o"),
                        *C.one_hot("attributes", C.ATTIRE_KEY, C.ATTIRE_LEVELS)).collect()
    for r in rows:
        assert r["o"] == r["is_casual"] + 2 * r["is_dressy"] + 3 * r["is_formal"]


def test_category_count_split(spark):
    df = spark.createDataFrame([("Pizza, Bars",), ("Pizza,,Bars , ",), ("",), (None,),
                                ("Pizza,  Bars",), ("A, A",)], "c string")
    got = [r[0] for r in df.select(C.category_count_split("c")).collect()]
    assert got == [2, 2, 0, 0, 2, 2]


def test_tenure_days(spark):
    users = spark.createDataFrame(
        [("u1", "2019-12-31"), ("u2", "2019-1-1"), ("u3", "2016-01-01"), ("u4", "2020-3-7")],
        "user_id string, d string")
    rows = users.select("user_id", C.tenure_days(C.checked_date("d", "d"),
                                                 "2020-01-01 12:00:00").alias("t")).collect()
    got = {r["user_id"]: r["t"] for r in rows}
    assert got == {"u1": 1.5, "u2": 365.5, "u3": 1461.5, "u4": -65.5}


@pytest.mark.parametrize("text", ["2019-02-30", "2019-13-01", "19-1-1", "2019-01-01 10:00", None])
def test_bad_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception):
        df.select(C.checked_date("d", "d")).collect()


def test_star_text(spark):
    df = spark.createDataFrame([("4.0",), (" 4 ",), ("5",), ("",), (None,), ("four",)], "s string")
    got = [r[0] for r in df.select(C.try_number("s")).collect()]
    assert got == [4.0, 4.0, 5.0, None, None, None]


def test_header_rows_dropped_anywhere(spark):
    raw = spark.createDataFrame(
        [("user_id", "business_id", "stars"), ("u1", "b1", "5.0"),
         ("user_id", "business_id", "stars"), ("u1", "b1", "5.0"), ("u2", "b2", "3")],
        "user_id string, business_id string, stars string")
    rows = S.read_ratings(raw).collect()
    assert sorted((r.user_id, r.stars) for r in rows) == [("u1", 5.0), ("u1", 5.0), ("u2", 3.0)]
    once = S.drop_header_lines(raw)
    assert S.drop_header_lines(once).count() == once.count() == 3


def test_checkin_total(spark):
    df = spark.createDataFrame([({"Fri-1": 2, "Sat-2": 5},), ({},)], "time map<string,bigint>")
    assert [r[0] for r in df.select(C.map_total("time")).collect()] == [7, 0]


def test_feature_plan_stays_in_jvm(spark):
    raw = spark.createDataFrame(BUSINESSES, SCHEMA)
    text = plan_text(X.business_features(S.read_business_profiles(raw)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_attributes_parse_round_trip(spark):
    import json

    from datasets import data_folder
    from pyspark.sql import functions as F
    raw = S.load_table(spark, data_folder("odd"), "businesses")
    typed = S.read_business_profiles(raw)
    got = {r.business_id: r.j for r in typed.select("business_id", F.to_json("attributes").alias("j")).collect()}
    for r in raw.select("business_id", "attributes").collect():
        want = None if r.attributes is None else json.loads(r.attributes)
        have = None if got[r.business_id] is None else json.loads(got[r.business_id])
        assert have == want, r.business_id
