"""Merging profile batches: final table equals the batch profile; replays are no-ops."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from datasets import data_folder
from ratecast.operators.upsert import ProfileStore
from ratecast.plans.inputs import RatingInputs


def cut(df, n, k, *cols):
    return df.filter(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)) == k)


def test_batches_merge_to_the_whole_profile(spark, scratch_dir):
    i = RatingInputs(spark, data_folder("odd"))
    store = ProfileStore(spark, f"{scratch_dir}/profiles")
    raw_b = i.raw("businesses")
    for k in range(3):
        b = cut(raw_b, 3, k, "business_id")
        # Check-ins and photos are cut differently, so businesses arrive before,
        # with or after their activity rows.
        c = cut(i.checkins, 3, (k + 1) % 3, "business_id")
        p = cut(i.photos, 3, k, "photo_id")
        store.apply(k, b, c, p)
        before = sorted(oracle.rows_of_spark(store.current()), key=str)
        store.apply(k, b, c, p)
        assert sorted(oracle.rows_of_spark(store.current()), key=str) == before
    assert store.applied() == [0, 1, 2]
    msg = oracle.same_rows(oracle.rows_of_spark(store.current()), oracle.rows_of_spark(i.profile))
    assert msg is None, msg


def test_changed_business_row_replaces_the_old_one(spark, scratch_dir):
    schema = ("business_id string, stars double, review_count bigint, is_open bigint, "
              "attributes string, categories string")
    store = ProfileStore(spark, f"{scratch_dir}/profiles")
    empty_c = spark.createDataFrame([], "business_id string, time map<string,bigint>")
    empty_p = spark.createDataFrame([], "photo_id string, business_id string")
    store.apply(0, spark.createDataFrame([("b1", 3.0, 5, 1, None, "Bars")], schema), empty_c, empty_p)
    photos = spark.createDataFrame([("p1", "b1"), ("p2", "b1")], "photo_id string, business_id string")
    store.apply(1, spark.createDataFrame([("b1", 4.5, 6, 0, None, "Bars")], schema), empty_c, photos)
    rows = store.current().collect()
    assert len(rows) == 1
    assert (rows[0].stars_biz, rows[0].num_reviews_biz, rows[0].is_open, rows[0].num_photos) == (4.5, 6, 0, 2)


def test_late_batches_stay(spark, scratch_dir):
    store = ProfileStore(spark, f"{scratch_dir}/late")
    schema = "business_id string, stars double, review_count bigint, is_open bigint, attributes string, categories string"
    checkins = spark.createDataFrame([], "business_id string, time map<string,bigint>")
    photos = spark.createDataFrame([], "photo_id string, business_id string")
    for batch, name in ((5, "b5"), (3, "b3")):
        store.apply(batch, spark.createDataFrame([(name, 3.0, 5, 1, None, "Bars")], schema), checkins, photos)
    assert {r.business_id for r in store.current().collect()} == {"b3", "b5"}
