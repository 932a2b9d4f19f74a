"""Streaming jobs: several micro-batches, restarts, and equality with batch runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import oracle
from datasets import data_folder
from ratecast.operators import features as X
from ratecast.plans.inputs import RatingInputs
from ratecast.streaming import jobs as SJ


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders of rows cut by a row hash."""
    cols = [F.array_sort(F.map_entries(c)) if dict(df.dtypes)[c].startswith("map") else F.col(c)
            for c in df.columns]
    bucket = F.pmod(F.xxhash64(*cols), F.lit(parts))
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part{k}")
        df.filter(bucket == k).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths: list[str], source: str) -> None:
    """Make the files of the given folders visible to a file stream."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_training_rows_over_batches_and_restart(spark, scratch_dir):
    folder = data_folder("sf0.001")
    i = RatingInputs(spark, folder)
    parts = split_into_files(i.raw("ratings"), f"{scratch_dir}/cut", 3)
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    stage(parts[:2], source)
    src = SJ.file_stream(spark, source, "ratings", max_files_per_trigger=1)
    SJ.stream_training_rows(src, i.user_features, i.profile, out, ckpt).awaitTermination()
    stage(parts[2:], source)
    src = SJ.file_stream(spark, source, "ratings", max_files_per_trigger=1)
    SJ.stream_training_rows(src, i.user_features, i.profile, out, ckpt).awaitTermination()
    # A third start with no new files must add nothing.
    SJ.stream_training_rows(src, i.user_features, i.profile, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    msg = oracle.same_rows(oracle.rows_of_spark(got), oracle.rows_of_spark(i.training_matrix))
    assert msg is None, msg


def test_running_counts_over_batches_and_restart(spark, scratch_dir):
    folder = data_folder("odd")
    i = RatingInputs(spark, folder)
    for table, start, keys, cols, expected in [
        ("photos", SJ.stream_photo_counts, ["business_id"], ["business_id", "num_photos"],
         X.photo_counts(i.photos)),
        ("checkins", SJ.stream_checkin_totals, ["business_id"],
         ["business_id", "checkin_rows", "num_checkin"],
         X.checkin_totals(i.checkins).groupBy("business_id").agg(
             F.count(F.lit(1)).alias("checkin_rows"), F.sum("num_checkin").alias("num_checkin"))),
    ]:
        parts = split_into_files(i.raw(table), f"{scratch_dir}/{table}-cut", 4)
        source = f"{scratch_dir}/{table}-src"
        out, ckpt = f"{scratch_dir}/{table}-out", f"{scratch_dir}/{table}-ckpt"
        stage(parts[:3], source)
        start(SJ.file_stream(spark, source, table, 1), out, ckpt).awaitTermination()
        stage(parts[3:], source)
        start(SJ.file_stream(spark, source, table, 1), out, ckpt).awaitTermination()
        got = SJ.latest_rows(spark, out, keys, cols)
        msg = oracle.same_rows(oracle.rows_of_spark(got), oracle.rows_of_spark(expected.select(*cols)))
        assert msg is None, (table, msg)
