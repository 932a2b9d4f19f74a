"""The streaming jobs run on the tables of one folder.

Each function streams one stored table as it arrives (the folder's file is
picked up as one micro-batch), runs the job until the available input is
processed, and returns the sink's result as a batch DataFrame.  Sinks and
checkpoints go in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.plans import jobs as J
from ratecast.plans.inputs import RatingInputs
from ratecast.plans.on_tables import model_store
from ratecast.session import run_folder
from ratecast.streaming import jobs as SJ


def _run_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = run_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = RatingInputs(spark, folder).materialise_entities()
    out, ckpt = _run_dirs(spark, "stream-training-rows")
    src = SJ.file_stream(spark, SJ.table_glob(folder, "ratings"), "ratings")
    SJ.stream_training_rows(src, i.user_features, i.profile, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = RatingInputs(spark, folder).materialise_entities()
    model = J.trained_model(i, model_store(spark))
    out, ckpt = _run_dirs(spark, "stream-score-pairs")
    src = SJ.file_stream(spark, SJ.table_glob(folder, "pairs"), "pairs")
    SJ.stream_score_pairs(src, model, i.user_features, i.profile, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "stream-photo-counts")
    src = SJ.file_stream(spark, SJ.table_glob(folder, "photos"), "photos")
    SJ.stream_photo_counts(src, out, ckpt).awaitTermination()
    return SJ.latest_rows(spark, out, ["business_id"], ["business_id", "num_photos"])


def stream_checkin_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "stream-checkin-totals")
    src = SJ.file_stream(spark, SJ.table_glob(folder, "checkins"), "checkins")
    SJ.stream_checkin_totals(src, out, ckpt).awaitTermination()
    return SJ.latest_rows(spark, out, ["business_id"],
                          ["business_id", "checkin_rows", "num_checkin"])


def stream_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    i = RatingInputs(spark, folder).materialise_entities()
    model = J.trained_model(i, model_store(spark))
    out, ckpt = _run_dirs(spark, "stream-holdout-rmse")
    src = SJ.file_stream(spark, SJ.table_glob(folder, "pairs"), "pairs")
    SJ.stream_error_sums(src, model, i.user_features, i.profile, out, ckpt).awaitTermination()
    return SJ.error_report_from_sums(spark, out)
