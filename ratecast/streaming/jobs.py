"""Structured Streaming jobs over arriving rating, pair, photo and check-in rows.

Sources are file streams (a folder or glob of Parquet files, one micro-batch
per trigger); profile tables are static and joined to each micro-batch.

Sinks are exactly-once under restarts:

* row streams (training rows, predictions) use Spark's file sink, whose
  metadata log commits each micro-batch once;
* running aggregates (counts, totals, error sums) keep their state in the
  checkpoint's state store and write each micro-batch's updated rows to an
  append-only changelog tagged with the batch id.  Reading the result takes,
  per key, the row of the latest batch, so a micro-batch replayed after a
  stop writes identical rows and changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecast.functions import columns as C
from ratecast.operators import features as X
from ratecast.plans import evaluation as E
from ratecast.plans import model as M
from ratecast.schemas import TABLE_SCHEMAS
from ratecast.sources import tables as S


def file_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the stored rows of ``table`` arriving as files under ``path``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(folder: str, table: str) -> str:
    """A file pattern naming exactly the stored file of ``table`` in ``folder``.

    File streams watch a folder or a pattern, not a single file.
    """
    return f"{folder.rstrip('/')}/{{{table}}}.parquet"


def _start(stream: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


# --- row streams ------------------------------------------------------------------

def stream_training_rows(raw_ratings: DataFrame, user_features: DataFrame, profile: DataFrame,
                         out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append one training row per arriving rating with a known user and business."""
    rows = X.training_matrix(S.read_ratings(raw_ratings), user_features, profile)
    return _start(rows, checkpoint, once, path=out_path)


def stream_score_pairs(raw_pairs: DataFrame, model: PipelineModel, user_features: DataFrame,
                       profile: DataFrame, out_path: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Append one prediction per arriving pair with a known user and business."""
    matrix = X.scoring_matrix(S.read_pairs(raw_pairs), user_features, profile, "drop")
    preds = M.predict(model, matrix).select("user_id", "business_id", "prediction")
    return _start(preds, checkpoint, once, path=out_path)


# --- running aggregates ---------------------------------------------------------------

def changelog_writer(path: str):
    """A foreachBatch function appending each batch's rows tagged with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current state of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    value = [c for c in columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in value]), F.col("batch_id")).alias("_v")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value])


def stream_photo_counts(raw_photos: DataFrame, out_path: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Running photo-row count per business."""
    counts = X.photo_counts(S.read_photos(raw_photos))
    return _start(counts, checkpoint, once, foreach_batch=changelog_writer(out_path))


def stream_checkin_totals(raw_checkins: DataFrame, out_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Running check-in rows and slot total per business (rows combined)."""
    totals = S.read_checkins(raw_checkins).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkin_rows"),
        F.sum(C.map_total("time")).alias("num_checkin"))
    return _start(totals, checkpoint, once, foreach_batch=changelog_writer(out_path))


def stream_error_sums(raw_pairs: DataFrame, model: PipelineModel, user_features: DataFrame,
                      profile: DataFrame, out_path: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Running count, squared-error sum and bucket counts of labelled predictions."""
    matrix = X.scoring_matrix(S.read_pairs(raw_pairs), user_features, profile, "drop")
    scored = E.labelled(M.predict(model, matrix))
    err = F.col("stars") - F.col("prediction")
    bucket = E.bucket_of(F.abs(err))
    sums = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum(err * err).alias("sse"),
        *[F.count(F.when(bucket == k, F.lit(1))).alias(name)
          for k, name in enumerate(E.BUCKET_COLUMNS)])
    return _start(sums, checkpoint, once, foreach_batch=changelog_writer(out_path))


def error_report_from_sums(spark: SparkSession, path: str) -> DataFrame:
    """The hold-out report from the latest running sums."""
    cols = ["n_scored", "sse", *E.BUCKET_COLUMNS]
    sums = latest_rows(spark, path, [], cols)
    return sums.select("n_scored", F.sqrt(F.col("sse") / F.col("n_scored")).alias("rmse"),
                       *E.BUCKET_COLUMNS)
