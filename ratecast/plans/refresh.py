"""Stored predictions, kept current by scoring only the rows that changed.

Every stored row carries a checksum of the features and the model it was scored
with.  A refresh compares the rows to score with the stored ones:

* a row with the same pair, features and model keeps its prediction;
* a row whose pair was stored with other features or by another model is scored again;
* a row whose pair was not stored is new;
* a stored pair that is not among the rows any more is left out.

A refresh writes a whole new snapshot and then appends one row to a log.  Readers
trust only the log, so an interrupted refresh leaves the earlier predictions in
place.  Nothing is deleted: earlier snapshots stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.similar import kept
from ratecast.plans import model as M
from ratecast.schemas import FEATURES

PAIR = ["user_id", "business_id"]
COLUMNS = [*PAIR, "prediction", "change", "scored_on"]
STORED = "user_id string, business_id string, prediction double, change string, scored_on long"
LOG = "place long, path string"


class PredictionStore:
    """The current prediction of every scored row, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _refreshes(self) -> list[str]:
        """Paths of all finished snapshots, oldest first."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing was stored yet
        return [r["path"] for r in log.orderBy("place").collect()]  # one row per refresh

    def current(self) -> DataFrame:
        """The stored rows after the last finished refresh; none before the first."""
        paths = self._refreshes()
        return self.spark.read.schema(STORED).parquet(paths[-1]) if paths else self.spark.createDataFrame([], STORED)

    def refresh(self, model: PipelineModel, matrix: DataFrame) -> DataFrame:
        """Bring the stored predictions up to date with the scoring matrix ``matrix``.

        Returns one row per matrix row: user_id, business_id, prediction and change,
        which is ``new``, ``rescored`` or ``kept``.  Repeated rows are all returned.
        """
        stored = self.current()
        # JSON names the fields, so a missing value can't be mistaken for its neighbour's.
        content = F.xxhash64(F.to_json(F.struct(*FEATURES)), F.lit(model.stages[-1].uid))
        known = stored.groupBy(*PAIR, "scored_on").agg(F.min("prediction").alias("prediction"))
        rows = kept(matrix.withColumn("scored_on", content).join(known, [*PAIR, "scored_on"], "left"))
        same = rows.filter(F.col("prediction").isNotNull()).withColumn("change", F.lit("kept"))
        pairs = stored.select(*PAIR).distinct().withColumn("change", F.lit("rescored"))
        changed = rows.filter(F.col("prediction").isNull()).drop("prediction").join(pairs, PAIR, "left").fillna("new", ["change"])
        scored = M.predict(model, changed, extra=("change", "scored_on"))

        place, path = len(self._refreshes()), f"{self.folder}/snapshots/{uuid.uuid4().hex}"
        same.select(*COLUMNS).union(scored.select(*COLUMNS)).write.parquet(path)
        self.spark.createDataFrame([(place, path)], LOG).write.mode("append").parquet(f"{self.folder}/log")
        return self.current().drop("scored_on")
