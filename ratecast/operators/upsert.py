"""Keeping a stored business-profile table current by merging batches.

Each batch brings new or changed business rows and new check-in and photo
rows.  Applying batch ``n``:

1. stores the batch's raw rows under ``raw/<table>/`` tagged with ``n`` and
   a fresh attempt id;
2. finds the businesses the batch touches (in any of the three tables) and
   recomputes their profile rows from every row seen so far (the latest row
   of each business, all check-in and photo rows);
3. writes a new snapshot: the previous snapshot without the touched
   businesses, plus their recomputed rows;
4. appends (batch, attempt) to a commit log.

Only committed attempts are ever read, so a batch interrupted before its
commit leaves no trace, and a batch already in the log is skipped: applying
it again leaves the table unchanged.  Nothing is deleted; old snapshots stay
readable by their batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratecast.operators import features as X
from ratecast.sources.tables import read_business_profiles

RAW_TABLES = ("businesses", "checkins", "photos")


class ProfileStore:
    """A business-profile table under ``folder``, updated batch by batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.folder}/_commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def applied(self) -> list[int]:
        log = self.commits()
        return [] if log is None else sorted(r["batch_id"] for r in log.select("batch_id").collect())

    def _committed(self, table: str) -> DataFrame | None:
        """Committed raw rows of ``table``; None when no batch brought any."""
        commits = self.commits()
        if commits is None:
            return None
        try:
            raw = self.spark.read.parquet(f"{self.folder}/raw/{table}")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no rows in it
                raise
            return None
        return raw.join(commits, ["batch_id", "attempt"], "left_semi")

    def current(self) -> DataFrame | None:
        """The profile table after the latest committed batch."""
        log = self.commits()
        if log is None:
            return None
        last = log.orderBy(F.col("place").desc()).first()
        return self.spark.read.parquet(
            f"{self.folder}/profile/batch_id={last['batch_id']}/attempt={last['attempt']}")

    def apply(self, batch_id: int, businesses: DataFrame, checkins: DataFrame,
              photos: DataFrame) -> DataFrame:
        """Merge one batch of typed rows; a batch already committed is skipped.

        ``businesses`` holds stored business rows (attributes as JSON text);
        ``checkins`` and ``photos`` are typed as ``read_checkins`` and
        ``read_photos`` return them.
        """
        applied = self.applied()
        if batch_id in applied:
            return self.current()
        attempt = uuid.uuid4().hex
        tagged = {"businesses": businesses, "checkins": checkins, "photos": photos}
        for table, df in tagged.items():
            (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
               .withColumn("attempt", F.lit(attempt))
               .write.mode("append").partitionBy("batch_id", "attempt")
               .parquet(f"{self.folder}/raw/{table}"))
        touched = (businesses.select("business_id").unionByName(checkins.select("business_id"))
                   .unionByName(photos.select("business_id")).distinct())
        visible = {t: self._committed(t) for t in RAW_TABLES}

        def seen(table: str) -> DataFrame:
            cur = tagged[table].withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            prev = visible[table]
            rows = cur if prev is None else prev.drop("attempt").unionByName(cur)
            return rows.join(touched, "business_id", "left_semi")

        b = seen("businesses")
        latest_b = b.groupBy("business_id").agg(
            F.max_by(F.struct(*[c for c in businesses.columns if c != "business_id"]),
                     F.col("batch_id")).alias("_r")).select("business_id", "_r.*")
        recomputed = X.business_profile(read_business_profiles(latest_b),
                                        seen("checkins").drop("batch_id"),
                                        seen("photos").drop("batch_id"))
        previous = self.current()
        kept = None if previous is None else previous.join(touched, "business_id", "left_anti")
        snapshot = recomputed if kept is None else kept.unionByName(recomputed)
        path = f"{self.folder}/profile/batch_id={batch_id}/attempt={attempt}"
        snapshot.write.parquet(path)
        # Batches may come out of order: the latest commit holds them all, not the highest id.
        self.spark.createDataFrame([(batch_id, attempt, len(applied))], "batch_id bigint, attempt string, place bigint") \
            .write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(path)
