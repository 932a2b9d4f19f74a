"""How far feature distributions have moved between two matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecast.operators.similar import kept
from ratecast.schemas import FEATURES


def value_counts(training: DataFrame, scoring: DataFrame, features: list[str]) -> DataFrame:
    """feature, value, and how many rows of each matrix hold that value."""
    def side(matrix: DataFrame, train: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                    for f in features]))
        return matrix.select(cells.alias("c")).select("c.*", F.lit(train).alias("train"))
    both = side(training, 1).unionByName(side(scoring, 0))
    return both.groupBy("feature", "value").agg(F.count_if(F.col("train") == 1).alias("train"),
                                                F.count_if(F.col("train") == 0).alias("score"))


def feature_drift(training: DataFrame, scoring: DataFrame,
                  features: list[str] = FEATURES) -> DataFrame:
    """One row per feature: rows and means of both sides, and their largest gap.

    max_gap is the Kolmogorov-Smirnov distance: the largest difference, over all
    values v, between the shares of rows whose feature is at most v.  It is exact.
    Values are counted first, then sorted into ranges, and each range is summed up
    on its own, starting from the totals of the ranges before it.  So no task holds
    all values of a feature.  An empty side has a null mean and makes max_gap null.
    """
    counts = value_counts(training, scoring, features)
    ranges = kept(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    sides = ("train", "score")
    # One row per feature and range, so this window is small.
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "feature", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides])
    totals = ranges.groupBy("feature").agg(
        *[F.sum(s).alias(f"n_{s}") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"mean_{s}") for s in sides])
    upto = Window.partitionBy("feature", "part").orderBy("value")
    running = ranges.join(F.broadcast(starts), ["feature", "part"]).join(F.broadcast(totals), "feature")
    share = [F.try_divide(F.sum(s).over(upto) + F.col(f"{s}_before"), F.col(f"n_{s}")) for s in sides]
    gaps = running.select("feature", F.abs(share[0] - share[1]).alias("gap")).groupBy("feature").agg(F.max("gap").alias("max_gap"))
    names = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    found = names.join(totals, "feature", "left").join(gaps, "feature", "left")
    zero = F.lit(0).cast("bigint")
    return found.select("feature", F.coalesce("n_train", zero).alias("n_train"), F.coalesce("n_score", zero).alias("n_score"),
                        "mean_train", "mean_score", "max_gap")
