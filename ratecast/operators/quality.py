"""Data-quality and sizing reports over the rating tables.

These reports explain what the joins of the feature work drop or multiply
(orphans, unknown ids, repeated check-in rows), how the keys are distributed
(hot businesses and users), and what the model's input looks like.  All of
them are aggregations with map-side partial aggregation, so a hot key costs one
row per task before the shuffle, never a group held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecast.functions import columns as C
from ratecast.operators.joins import BROADCAST_BUDGET_BYTES, entity_join, table_bytes
from ratecast.schemas import FEATURES


def known_flags(rows: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rows with ``user_known`` and ``business_known`` flags (exact id match)."""
    uid = users.select("user_id").distinct().withColumn("user_known", F.lit(True))
    bid = businesses.select("business_id").distinct().withColumn("business_known", F.lit(True))
    out = entity_join(entity_join(rows, uid, "user_id", "left"), bid, "business_id", "left")
    return out.withColumn("user_known", F.coalesce("user_known", F.lit(False))) \
              .withColumn("business_known", F.coalesce("business_known", F.lit(False)))


def pair_coverage(pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Pair rows and distinct pairs by whether user and business are known.

    Always four rows; the grid of flag combinations is a four-row constant
    joined to the (at most four-row) aggregate.
    """
    flagged = known_flags(pairs.select("user_id", "business_id"), users, businesses)
    counts = flagged.groupBy("user_known", "business_known").agg(
        F.count(F.lit(1)).alias("pair_rows"),
        F.countDistinct("user_id", "business_id").alias("distinct_pairs"),
    )
    spark = pairs.sparkSession
    grid = spark.createDataFrame(
        [(u, b) for u in (False, True) for b in (False, True)],
        "user_known boolean, business_known boolean")
    return grid.join(counts, ["user_known", "business_known"], "left").select(
        "user_known", "business_known",
        F.coalesce("pair_rows", F.lit(0).cast("bigint")).alias("pair_rows"),
        F.coalesce("distinct_pairs", F.lit(0).cast("bigint")).alias("distinct_pairs"),
    )


def orphan_checkins(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check-in rows of businesses without a profile, totalled per id."""
    orphans = checkins.join(businesses.select("business_id"), "business_id", "left_anti")
    return orphans.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkin_rows"),
        F.sum(C.map_total("time")).alias("num_checkin"),
    )


def orphan_photos(photos: DataFrame, businesses: DataFrame) -> DataFrame:
    """Photo rows of businesses without a profile, counted per id."""
    counts = photos.groupBy("business_id").agg(F.count(F.lit(1)).alias("num_photos"))
    return counts.join(businesses.select("business_id"), "business_id", "left_anti")


def repeated_checkin_businesses(checkins: DataFrame, businesses: DataFrame,
                                ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Profiled businesses with several check-in rows, and the rows they multiply."""
    repeated = (checkins.groupBy("business_id").agg(F.count(F.lit(1)).alias("checkin_rows"))
                .filter(F.col("checkin_rows") >= 2)
                .join(businesses.select("business_id"), "business_id", "left_semi"))
    rated = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    paired = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("pair_rows"))
    return repeated.join(rated, "business_id", "left").join(paired, "business_id", "left").select(
        "business_id", "checkin_rows",
        F.coalesce("rating_rows", F.lit(0).cast("bigint")).alias("rating_rows"),
        F.coalesce("pair_rows", F.lit(0).cast("bigint")).alias("pair_rows"),
    )


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """User-business pairs rated more than once, with their star spread."""
    return (ratings.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.countDistinct("stars").alias("distinct_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
    ).filter(F.col("rating_rows") >= 2))


def rating_key_skew(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-rated businesses and most active users with their share.

    Each ranking is a per-key count followed by a top-k, which Spark runs as
    a per-partition top-k merged in one small final step.
    """
    total = ratings.agg(F.count(F.lit(1))).scalar()
    parts = []
    for entity, key in (("business", "business_id"), ("user", "user_id")):
        counts = ratings.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rating_rows"))
        top = counts.orderBy(F.col("rating_rows").desc(), F.col("id").asc()).limit(k)
        parts.append(top.withColumn("entity", F.lit(entity)))
    top_all = parts[0].unionByName(parts[1])
    # The ranked frame holds at most 2k rows, so this window is tiny.
    w = Window.partitionBy("entity").orderBy(F.col("rating_rows").desc(), F.col("id").asc())
    return top_all.select(
        "entity", F.row_number().over(w).alias("rank"), "id", "rating_rows",
        (F.col("rating_rows") / total).alias("share"),
    )


def label_distribution(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows per star value in the ratings and among labelled pairs, with shares."""
    labelled = ratings.select(F.lit("ratings").alias("source"), "stars").unionByName(
        pairs.filter(F.col("stars").isNotNull()).select(F.lit("pairs").alias("source"), "stars"))
    counts = labelled.groupBy("source", "stars").agg(F.count(F.lit(1)).alias("label_rows"))
    # One row per source and star value: a handful of rows per source.
    w = Window.partitionBy("source")
    return counts.select("source", "stars", "label_rows",
                         (F.col("label_rows") / F.sum("label_rows").over(w)).alias("share"))


def header_row_counts(raw_ratings: DataFrame, raw_pairs: DataFrame) -> DataFrame:
    """Header and data rows of the raw rating and pair exports."""
    def one(raw: DataFrame, source: str) -> DataFrame:
        header = C.is_header_row("user_id", "business_id", "stars")
        return raw.agg(
            F.count(F.when(header, F.lit(1))).alias("header_rows"),
            F.count(F.when(~header, F.lit(1))).alias("data_rows"),
        ).select(F.lit(source).alias("source"), "header_rows", "data_rows")
    return one(raw_ratings, "ratings").unionByName(one(raw_pairs, "pairs"))


def _unpivot(one_row: DataFrame, stats: list[str], features: list[str]) -> DataFrame:
    """Turn one row of ``<stat>__<feature>`` columns into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{s}__{f}").alias(s) for s in stats]) for f in features]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def feature_summary(matrix: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature.

    One aggregation pass computes all statistics of all features.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"n__{f}"), F.avg(x).alias(f"mean__{f}"),
                 F.stddev_samp(x).alias(f"stddev__{f}"), F.min(x).alias(f"min__{f}"),
                 F.max(x).alias(f"max__{f}")]
    return _unpivot(matrix.agg(*aggs), ["n", "mean", "stddev", "min", "max"], features)


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_feature_quantiles(matrix: DataFrame, features: list[str] = FEATURES,
                             probabilities: list[float] = DECILES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each feature from mergeable sketches.

    ``accuracy`` bounds the rank error at 1/accuracy of the row count.
    """
    probs = F.array(*[F.lit(p) for p in probabilities])
    one_row = matrix.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f)
                           for f in features])
    structs = [F.arrays_zip(probs.alias("p"), F.col(f).alias("value")) for f in features]
    exploded = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), s.alias("qs")) for f, s in zip(features, structs)
    ])).alias("r"))
    return exploded.select("r.feature", F.explode("r.qs").alias("q")).select(
        "feature", F.col("q.p").alias("p"), F.col("q.value").alias("value"))


def approx_distinct_ids(ratings: DataFrame, pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct ids in ratings and pairs."""
    def one(df: DataFrame, table: str) -> DataFrame:
        row = df.agg(F.approx_count_distinct("user_id", rsd).alias("u"),
                     F.approx_count_distinct("business_id", rsd).alias("b"))
        return row.select(F.explode(F.array(
            F.struct(F.lit(f"{table}.user_id").alias("column_name"), F.col("u").alias("approx_distinct")),
            F.struct(F.lit(f"{table}.business_id").alias("column_name"), F.col("b").alias("approx_distinct")),
        )).alias("r")).select("r.*")
    return one(ratings, "ratings").unionByName(one(pairs, "pairs"))


def profile_rating_gap(ratings: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """How far profile averages are from the mean of the ratings they summarise.

    One row per entity ('user', 'business'): ids with both a profile and at
    least one rating, the mean absolute gap between the profile's average
    stars and the mean of that id's ratings, the share of ids within half a
    star, and the Pearson correlation of the two.  Close agreement means the
    profile averages already summarise the ratings (and possibly held-out
    ones), which the model reads as features.
    """
    def one(entity: str, key: str, profile: DataFrame, stars: str) -> DataFrame:
        means = ratings.groupBy(key).agg(F.avg("stars").alias("_mean"))
        both = means.join(profile.select(key, F.col(stars).cast("double").alias("_profile")), key)
        gap = F.abs(F.col("_profile") - F.col("_mean"))
        return both.agg(
            F.count(F.lit(1)).alias("ids_compared"),
            F.avg(gap).alias("mean_abs_gap"),
            F.avg(F.when(gap <= 0.5, 1.0).otherwise(0.0)).alias("share_within_half_star"),
            F.corr("_profile", "_mean").alias("correlation"),
        ).select(F.lit(entity).alias("entity"), "*")
    return one("user", "user_id", users, "average_stars").unionByName(
        one("business", "business_id", businesses, "stars"))


def join_sizing(fact: DataFrame, entity: DataFrame, key: str, name: str,
                budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """One row sizing the join of ``fact`` with ``entity`` on ``key``.

    entity_rows and entity_bytes (the in-memory size measured for broadcast
    decisions), whether that fits the broadcast budget, fact_rows,
    and the fact side's most frequent key with its share of the rows (ties
    to the smallest key).  The top key comes from a per-key count and a
    top-1, both partially aggregated.
    """
    size = entity.agg(F.count(F.lit(1)).alias("rows"), table_bytes(entity).alias("bytes"))
    entity_rows, entity_bytes = size.select("rows").scalar(), size.select("bytes").scalar()
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = per_key.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(1)
    return top.select(
        F.lit(name).alias("join_name"), entity_rows.alias("entity_rows"),
        entity_bytes.alias("entity_bytes"), (entity_bytes <= F.lit(budget)).alias("broadcast"),
        fact_rows.alias("fact_rows"), F.col(key).alias("hottest_key"),
        (F.col("_n") / fact_rows).alias("hottest_share"))
