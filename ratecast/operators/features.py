"""Feature tables: users, businesses, check-ins, photos and the two matrices.

Each function maps typed input frames (see ``ratecast.sources.tables``) to a
feature frame.  Per-entity features are computed once per profile row, and the
large rating and pair tables are joined to them by id; all joins keep bag
semantics, so a repeated key multiplies rows exactly as the data says.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.functions import columns as C
from ratecast.operators.joins import entity_join
from ratecast.schemas import BUSINESS_FEATURES, FEATURES, PROFILE_FEATURES, USER_FEATURES
from ratecast.session import DEFAULT_AS_OF


# --- users -------------------------------------------------------------------

def user_features(users: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven model features per user profile (typed users from read_user_profiles)."""
    return users.select(
        "user_id",
        F.col("average_stars").alias("avg_stars_user"),
        F.col("review_count").alias("num_reviews_user"),
        F.col("useful").alias("num_useful_user"),
        F.col("fans").alias("num_fans_user"),
        F.col("funny").alias("num_funny_user"),
        F.col("cool").alias("num_cool_user"),
        C.tenure_days("member_since", as_of).alias("days_since_joining"),
    )


def tenure_days(users: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fractional days since sign-up for every user."""
    return users.select("user_id", C.tenure_days("member_since", as_of).alias("days_since_joining"))


def user_means(features: DataFrame) -> DataFrame:
    """One row: unweighted means of the user features over all profiles."""
    return features.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in USER_FEATURES])


# --- businesses --------------------------------------------------------------

def business_features(businesses: DataFrame) -> DataFrame:
    """Fourteen model features per business profile (typed businesses).

    Categories are text in stored tables and semi-structured in exports, where some
    lines hold a list; a list counts its elements, a text its characters.
    """
    a = F.col("attributes")
    listed = isinstance(businesses.schema["categories"].dataType, T.VariantType)
    return businesses.select(
        "business_id",
        F.col("stars").alias("stars_biz"),
        F.col("review_count").alias("num_reviews_biz"),
        C.price_tier(a).alias("pricing_biz"),
        F.col("is_open").cast("int").alias("is_open"),
        *C.one_hot(a, C.NOISE_KEY, C.NOISE_LEVELS),
        C.attribute_count(a).alias("num_attributes"),
        C.true_attribute_count(a).alias("num_true_attributes"),
        (C.listed_category_size if listed else C.category_size)("categories").alias("num_categories"),
        *C.one_hot(a, C.ATTIRE_KEY, C.ATTIRE_LEVELS),
    )


def business_means(features: DataFrame) -> DataFrame:
    """One row: unweighted means of the business features used for imputation."""
    cols = ["stars_biz", "num_reviews_biz", "is_open",
            "num_attributes", "num_true_attributes", "num_categories"]
    return features.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Total check-ins of each check-in row (rows are not grouped)."""
    return checkins.select("business_id", C.map_total("time").alias("num_checkin"))


def photo_counts(photos: DataFrame) -> DataFrame:
    """Photo rows per business id."""
    return photos.groupBy("business_id").agg(F.count(F.lit(1)).alias("num_photos"))


def attach_checkins(features: DataFrame, totals: DataFrame) -> DataFrame:
    """Businesses with each of their check-in rows' totals (null when none)."""
    return features.join(totals, on="business_id", how="left")


def attach_photos(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Businesses with their photo counts (null when none)."""
    return features.join(counts, on="business_id", how="left")


def business_profile(businesses: DataFrame, checkins: DataFrame, photos: DataFrame) -> DataFrame:
    """Business features with check-in totals and photo counts, zero-filled.

    One row per business and each of its check-in rows; check-in and photo
    rows of businesses without a profile fall out of the left joins.
    """
    joined = attach_photos(
        attach_checkins(business_features(businesses), checkin_totals(checkins)),
        photo_counts(photos),
    )
    return joined.select(
        "business_id", *BUSINESS_FEATURES,
        F.coalesce("num_checkin", F.lit(0).cast("bigint")).alias("num_checkin"),
        F.coalesce("num_photos", F.lit(0).cast("bigint")).alias("num_photos"),
    )


# --- ratings and pairs with their entities ------------------------------------

def with_users(rows: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Rating or pair rows joined to user features on user_id."""
    return entity_join(rows, users, "user_id", how).select(
        "user_id", "business_id", "stars", *USER_FEATURES)


def with_businesses(rows: DataFrame, profile: DataFrame, how: str = "inner") -> DataFrame:
    """Rating or pair rows joined to business profiles on business_id."""
    return entity_join(rows, profile, "business_id", how).select(
        "user_id", "business_id", "stars", *PROFILE_FEATURES)


def feature_matrix(rows: DataFrame, users: DataFrame, profile: DataFrame) -> DataFrame:
    """Rows whose user and business both have profiles, with the 23 features.

    The business side is joined first: its table is usually small enough to
    broadcast, which keeps the large side from being shuffled for it.
    """
    joined = entity_join(entity_join(rows, profile, "business_id"), users, "user_id")
    return joined.select("user_id", "business_id", "stars", *FEATURES)


def training_matrix(ratings: DataFrame, users: DataFrame, profile: DataFrame) -> DataFrame:
    """One labelled row per rating with a known user and business."""
    return feature_matrix(ratings, users, profile)


def scoring_matrix(pairs: DataFrame, users: DataFrame, profile: DataFrame,
                   cold_start: str = "drop", user_avgs: DataFrame | None = None,
                   business_avgs: DataFrame | None = None) -> DataFrame:
    """Feature rows for the pairs to score.

    ``cold_start='drop'`` keeps pairs whose user and business are both known.
    ``'impute'`` keeps every pair: unknown users take ``user_avgs``, unknown
    businesses take ``business_avgs`` for the averaged features, price tier 2,
    and 0 for the flags and counts.  All features are doubles in that mode.
    """
    if cold_start == "drop":
        return feature_matrix(pairs, users, profile)
    if cold_start != "impute":
        raise ValueError("cold_start must be 'drop' or 'impute'")
    return imputed_matrix(pairs, users, profile, user_avgs, business_avgs).drop(
        "_user_known", "_business_known")


def imputed_matrix(pairs: DataFrame, users: DataFrame, profile: DataFrame,
                   user_avgs: DataFrame, business_avgs: DataFrame) -> DataFrame:
    """Every pair with its features, cold starts filled, plus known flags.

    The flags ``_user_known`` and ``_business_known`` tell which side had a
    profile; ``impute_means`` keeps the rows where one of them is false.
    """
    if user_avgs is None or business_avgs is None:
        raise ValueError("imputation needs user and business means")
    u = users.withColumn("_user_known", F.lit(True))
    b = profile.withColumn("_business_known", F.lit(True))
    joined = entity_join(entity_join(pairs, b, "business_id", "left"), u, "user_id", "left")
    return fill_cold_starts(joined, user_avgs, business_avgs)


def impute_means(pairs: DataFrame, users: DataFrame, profile: DataFrame,
                 user_avgs: DataFrame, business_avgs: DataFrame) -> DataFrame:
    """Only the cold-start rows of the imputed matrix, filled from the means."""
    m = imputed_matrix(pairs, users, profile, user_avgs, business_avgs)
    return m.filter(~F.col("_user_known") | ~F.col("_business_known")).drop(
        "_user_known", "_business_known")


# Fixed values for businesses without a profile, other than averaged features.
COLD_BUSINESS_DEFAULTS = {
    "pricing_biz": float(C.DEFAULT_PRICE),
    "is_quiet": 0.0, "is_average": 0.0, "is_loud": 0.0, "is_very_loud": 0.0,
    "is_casual": 0.0, "is_dressy": 0.0, "is_formal": 0.0,
    "num_checkin": 0.0, "num_photos": 0.0,
}


def fill_cold_starts(joined: DataFrame, user_avgs: DataFrame,
                     business_avgs: DataFrame) -> DataFrame:
    """Fill the features of unknown users and businesses after left joins.

    The two mean tables hold one row each; they are computed once and enter
    the plan as constants.
    """
    means = {**user_avgs.first().asDict(), **business_avgs.first().asDict()}
    user_known = F.coalesce(F.col("_user_known"), F.lit(False))
    business_known = F.coalesce(F.col("_business_known"), F.lit(False))
    out = []
    for c in FEATURES:
        value = F.col(c).cast("double")
        if c in USER_FEATURES:
            fallback = means[c]
            known = user_known
        else:
            fallback = means[c] if c in means else COLD_BUSINESS_DEFAULTS[c]
            known = business_known
        out.append(F.when(known, value).otherwise(F.lit(fallback).cast("double")).alias(c))
    return joined.select(
        "user_id", "business_id", "stars", *out,
        user_known.alias("_user_known"), business_known.alias("_business_known"),
    )
