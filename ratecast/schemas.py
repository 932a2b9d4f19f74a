"""Declared input schemas and the fixed feature order of the rating model."""

from pyspark.sql import types as T

# Storage schemas of the six input tables.  Ratings and pairs keep every field
# as text because the exports they come from are concatenated CSV files whose
# header lines recur inside the data.
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
])
PAIRS_SCHEMA = RATINGS_SCHEMA

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
])

BUSINESSES_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("categories", T.StringType()),
])

CHECKINS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("time", T.MapType(T.StringType(), T.LongType())),
])

PHOTOS_SCHEMA = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "pairs": PAIRS_SCHEMA,
    "users": USERS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "checkins": CHECKINS_SCHEMA,
    "photos": PHOTOS_SCHEMA,
}

# User feature columns, in the order user_features returns them.
USER_FEATURES = [
    "avg_stars_user", "num_reviews_user", "num_useful_user", "num_fans_user",
    "num_funny_user", "num_cool_user", "days_since_joining",
]

# Business profile columns after business_id, in the order business_profile
# returns them.
BUSINESS_FEATURES = [
    "stars_biz", "num_reviews_biz", "pricing_biz", "is_open",
    "is_quiet", "is_average", "is_loud", "is_very_loud",
    "num_attributes", "num_true_attributes", "num_categories",
    "is_casual", "is_dressy", "is_formal",
]
PROFILE_FEATURES = BUSINESS_FEATURES + ["num_checkin", "num_photos"]

# The 23 model features in the order the model is trained on.
FEATURES = [
    "avg_stars_user", "num_reviews_user", "num_useful_user", "num_fans_user",
    "stars_biz", "num_reviews_biz", "pricing_biz", "is_open",
    "is_quiet", "is_average", "is_loud", "is_very_loud",
    "num_attributes", "num_true_attributes", "num_categories",
    "is_casual", "is_dressy", "is_formal",
    "num_checkin", "num_photos",
    "num_funny_user", "num_cool_user", "days_since_joining",
]

KEYS = ["user_id", "business_id"]
LABEL = "stars"
