"""Reading the input tables.

``load_table`` reads one stored table with its declared schema, so only the
declared columns leave the scan.  The ``read_*`` functions turn the stored rows
into typed frames: they drop the header lines of concatenated exports, parse
text into numbers, dates and semi-structured values, and fail the query on
input the rating jobs must refuse.  ``read_*_csv`` and ``read_*_json`` read the
same data from the original line-oriented export files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.functions import columns as C
from ratecast.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table of ``folder`` read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def spread_partitions(df: DataFrame) -> DataFrame:
    """``df`` over at least one partition per task slot.

    A small fact table stored as one file (one row group) is scanned as one
    partition, which would run all of its per-row work in a single task;
    large tables already arrive in many partitions and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, folder, n) for n in names}


# --- ratings and pairs -------------------------------------------------------

def drop_header_lines(raw: DataFrame) -> DataFrame:
    """Rows whose fields contain no header marker, unchanged and as text."""
    return raw.filter(~C.is_header_row("user_id", "business_id", "stars"))


def read_ratings(raw: DataFrame) -> DataFrame:
    """Training ratings: header lines dropped, stars as a number.

    Repeated rows are kept.  A star text that is not a number fails the query.
    """
    return drop_header_lines(raw).select(
        "user_id", "business_id",
        C.checked_number("stars", "ratings.stars").alias("stars"),
    )


def read_pairs(raw: DataFrame) -> DataFrame:
    """Pairs to score: header lines dropped, an optional numeric label.

    The label is null when the text is null, empty or not a number; it never
    fails the read, because scoring files may carry no label.
    """
    return drop_header_lines(raw).select(
        "user_id", "business_id", C.try_number("stars").alias("stars"),
    )


# --- profiles ----------------------------------------------------------------

def read_user_profiles(raw: DataFrame) -> DataFrame:
    """User profiles with their numeric fields and a validated sign-up date."""
    req = C.require_not_null
    return raw.select(
        F.col("user_id"),
        req(F.col("average_stars").cast("double"), "users.average_stars").alias("average_stars"),
        req(F.col("review_count").cast("bigint"), "users.review_count").alias("review_count"),
        req(F.col("useful").cast("bigint"), "users.useful").alias("useful"),
        req(F.col("fans").cast("bigint"), "users.fans").alias("fans"),
        req(F.col("funny").cast("bigint"), "users.funny").alias("funny"),
        req(F.col("cool").cast("bigint"), "users.cool").alias("cool"),
        C.checked_date("member_since", "users.member_since").alias("member_since"),
    )


def read_business_profiles(raw: DataFrame) -> DataFrame:
    """Business profiles with attributes parsed into a variant value."""
    req = C.require_not_null
    return raw.select(
        F.col("business_id"),
        req(F.col("stars").cast("double"), "businesses.stars").alias("stars"),
        req(F.col("review_count").cast("bigint"), "businesses.review_count").alias("review_count"),
        req(F.col("is_open").cast("int"), "businesses.is_open").alias("is_open"),
        C.parse_attributes("attributes").alias("attributes"),
        F.col("categories"),
    )


def read_checkins(raw: DataFrame) -> DataFrame:
    """Check-in rows as stored; a null slot map fails the query."""
    return raw.select(
        "business_id", C.require_not_null("time", "checkins.time").alias("time"),
    )


def read_photos(raw: DataFrame) -> DataFrame:
    """Photo rows with the business each shows; captions are not read."""
    return raw.select("photo_id", "business_id")


# --- original export files ---------------------------------------------------

def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating or pair lines of a CSV export as raw text fields, without header lines.

    Lines are split at every comma with no quoting, as the exports are written.  A
    third field may be absent (unlabelled pairs); a line without a second one fails
    the read.
    """
    parts = F.split(F.col("value"), ",")
    lines = spark.read.text(path).filter(~F.col("value").contains(C.HEADER_MARKER))
    return lines.select(
        parts.getItem(0).alias("user_id"),
        C.require(F.try_element_at(parts, F.lit(2)), F.size(parts) >= 2, "a line without business_id").alias("business_id"),
        F.try_element_at(parts, F.lit(3)).alias("stars"),
    )


def read_profiles_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A JSON-lines profile export read with the declared fields of ``name``.

    Top-level numbers are read as text, so quoted numbers (``"3.0"``) load as
    well as bare ones; the typed readers cast them and fail on bad values.
    Attributes arrive as nested JSON objects in these exports and are kept as
    JSON text, so ``read_business_profiles`` parses them the same way as
    stored tables.  Categories, a list on some lines and text on others, become a
    semi-structured value.  Malformed lines fail the read.
    """
    numeric = (T.LongType, T.IntegerType, T.DoubleType)
    types = {f.name: T.VariantType() if f.name == "categories" else f.dataType for f in TABLE_SCHEMAS[name].fields}
    schema = T.StructType([T.StructField(c, T.StringType() if isinstance(t, numeric) else t) for c, t in types.items()])
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return raw.select(*[F.col(c).cast(t).alias(c) if isinstance(t, numeric) else F.col(c) for c, t in types.items()])
