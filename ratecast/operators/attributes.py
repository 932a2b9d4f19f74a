"""What business attributes hold, for choosing new features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.similar import kept

ENTRIES = "map<string,variant>"


def _kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(F.is_variant_null(value), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _text(value: Column, kind: Column) -> Column:
    """A value as text: numbers as plain decimals without needless zeros."""
    text = F.try_variant_get(value, "$", "string")
    plain = F.coalesce(text.try_cast("decimal(38,15)").cast("string"), text)
    plain = F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    return F.when(kind.isin("null", "array"), "").when(kind == "number", plain).otherwise(text)


def attribute_values(businesses: DataFrame) -> DataFrame:
    """One row per attribute, type and value: how many businesses have it, and their mean stars.

    ``businesses`` comes from ``read_business_profiles``.  Attributes of nested objects
    are named by all keys on the way, joined by dots; arrays aren't entered, and an
    empty object has no value.  Each pass over the rows goes one level deeper.
    """
    level = businesses.select("business_id", "stars", F.lit("").alias("path"), F.col("attributes").try_cast(ENTRIES).alias("entries"))
    found = None
    while True:
        cells = level.filter(F.col("entries").isNotNull()).select("business_id", "stars", "path", F.explode("entries").alias("name", "value"))
        cells = kept(cells.withColumns({"path": F.concat("path", "name"), "entries": F.col("value").try_cast(ENTRIES)}).drop("name"))
        kind = _kind(F.col("value"))
        values = cells.filter(F.col("entries").isNull()).select(
            "business_id", "stars", F.col("path").alias("attribute"), kind.alias("value_type"), _text(F.col("value"), kind).alias("value"))
        found = values if found is None else found.unionByName(values)
        level = cells.filter(F.col("entries").isNotNull()).select("business_id", "stars", F.concat("path", F.lit(".")).alias("path"), "entries")
        if level.isEmpty():
            break
    return found.distinct().groupBy("attribute", "value_type", "value").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("mean_stars"))
