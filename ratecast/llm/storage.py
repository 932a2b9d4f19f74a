"""Intermediate tables in the cluster's shared folder, so that work is done once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    The schema is passed on, so empty tables come back with their columns.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
