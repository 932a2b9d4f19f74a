"""A repeatable hold-out split of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.similar import kept

PARTS = ("train", "holdout")
# Hashes are cut to this many values, which doubles hold exactly.
STEPS = 1 << 53


def split_ratings(ratings: DataFrame, holdout_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``ratings`` with ``part``: 'train' or 'holdout'.

    A pair's place in [0, 1) comes from a hash of its ids and the seed, and pairs
    below ``holdout_share`` are held out.  So all ratings of a pair stay together,
    new data moves no other pair, and a greater share only adds to the hold-out.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), "user_id", "business_id"), F.lit(STEPS)) / F.lit(float(STEPS))
    return ratings.select("user_id", "business_id", "stars",
                          F.when(place < holdout_share, "holdout").otherwise("train").alias("part"))


def write_split(ratings: DataFrame, out: str, holdout_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Split and write ``out/train`` and ``out/holdout`` as CSV folders with a header line.

    They can be read as a ratings file and a pairs file; a rerun replaces both.
    """
    rows = kept(split_ratings(ratings, holdout_share, seed))
    for part in PARTS:
        rows.filter(F.col("part") == part).drop("part").write.mode("overwrite").option("header", True).csv(f"{out}/{part}")
    return rows
