"""Equi-joins of a large fact table with a per-entity table.

Ratings and pairs are the large side; user features and business profiles are
one (or a few) rows per entity.  The entity side is broadcast only after its
size in memory has been measured and found under a byte budget, rather than
estimated from compressed files.

Beyond the budget the join is shuffled, and hot keys are split off first: a
sample of the large side finds the keys that hold at least ``HOT_SHARE`` of
its rows (at most ``1 / HOT_SHARE`` keys, so the list is bounded).  Rows with
those keys join a broadcast of their few entity rows, without a shuffle; all
other rows take the sort-merge join, where adaptive execution can still split
oversized partitions.  One business holding a third of all ratings therefore
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on the bytes of an entity table that may be broadcast.
BROADCAST_BUDGET_BYTES = 128 * 1024 * 1024

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DateType, T.TimestampType)
# In-memory overhead of a row, and of each text, list or object in it.
OVERHEAD = 16


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """The in-memory size of a value: lists and maps count every element they hold."""
    if isinstance(kind, _FIXED_WIDTH):
        return F.lit(8)
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, _FIXED_WIDTH):
            size = F.size(value) * 8
        else:
            size = F.aggregate(value, F.lit(0).cast("bigint"),
                               lambda total, x: total + value_bytes(x, kind.elementType).cast("bigint"))
    elif isinstance(kind, T.MapType):
        size = value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(
            F.map_values(value), T.ArrayType(kind.valueType))
    elif isinstance(kind, T.StructType):
        size = sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(0))
    else:  # semi-structured values, decimals
        size = F.octet_length(F.to_json(value) if isinstance(kind, T.VariantType) else value.cast("string"))
    return F.coalesce(size, F.lit(0)).cast("bigint") + OVERHEAD


def table_bytes(df: DataFrame) -> Column:
    """Aggregate: the in-memory size of all rows of ``df``, measured value by value."""
    row = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(OVERHEAD))
    return F.coalesce(F.sum(row.cast("bigint")), F.lit(0).cast("bigint"))


def fits_broadcast(small: DataFrame, budget: int = BROADCAST_BUDGET_BYTES) -> bool:
    """Measure the rows of ``small`` and compare their size with ``budget``."""
    return small.agg(table_bytes(small)).first()[0] <= budget


# Share of the large side's rows from which a key counts as hot.
HOT_SHARE = 0.01
# Fraction of the large side sampled to find hot keys.
HOT_SAMPLE = 0.01


def hot_keys(big: DataFrame, on: str, share: float = HOT_SHARE,
             fraction: float = HOT_SAMPLE, seed: int = 11) -> list:
    """Keys holding at least ``share`` of a sample of ``big`` (at most 1/share keys)."""
    sample = big.select(on).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    rows = counts.filter((F.col("_n") >= total * share) & F.col(on).isNotNull()).collect()
    return [r[on] for r in rows]


def entity_join(big: DataFrame, small: DataFrame, on: str, how: str = "inner",
                budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Join ``big`` with the per-entity table ``small`` on ``on``.

    ``how`` is ``inner`` or ``left`` (``big`` is always kept on the left).
    """
    if how not in ("inner", "left"):
        raise ValueError("entity_join supports inner and left joins")
    if fits_broadcast(small, budget):
        return big.join(F.broadcast(small), on=on, how=how)
    if big.isStreaming:
        return big.join(small, on=on, how=how)
    return split_hot_join(big, small, on, how, hot_keys(big, on), budget)


def split_hot_join(big: DataFrame, small: DataFrame, on: str, how: str, keys: list,
                   budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Join the rows of hot ``keys`` by broadcast and all other rows by shuffle."""
    if not keys:
        return big.join(small, on=on, how=how)
    is_hot = F.col(on).isin(keys)
    hot_small = small.filter(is_hot)
    if not fits_broadcast(hot_small, budget):
        return big.join(small, on=on, how=how)
    hot = big.filter(is_hot).join(F.broadcast(hot_small), on=on, how=how)
    cold_big = big.filter(F.col(on).isNull() | ~is_hot)
    cold = cold_big.join(small.filter(~is_hot), on=on, how=how)
    return hot.unionByName(cold)
