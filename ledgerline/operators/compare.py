"""Comparison of large tables by digests of their rows, level by level.

Rows are dealt to ranges of key hashes.  A range's digest is its number of rows and the sum of
their hashes, which tasks add up before anything is shuffled.  Only ranges whose digests differ
are looked at again, key by key, and only rows of keys that differ are compared themselves.  Equal
tables cost one scan each and a few thousand small rows.

Tables are compared as a weighted union: a row counts as often as its weight says, and rows that
should cancel out have opposite weights.  Rows without a key have ranges and digests of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT, SPOT = "_weight", "_spot"


def weighted(*tables: tuple[DataFrame, Column | int]) -> DataFrame:
    """Union of tables with the columns of the first one, each row with its table's weight."""
    columns = tables[0][0].columns
    parts = [df.select(*columns, (w if isinstance(w, Column) else F.lit(w)).cast("long").alias(WEIGHT))
             for df, w in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _uneven(rows: DataFrame, by: list[Column], columns: list[str]) -> DataFrame:
    """Groups whose rows don't cancel out, with their surplus of rows."""
    # Hashes skip nulls, so where the nulls are is hashed too.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return (rows.groupBy(*by).agg(F.sum(WEIGHT).alias("surplus"), F.sum(F.col(WEIGHT) * row).alias("_sum"))
            .filter("surplus != 0 OR _sum != 0").drop("_sum"))


def unbalanced_rows(rows: DataFrame, keys: list[str], ranges: int = 4096) -> DataFrame:
    """Of a :func:`weighted` union, the rows of keys whose rows don't cancel out."""
    columns = [c for c in rows.columns if c != WEIGHT]
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = rows.withColumn(SPOT, F.when(no_key, F.xxhash64(*columns)).otherwise(F.xxhash64(*keys)))
    part = F.pmod(F.col(SPOT), F.lit(ranges))
    parts = [r["part"] for r in _uneven(rows, [part.alias("part")], columns).collect()]   # ``ranges`` numbers at most
    rows = rows if len(parts) == ranges else rows.filter(part.isin(parts))
    spots = _uneven(rows, [F.col(SPOT)], columns).select(SPOT)
    return rows.join(spots, SPOT, "left_semi").drop(SPOT)


def unequal_keys(rows: DataFrame, keys: list[str], ranges: int = 4096) -> DataFrame:
    """Of a :func:`weighted` union, each key whose rows don't cancel out, and its surplus of rows."""
    found = unbalanced_rows(rows, keys, ranges)
    return _uneven(found, [F.col(k) for k in keys], [c for c in rows.columns if c != WEIGHT])


def table_delta(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """What turns ``before`` into ``after``: change ('add' or 'remove'), copies and the row.

    Rows are compared whole; nulls are equal, and so are NaNs.
    """
    columns = before.columns
    surplus = (unbalanced_rows(weighted((after, 1), (before, -1)), keys)
               .groupBy(*columns).agg(F.sum(WEIGHT).alias("surplus")).filter("surplus != 0"))
    return surplus.select(F.when(F.col("surplus") > 0, "add").otherwise("remove").alias("change"),
                          F.abs("surplus").alias("copies"), *columns)


def apply_delta(before: DataFrame, delta: DataFrame) -> DataFrame:
    """``before`` with ``delta``, as a :func:`weighted` union."""
    copies = F.when(F.col("change") == "add", F.col("copies")).otherwise(-F.col("copies"))
    return weighted((before, 1), (delta, copies))
