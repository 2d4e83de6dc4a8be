"""Data-quality measures computed in single aggregation passes.

Each measure is one aggregate over a table (or one per table, unioned), so a
table is scanned once however many columns are profiled.  NaN is a value,
not a null, throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union of frames built with the same columns in the same order."""
    return reduce(lambda a, b: a.union(b), frames)


def null_counts(df: DataFrame) -> list[Column]:
    """One aggregate per column counting its nulls, named like the column."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]


def quality_check(df: DataFrame, key: str) -> DataFrame:
    """One row: total rows, rows with a null ``key``, and per-column null counts."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(F.col(key).isNull()).alias(f"null_{key}"),
                  *null_counts(df))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ascending order of ``order_by`` (nulls last) when given.

    Ordered previews are a top-k: each partition keeps ``n`` rows before
    they are merged, so the whole table is never sorted.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's rows and the column's nulls (long form).

    One aggregate per table (all columns at once), turned into rows with
    ``inline``; the tables' aggregates run as one job.
    """
    frames = []
    for name, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                        for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                                   F.col(f"_n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        frames.append(wide.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(frames)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, null ids, distinct ids and repeated ids of one table.

    The id is the first column.  Distinct rows treat null as equal to null
    and NaN as equal to NaN, as Spark's grouping does.  A chain of three
    aggregations (rows -> ids -> table), each reducing map-side, so the
    table is scanned and shuffled once.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_v"))
    has_id = F.col(key).isNotNull()
    zero = F.lit(0).cast("bigint")
    return per_id.agg(
        F.coalesce(F.sum("_n"), zero).alias("rows"),
        F.coalesce(F.sum("_v"), zero).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_n"))), zero).alias("null_ids"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (F.col("_n") >= 2)).alias("repeated_ids"),
    ).select(F.lit(name).alias("table_name"), "*")


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring two or more times (all columns equal), with their count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) >= 2))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Ids found in two or more rows: copies and distinct versions of the row."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") >= 2))


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, child rows whose key is in no parent row, distinct such keys.

    Both sides are reduced to one row per key (map-side) before they are joined, so a
    key with very many child rows counts as one row.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    counted = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    flagged = counted.join(
        keys.withColumn("_found", F.lit(True)), F.col("_ck") == F.col("_pk"), "left")
    missing = F.col("_found").isNull()
    none = F.lit(0).cast("bigint")
    return flagged.agg(F.coalesce(F.sum("_n"), none).alias("child_rows"),
                       F.coalesce(F.sum(F.when(missing, F.col("_n"))), none).alias("orphan_rows"),
                       F.count_if(missing & F.col("_ck").isNotNull()).alias("orphan_ids"))


def unioned(frames: list[DataFrame]) -> DataFrame:
    return _union(frames)
