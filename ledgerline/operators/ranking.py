"""Ranks, top-k with ties and running totals that stay balanced under skew.

A plain window partitioned by a hot key (one account holding a large share
of all transactions, one account type holding a fifth of all accounts)
sends the whole group to one task.  These operators split such groups:

* running totals: rows are range-partitioned by (group, order), so a hot
  group spans many segments; each segment computes its local running total,
  and a small table of segment totals supplies each segment's offset;
* ranks: rows are first reduced to a histogram of (group, value, count),
  ranks are running totals over that histogram, joined back by value;
* top-k with ties: a plain rank window with a limit on the rank; Spark keeps the
  top rows of each task before it shuffles, so a hot group stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import shared_dir


def _num_segments(df: DataFrame, segments: int | None) -> int:
    if segments:
        return segments
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sum(df: DataFrame, group: list[str], order: list[Column], value: str,
                name: str = "running_total", segments: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over rows of the same group ordered at or before each row.

    Rows that tie on the whole order share one total that counts them all
    (a RANGE frame).  ``order`` columns must be plain column references,
    optionally ``.asc()``/``.desc()``.  Ties always land in one segment,
    since range partitioning sends equal keys to the same partition.
    """
    n = _num_segments(df, segments)
    # The rows are stored with their segment, since a second evaluation of the range
    # partitioning could place them differently than the first.
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group], *order)
              .withColumn("_seg", F.spark_partition_id()).checkpoint())
    local_window = (Window.partitionBy(*group, "_seg").orderBy(*order)
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(value).over(local_window))
    # Segment totals come from the window's output, which is already
    # clustered by (group, segment): no further shuffle of the rows.
    seg_totals = local.groupBy(*group, "_seg").agg(F.sum(value).alias("_seg_total"))
    earlier = (Window.partitionBy(*group).orderBy("_seg")
               .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast(seg_totals.schema["_seg_total"].dataType)
    offsets = seg_totals.select(*[F.col(g).alias(f"_o_{g}") for g in group],
                                F.col("_seg").alias("_o_seg"),
                                F.coalesce(F.sum("_seg_total").over(earlier), zero).alias("_offset"))
    cond = [local[g].eqNullSafe(F.col(f"_o_{g}")) for g in group] + \
        [local["_seg"] == F.col("_o_seg")]
    return (local.join(offsets, cond, "inner")
            .select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name)))


def rank_desc(df: DataFrame, group: list[str], value: str, name: str = "rank",
                    count_name: str | None = None, segments: int | None = None) -> DataFrame:
    """Rank = 1 + rows of the same group with a strictly larger ``value``.

    Equal values share a rank.  ``count_name`` also adds the group's row count.
    Null groups are a group of their own.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sum(hist, group, [F.col(value).desc()], "_n", "_upto", segments)
    ranked = ranked.withColumn(name, (F.col("_upto") - F.col("_n") + 1).cast("bigint"))
    keep = [*group, value, name]
    if count_name:
        sizes = hist.groupBy(*group).agg(F.sum("_n").alias(count_name))
        ranked = ranked.join(sizes.select(*[F.col(g).alias(f"_s_{g}") for g in group], count_name),
                             [ranked[g].eqNullSafe(F.col(f"_s_{g}")) for g in group], "inner")
        keep.append(count_name)
    ranked = ranked.select(*[F.col(c).alias(f"_r_{c}") for c in keep])
    cond = [df[g].eqNullSafe(F.col(f"_r_{g}")) for g in group] + \
        [df[value].eqNullSafe(F.col(f"_r_{value}"))]
    return df.join(ranked, cond, "inner").select(
        *df.columns, *[F.col(f"_r_{c}").alias(c) for c in keep[len(group) + 1:]])


def top_k_with_ties(df: DataFrame, group: list[str], value: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly larger value) is <= k.

    An empty ``group`` ranks the whole table.
    """
    in_group = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(in_group).cast("int")).filter(F.col(name) <= k) \
        .withColumn(name, F.col(name).cast("bigint"))
