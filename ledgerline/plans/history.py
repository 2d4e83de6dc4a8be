"""How customers' balance records changed from one daily batch to the next.

A customer's state is the set of distinct rows of the balance table or of one batch.  States
are compared in stamp order by a digest of their rows, so that no customer's rows are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.layouts import BALANCE_COLUMNS, STAGED_AT
from ledgerline.plans.upsert import balance_staging, balance_target

# A total that changed by more than this is worth a review.
REVIEW_CHANGE = 10000.0


def _in_order() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.col(STAGED_AT).asc_nulls_first())


def customer_records(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` per customer and batch.

    The balance table itself comes first, with a null stamp.
    """
    first = balance_target(spark, source_dir).withColumn(STAGED_AT, F.lit(None).cast("timestamp"))
    batches = balance_staging(spark, source_dir).filter(F.col(STAGED_AT).isNotNull())
    return (first.unionByName(batches).filter(F.col("customer_id").isNotNull())
            .select(STAGED_AT, *columns).distinct())


def _of_states(records: DataFrame, states: DataFrame) -> DataFrame:
    """``records`` with the columns of their customer's state in their batch."""
    same = F.expr(f"r.customer_id = s.customer_id AND r.{STAGED_AT} <=> s.{STAGED_AT}")
    added = [f"s.{c}" for c in states.columns if c not in records.columns]
    return records.alias("r").join(states.alias("s"), same).select("r.*", *added)


def customer_balance_changes(spark: SparkSession, source_dir: str,
                             more_than: float = REVIEW_CHANGE) -> DataFrame:
    """Per batch, customers whose total balance changed by more than ``more_than``.

    New totals are compared with those of the customer's latest earlier batch, or of the
    balance table.  Totals that are null or not finite are not compared.
    """
    totals = customer_records(spark, source_dir, ["customer_id", "total_account_balance"])
    states = totals.select("customer_id", STAGED_AT).distinct().withColumn("step", F.row_number().over(_in_order()))
    finite = _of_states(totals, states).filter(F.abs("total_account_balance") < float("inf"))
    old = finite.select("customer_id", (F.col("step") + 1).alias("step"), F.col("total_account_balance").alias("old_total"))
    change = F.round(F.col("new_total") - F.col("old_total"), 2)
    return (finite.withColumnRenamed("total_account_balance", "new_total").join(old, ["customer_id", "step"])
            .select(STAGED_AT, "customer_id", "old_total", "new_total", change.alias("change"))
            .filter(F.abs("change") > more_than))


def customer_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer's balance record with the period it was valid in.

    valid_from is null for the balance table's own records, valid_to for those in force.
    A batch that repeats the records in force changes nothing.
    """
    records = customer_records(spark, source_dir, BALANCE_COLUMNS)
    # Hashes skip nulls, so where the nulls are is hashed too.
    row = F.xxhash64(*BALANCE_COLUMNS, *[F.col(c).isNull() for c in BALANCE_COLUMNS]).cast("decimal(20,0)")
    states = records.groupBy("customer_id", STAGED_AT).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias("state"))
    in_force = (states.withColumn("before", F.lag("state").over(_in_order()))
                .filter(~F.col("state").eqNullSafe(F.col("before")))
                .select("customer_id", STAGED_AT, F.lead(STAGED_AT).over(_in_order()).alias("valid_to")))
    return (_of_states(records, in_force)
            .select(*BALANCE_COLUMNS, F.col(STAGED_AT).alias("valid_from"), "valid_to"))


# The balance changes in DuckDB over the raw tables.
CUSTOMER_BALANCE_CHANGES_SQL = """
WITH states AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMPTZ) AS staged_at, total_account_balance AS total
  FROM balance_target WHERE customer_id IS NOT NULL
  UNION
  SELECT customer_id, staged_at, total_account_balance FROM balance_staging WHERE customer_id IS NOT NULL),
steps AS (
  SELECT customer_id, staged_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY staged_at NULLS FIRST) AS step
  FROM (SELECT DISTINCT customer_id, staged_at FROM states)),
numbered AS (
  SELECT s.*, step FROM states s JOIN steps p
  ON s.customer_id = p.customer_id AND s.staged_at IS NOT DISTINCT FROM p.staged_at)
SELECT timezone('UTC', n.staged_at) AS staged_at, n.customer_id, o.total AS old_total, n.total AS new_total,
       n.total - o.total AS change
FROM numbered n JOIN numbered o ON n.customer_id = o.customer_id AND n.step = o.step + 1
WHERE isfinite(n.total) AND isfinite(o.total) AND abs(round(n.total - o.total, 2)) > 10000
"""
