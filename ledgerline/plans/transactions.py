"""Reports over cleaned transactions.

All of them start from the lazy cleaned plan, so the cleaning filter and
column pruning reach the raw scan.  Per-account figures are hash
aggregates with map-side partial aggregation: the clearing account, which
carries a large share of all rows, reaches the shuffle as one partial row
per task.  Running totals and top-k per account use the skew-safe
operators of ``ledgerline.operators.ranking``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_day, utc_hour, utc_month, utc_weekday
from ledgerline.functions.text import normalised_label
from ledgerline.operators.cleaning import dedupe
from ledgerline.operators.ranking import running_sum, top_k_with_ties
from ledgerline.operators.sampling import stratified_sample
from ledgerline.plans.curate import CLEAN_ACCOUNTS_SQL, CLEAN_TRANSACTIONS_SQL, cleaned

# Transactions of at least this absolute amount are flagged for review.
LARGE_AMOUNT = 10000.0
# Accounts with no dated transaction since this instant count as dormant.
DORMANT_SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "transactions")


def dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned transactions whose timestamp parsed."""
    return transactions(spark, source_dir).filter(F.col("transaction_date").isNotNull())


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned transaction per transaction id (any row of the id survives)."""
    return dedupe(transactions(spark, source_dir), ["transaction_id"])


def account_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: rows, total amount, first and last time, distinct normalised types."""
    return (transactions(spark, source_dir).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"),
                 F.min("transaction_date").alias("first_at"),
                 F.max("transaction_date").alias("last_at"),
                 F.count_distinct(normalised_label("type")).alias("types")))


def daily_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and normalised type: count and total amount of dated transactions."""
    return (dated(spark, source_dir)
            .groupBy(utc_day("transaction_date").alias("day"), normalised_label("type").alias("type"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")))


def monthly_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and UTC month: count, total and largest amount."""
    return (dated(spark, source_dir)
            .groupBy("account_id", utc_month("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"),
                 F.max("amount").alias("max_amount")))


def running_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of amounts per account in (time, id) order on every dated row.

    Identical copies share one total counting them all.  The clearing
    account is split across range segments rather than sent to one task.
    """
    rows = dated(spark, source_dir).select("transaction_id", "account_id", "transaction_date",
                                           "amount")
    return running_sum(rows, ["account_id"],
                       [F.col("transaction_date").asc(), F.col("transaction_id").asc()], "amount")


def top_transactions_per_account(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each account's k largest transactions by amount, ties kept."""
    rows = transactions(spark, source_dir).select("account_id", "transaction_id",
                                                  "transaction_date", "amount")
    return top_k_with_ties(rows, ["account_id"], "amount", k)


def dormant_accounts(spark: SparkSession, source_dir: str,
                     since: datetime = DORMANT_SINCE) -> DataFrame:
    """Accounts with no dated transaction at or after ``since``, with their last time."""
    accounts = (cleaned(spark, source_dir, "accounts").groupBy("account_id")
                .agg(F.min("customer_id").alias("customer_id")))
    last = (transactions(spark, source_dir).groupBy("account_id")
            .agg(F.max("transaction_date").alias("last_transaction_at")))
    return (accounts.join(last, "account_id", "left")
            .filter(F.col("last_transaction_at").isNull()
                    | (F.col("last_transaction_at") < F.lit(since)))
            .select("account_id", "customer_id", "last_transaction_at"))


def large_transactions(spark: SparkSession, source_dir: str,
                       threshold: float = LARGE_AMOUNT) -> DataFrame:
    """Cleaned transactions of at least ``threshold`` in absolute amount, every copy."""
    return transactions(spark, source_dir).filter(F.abs("amount") >= threshold)


def transaction_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and normalised type: count and share of the account's rows.

    The share's denominator is a window over the per-type counts of the
    account, at most one row per type, so it is bounded however hot the
    account is.
    """
    counts = (transactions(spark, source_dir)
              .groupBy("account_id", normalised_label("type").alias("type"))
              .agg(F.count(F.lit(1)).alias("tx_count")))
    total = F.sum("tx_count").over(Window.partitionBy("account_id"))
    return counts.withColumn("share", F.col("tx_count") / total)


def hourly_transaction_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume by UTC weekday (1 = Monday) and hour: count, total and mean amount."""
    return (dated(spark, source_dir)
            .groupBy(utc_weekday("transaction_date").alias("weekday"),
                     utc_hour("transaction_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
            .withColumn("avg_amount", F.col("total_amount") / F.col("tx_count")))


def customer_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and UTC month: count and sum of transactions on accounts they own.

    Transactions are first reduced to one row per account and month, so the
    clearing account joins as a handful of rows, not its whole history.
    """
    per_account = (dated(spark, source_dir)
                   .groupBy("account_id", utc_month("transaction_date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")))
    owners = cleaned(spark, source_dir, "accounts").select("account_id", "customer_id").distinct()
    return (per_account.join(owners, "account_id", "inner")
            .groupBy("customer_id", "month")
            .agg(F.sum("_n").alias("tx_count"), F.sum("_sum").alias("total_amount")))


def approx_active_accounts(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with a dated transaction, per UTC month.

    A HyperLogLog++ sketch per month (relative standard deviation ``rsd``)
    is merged across tasks, so memory per month is fixed however many
    accounts are active.
    """
    return (dated(spark, source_dir).groupBy(utc_month("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts")))


def approx_heavy_accounts(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all cleaned transactions.

    Counts per account are exact partial aggregates (so well within any
    approximation bound); the total is one scalar.  Used to find the hot
    keys that skew-aware plans must split.
    """
    rows = transactions(spark, source_dir).select("account_id")
    per_account = rows.groupBy("account_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = rows.count()
    if total == 0:
        return per_account.withColumn("share", F.lit(0.0)).limit(0)
    return (per_account.filter(F.col("approx_rows") >= share * total)
            .withColumn("share", F.col("approx_rows") / F.lit(float(total))))


def sampled_transaction_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                              seed: int = 20260116) -> DataFrame:
    """About ``fraction`` of cleaned transactions, drawn independently per normalised type."""
    return stratified_sample(transactions(spark, source_dir), normalised_label("type"), fraction,
                             seed)


# DuckDB statements of the reports over the raw tables.
_TX = f"({CLEAN_TRANSACTIONS_SQL})"
_DATED = f"(SELECT * FROM {_TX} WHERE transaction_date IS NOT NULL)"
_NORM = "lower(trim(type, ' \t\n\r\f\v'))"

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS tx_count, sum(amount) AS total_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at,
       count(DISTINCT {_NORM}) AS types
FROM {_TX} GROUP BY account_id
"""

DAILY_TRANSACTION_TOTALS_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS day, {_NORM} AS type, count(*) AS tx_count,
       sum(amount) AS total_amount
FROM {_DATED} GROUP BY 1, 2
"""

MONTHLY_ACCOUNT_ACTIVITY_SQL = f"""
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS tx_count, sum(amount) AS total_amount, max(amount) AS max_amount
FROM {_DATED} GROUP BY 1, 2
"""

RUNNING_ACCOUNT_BALANCE_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_DATED}
"""

TOP_TRANSACTIONS_PER_ACCOUNT_SQL = f"""
SELECT * FROM (
  SELECT account_id, transaction_id, transaction_date, amount,
         rank() OVER (PARTITION BY account_id ORDER BY amount DESC) AS rank
  FROM {_TX}) WHERE rank <= 3
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH a AS (SELECT account_id, min(customer_id) AS customer_id FROM ({CLEAN_ACCOUNTS_SQL})
           GROUP BY account_id),
t AS (SELECT account_id, max(transaction_date) AS last_at FROM {_TX} GROUP BY account_id)
SELECT a.account_id, a.customer_id, t.last_at AS last_transaction_at
FROM a LEFT JOIN t ON a.account_id = t.account_id
WHERE t.last_at IS NULL OR t.last_at < TIMESTAMP '2025-07-01 00:00:00'
"""

LARGE_TRANSACTIONS_SQL = f"SELECT * FROM {_TX} WHERE abs(amount) >= 10000"

TRANSACTION_TYPE_MIX_SQL = f"""
SELECT account_id, type, tx_count, tx_count / sum(tx_count) OVER (PARTITION BY account_id) AS share
FROM (SELECT account_id, {_NORM} AS type, count(*) AS tx_count FROM {_TX} GROUP BY 1, 2)
"""

HOURLY_TRANSACTION_PROFILE_SQL = f"""
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday,
       CAST(hour(transaction_date) AS INTEGER) AS hour, count(*) AS tx_count,
       sum(amount) AS total_amount, sum(amount) / count(*) AS avg_amount
FROM {_DATED} GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
WITH pairs AS (SELECT DISTINCT account_id, customer_id FROM ({CLEAN_ACCOUNTS_SQL}))
SELECT p.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       count(*) AS tx_count, sum(t.amount) AS total_amount
FROM {_DATED} t JOIN pairs p ON t.account_id = p.account_id
GROUP BY 1, 2
"""
