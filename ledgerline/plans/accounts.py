"""Reports over cleaned accounts: types, openings, ranks, totals, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_start
from ledgerline.functions.text import normalised_label
from ledgerline.operators.balances import customer_totals
from ledgerline.operators.ranking import rank_desc, top_k_with_ties
from ledgerline.plans.curate import CLEAN_ACCOUNTS_SQL, cleaned

# Relative rank accuracy of approximate percentiles (1 / accuracy of the sketch).
PERCENTILE_ACCURACY = 10000


def accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "accounts")


def account_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised account type: accounts, rows and balance statistics."""
    return (accounts(spark, source_dir)
            .groupBy(normalised_label("account_type").alias("account_type"))
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count(F.lit(1)).alias("account_rows"),
                 F.sum("balance").alias("total_balance"),
                 F.min("balance").alias("min_balance"), F.max("balance").alias("max_balance"))
            .withColumn("avg_balance", F.col("total_balance") / F.col("account_rows")))


def account_openings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New accounts per month of their earliest opening date and normalised type."""
    per_account = (accounts(spark, source_dir).groupBy("account_id")
                   .agg(month_start(F.min("opened_date")).alias("month"),
                        F.min(normalised_label("account_type")).alias("account_type")))
    return per_account.groupBy("month", "account_type").agg(F.count(F.lit(1)).alias("accounts"))


def balance_rank_within_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account row ranked by balance within its normalised type.

    A type holds a large share of all rows, so the rank is computed from a
    histogram of balances per type with the skew-safe running sum, and
    joined back by (type, balance).
    """
    rows = accounts(spark, source_dir).select(
        "account_id", normalised_label("account_type").alias("account_type"), "balance")
    return rank_desc(rows, ["account_type"], "balance", "rank", "type_rows")


def customers_multi_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with two or more distinct accounts (they break a merge keyed on customer)."""
    return (accounts(spark, source_dir).groupBy("customer_id")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count(F.lit(1)).alias("account_rows"))
            .filter(F.col("accounts") >= 2))


def top_customers_by_balance(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Customers ranked by total balance, every customer with rank <= k (ties kept)."""
    totals = customer_totals(accounts(spark, source_dir))
    return top_k_with_ties(totals, [], "total_balance", k).select("customer_id", "total_balance", "rank")


def approx_balance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite balances per normalised type.

    A mergeable quantile sketch per type (partial aggregation), so a type
    holding most rows never lands whole in one task.
    """
    finite = accounts(spark, source_dir).filter(
        ~F.isnan("balance") & (F.abs("balance") != float("inf")))
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (finite.groupBy(normalised_label("account_type").alias("account_type"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("account_type", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def layout_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in either export with both balances and their difference."""
    detailed = (accounts(spark, source_dir).groupBy("account_id")
                .agg(F.sum("balance").alias("detailed_balance"), F.lit(True).alias("_d")))
    basic = (cleaned(spark, source_dir, "accounts", "basic").groupBy("account_id")
             .agg(F.sum("balance").alias("basic_balance"), F.lit(True).alias("_b")))
    both = detailed.join(basic, "account_id", "full")
    return both.select(
        "account_id", "detailed_balance", "basic_balance",
        (F.col("detailed_balance") - F.col("basic_balance")).alias("difference"),
        (F.col("_d").isNotNull() & F.col("_b").isNotNull()).alias("in_both"))


# DuckDB statements of the reports over the raw tables.
_A = f"({CLEAN_ACCOUNTS_SQL})"
_NORM_TYPE = "lower(trim(account_type, ' \t\n\r\f\v'))"

ACCOUNT_TYPE_SUMMARY_SQL = f"""
SELECT {_NORM_TYPE} AS account_type, count(DISTINCT account_id) AS accounts,
       count(*) AS account_rows, sum(balance) AS total_balance, min(balance) AS min_balance,
       max(balance) AS max_balance, sum(balance) / count(*) AS avg_balance
FROM {_A} GROUP BY 1
"""

ACCOUNT_OPENINGS_BY_MONTH_SQL = f"""
SELECT month, account_type, count(*) AS accounts FROM (
  SELECT account_id, CAST(date_trunc('month', min(opened_date)) AS DATE) AS month,
         min({_NORM_TYPE}) AS account_type
  FROM {_A} GROUP BY account_id)
GROUP BY 1, 2
"""

BALANCE_RANK_WITHIN_TYPE_SQL = f"""
SELECT account_id, {_NORM_TYPE} AS account_type, balance,
       rank() OVER (PARTITION BY {_NORM_TYPE} ORDER BY balance DESC) AS rank,
       count(*) OVER (PARTITION BY {_NORM_TYPE}) AS type_rows
FROM {_A}
"""

CUSTOMERS_MULTI_ACCOUNT_SQL = f"""
SELECT customer_id, count(DISTINCT account_id) AS accounts, count(*) AS account_rows
FROM {_A} GROUP BY customer_id HAVING count(DISTINCT account_id) >= 2
"""

TOP_CUSTOMERS_BY_BALANCE_SQL = f"""
SELECT * FROM (
  SELECT customer_id, total_balance, rank() OVER (ORDER BY total_balance DESC) AS rank
  FROM (SELECT customer_id, sum(balance) AS total_balance FROM {_A} GROUP BY customer_id))
WHERE rank <= 100
"""

LAYOUT_RECONCILIATION_SQL = f"""
WITH d AS (SELECT account_id, sum(balance) AS b FROM {_A} GROUP BY account_id),
     s AS (SELECT account_id, sum(balance) AS b FROM basic_accounts
           WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT coalesce(d.account_id, s.account_id) AS account_id, d.b AS detailed_balance,
       s.b AS basic_balance, d.b - s.b AS difference,
       d.account_id IS NOT NULL AND s.account_id IS NOT NULL AS in_both
FROM d FULL OUTER JOIN s ON d.account_id = s.account_id
"""
