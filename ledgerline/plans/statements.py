"""Account statements: money in and out, carried forward from the opening balances."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_day, utc_month
from ledgerline.functions.text import normalised_label
from ledgerline.plans.curate import CLEAN_TRANSACTIONS_SQL, cleaned
from ledgerline.sources.tables import raw_table

# The moment that opening balances are for.
OPENED_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
MONEY_IN = ("deposit", "interest")
MONEY_OUT = ("withdrawal", "transfer", "payment", "fee")


def movements(transactions: DataFrame) -> DataFrame:
    """Cleaned transactions that move money since the opening balances, as money_in or money_out.

    Rows of other types and infinite amounts don't count; a negative amount lowers its side.
    """
    kind = normalised_label("type")

    def side(kinds: tuple[str, ...]):
        return F.when(kind.isin(*kinds), F.col("amount")).otherwise(0.0)

    return (transactions.filter((F.col("transaction_date") >= F.lit(OPENED_AT))
                                & (F.abs("amount") < float("inf")) & kind.isin(*MONEY_IN, *MONEY_OUT))
            .select("account_id", "transaction_date", side(MONEY_IN).alias("money_in"),
                    side(MONEY_OUT).alias("money_out")))


def starting_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """(account_id, start) of every account with a known opening balance; others start at 0."""
    openings = (spark.read.schema("account_id string, opening_balance double")
                .parquet(raw_table(source_dir, "account_opening_balances")))
    return (openings.filter(F.abs("opening_balance") < float("inf"))
            .select("account_id", F.col("opening_balance").alias("start")))


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and UTC month with movements: opening balance, money in and out, closing balance.

    Transactions are reduced to one row per account and month first, so a busy account is a
    few rows in the running totals.  Each statement opens with the closing balance before it.
    """
    months = (movements(cleaned(spark, source_dir, "transactions"))
              .groupBy("account_id", utc_month("transaction_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("transactions"), F.sum("money_in").alias("money_in"),
                   F.sum("money_out").alias("money_out")))
    in_order = Window.partitionBy("account_id").orderBy("month")
    net = F.sum(F.col("money_in") - F.col("money_out"))
    before = net.over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    upto = net.over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.coalesce("start", F.lit(0.0))
    return (months.withColumns({"before": F.coalesce(before, F.lit(0.0)), "upto": upto})
            .join(starting_balances(spark, source_dir), "account_id", "left")
            .select("account_id", "month", "transactions",
                    F.round(start + F.col("before"), 2).alias("opening_balance"),
                    F.round("money_in", 2).alias("money_in"), F.round("money_out", 2).alias("money_out"),
                    F.round(start + F.col("upto"), 2).alias("closing_balance")))


# The same statements in DuckDB over the raw tables.
MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount,
         lower(trim(type, ' \t\n\r\f\v')) AS kind
  FROM ({CLEAN_TRANSACTIONS_SQL})
  WHERE transaction_date >= TIMESTAMP '2024-01-01 00:00:00' AND isfinite(amount)),
m AS (
  SELECT account_id, month, count(*) AS transactions,
         coalesce(sum(amount) FILTER (kind IN {MONEY_IN}), 0) AS money_in,
         coalesce(sum(amount) FILTER (kind IN {MONEY_OUT}), 0) AS money_out
  FROM t WHERE kind IN {MONEY_IN + MONEY_OUT} GROUP BY 1, 2),
b AS (
  SELECT m.*, CASE WHEN isfinite(o.opening_balance) THEN o.opening_balance ELSE 0 END
              + sum(money_in - money_out) OVER (PARTITION BY m.account_id ORDER BY month) AS closing
  FROM m LEFT JOIN account_opening_balances o ON m.account_id = o.account_id)
SELECT account_id, month, transactions, round(closing - money_in + money_out, 2) AS opening_balance,
       round(money_in, 2) AS money_in, round(money_out, 2) AS money_out, round(closing, 2) AS closing_balance
FROM b
"""


# The last day that average balances are kept for.
LAST_DAY = "2025-12-31"


def average_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and UTC month: mean and lowest end-of-day balance, and days that end below zero.

    Transactions are reduced to one row per account and day.  Each day's balance then holds until
    the next day with transactions.  Accounts with an opening balance start with January 2024,
    others with the month of their first transaction.

    One sort by account, month and day serves both windows, so each account's days stream by and a
    task holds no table of months.  Months without transactions are added last.
    """
    openings = (spark.read.schema("account_id string, opening_balance double")
                .parquet(raw_table(source_dir, "account_opening_balances")))
    start = F.when(F.abs("opening_balance") < float("inf"), F.col("opening_balance")).otherwise(0.0)
    opened = openings.select("account_id", F.lit(OPENED_AT.date()).alias("day"), start.alias("net"))
    days = (movements(cleaned(spark, source_dir, "transactions"))
            .select("account_id", utc_day("transaction_date").alias("day"),
                    (F.col("money_in") - F.col("money_out")).alias("net"))
            .unionByName(opened).filter(F.col("day") <= F.lit(LAST_DAY).cast("date"))
            .groupBy("account_id", "day").agg(F.sum("net").alias("net")))
    in_order = Window.partitionBy("account_id").orderBy("month", "day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.date_add(F.lit(LAST_DAY).cast("date"), 1)
    held = days.withColumn("month", F.trunc("day", "month")).select(
        "account_id", "month", "day", F.coalesce(F.lead("day").over(in_order), end).alias("until"),
        F.lag("day").over(in_order).alias("since"), F.round(F.sum("net").over(so_far), 2).alias("balance"),
        F.coalesce(F.round(F.sum("net").over(earlier), 2), F.lit(0.0)).alias("before"))

    # A month's first row also stands for the days before it, which keep the balance from before.
    next_month = F.add_months("month", 1)
    n = F.datediff(F.least("until", next_month), "day")
    kept = F.when(F.col("since") >= F.col("month"), 0).otherwise(F.datediff("day", "month"))
    in_month = (Window.partitionBy("account_id", "month").orderBy("day")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    overdrawn = F.when(F.col("balance") < 0, F.col("n")).otherwise(0) + F.when(F.col("before") < 0, F.col("kept")).otherwise(0)
    busy = (held.withColumns({"n": n, "kept": kept})
            .select("account_id", "month", "until", "balance",
                    F.sum(F.col("balance") * F.col("n") + F.col("before") * F.col("kept")).over(in_month).alias("total"),
                    F.min(F.least("balance", F.when(F.col("kept") > 0, F.col("before")).otherwise(F.col("balance"))))
                    .over(in_month).alias("lowest"),
                    F.sum(overdrawn).over(in_month).alias("overdrawn"))
            .filter(F.col("until") >= next_month))

    # The last balance of a month fills the months up to the next one with transactions.
    months = busy.withColumn("of", F.explode(F.sequence(
        "month", F.add_months(F.trunc("until", "month"), -1), F.expr("interval 1 month"))))
    own, length = F.col("of") == F.col("month"), F.dayofmonth(F.last_day("of"))
    return months.select(
        "account_id", F.col("of").alias("month"),
        F.when(own, F.col("total") / length).otherwise(F.col("balance")).alias("average_balance"),
        F.when(own, F.col("lowest")).otherwise(F.col("balance")).alias("lowest_balance"),
        F.when(own, F.col("overdrawn")).when(F.col("balance") < 0, length).otherwise(0).cast("long").alias("overdrawn_days"))
