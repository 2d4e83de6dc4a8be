"""Gold jobs: per-customer balance tables built from the curated tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import balances
from ledgerline.plans.curate import CLEAN_ACCOUNTS_SQL, CLEAN_CUSTOMERS_SQL, cleaned, curated
from ledgerline.sources.tables import read_table, write_table
from ledgerline.sources.workspace import Workspace

# Stamp of the daily run that the stored snapshot and staging batch carry.
RUN_AS_OF = datetime(2026, 1, 16, 0, 0, 0, tzinfo=timezone.utc)


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(spark, path)


def account_balances(spark: SparkSession, source_dir: str,
                     workspace: Workspace | None = None) -> DataFrame:
    """Gold table: every curated account with its customer and the customer's
    total balance (summed over account rows before the join), stored apart
    from the snapshot."""
    ws = workspace or Workspace.for_source(spark, source_dir)
    accounts, customers = curated(spark, source_dir, ("accounts", "customers"), workspace=ws)
    return _store(spark, balances.account_balances(accounts, customers),
                  ws.gold("account_balances"))


def balance_snapshot(spark: SparkSession, source_dir: str, as_of: datetime = RUN_AS_OF,
                     workspace: Workspace | None = None, dedupe_first: bool = False) -> DataFrame:
    """Timestamped gold snapshot, one row per customer and account, stored at its own path."""
    ws = workspace or Workspace.for_source(spark, source_dir)
    customers, accounts = curated(spark, source_dir, ("customers", "accounts"), workspace=ws)
    snap = balances.balance_snapshot(customers, accounts, as_of, dedupe_first=dedupe_first)
    name = "balance_snapshot_dedupe_first" if dedupe_first else "balance_snapshot"
    return _store(spark, snap, ws.gold(name))


def balance_snapshot_dedupe_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot that first reduces identical input rows to one copy."""
    return balance_snapshot(spark, source_dir, dedupe_first=True)


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer total balance over cleaned account rows, before any join."""
    return balances.customer_totals(cleaned(spark, source_dir, "accounts"))


def customer_totals_after_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer total over the customer-account join (repeated customers multiply)."""
    return balances.totals_after_join(cleaned(spark, source_dir, "accounts"),
                                      cleaned(spark, source_dir, "customers"))


# DuckDB statements of the gold tables over the raw tables.
ACCOUNT_BALANCES_SQL = f"""
WITH a AS ({CLEAN_ACCOUNTS_SQL}), c AS ({CLEAN_CUSTOMERS_SQL}),
t AS (SELECT customer_id, sum(balance) AS total_balance FROM a GROUP BY customer_id)
SELECT a.customer_id, a.account_id, a.balance, a.account_type, a.opened_date,
       c.first_name, c.last_name, c.email, c.phone, c.address, c.dob, t.total_balance
FROM a JOIN c ON a.customer_id = c.customer_id JOIN t ON a.customer_id = t.customer_id
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, sum(balance) AS total_balance FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY customer_id
"""

CUSTOMER_TOTALS_AFTER_JOIN_SQL = f"""
WITH a AS ({CLEAN_ACCOUNTS_SQL}), c AS ({CLEAN_CUSTOMERS_SQL})
SELECT a.customer_id, sum(a.balance) AS total_balance
FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY a.customer_id
"""
