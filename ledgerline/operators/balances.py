"""Customer balances: joins of accounts to customers and per-customer totals.

All joins are equi-joins on ``customer_id`` with exact text comparison, so
null keys never match.  Totals are pre-aggregated (map-side partial sums)
before any join, so a customer owning a large share of accounts costs one
row in the shuffle.  What is joined to the accounts is stored first: both sides
are then plain shuffles, and adaptive execution can split such a customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import shared_dir

KEY = "customer_id"

ACCOUNT_COLUMNS = ("account_id", "balance", "account_type", "opened_date")
CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "dob")

# Gold table of accounts with their owner's total (rows: one per account-customer pair).
ACCOUNT_BALANCE_COLUMNS = (KEY, *ACCOUNT_COLUMNS, *CUSTOMER_COLUMNS, "total_balance")
# Snapshot column order, ending with the total and the stamp.
SNAPSHOT_COLUMNS = (KEY, *CUSTOMER_COLUMNS, *ACCOUNT_COLUMNS, "total_account_balance",
                    "last_updated")


def customer_totals(accounts: DataFrame, name: str = "total_balance",
                    sum_type: str | None = None) -> DataFrame:
    """Sum of balance per customer over account rows, every copy counted.

    Balances are doubles, so a sum depends on the order of its terms;
    ``sum_type`` (for example ``"decimal(38,2)"``) accumulates in an exact
    type instead (NaN and infinities cannot be represented there and
    become null).
    """
    balance = F.col("balance") if sum_type is None else F.col("balance").cast(sum_type)
    return accounts.groupBy(KEY).agg(F.sum(balance).alias(name))


def account_balances(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every account joined to its customer, with the total taken before the join.

    A repeated customer row repeats the account rows but not the total.  The
    totals are joined to the customers first (both one row per key after the
    partial aggregation), then the accounts are joined once.
    """
    totals = customer_totals(accounts)
    shared_dir(accounts.sparkSession)
    owners = customers.join(totals, KEY, "inner").checkpoint()
    return accounts.join(owners, KEY, "inner").select(*ACCOUNT_BALANCE_COLUMNS)


def totals_after_join(accounts: DataFrame, customers: DataFrame,
                      name: str = "total_balance") -> DataFrame:
    """Per customer, the sum of balance over every customer-account pair.

    Equal to the account total times the number of customer rows of the id,
    which is how it is computed: two partial aggregates and one join of
    one-row-per-key tables, never materialising the fan-out of the join.
    """
    sums = accounts.groupBy(KEY).agg(F.sum("balance").alias("_sum"))
    copies = customers.groupBy(KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (sums.join(copies, KEY, "inner")
            .select(KEY, (F.col("_sum") * F.col("_copies")).alias(name)))


def stamp(df: DataFrame, as_of: datetime | None = None, name: str = "last_updated") -> DataFrame:
    """Add one timestamp per query: ``as_of`` if given, else the query's start time."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(name, value)


def balance_snapshot(customers: DataFrame, accounts: DataFrame, as_of: datetime | None = None,
                     dedupe_first: bool = False) -> DataFrame:
    """Customers joined to accounts with the total over the joined rows, stamped,
    one row per (customer_id, account_id).

    Totals count every joined row, so a repeated customer row counts each
    balance again.  ``dedupe_first`` first reduces identical rows of both
    inputs to one copy.  Which of several joined rows of a pair survives is
    not specified; reducing each side to one row per key before the join
    yields one of them without ever building the fan-out.
    """
    if dedupe_first:
        customers = customers.distinct()
        accounts = accounts.distinct()
    totals = totals_after_join(accounts, customers, "total_account_balance")
    one_customer = customers.dropDuplicates([KEY])
    one_account = accounts.dropDuplicates([KEY, "account_id"])
    shared_dir(accounts.sparkSession)
    owners = one_customer.join(totals, KEY, "inner").checkpoint()
    joined = owners.join(one_account.checkpoint(), KEY, "inner")
    return stamp(joined, as_of).select(*SNAPSHOT_COLUMNS)
