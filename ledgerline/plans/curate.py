"""Raw-to-curated jobs for both layouts.

Each table is read with its declared schema, rows missing required values
are dropped, date texts are parsed, and the result replaces the curated
Parquet table.  Row counts before and after dropping come from observed
metrics of the single write job, so a table is scanned once.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.layouts import ENTITIES, LAYOUTS, spec
from ledgerline.operators.cleaning import clean
from ledgerline.sources.tables import describe, read_raw, read_table, write_table
from ledgerline.sources.workspace import Workspace

log = logging.getLogger(__name__)

CURATE_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), False),
    StructField("rows_written", LongType(), False),
])


def cleaned(spark: SparkSession, source_dir: str, entity: str, layout: str = "detailed",
            fmt: str = "parquet") -> DataFrame:
    """The cleaned rows of one raw table, as a lazy plan (nothing written).

    Downstream reports use this so that the cleaning filter and the column
    pruning reach the raw scan.
    """
    s = spec(entity, layout)
    return clean(read_raw(spark, source_dir, s, fmt), s)


def store_curated(spark: SparkSession, raw: DataFrame, entity: str, layout: str, ws: Workspace,
                  preview: int) -> tuple[int, int]:
    """Clean ``raw`` and replace the entity's curated table; rows read and rows written."""
    s = spec(entity, layout)
    if preview:
        describe(raw, f"raw {s.raw_table}", preview)
    seen, kept = Observation(f"read_{layout}_{entity}"), Observation(f"kept_{layout}_{entity}")
    counted = raw.observe(seen, F.count(F.lit(1)).alias("n"))
    out = clean(counted, s).observe(kept, F.count(F.lit(1)).alias("n"))
    path = ws.curated(layout, entity)
    write_table(out, path)
    rows_read, rows_written = seen.get["n"], kept.get["n"]
    log.info("%s: %d rows read, %d rows written to %s", s.raw_table, rows_read, rows_written, path)
    if preview:
        describe(read_table(spark, path), f"curated {s.raw_table}", preview)
    return rows_read, rows_written


def _curate_one(spark: SparkSession, source_dir: str, entity: str, layout: str,
                ws: Workspace, fmt: str, preview: int, **reading) -> tuple[str, int, int]:
    s = spec(entity, layout)
    raw = read_raw(spark, source_dir, s, fmt, **reading)
    return s.raw_table, *store_curated(spark, raw, entity, layout, ws, preview)


def curate_tables(spark: SparkSession, source_dir: str, layout: str = "detailed",
                  entities: tuple[str, ...] = ENTITIES, workspace: Workspace | None = None,
                  fmt: str = "parquet", preview: int = 5, check_header: bool = True,
                  multiline: bool = False) -> DataFrame:
    """Clean and store the given tables of a layout; one report row per table.

    The tables are independent, so their write jobs are submitted together
    and share the cluster.  Previews (schema and first rows before and after
    cleaning) are printed.  CSV files whose header is not the layout's are refused
    unless ``check_header`` is off.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    ws = workspace or Workspace.for_source(spark, source_dir)
    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        results = list(pool.map(
            lambda e: _curate_one(spark, source_dir, e, layout, ws, fmt, preview,
                                  check_header=check_header, multiline=multiline), entities))
    return spark.createDataFrame(results, CURATE_REPORT_SCHEMA)


def curate_detailed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole raw-to-curated job for the detailed layout (five tables)."""
    return curate_tables(spark, source_dir, "detailed")


def curate_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole raw-to-curated job for the basic layout, stored apart from the detailed one."""
    return curate_tables(spark, source_dir, "basic")


def curated(spark: SparkSession, source_dir: str, entities: tuple[str, ...],
            layout: str = "detailed", workspace: Workspace | None = None) -> list[DataFrame]:
    """Curate ``entities`` from ``source_dir`` and return the stored tables, read back."""
    ws = workspace or Workspace.for_source(spark, source_dir)
    curate_tables(spark, source_dir, layout, entities, ws, preview=0)
    return [read_table(spark, ws.curated(layout, e)) for e in entities]


def clean_table(spark: SparkSession, source_dir: str, entity: str, layout: str = "detailed",
                workspace: Workspace | None = None) -> DataFrame:
    """Clean one table, replace its curated copy, and return the stored rows."""
    (df,) = curated(spark, source_dir, (entity,), layout, workspace)
    return df


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with account_id, customer_id and balance present; opened_date as a date."""
    return clean_table(spark, source_dir, "accounts")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with customer_id and email present; dob as a date."""
    return clean_table(spark, source_dir, "customers")


def clean_loan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with payment_id, loan_id and amount present; payment_date as a date."""
    return clean_table(spark, source_dir, "loan_payments")


def clean_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans with loan_id, customer_id and amount present; start and end dates parsed."""
    return clean_table(spark, source_dir, "loans")


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with transaction_id, account_id and amount present; UTC timestamps."""
    return clean_table(spark, source_dir, "transactions")


def clean_basic_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic-layout accounts whose account_id is present, unchanged."""
    return clean_table(spark, source_dir, "accounts", "basic")


def clean_basic_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic-layout customers whose customer_id is present, unchanged."""
    return clean_table(spark, source_dir, "customers", "basic")


def clean_basic_loan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic-layout payments whose payment_id is present, unchanged."""
    return clean_table(spark, source_dir, "loan_payments", "basic")


def clean_basic_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic-layout loans whose loan_id is present, unchanged."""
    return clean_table(spark, source_dir, "loans", "basic")


def clean_basic_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic-layout transactions whose transaction_id is present, unchanged."""
    return clean_table(spark, source_dir, "transactions", "basic")


# DuckDB statements stating each cleaning over the raw tables (views named as
# the tables); tests compare the jobs with them.
_DAY = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_SECOND = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _day(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DAY}) THEN TRY_CAST({c} AS DATE) END AS {c}"


def _second(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_SECOND}) THEN TRY_CAST({c} AS TIMESTAMP) END AS {c}"


CLEAN_ACCOUNTS_SQL = f"""
SELECT account_id, customer_id, balance, account_type, {_day('opened_date')}
FROM bank_accounts
WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND balance IS NOT NULL AND NOT isnan(balance)
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone, address, {_day('dob')}
FROM bank_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL
"""

CLEAN_LOAN_PAYMENTS_SQL = f"""
SELECT payment_id, loan_id, {_day('payment_date')}, amount, status
FROM loan_payments
WHERE payment_id IS NOT NULL AND loan_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
"""

CLEAN_LOANS_SQL = f"""
SELECT loan_id, customer_id, loan_type, amount, interest_rate, {_day('start_date')},
       {_day('end_date')}, status
FROM bank_loans
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, {_second('transaction_date')}, amount, type, description
FROM bank_transactions
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL
  AND NOT isnan(amount)
"""

CLEAN_BASIC_ACCOUNTS_SQL = "SELECT * FROM basic_accounts WHERE account_id IS NOT NULL"
CLEAN_BASIC_CUSTOMERS_SQL = "SELECT * FROM basic_customers WHERE customer_id IS NOT NULL"
CLEAN_BASIC_LOAN_PAYMENTS_SQL = "SELECT * FROM basic_loan_payments WHERE payment_id IS NOT NULL"
CLEAN_BASIC_LOANS_SQL = "SELECT * FROM basic_loans WHERE loan_id IS NOT NULL"
CLEAN_BASIC_TRANSACTIONS_SQL = (
    "SELECT * FROM basic_transactions WHERE transaction_id IS NOT NULL")


def _report(pairs: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
        f"(SELECT count(*) FROM ({sql})) AS rows_written" for name, sql in pairs)


CURATE_DETAILED_SQL = _report([
    ("bank_accounts", CLEAN_ACCOUNTS_SQL), ("bank_customers", CLEAN_CUSTOMERS_SQL),
    ("loan_payments", CLEAN_LOAN_PAYMENTS_SQL), ("bank_loans", CLEAN_LOANS_SQL),
    ("bank_transactions", CLEAN_TRANSACTIONS_SQL)])

CURATE_BASIC_SQL = _report([
    ("basic_accounts", CLEAN_BASIC_ACCOUNTS_SQL), ("basic_customers", CLEAN_BASIC_CUSTOMERS_SQL),
    ("basic_loan_payments", CLEAN_BASIC_LOAN_PAYMENTS_SQL), ("basic_loans", CLEAN_BASIC_LOANS_SQL),
    ("basic_transactions", CLEAN_BASIC_TRANSACTIONS_SQL)])
