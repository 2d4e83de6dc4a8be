"""Data-quality jobs over raw and curated tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerline.functions.dates import strict_date, strict_timestamp
from ledgerline.layouts import (
    BALANCE_COLUMNS,
    BALANCE_TABLE_SCHEMA,
    BASIC,
    DETAILED,
    ENTITIES,
    STAGED_AT,
)
from ledgerline.operators import quality
from ledgerline.operators.cleaning import present, rows_missing
from ledgerline.plans.curate import (
    CLEAN_ACCOUNTS_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOAN_PAYMENTS_SQL,
    CLEAN_LOANS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    clean_table,
    cleaned,
)
from ledgerline.sources.tables import describe, raw_table, read_raw, write_table
from ledgerline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Raw tables as delivered: the ten extracts and the balance table with its batches.
RAW_TABLES = (
    "bank_customers", "bank_accounts", "bank_loans", "loan_payments", "bank_transactions",
    "basic_customers", "basic_accounts", "basic_loans", "basic_loan_payments",
    "basic_transactions", "balance_target", "balance_staging",
)


def raw_schemas() -> dict[str, StructType]:
    """Declared schema of every raw table."""
    schemas = {s.raw_table: s.schema for s in [*DETAILED.values(), *BASIC.values()]}
    schemas["balance_target"] = BALANCE_TABLE_SCHEMA
    schemas["balance_staging"] = StructType(
        BALANCE_TABLE_SCHEMA.fields + [StructField(STAGED_AT, TimestampType(), True)])
    return schemas


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every raw table, read with its declared schema (no schema inference)."""
    schemas = raw_schemas()
    return {t: spark.read.schema(schemas[t]).parquet(raw_table(source_dir, t)) for t in RAW_TABLES}


def check_curated_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality check of the curated accounts table, in one row.

    Total rows, rows with a null account id and the null count of every
    column, from one aggregation; the schema and five sample rows are printed.
    """
    curated = clean_table(spark, source_dir, "accounts")
    describe(curated, "curated accounts", 5)
    return quality.quality_check(curated, "account_id")


def preview_accounts(spark: SparkSession, source_dir: str, rows: int = 5) -> DataFrame:
    """First rows of cleaned accounts in a fixed total order (ascending, nulls last).

    A top-k: each partition keeps its first ``rows`` rows, then they merge.
    """
    accounts = cleaned(spark, source_dir, "accounts")
    return quality.preview(accounts, rows, accounts.columns)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every column of every raw table, with the table's rows."""
    return quality.null_profile(raw_tables(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and key health of every raw table."""
    return quality.unioned([quality.table_profile(name, df)
                            for name, df in raw_tables(spark, source_dir).items()])


def rows_missing_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw account rows without an account id, every copy."""
    return rows_missing(read_raw(spark, source_dir, DETAILED["accounts"]), "account_id")


def repeated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transaction rows delivered more than once, with their number of copies."""
    return quality.repeated_rows(read_raw(spark, source_dir, DETAILED["transactions"]))


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids found more than once in the cleaned detailed tables: copies and versions."""
    frames = []
    for entity in ENTITIES:
        s = DETAILED[entity]
        key = s.columns[0]
        frames.append(quality.duplicate_keys(cleaned(spark, source_dir, entity), key)
                      .select(F.lit(s.raw_table).alias("table_name"), F.col(key).alias("id"),
                              "copies", "versions"))
    return quality.unioned(frames)


# (relation name, child entity, child key, parent entity, parent key)
RELATIONS = (
    ("accounts.customer_id -> customers.customer_id", "accounts", "customer_id",
     "customers", "customer_id"),
    ("loans.customer_id -> customers.customer_id", "loans", "customer_id",
     "customers", "customer_id"),
    ("loan_payments.loan_id -> loans.loan_id", "loan_payments", "loan_id", "loans", "loan_id"),
    ("transactions.account_id -> accounts.account_id", "transactions", "account_id",
     "accounts", "account_id"),
)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation: child rows whose parent id exists in no cleaned parent row."""
    return quality.unioned([
        quality.orphans(cleaned(spark, source_dir, child), ck,
                        cleaned(spark, source_dir, parent), pk)
        .select(F.lit(name).alias("relation"), "*")
        for name, child, ck, parent, pk in RELATIONS])


def malformed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every present date or timestamp text of the detailed raw tables that does not parse.

    Each table is scanned once: its date columns become (column, text,
    parsed) entries of one array that is exploded and filtered.
    """
    frames = []
    for entity in ENTITIES:
        s = DETAILED[entity]
        parsers = [(c, strict_date(c, f)) for c, f in s.dates.items()] + \
                  [(c, strict_timestamp(c, f)) for c, f in s.timestamps.items()]
        if not parsers:
            continue
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                                     parsed.isNull().alias("_bad")) for c, parsed in parsers])
        raw = read_raw(spark, source_dir, s)
        frames.append(raw.select(F.lit(s.raw_table).alias("table_name"),
                                 F.col(s.columns[0]).alias("row_id"), F.inline(entries))
                      .filter(F.col("raw_value").isNotNull() & F.col("_bad"))
                      .drop("_bad"))
    return quality.unioned(frames)


QUARANTINE_SCHEMA = StructType([StructField("outcome", StringType(), False),
                                StructField("rows", LongType(), False)])
OUTCOMES = ("missing_required", "bad_timestamp", "non_positive_amount", "accepted")


def quarantine_rejects(spark: SparkSession, source_dir: str,
                       workspace: Workspace | None = None) -> DataFrame:
    """Strict transaction cleaning with a quarantine.

    Each raw row gets the first outcome that applies: missing_required,
    bad_timestamp, non_positive_amount, else accepted.  Accepted rows are
    written as the strict curated table, rejected rows with their outcome to
    the quarantine table; counts come from metrics observed on the writes.
    """
    ws = workspace or Workspace.for_source(spark, source_dir)
    s = DETAILED["transactions"]
    raw = read_raw(spark, source_dir, s)
    parsed = strict_timestamp("transaction_date")
    required = present(raw, "transaction_id") & present(raw, "account_id") & present(raw, "amount")
    outcome = (F.when(~required, "missing_required")
               .when(parsed.isNull(), "bad_timestamp")
               .when(F.col("amount") <= 0, "non_positive_amount")
               .otherwise("accepted"))
    tagged = raw.withColumn("outcome", outcome)
    accepted_obs, rejected_obs = Observation("accepted"), Observation("rejected")
    accepted = (tagged.filter(F.col("outcome") == "accepted")
                .withColumn("transaction_date", parsed).select(*s.columns)
                .observe(accepted_obs, F.count(F.lit(1)).alias("accepted")))
    rejected = (tagged.filter(F.col("outcome") != "accepted")
                .observe(rejected_obs, *[F.count_if(F.col("outcome") == o).alias(o)
                                         for o in OUTCOMES[:-1]]))
    write_table(accepted, ws.curated("strict", "transactions"))
    write_table(rejected, f"{ws.root}/quarantine/transactions")
    counts = dict(rejected_obs.get)
    counts.update(accepted_obs.get)
    rows = [(o, int(counts[o])) for o in OUTCOMES if counts.get(o)]
    return spark.createDataFrame(rows, QUARANTINE_SCHEMA)


# DuckDB statements of the checks over the raw tables.
CHECK_CURATED_ACCOUNTS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE account_id IS NULL) AS null_account_id,
       count(*) FILTER (WHERE account_id IS NULL) AS account_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
       count(*) FILTER (WHERE balance IS NULL) AS balance,
       count(*) FILTER (WHERE account_type IS NULL) AS account_type,
       count(*) FILTER (WHERE opened_date IS NULL) AS opened_date
FROM ({CLEAN_ACCOUNTS_SQL})
"""

PREVIEW_ACCOUNTS_SQL = f"""
SELECT * FROM ({CLEAN_ACCOUNTS_SQL})
ORDER BY account_id ASC NULLS LAST, customer_id ASC NULLS LAST, balance ASC NULLS LAST,
         account_type ASC NULLS LAST, opened_date ASC NULLS LAST
LIMIT 5
"""

ROWS_MISSING_KEY_SQL = "SELECT * FROM bank_accounts WHERE account_id IS NULL"

REPEATED_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, transaction_date, amount, type, description, count(*) AS copies
FROM bank_transactions
GROUP BY transaction_id, account_id, transaction_date, amount, type, description
HAVING count(*) >= 2
"""

_CLEANED = {
    "bank_accounts": CLEAN_ACCOUNTS_SQL, "bank_customers": CLEAN_CUSTOMERS_SQL,
    "loan_payments": CLEAN_LOAN_PAYMENTS_SQL, "bank_loans": CLEAN_LOANS_SQL,
    "bank_transactions": CLEAN_TRANSACTIONS_SQL,
}
_FIRST = {"bank_accounts": "account_id", "bank_customers": "customer_id",
          "loan_payments": "payment_id", "bank_loans": "loan_id",
          "bank_transactions": "transaction_id"}

DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS id, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM ({sql}) GROUP BY ALL) WHERE {k} IS NOT NULL
GROUP BY {k} HAVING sum(n) >= 2""" for t, sql in _CLEANED.items() for k in [_FIRST[t]])

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.k IS NULL THEN c.{ck} END) AS orphan_ids
FROM ({_CLEANED[ct]}) c LEFT JOIN (SELECT DISTINCT {pk} AS k FROM ({_CLEANED[pt]})) p
  ON c.{ck} = p.k"""
    for name, ct, ck, pt, pk in [
        (r[0], DETAILED[r[1]].raw_table, r[2], DETAILED[r[3]].raw_table, r[4]) for r in RELATIONS])

_DATE_COLUMNS = [("bank_customers", "customer_id", "dob", "date"),
                 ("bank_accounts", "account_id", "opened_date", "date"),
                 ("bank_loans", "loan_id", "start_date", "date"),
                 ("bank_loans", "loan_id", "end_date", "date"),
                 ("loan_payments", "payment_id", "payment_date", "date"),
                 ("bank_transactions", "transaction_id", "transaction_date", "timestamp")]


def _parses(c: str, kind: str) -> str:
    shape = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}'" if kind == "date"
             else "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'")
    return f"(regexp_full_match({c}, {shape}) AND TRY_CAST({c} AS {kind.upper()}) IS NOT NULL)"


MALFORMED_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS row_id, '{c}' AS column_name, {c} AS raw_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT {_parses(c, kind)}"
    for t, k, c, kind in _DATE_COLUMNS)

QUARANTINE_REJECTS_SQL = f"""
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE
    WHEN transaction_id IS NULL OR account_id IS NULL OR amount IS NULL OR isnan(amount)
      THEN 'missing_required'
    WHEN transaction_date IS NULL OR NOT {_parses('transaction_date', 'timestamp')}
      THEN 'bad_timestamp'
    WHEN amount <= 0 THEN 'non_positive_amount'
    ELSE 'accepted' END AS outcome
  FROM bank_transactions)
GROUP BY outcome
"""


def _null_profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {table}" for c in columns)


_RAW_COLUMNS = {s.raw_table: s.columns for s in [*DETAILED.values(), *BASIC.values()]}
_RAW_COLUMNS["balance_target"] = list(BALANCE_COLUMNS)
_RAW_COLUMNS["balance_staging"] = _RAW_COLUMNS["balance_target"] + [STAGED_AT]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile_sql(t, _RAW_COLUMNS[t]) for t in RAW_TABLES)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t} WHERE {cols[0]} IS NULL) AS null_ids,
       (SELECT count(DISTINCT {cols[0]}) FROM {t}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {cols[0]} FROM {t} WHERE {cols[0]} IS NOT NULL
                              GROUP BY 1 HAVING count(*) >= 2)) AS repeated_ids"""
    for t in RAW_TABLES for cols in [_RAW_COLUMNS[t]])
