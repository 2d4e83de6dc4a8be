"""Streaming jobs over arriving transaction and staging files.

Each job function takes ``(spark, landing_dir)``: raw files named after
their table (``bank_transactions*.parquet``, ``balance_staging*.parquet``)
arrive in that folder.  By default a job processes what has arrived and
stops, as a scheduled run does, and returns the table it maintains; with
``once=False`` it keeps running.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerline.functions.calendar import utc_day
from ledgerline.functions.text import normalised_label
from ledgerline.layouts import BALANCE_COLUMNS, BALANCE_TABLE_SCHEMA, DETAILED, STAGED_AT
from ledgerline.operators import merge
from ledgerline.operators.cleaning import clean
from ledgerline.operators.ranking import running_sum
from ledgerline.plans.statements import OPENED_AT, movements, starting_balances
from ledgerline.sources.versioned import VersionedTable
from ledgerline.sources.workspace import Workspace, shared_dir
from ledgerline.streaming.customers import RECORDS, apply_records, customer_records
from ledgerline.streaming.sinks import ROCKSDB, read_sink, run_to_table, run_to_versions
from ledgerline.streaming.sources import file_stream

# Transactions of at least this absolute amount raise an alert.
ALERT_AMOUNT = 10000.0
# How long a day of totals waits for late transactions before it is final.
DAY_LATENESS = "2 days"


def cleaned_transaction_stream(spark: SparkSession, landing_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    spec = DETAILED["transactions"]
    raw = file_stream(spark, landing_dir, spec.raw_table, spec.schema,
                      max_files_per_trigger=max_files_per_trigger)
    return clean(raw, spec)


def _paths(spark: SparkSession, landing_dir: str, name: str, ws: Workspace | None):
    ws = ws or Workspace.for_source(spark, landing_dir)
    return f"{ws.stream(name)}/data", f"{ws.stream(name)}/checkpoint"


def stream_curate_transactions(spark: SparkSession, landing_dir: str, once: bool = True,
                               workspace: Workspace | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving transaction files and append them to the curated table."""
    data, checkpoint = _paths(spark, landing_dir, "curated_transactions", workspace)
    rows = cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger)
    run_to_table(rows, data, checkpoint, once=once)
    return read_sink(rows, data)


def stream_large_transaction_alerts(spark: SparkSession, landing_dir: str, once: bool = True,
                                    workspace: Workspace | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving cleaned transaction of at least the alert amount to the alert table."""
    data, checkpoint = _paths(spark, landing_dir, "large_transaction_alerts", workspace)
    alerts = cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger) \
        .filter(F.abs("amount") >= ALERT_AMOUNT)
    run_to_table(alerts, data, checkpoint, once=once)
    return read_sink(alerts, data)


def stream_dedupe_transactions(spark: SparkSession, landing_dir: str, once: bool = True,
                               workspace: Workspace | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass on the first arrival of each transaction id; later copies are dropped.

    The ids seen so far are the stream's state, kept in its checkpoint.
    """
    data, checkpoint = _paths(spark, landing_dir, "deduplicated_transactions", workspace)
    first = cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger) \
        .dropDuplicates(["transaction_id"])
    run_to_table(first, data, checkpoint, once=once)
    return read_sink(first, data)


def stream_daily_totals_watermark(spark: SparkSession, landing_dir: str, once: bool = True,
                                  workspace: Workspace | None = None, lateness: str = DAY_LATENESS,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals per normalised type, final once the event-time watermark passes the day.

    A day is written once, when the watermark (latest event time seen minus
    ``lateness``) passes its end; rows for a day already final are dropped.
    """
    data, checkpoint = _paths(spark, landing_dir, "daily_totals", workspace)
    rows = (cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger)
            .filter(F.col("transaction_date").isNotNull())
            .withWatermark("transaction_date", lateness))
    totals = (rows.groupBy(F.window("transaction_date", "1 day").alias("w"),
                           normalised_label("type").alias("type"))
              .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount"))
              .select(utc_day(F.col("w.start")).alias("day"), "type", "tx_count",
                      "total_amount"))
    run_to_table(totals, data, checkpoint, once=once)
    return read_sink(totals, data)


def _merge_totals(current: DataFrame | None, changed: DataFrame, epoch: int) -> DataFrame:
    changed = changed.withColumn("_epoch_order", F.lit(1))
    if current is None:
        return changed.drop("_epoch_order")
    return merge.apply_batches(current, changed, ["account_id"], "_epoch_order")


def stream_account_totals(spark: SparkSession, landing_dir: str, once: bool = True,
                          workspace: Workspace | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-account count and total, updated as transactions arrive.

    The running totals are streaming state; each micro-batch's changed
    accounts are merged into a versioned table.
    """
    ws = workspace or Workspace.for_source(spark, landing_dir)
    store = VersionedTable(spark, f"{ws.stream('account_totals')}/table")
    totals = (cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger)
              .groupBy("account_id")
              .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")))
    run_to_versions(totals, store, f"{ws.stream('account_totals')}/checkpoint", _merge_totals,
                    output_mode="update", once=once)
    return store.read()


def stream_account_balance_alerts(spark: SparkSession, landing_dir: str, once: bool = True,
                                  workspace: Workspace | None = None,
                                  max_files_per_trigger: int | None = None,
                                  starts: DataFrame | None = None) -> DataFrame:
    """Every moment at which an account's running balance falls below zero, in a stored table.

    Beside the alerts, a table holds each account's net movement and running total per moment;
    its first version holds the starting balances (``starts``, or the extract in the same
    folder), dated just before any movement.  A micro-batch's moments replace their earlier
    sums.  Only for accounts that it touches are totals carried forward and alerts found anew,
    so late transactions add, change or withdraw alerts.
    """
    ws = workspace or Workspace.for_source(spark, landing_dir)
    root = ws.stream("overdraft_alerts")
    store, alerts = VersionedTable(spark, f"{root}/moments"), VersionedTable(spark, f"{root}/alerts")
    moment = ["account_id", "transaction_date"]
    if store.latest() is None:
        starts = starting_balances(spark, landing_dir) if starts is None else starts
        before = F.lit(OPENED_AT - timedelta(microseconds=1)).cast("timestamp")
        store.commit(starts.select("account_id", before.alias("transaction_date"), F.col("start").alias("net"),
                                   F.col("start").alias("total")), expected=-1)
    if alerts.latest() is None:
        alerts.commit(spark.createDataFrame([], "account_id string, transaction_date timestamp, balance_before double, "
                                                "balance double"), expected=-1)
    nets = (movements(cleaned_transaction_stream(spark, landing_dir, max_files_per_trigger))
            .groupBy(*moment).agg(F.sum(F.col("money_in") - F.col("money_out")).alias("net")))

    def carry_forward(current: DataFrame, changed: DataFrame, epoch: int) -> DataFrame:
        # Stored first, since the stream's state is to be worked on once.
        changed = changed.select(*moment, "net").checkpoint()
        touched = changed.select("account_id").distinct()
        both = (current.join(touched, "account_id", "left_semi").select(*moment, "net", F.lit(0).alias("turn"))
                .unionByName(changed.withColumn("turn", F.lit(1))))
        totals = running_sum(both.groupBy(*moment).agg(F.max_by("net", "turn").alias("net")),
                             ["account_id"], [F.col("transaction_date")], "net", "total")
        falls = totals.select(*moment, F.round(F.col("total") - F.col("net"), 2).alias("balance_before"),
                              F.round("total", 2).alias("balance"))
        falls = falls.filter((F.col("transaction_date") >= F.lit(OPENED_AT))
                             & (F.col("balance") < 0) & (F.col("balance_before") >= 0))
        # If the run stops before the moments are stored too, this micro-batch comes again.
        alerts.commit(alerts.read().join(touched, "account_id", "left_anti").unionByName(falls), info={"epoch": epoch})
        return current.join(touched, "account_id", "left_anti").unionByName(totals)

    shared_dir(spark)
    run_to_versions(nets, store, f"{root}/checkpoint", carry_forward, output_mode="update", once=once)
    return alerts.read()


def stream_balance_upsert(spark: SparkSession, landing_dir: str, once: bool = True,
                          workspace: Workspace | None = None,
                          max_files_per_trigger: int | None = None,
                          target: DataFrame | None = None) -> DataFrame:
    """Merge arriving staging rows into the stored balance table, in any arrival order.

    The final table equals applying every staging batch in stamp order, as the daily job does,
    however the rows arrive.  The stream keeps each customer's staged rows as state, so a
    micro-batch reads its own rows and the state of their customers, and replaces those
    customers' rows in the table.

    When a batch turns out to fail (several of its rows for a customer whom the table holds)
    after it or later ones were applied, the table is put together again, once, from its first
    version and the records of all micro-batches, which are kept for that.  Rows of the failing
    batch and later ones are not applied.

    The first version is the target extract in the same folder (or ``target``).
    """
    ws = workspace or Workspace.for_source(spark, landing_dir)
    root = ws.stream("customer_balances")
    store = VersionedTable(spark, f"{root}/table")
    if store.latest() is None:
        first_load = target if target is not None else \
            spark.read.schema(BALANCE_TABLE_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/balance_target.parquet")
        store.commit(first_load.select(*BALANCE_COLUMNS), info={"created_from": "base"}, expected=-1)
    staging_schema = StructType([*BALANCE_TABLE_SCHEMA, StructField(STAGED_AT, TimestampType(), True)])
    rows = file_stream(spark, landing_dir, "balance_staging", staging_schema,
                       max_files_per_trigger=max_files_per_trigger)

    def merge_batch(current: DataFrame, changes: DataFrame, epoch: int):
        # Written first, since the state is to be worked on once.
        folder = f"{root}/records/{epoch:09d}-{uuid.uuid4().hex[:8]}"
        changes.write.mode("errorifexists").parquet(folder)
        changes = spark.read.schema(RECORDS).parquet(folder)
        info = store.latest().info
        logged, known = [*info.get("records", []), folder], info.get("failing_batch")
        found = changes.filter("fails").agg(F.min("batch")).first()[0]
        failing = min((b for b in (known, found) if b is not None), default=None)
        info = {"records": logged} | ({} if failing is None else {"failing_batch": failing})
        if failing == known:
            return apply_records(current, changes, failing), info
        # A customer's records are complete in the last micro-batch that has any.
        every = spark.read.schema(RECORDS).parquet(*logged).withColumn("folder", F.input_file_name())
        every = every.withColumn("epoch", F.regexp_extract("folder", r"/records/(\d+)-", 1).cast("long"))
        last = every.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("epoch").alias("epoch"))
        records = every.join(last, ["customer_id", "epoch"], "left_semi").unionByName(every.filter("customer_id IS NULL"))
        return apply_records(store.read(0), records, failing), info

    run_to_versions(customer_records(rows, store.read(0)), store, f"{root}/checkpoint", merge_batch, once=once,
                    state_store=ROCKSDB)
    return store.read()
