"""Following money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalised_label
from ledgerline.plans.curate import cleaned
from ledgerline.sources.workspace import shared_dir

LARGE_DEPOSIT = 5000.0
ACCOUNT_ID = "AC[0-9]{12}"


def spread_marks(marks: DataFrame, transfers: DataFrame) -> DataFrame:
    """(account_id, marked_at, transfers) of all accounts that a mark reaches through ``transfers``.

    ``marks`` has the first marked accounts with their time; ``transfers`` has sender, receiver and
    transaction_date.  A transfer carries a mark that its sender has by then.  Each round takes
    one more transfer: only accounts whose earliest mark moved in the last round pass it on, so
    the first round that reaches an account also tells the fewest transfers.
    """
    shared_dir(marks.sparkSession)
    transfers = transfers.checkpoint()
    known = moved = marks.select("account_id", "marked_at", F.lit(0).cast("long").alias("transfers")).checkpoint()
    turn = 0
    while not moved.isEmpty():
        turn += 1
        reached = (transfers.join(moved.select(F.col("account_id").alias("sender"), "marked_at"), "sender")
                   .filter(F.col("transaction_date") >= F.col("marked_at"))
                   .groupBy(F.col("receiver").alias("account_id")).agg(F.min("transaction_date").alias("reached_at")))
        both = known.join(reached, "account_id", "full")
        sooner = F.col("marked_at").isNull() | (F.col("reached_at") < F.col("marked_at"))
        known = both.select(
            "account_id", F.least("marked_at", "reached_at").alias("marked_at"),
            F.coalesce("transfers", F.lit(turn)).alias("transfers"),
            F.coalesce(F.col("reached_at").isNotNull() & sooner, F.lit(False)).alias("moved")).checkpoint()
        moved, known = known.filter("moved"), known.drop("moved")
    return known


def trace_large_deposits(spark: SparkSession, source_dir: str, least: float = LARGE_DEPOSIT) -> DataFrame:
    """Accounts that money of large deposits may have reached, over any number of transfers.

    Per account: since when, over how few transfers, and how much it received in transfers from
    accounts marked by then.
    """
    rows = cleaned(spark, source_dir, "transactions").filter(F.col("transaction_date").isNotNull())
    kind = normalised_label("type")
    deposits = (rows.filter((kind == "deposit") & (F.col("amount") >= least))
                .groupBy("account_id").agg(F.min("transaction_date").alias("marked_at")))
    transfers = (rows.filter((kind == "transfer") & (F.col("amount") > 0))
                 .select(F.col("account_id").alias("sender"), "transaction_date", "amount",
                         F.regexp_extract("description", ACCOUNT_ID, 0).alias("receiver"))
                 .filter("receiver != ''"))
    marked = spread_marks(deposits, transfers.select("sender", "receiver", "transaction_date"))
    received = (transfers.join(marked.select(F.col("account_id").alias("sender"), "marked_at"), "sender")
                .filter(F.col("transaction_date") >= F.col("marked_at"))
                .groupBy(F.col("receiver").alias("account_id")).agg(F.sum("amount").alias("received")))
    return (marked.join(received, "account_id", "left")
            .select("account_id", "marked_at", "transfers", F.coalesce("received", F.lit(0.0)).alias("received")))
