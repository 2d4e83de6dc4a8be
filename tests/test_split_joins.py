"""Large tables stay spread: hot keys are split, and neither broadcasts nor tasks hold a whole table."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import balances
from ledgerline.plans import models, statements

# Joins by shuffle, with thresholds low enough to split the hot keys of small tables.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["account_balances", "balance_snapshot"])
def test_customer_with_a_third_of_all_accounts(spark, splitting, table):
    # Made-up customers and accounts for the test.
    owner = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    accounts = spark.range(0, 30000, 1, 8).select(
        F.col("id").cast("string").alias("account_id"), owner.alias("customer_id"), F.lit(1.0).alias("balance"),
        F.lit("savings").alias("account_type"), F.current_date().alias("opened_date"))
    customers = spark.range(0, 1000, 1, 8).select(
        F.col("id").cast("string").alias("customer_id"),
        *[F.lit("x").alias(c) for c in balances.CUSTOMER_COLUMNS])
    joined = (balances.account_balances(accounts, customers) if table == "account_balances"
              else balances.balance_snapshot(customers, accounts))
    assert "skew=true" in final_plan(joined)
    assert joined.count() == 30000


def test_clearing_account(spark, splitting, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/bank_transactions.parquet")
    rows.repartition(8).write.parquet(f"{scratch}/bank_transactions.parquet")
    assert "skew=true" in final_plan(models.transaction_anomaly_scores(spark, scratch))


def test_months_of_balances_need_one_sort_and_no_table(spark, sf_small):
    df = statements.average_daily_balances(spark, sf_small)
    last = re.split(r"ShuffleQueryStage|Exchange ", final_plan(df).split("Initial Plan")[0])[0]
    assert "Window" in last and last.count("Sort ") == 1 and "Aggregate" not in last
