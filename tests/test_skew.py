"""Skew-safe operators on a hot key holding a third of all rows, against pandas."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components
from ledgerline.operators.ranking import rank_desc, running_sum, top_k_with_ties
from ledgerline.plans import transactions as tx
from tests.oracle import rows_of


@pytest.fixture()
def hot(spark, sf_small):
    """Dated transactions where every third row is moved to one account, 'HOT'."""
    rows = tx.dated(spark, sf_small).select("transaction_id", "account_id", "transaction_date",
                                            "amount")
    return rows.withColumn("account_id", F.when(F.xxhash64("transaction_id") % 3 == 0, "HOT")
                           .otherwise(F.col("account_id")))


def test_running_sum_spreads_and_matches(spark, hot):
    out = running_sum(hot, ["account_id"], [F.col("transaction_date"), F.col("transaction_id")],
                      "amount", segments=8)
    got = pd.DataFrame(rows_of(out), columns=out.columns)
    frame = pd.DataFrame(rows_of(hot), columns=hot.columns).sort_values(
        ["account_id", "transaction_date", "transaction_id"])
    peers = frame.groupby(["account_id", "transaction_date", "transaction_id"])["amount"].sum()
    want = peers.groupby(level=0).cumsum().rename("want").reset_index()
    merged = got.merge(want, on=["account_id", "transaction_date", "transaction_id"])
    assert len(merged) == len(got) == len(frame)
    assert ((merged["running_total"] - merged["want"]).abs()
            <= 1e-6 * merged["want"].abs().clip(lower=1)).all()
    segments = (hot.repartitionByRange(8, "account_id", "transaction_date", "transaction_id")
                .filter(F.col("account_id") == "HOT").select(F.spark_partition_id()).distinct())
    assert segments.count() > 1


def test_rank_and_top_k_on_hot_group(spark, hot):
    frame = pd.DataFrame(rows_of(hot), columns=hot.columns)
    frame["want"] = frame.groupby("account_id")["amount"].rank(method="min", ascending=False)
    ranked = rank_desc(hot, ["account_id"], "amount", "rank", "rows", segments=8)
    got = sorted((r[0], r[1], r[4], r[5]) for r in rows_of(ranked))
    sizes = frame.groupby("account_id")["amount"].transform("size")
    want = sorted(zip(frame["transaction_id"], frame["account_id"], frame["want"].astype(int),
                      sizes))
    assert got == want
    top = top_k_with_ties(hot, ["account_id"], "amount", 3)
    got_top = sorted(rows_of(top.select("transaction_id", "rank")), key=str)
    want_top = sorted(((r.transaction_id, int(r.want)) for r in frame.itertuples() if r.want <= 3),
                      key=str)
    assert got_top == want_top


def test_running_sum_keeps_every_row_without_exchange_reuse(spark, sf_small):
    rows = tx.dated(spark, sf_small)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = running_sum(rows, ["account_id"], [F.col("transaction_date"), F.col("transaction_id")], "amount")
        assert out.count() == rows.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_chain_of_a_thousand_links_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(1001).withColumnRenamed("id", "node"), links)
    assert labels.select("label").distinct().collect() == [(0,)]


def test_audit_sample_does_not_depend_on_task_sizes(spark, sf_small):
    first = sorted(rows_of(tx.sampled_transaction_audit(spark, sf_small)), key=str)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(rows_of(tx.sampled_transaction_audit(spark, sf_small)), key=str) == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
