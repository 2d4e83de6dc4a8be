"""Comparison of tables by digests, and the balance table's delta."""

import pytest
from pyspark.sql import functions as F
from ledgerline.operators import compare


# Made-up rows for the test: what a wrong merge could leave, and the key that is named.
FAULTS = [
    ("an untouched row", lambda df: df.withColumn("value", F.when(F.col("key") == "7", "?").otherwise(F.col("value"))), ("7", 0)),
    ("a lost copy", lambda df: df.dropDuplicates(["key", "value"]), ("2", -1)),
    ("a row without a key", lambda df: df.filter("key IS NOT NULL"), (None, -2)),
    ("a row of its own", lambda df: df.unionByName(df.limit(0).sparkSession.createDataFrame([("99", "x")], df.schema)), ("99", 1)),
]


def test_equal_tables_have_no_delta(spark):
    rows = spark.createDataFrame([(1, float("nan")), (1, None), (None, 0.0), (None, 0.0)], "key long, value double")
    assert compare.table_delta(rows, rows.orderBy("value"), ["key"]).count() == 0
