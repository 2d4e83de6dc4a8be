"""Readers, strict parsing and the cleaning rules on hand-written edge cases."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.functions.dates import format_shape, strict_date, strict_timestamp
from ledgerline.layouts import DETAILED, TableSpec
from ledgerline.operators.cleaning import clean, dedupe, drop_missing
from ledgerline.sources.csv import HeaderMismatch, read_csv
from tests.oracle import rows_of

# Made-up CSV lines for the test, some deliberately malformed.
SCHEMA = StructType([StructField("k", StringType()), StructField("x", DoubleType()),
                     StructField("y", StringType())])
LINES = ["k,x,y", "1,2.5", "2,3.5,a,extra", ",1,a", '"",1,a', '" ",1,a', 'NULL,1,"a,b"',
         "3,oops,a", "4,NaN,a", "5,Inf,a"]


@pytest.fixture()
def edge_csv(scratch):
    path = f"{scratch}/edge.csv"
    with open(path, "w") as f:
        f.write("\n".join(LINES) + "\n")
    return path


def test_csv_binds_by_position_and_nulls_bad_cells(spark, edge_csv):
    rows = rows_of(read_csv(spark, edge_csv, SCHEMA))
    norm = sorted(rows, key=str)
    assert norm == sorted([("1", 2.5, None), ("2", 3.5, "a"), (None, 1.0, "a"), (None, 1.0, "a"),
                           (" ", 1.0, "a"), ("NULL", 1.0, "a,b"), ("3", None, "a"),
                           ("4", ("nan",), "a"), ("5", math.inf, "a")], key=str)


def test_drop_missing_removes_null_and_nan(spark, edge_csv):
    kept = rows_of(drop_missing(read_csv(spark, edge_csv, SCHEMA), ["k", "x"]))
    assert sorted(r[0] for r in kept) == [" ", "1", "2", "5", "NULL"]


def test_header_check_refuses_other_names(spark, edge_csv):
    other = StructType([StructField("x", DoubleType()), StructField("k", StringType()),
                        StructField("y", StringType())])
    with pytest.raises(HeaderMismatch):
        read_csv(spark, edge_csv, other, check_header=True)
    assert read_csv(spark, edge_csv, SCHEMA, check_header=True).count() == 9


def test_format_shape():
    assert format_shape("yyyy-MM-dd") == r"^[0-9]{4}\-[0-9]{2}\-[0-9]{2}\z"


@pytest.mark.parametrize("text,want", [
    ("2024-01-05", datetime.date(2024, 1, 5)), ("n/a", None), ("2024-02-30", None),
    ("2024-1-5", None), ("2024-01-05 10:00:00", None), ("", None), (" 2024-01-05", None),
    ("05/01/2019", None), ("2024-01-05\n", None), ("2024-02-29", datetime.date(2024, 2, 29))])
def test_strict_date(spark, text, want):
    got = spark.range(1).select(strict_date(F.lit(text)).alias("d")).first()["d"]
    assert got == want


@pytest.mark.parametrize("text,want", [
    ("2024-01-05 10:11:12", datetime.datetime(2024, 1, 5, 10, 11, 12)), ("2024-01-05", None),
    ("2024-01-05 10:11:12.5", None), ("2024-01-05T10:11:12", None), ("2024-01-05 25:00:00", None),
    ("n/a", None), ("", None)])
def test_strict_timestamp_is_utc(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(
            F.date_format(strict_timestamp(F.lit(text)), "yyyy-MM-dd HH:mm:ss").alias("t")).first()
        value = spark.range(1).select(F.unix_seconds(strict_timestamp(F.lit(text)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = None if want is None else int(
        want.replace(tzinfo=datetime.timezone.utc).timestamp())
    assert value == expected
    del got


def test_clean_is_idempotent(spark, odd_dir):
    spec = DETAILED["accounts"]
    once = clean(spark.read.parquet(f"{odd_dir}/bank_accounts.parquet"), spec)
    as_text = once.withColumn("opened_date", F.date_format("opened_date", "yyyy-MM-dd"))
    twice = clean(as_text, spec)
    assert sorted(rows_of(once), key=str) == sorted(rows_of(twice), key=str)


def test_optional_rules(spark):
    spec = TableSpec("t", "detailed", "t", SCHEMA, required=("k",), unique_key=("k",),
                     not_null_after_parse=("y",), checks=("x > 0",))
    df = spark.createDataFrame([("a", 1.0, "u"), ("a", 2.0, "v"), ("b", -1.0, "w"),
                                ("c", 3.0, None), (None, 1.0, "z")], SCHEMA)
    rows = rows_of(clean(df, spec))
    assert sorted(r[0] for r in rows) == ["a"]


def test_ordered_dedupe_keeps_first_in_order(spark):
    df = spark.createDataFrame([("a", 3.0, "x"), ("a", 1.0, "y"), ("b", 2.0, None)], SCHEMA)
    rows = rows_of(dedupe(df, ["k"], order_by=["x"]))
    assert sorted(rows, key=str) == sorted([("a", 1.0, "y"), ("b", 2.0, None)], key=str)


def test_fail_mode_rejects_bad_dates(spark):
    ok = spark.range(1).select(strict_date(F.lit("2024-01-05"), on_error="fail")).first()[0]
    assert ok == datetime.date(2024, 1, 5)
    assert spark.range(1).select(
        strict_date(F.lit(None).cast("string"), on_error="fail")).first()[0] is None
    with pytest.raises(Exception):
        spark.range(1).select(strict_date(F.lit("2024-02-30"), on_error="fail")).collect()


def test_exact_decimal_totals(spark):
    from ledgerline.operators.balances import customer_totals
    # Made-up balances for the test, whose double sum is not exact.
    df = spark.createDataFrame([("C1", 0.1), ("C1", 0.2), ("C2", 1.0)],
                               "customer_id string, balance double")
    got = dict(rows_of(customer_totals(df, sum_type="decimal(38,2)")))
    assert str(got["C1"]) == "0.30"


def test_curation_from_csv_equals_curation_from_parquet(spark, odd_dir, scratch):
    from ledgerline.plans.curate import cleaned, curate_tables
    from ledgerline.sources.csv import write_csv
    from ledgerline.sources.tables import read_table
    from ledgerline.sources.workspace import Workspace
    raw = f"{scratch}/raw"
    for table in ("bank_accounts", "bank_transactions"):
        write_csv(spark.read.parquet(f"{odd_dir}/{table}.parquet"), f"{raw}/{table}.csv")
    ws = Workspace(f"{scratch}/out")
    report = rows_of(curate_tables(spark, raw, "detailed", ("accounts", "transactions"), ws,
                                   fmt="csv", preview=0))
    for entity in ("accounts", "transactions"):
        got = rows_of(read_table(spark, ws.curated("detailed", entity)))
        want = rows_of(cleaned(spark, odd_dir, entity))
        # CSV has no way to tell an empty text from a null: both read back as null.
        want = [tuple(None if v == "" else v for v in r) for r in want]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[0] for r in report} == {"bank_accounts", "bank_transactions"}
