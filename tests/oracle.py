"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("bank_customers", "bank_accounts", "bank_loans", "loan_payments", "bank_transactions",
          "basic_customers", "basic_accounts", "basic_loans", "basic_loan_payments",
          "basic_transactions", "balance_target", "balance_staging", "account_opening_balances")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, sf_dir: str, rel: float = 1e-9):
    got = sorted(rows_of(df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in duck(sf_dir).execute(sql).fetchall()],
                  key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"
