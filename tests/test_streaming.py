"""Streaming jobs equal their batch counterparts, across restarts and any file split."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import transactions as tx
from ledgerline.sources.workspace import Workspace
from ledgerline.streaming import jobs
from ledgerline.streaming.customers import records_after
from tests.oracle import rows_of


def split_file(src: str, landing: str, name: str, parts: int, order=None):
    """Write the rows of ``src`` as ``parts`` files ``<name>-NNN.parquet`` (in ``order``)."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order)
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_run(spark, job, odd_dir, scratch, table, parts=4, first=2, **kw):
    """Run a stream on ``first`` files, stop, deliver the rest, run again (a restart)."""
    all_files = split_file(f"{odd_dir}/{table}.parquet", f"{scratch}/all", table, parts)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    ws = Workspace(f"{scratch}/out")
    for path in all_files[:first]:
        shutil.copy(path, landing)
    job(spark, landing, workspace=ws, max_files_per_trigger=1, **kw)
    for path in all_files[first:]:
        shutil.copy(path, landing)
    return job(spark, landing, workspace=ws, max_files_per_trigger=1, **kw)


def same_rows(a, b):
    assert sorted(a, key=str) == sorted(b, key=str)


def test_curate_stream_equals_batch(spark, odd_dir, scratch):
    got = staged_run(spark, jobs.stream_curate_transactions, odd_dir, scratch, "bank_transactions")
    same_rows(rows_of(got), rows_of(tx.transactions(spark, odd_dir)))


def test_alert_stream_equals_batch(spark, odd_dir, scratch):
    got = staged_run(spark, jobs.stream_large_transaction_alerts, odd_dir, scratch,
                     "bank_transactions")
    same_rows(rows_of(got), rows_of(tx.large_transactions(spark, odd_dir)))


def test_dedupe_stream_keeps_one_row_per_id(spark, odd_dir, scratch):
    got = rows_of(staged_run(spark, jobs.stream_dedupe_transactions, odd_dir, scratch,
                             "bank_transactions"))
    source = {tuple(r) for r in rows_of(tx.transactions(spark, odd_dir))}
    ids = {r[0] for r in source}
    assert len(got) == len(ids) == len({r[0] for r in got})
    assert all(tuple(r) in source for r in got)


def test_account_totals_stream_equals_batch(spark, odd_dir, scratch):
    got = staged_run(spark, jobs.stream_account_totals, odd_dir, scratch, "bank_transactions")
    want = tx.account_activity_summary(spark, odd_dir).select("account_id", "tx_count",
                                                               "total_amount")
    got_rows = {r[0]: r[1:] for r in rows_of(got)}
    want_rows = {r[0]: r[1:] for r in rows_of(want)}
    assert got_rows.keys() == want_rows.keys()
    for k, (n, total) in want_rows.items():
        assert got_rows[k][0] == n and got_rows[k][1] == pytest.approx(total, rel=1e-9)


def test_daily_totals_stream_finalises_days(spark, odd_dir, scratch):
    got = rows_of(staged_run(spark, jobs.stream_daily_totals_watermark, odd_dir, scratch,
                             "bank_transactions"))
    batch = {(r[0], r[1]): r[2] for r in rows_of(tx.daily_transaction_totals(spark, odd_dir))}
    assert got
    assert len({(r[0], r[1]) for r in got}) == len(got)
    assert all(r[2] <= batch[(r[0], r[1])] for r in got)


def test_new_customer_twice_in_a_batch_of_two_files(spark, sf_tiny, scratch):
    staged = pq.read_table(f"{sf_tiny}/balance_staging.parquet").slice(0, 1)
    # A made-up customer for the test.
    at = staged.column_names.index("customer_id")
    staged = staged.set_column(at, staged.schema.field(at), [["new-customer"]])
    for part in (1, 2):
        pq.write_table(staged, f"{scratch}/balance_staging-{part}.parquet")
    pq.write_table(pq.read_table(f"{sf_tiny}/balance_target.parquet"), f"{scratch}/balance_target.parquet")
    got = jobs.stream_balance_upsert(spark, scratch, workspace=Workspace(f"{scratch}/ws"), max_files_per_trigger=1)
    assert got.filter("customer_id = 'new-customer'").count() == 2


def test_records_of_a_customer_follow_from_their_own_rows():
    a, b, c = ("x", 1, 10), ("x", 2, 20), ("x", 3, 20)
    assert list(records_after(0, [b, a])) == [(*a, 1, False), (*b, 1, False)]
    assert list(records_after(2, [a])) == [(*a, 2, False)]                  # both stored rows are updated
    assert list(records_after(0, [b, c])) == [(*b, 1, False), (*c, 1, False)]    # a new customer's rows all stay
    assert list(records_after(0, [a, b, c])) == [(*a, 1, False), (*b, 0, True)]
