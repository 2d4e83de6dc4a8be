"""Daily balances, traced deposits and released tables against plain Python."""

import calendar
import datetime
import hashlib
import hmac
import re
from collections import defaultdict

import pytest

from ledgerline.plans import release, statements, tracing
from ledgerline.plans.curate import cleaned
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import Workspace
from tests.oracle import rows_of


@pytest.fixture(params=["sf_tiny", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_average_daily_balances(spark, folder):
    nets, first, balance = defaultdict(float), {}, {}
    for row in spark.read.parquet(f"{folder}/account_opening_balances.parquet").collect():
        start = row["opening_balance"]
        first[row["account_id"]] = datetime.date(2024, 1, 1)
        balance[row["account_id"]] = start if start is not None and abs(start) < float("inf") else 0.0
    for r in statements.movements(cleaned(spark, folder, "transactions")).collect():
        day = r["transaction_date"].date()
        nets[r["account_id"], day] += r["money_in"] - r["money_out"]
        if r["account_id"] not in balance:
            first[r["account_id"]] = min(day.replace(day=1), first.get(r["account_id"], day))
    want = {}
    for account, day in first.items():
        total = balance.get(account, 0.0)
        while day.year < 2026:
            ends = []
            for _ in range(calendar.monthrange(day.year, day.month)[1]):
                total += nets[account, day]
                ends.append(round(total, 2))
                day += datetime.timedelta(days=1)
            month = (day - datetime.timedelta(days=1)).replace(day=1)
            want[account, month] = (sum(ends) / len(ends), min(ends), sum(e < 0 for e in ends))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in statements.average_daily_balances(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == pytest.approx(want[k][:2], abs=0.011) for k in want)
    assert sum(got[k][2] != want[k][2] for k in want) <= 1          # a balance of a tenth of a cent may round either way


def test_traced_deposits(spark, folder):
    transfers, times, fewest = [], {}, {}
    for r in cleaned(spark, folder, "transactions").filter("transaction_date IS NOT NULL").collect():
        kind = (r["type"] or "").strip().lower()
        to = re.search("AC[0-9]{12}", r["description"] or "")
        if kind == "deposit" and r["amount"] >= 5000:
            times[r["account_id"]] = min(r["transaction_date"], times.get(r["account_id"], r["transaction_date"]))
        elif kind == "transfer" and r["amount"] > 0 and to:
            transfers.append((r["transaction_date"], r["account_id"], to[0], r["amount"]))
    fewest, turn, changed = dict.fromkeys(times, 0), 0, True
    while changed:
        turn, changed, before = turn + 1, False, dict(times)
        for at, sender, receiver, _ in transfers:
            if sender in before and before[sender] <= at and (receiver not in times or at < times[receiver]):
                times[receiver], changed = at, True
                fewest.setdefault(receiver, turn)
    received = defaultdict(float)
    for at, sender, receiver, amount in transfers:
        if sender in times and times[sender] <= at:
            received[receiver] += amount
    got = {r[0]: r[1:] for r in rows_of(tracing.trace_large_deposits(spark, folder))}
    assert {k: v[:2] for k, v in got.items()} == {k: (times[k], fewest[k]) for k in times}
    assert max(fewest.values()) > 1 and all(v[2] == pytest.approx(received[k]) for k, v in got.items())


def test_released_tables_hold_no_ids(spark, folder, scratch):
    ws, key = Workspace(scratch), b"a key made up for the test"

    def ref(text):
        return None if text is None else hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    want = [(ref(r["account_id"]), r["transaction_date"], r["amount"], r["type"],
             r["description"] and re.sub("AC[0-9]{12}", lambda m: ref(m[0]), r["description"]))
            for r in cleaned(spark, folder, "transactions").collect()]
    got = rows_of(release.deidentified_release(spark, folder, ws, key))
    assert sorted(got, key=str) == sorted(want, key=str)
    accounts = read_table(spark, ws.gold("released_accounts")).collect()
    known = {(ref(r["account_id"]), ref(r["customer_id"])) for r in cleaned(spark, folder, "accounts").collect()}
    assert {(r["account_ref"], r["customer_ref"]) for r in accounts} == known
    assert release.release_key(spark, ws) == release.release_key(spark, ws)


def test_quiet_months_keep_the_balance(spark, scratch):
    # Made-up transactions for the test: one account without an opening balance, one without transactions.
    rows = [("T1", "A", "2025-08-11 10:00:00", 10.0, "fee"), ("T2", "A", "2025-11-21 10:00:00", 40.0, "deposit")]
    spark.createDataFrame([(*r, None) for r in rows], "transaction_id string, account_id string, transaction_date string,"
                          " amount double, type string, description string").write.parquet(f"{scratch}/bank_transactions.parquet")
    spark.createDataFrame([("B", -1.0)], "account_id string, opening_balance double").write.parquet(
        f"{scratch}/account_opening_balances.parquet")
    got = sorted(tuple(r) for r in statements.average_daily_balances(spark, scratch).collect())
    day = datetime.date
    assert got[:5] == [("A", day(2025, 8, 1), pytest.approx(-210 / 31), -10.0, 21), ("A", day(2025, 9, 1), -10.0, -10.0, 30),
                       ("A", day(2025, 10, 1), -10.0, -10.0, 31), ("A", day(2025, 11, 1), pytest.approx(100 / 30), -10.0, 20),
                       ("A", day(2025, 12, 1), 30.0, 30.0, 0)]
    assert len(got) == 5 + 24 and sum(r[4] for r in got[5:]) == 731 and {r[2:4] for r in got[5:]} == {(-1.0, -1.0)}
