"""Statements, record history, deposit protection and overdraft alerts."""

from collections import defaultdict

import pytest

from ledgerline.plans import customers, history, statements
from ledgerline.plans.curate import cleaned
from ledgerline.streaming import jobs
from tests.oracle import assert_same, rows_of
from tests.test_streaming import staged_run


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_monthly_statements(spark, folder):
    assert_same(statements.monthly_account_statements(spark, folder),
                statements.MONTHLY_ACCOUNT_STATEMENTS_SQL, folder)


def test_balance_changes(spark, folder):
    assert_same(history.customer_balance_changes(spark, folder), history.CUSTOMER_BALANCE_CHANGES_SQL, folder)


def test_record_periods_follow_each_other(spark, folder):
    periods = defaultdict(set)
    for row in history.customer_record_history(spark, folder).collect():
        periods[row["customer_id"]].add((row["valid_from"], row["valid_to"]))
    for found in periods.values():
        ordered = sorted(found, key=lambda p: (p[0] is not None, p[0]))
        assert [p[1] for p in ordered] == [p[0] for p in ordered[1:]] + [None]


def test_single_customer_view(spark, folder):
    people = defaultdict(set)
    for row in customers.customer_entity_resolution(spark, folder).collect():
        people[row["cluster_id"]].add(row["customer_id"])
    person = {c: p for p, ids in people.items() for c in ids}
    held = defaultdict(dict)
    for row in cleaned(spark, folder, "accounts").collect():
        if row["customer_id"] in person and abs(row["balance"]) < float("inf"):
            accounts = held[person[row["customer_id"]]]
            accounts[row["account_id"]] = max(row["balance"], accounts.get(row["account_id"], row["balance"]))
    got = {r["cluster_id"]: r for r in customers.single_customer_view(spark, folder).collect()}
    assert got.keys() == held.keys()
    for cluster, accounts in held.items():
        deposits = sum(max(b, 0.0) for b in accounts.values())
        row = got[cluster]
        assert (row["customer_ids"], row["accounts"]) == (len(people[cluster]), len(accounts))
        assert row["deposits"] == pytest.approx(deposits)
        assert row["protected"] == pytest.approx(min(deposits, 250000))
        assert row["protected"] + row["unprotected"] == pytest.approx(row["deposits"])


def test_overdraft_alerts_after_a_restart(spark, odd_dir, scratch):
    starts = statements.starting_balances(spark, odd_dir)
    got = staged_run(spark, jobs.stream_account_balance_alerts, odd_dir, scratch, "bank_transactions", starts=starts)
    nets = defaultdict(lambda: defaultdict(float))
    for row in statements.movements(cleaned(spark, odd_dir, "transactions")).collect():
        nets[row["account_id"]][row["transaction_date"]] += row["money_in"] - row["money_out"]
    start = dict(rows_of(starts))
    want = []
    for account, moments in nets.items():
        balance = start.get(account, 0.0)
        for moment in sorted(moments):
            before, balance = balance, balance + moments[moment]
            if round(balance, 2) < 0 <= round(before, 2):
                want.append((account, moment, round(before, 2), round(balance, 2)))
    found = sorted(tuple(r) for r in got.collect())
    assert want and [r[:2] for r in found] == [r[:2] for r in sorted(want)]
    assert [x for r in found for x in r[2:]] == pytest.approx([x for r in sorted(want) for x in r[2:]], abs=0.011)
