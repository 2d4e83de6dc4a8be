"""Balance tables on rows worked by hand, and the staged daily run end to end."""

import datetime

import pytest
from ledgerline.operators import balances
from ledgerline.plans import gold
from tests.oracle import duck, rows_of

AS_OF = datetime.datetime(2026, 1, 16, tzinfo=datetime.timezone.utc)
# Made-up customers and accounts for the test (worked by hand).
CUSTOMERS = [("C1", "Ann"), ("C2", "Bo"), ("C2", "Bo"), ("C3", "Cy"), ("C4", "Di")]
ACCOUNTS = [("A1", "C1", 10.0), ("A2", "C1", 5.0), ("A3", "C2", 7.0), ("A4", "C3", 2.0),
            ("A4", "C3", 2.0), ("A5", "C9", 1.0)]


@pytest.fixture()
def hand(spark):
    customers = spark.createDataFrame(
        [(c, n, None, None, None, None, None) for c, n in CUSTOMERS],
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "address string, dob date")
    accounts = spark.createDataFrame(
        [(a, c, b, "savings", None) for a, c, b in ACCOUNTS],
        "account_id string, customer_id string, balance double, account_type string, "
        "opened_date date")
    return customers, accounts


def _per_customer(rows, total_at):
    out = {}
    for r in rows:
        n, _ = out.get(r[0], (0, None))
        out[r[0]] = (n + 1, r[total_at])
    return out


def test_totals_before_the_join(spark, hand):
    customers, accounts = hand
    got = _per_customer(rows_of(balances.account_balances(accounts, customers)), 11)
    assert got == {"C1": (2, 15.0), "C2": (2, 7.0), "C3": (2, 4.0)}


def test_totals_over_the_join(spark, hand):
    customers, accounts = hand
    got = _per_customer(rows_of(balances.balance_snapshot(customers, accounts, AS_OF)), 11)
    assert got == {"C1": (2, 15.0), "C2": (1, 14.0), "C3": (1, 4.0)}
    after = {r[0]: r[1] for r in rows_of(balances.totals_after_join(accounts, customers))}
    assert after == {"C1": 15.0, "C2": 14.0, "C3": 4.0}


def test_totals_after_removing_identical_rows(spark, hand):
    customers, accounts = hand
    snap = balances.balance_snapshot(customers, accounts, AS_OF, dedupe_first=True)
    got = _per_customer(rows_of(snap), 11)
    assert got == {"C1": (2, 15.0), "C2": (1, 7.0), "C3": (1, 2.0)}
    stamps = {r[12] for r in rows_of(snap)}
    assert stamps == {datetime.datetime(2026, 1, 16)}


@pytest.mark.parametrize("dedupe_first", [False, True])
def test_snapshot_rows_come_from_the_join(spark, sf_small, dedupe_first):
    from ledgerline.plans.curate import CLEAN_ACCOUNTS_SQL, CLEAN_CUSTOMERS_SQL
    got = rows_of(gold.balance_snapshot(spark, sf_small, dedupe_first=dedupe_first))
    distinct = "DISTINCT" if dedupe_first else ""
    con = duck(sf_small)
    joined = con.execute(f"""
        WITH c AS (SELECT {distinct} * FROM ({CLEAN_CUSTOMERS_SQL})),
             a AS (SELECT {distinct} * FROM ({CLEAN_ACCOUNTS_SQL}))
        SELECT c.customer_id, first_name, last_name, email, phone, address, dob, account_id,
               balance, account_type, opened_date,
               sum(balance) OVER (PARTITION BY c.customer_id) AS total
        FROM c JOIN a ON c.customer_id = a.customer_id""").fetchall()
    pairs = {(r[0], r[7]) for r in joined}
    assert len(got) == len(pairs) == len({(r[0], r[7]) for r in got})
    options = {}
    for r in joined:
        options.setdefault((r[0], r[7]), set()).add(tuple(r[:11]))
    totals = {r[0]: r[11] for r in joined}
    for r in got:
        assert tuple(r[:11]) in options[(r[0], r[7])]
        assert r[11] == pytest.approx(totals[r[0]], rel=1e-9)
        assert r[12] == datetime.datetime(2026, 1, 16)
