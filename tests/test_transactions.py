"""Transaction reports match their SQL statements; the key dedupe is checked directly."""

import pytest

from ledgerline.plans import transactions as tx
from tests.oracle import assert_same, duck, rows_of

REPORTS = [
    (tx.account_activity_summary, tx.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (tx.daily_transaction_totals, tx.DAILY_TRANSACTION_TOTALS_SQL),
    (tx.monthly_account_activity, tx.MONTHLY_ACCOUNT_ACTIVITY_SQL),
    (tx.running_account_balance, tx.RUNNING_ACCOUNT_BALANCE_SQL),
    (tx.top_transactions_per_account, tx.TOP_TRANSACTIONS_PER_ACCOUNT_SQL),
    (tx.dormant_accounts, tx.DORMANT_ACCOUNTS_SQL),
    (tx.large_transactions, tx.LARGE_TRANSACTIONS_SQL),
    (tx.transaction_type_mix, tx.TRANSACTION_TYPE_MIX_SQL),
    (tx.hourly_transaction_profile, tx.HOURLY_TRANSACTION_PROFILE_SQL),
    (tx.customer_monthly_spend, tx.CUSTOMER_MONTHLY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder, rel=1e-7)


def test_dedupe_by_key_keeps_one_source_row_per_id(spark, odd_dir):
    from ledgerline.plans.curate import CLEAN_TRANSACTIONS_SQL
    got = rows_of(tx.dedupe_by_key(spark, odd_dir))
    source = duck(odd_dir).execute(CLEAN_TRANSACTIONS_SQL).fetchall()
    ids = {r[0] for r in source}
    assert len(got) == len(ids) == len({r[0] for r in got})
    source_rows = {tuple(r) for r in source}
    assert all(r in source_rows for r in got)


def test_active_accounts_within_five_percent(spark, sf_small):
    got = dict(rows_of(tx.approx_active_accounts(spark, sf_small)))
    exact = dict(duck(sf_small).execute(f"""
        SELECT CAST(date_trunc('month', transaction_date) AS DATE), count(DISTINCT account_id)
        FROM ({tx.CLEAN_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_accounts_include_the_clearing_account(spark, sf_small):
    got = {r[0]: r[1] for r in rows_of(tx.approx_heavy_accounts(spark, sf_small))}
    con = duck(sf_small)
    counts = dict(con.execute(f"SELECT account_id, count(*) FROM ({tx.CLEAN_TRANSACTIONS_SQL}) "
                              "GROUP BY 1").fetchall())
    n = sum(counts.values())
    assert all(a in got for a, c in counts.items() if c >= 0.01 * n)
    assert all(counts[a] >= 0.009 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)
    assert "AC000000000001" in got


def test_audit_sample_is_reproducible_and_within_bounds(spark, sf_small):
    import math
    first = rows_of(tx.sampled_transaction_audit(spark, sf_small))
    again = rows_of(tx.sampled_transaction_audit(spark, sf_small))
    assert sorted(first, key=str) == sorted(again, key=str)
    con = duck(sf_small)
    strata = dict(con.execute(f"SELECT lower(trim(type, ' \t\n\r\f\v')), count(*) "
                              f"FROM ({tx.CLEAN_TRANSACTIONS_SQL}) GROUP BY 1").fetchall())
    kept = {}
    for r in first:
        kept[r[6]] = kept.get(r[6], 0) + 1
    for s, n in strata.items():
        assert abs(kept.get(s, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_top_k_keeps_ties(spark, odd_dir):
    from ledgerline.operators.ranking import top_k_with_ties
    rows = tx.transactions(spark, odd_dir).select("account_id", "transaction_id",
                                                  "transaction_date", "amount")
    got = rows_of(top_k_with_ties(rows, ["account_id"], "amount", 3))
    want = duck(odd_dir).execute(tx.TOP_TRANSACTIONS_PER_ACCOUNT_SQL).fetchall()
    assert sorted(got, key=str) == sorted([tuple(r) for r in want], key=str)


@pytest.mark.parametrize("job,sql", [
    (tx.daily_transaction_totals, tx.DAILY_TRANSACTION_TOTALS_SQL),
    (tx.hourly_transaction_profile, tx.HOURLY_TRANSACTION_PROFILE_SQL),
    (tx.monthly_account_activity, tx.MONTHLY_ACCOUNT_ACTIVITY_SQL),
    (tx.running_account_balance, tx.RUNNING_ACCOUNT_BALANCE_SQL),
])
def test_calendar_reports_ignore_session_time_zone(spark, sf_small, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, sf_small), sql, sf_small, rel=1e-7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
