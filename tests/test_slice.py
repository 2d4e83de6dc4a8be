"""Cleaning and gold tables match their SQL statements."""

import pytest

from ledgerline.plans import curate, gold
from tests.oracle import assert_same

CLEANING = [
    (curate.clean_accounts, curate.CLEAN_ACCOUNTS_SQL),
    (curate.clean_customers, curate.CLEAN_CUSTOMERS_SQL),
    (curate.clean_loan_payments, curate.CLEAN_LOAN_PAYMENTS_SQL),
    (curate.clean_loans, curate.CLEAN_LOANS_SQL),
    (curate.clean_transactions, curate.CLEAN_TRANSACTIONS_SQL),
    (curate.clean_basic_accounts, curate.CLEAN_BASIC_ACCOUNTS_SQL),
    (curate.clean_basic_customers, curate.CLEAN_BASIC_CUSTOMERS_SQL),
    (curate.clean_basic_loan_payments, curate.CLEAN_BASIC_LOAN_PAYMENTS_SQL),
    (curate.clean_basic_loans, curate.CLEAN_BASIC_LOANS_SQL),
    (curate.clean_basic_transactions, curate.CLEAN_BASIC_TRANSACTIONS_SQL),
    (curate.curate_detailed, curate.CURATE_DETAILED_SQL),
    (curate.curate_basic, curate.CURATE_BASIC_SQL),
    (gold.account_balances, gold.ACCOUNT_BALANCES_SQL),
    (gold.customer_totals, gold.CUSTOMER_TOTALS_SQL),
    (gold.customer_totals_after_join, gold.CUSTOMER_TOTALS_AFTER_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CLEANING, ids=[j.__name__ for j, _ in CLEANING])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CLEANING[:5], ids=[j.__name__ for j, _ in CLEANING[:5]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
