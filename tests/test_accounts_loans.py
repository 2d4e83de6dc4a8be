"""Account and loan reports match their SQL statements; sketches stay within bounds."""

import math

import pytest

from ledgerline.plans import accounts as acc
from ledgerline.plans import loans
from tests.oracle import assert_same, duck, rows_of

REPORTS = [
    (acc.account_type_summary, acc.ACCOUNT_TYPE_SUMMARY_SQL),
    (acc.account_openings_by_month, acc.ACCOUNT_OPENINGS_BY_MONTH_SQL),
    (acc.balance_rank_within_type, acc.BALANCE_RANK_WITHIN_TYPE_SQL),
    (acc.customers_multi_account, acc.CUSTOMERS_MULTI_ACCOUNT_SQL),
    (acc.top_customers_by_balance, acc.TOP_CUSTOMERS_BY_BALANCE_SQL),
    (acc.layout_reconciliation, acc.LAYOUT_RECONCILIATION_SQL),
    (loans.customer_overview, loans.CUSTOMER_OVERVIEW_SQL),
    (loans.loan_repayment_status, loans.LOAN_REPAYMENT_STATUS_SQL),
    (loans.loan_portfolio_by_type, loans.LOAN_PORTFOLIO_BY_TYPE_SQL),
    (loans.payment_status_breakdown, loans.PAYMENT_STATUS_BREAKDOWN_SQL),
    (loans.loan_cohort_repayment, loans.LOAN_COHORT_REPAYMENT_SQL),
    (loans.payment_gaps, loans.PAYMENT_GAPS_SQL),
    (loans.overdue_loans, loans.OVERDUE_LOANS_SQL),
    (loans.debt_to_balance, loans.DEBT_TO_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder, rel=1e-7)


def test_balance_percentiles_within_rank_error(spark, sf_small):
    got = rows_of(acc.approx_balance_percentiles(spark, sf_small))
    con = duck(sf_small)
    for account_type, rows, *ps in got:
        cond = ("account_type_n IS NULL" if account_type is None
                else f"account_type_n = '{account_type}'")
        balances = [r[0] for r in con.execute(f"""
            SELECT balance FROM (SELECT lower(trim(account_type, ' \t\n\r\f\v')) AS account_type_n,
                   balance FROM ({acc.CLEAN_ACCOUNTS_SQL}))
            WHERE {cond} AND NOT isnan(balance) AND NOT isinf(balance)""").fetchall()]
        assert rows == len(balances)
        for q, p in zip((0.5, 0.9, 0.99), ps):
            assert p in balances
            below = sum(b < p for b in balances)
            at_or_below = sum(b <= p for b in balances)
            assert below <= q * rows + 0.01 * rows
            assert at_or_below >= q * rows - 0.01 * rows


def test_amortization_schedule_by_iteration(spark, sf_small):
    got = rows_of(loans.loan_amortization_schedule(spark, sf_small))
    source = duck(sf_small).execute("""
        SELECT DISTINCT * FROM basic_loans WHERE loan_id IS NOT NULL AND loan_amount > 0
          AND loan_term > 0 AND interest_rate >= 0 AND NOT isinf(interest_rate)""").fetchall()
    expected = []
    for loan_id, _, amount, rate, term in source:
        r = rate / 1200
        pay = amount / term if r == 0 else amount * r / (1 - (1 + r) ** -term)
        remaining = amount
        for k in range(1, term + 1):
            interest = remaining * r
            principal = pay - interest
            remaining -= principal
            expected.append((loan_id, k, pay, interest, principal, remaining))
    assert len(got) == len(expected)
    key = lambda r: (r[0], r[1], r[2])
    for g, w in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert g[:2] == w[:2]
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6 * max(1.0, abs(w[2]) * w[1]))
                   for a, b in zip(g[2:], w[2:]))
    by_loan = {}
    for row in got:
        by_loan.setdefault((row[0], row[2]), []).append(row)
    for rows in by_loan.values():
        last = max(rows, key=lambda r: r[1])
        assert abs(last[5]) < 1e-6 * max(1.0, sum(r[4] for r in rows))
