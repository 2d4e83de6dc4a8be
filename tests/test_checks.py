"""Data-quality jobs match their SQL statements, on regular and odd tables."""

import pytest

from ledgerline.plans import checks
from tests.oracle import assert_same

CHECKS = [
    (checks.check_curated_accounts, checks.CHECK_CURATED_ACCOUNTS_SQL),
    (checks.preview_accounts, checks.PREVIEW_ACCOUNTS_SQL),
    (checks.null_profile, checks.NULL_PROFILE_SQL),
    (checks.table_profile, checks.TABLE_PROFILE_SQL),
    (checks.rows_missing_key, checks.ROWS_MISSING_KEY_SQL),
    (checks.repeated_transactions, checks.REPEATED_TRANSACTIONS_SQL),
    (checks.duplicate_keys_report, checks.DUPLICATE_KEYS_REPORT_SQL),
    (checks.orphan_references, checks.ORPHAN_REFERENCES_SQL),
    (checks.malformed_dates, checks.MALFORMED_DATES_SQL),
    (checks.quarantine_rejects, checks.QUARANTINE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
