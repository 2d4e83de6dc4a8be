"""Customer reports against SQL, and entity resolution against a union-find."""

import re

import pytest

from ledgerline.plans import customers
from ledgerline.plans.curate import CLEAN_CUSTOMERS_SQL
from tests.oracle import assert_same, duck, rows_of

REPORTS = [
    (customers.customer_age_bands, customers.CUSTOMER_AGE_BANDS_SQL),
    (customers.shared_contact_customers, customers.SHARED_CONTACT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder, rel=1e-7)


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None and email.strip(" \t\n\r\f\v").lower():
            keys.append("e:" + email.strip(" \t\n\r\f\v").lower())
        digits = re.sub("[^0-9]", "", phone or "")
        if len(digits) >= 10:
            keys.append("p:" + digits[-10:])
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {cid: (min(m), len(m)) for m in members.values() for cid in m}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_entity_resolution_matches_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder).execute(
        f"SELECT customer_id, email, phone FROM ({CLEAN_CUSTOMERS_SQL})").fetchall()
    expected = union_find_clusters(rows)
    got = {r[0]: (r[1], r[2]) for r in rows_of(customers.customer_entity_resolution(spark, folder))}
    assert got == expected
