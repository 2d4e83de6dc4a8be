"""Scores: held-out accuracy of the default model, segments and anomaly scores."""

import math

from ledgerline.plans import models
from tests.oracle import rows_of


def auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_default_model_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = rows_of(models.loan_default_model(spark, folder))
    assert len(rows) == len({r[0] for r in rows})
    assert all(0.0 <= r[2] <= 1.0 for r in rows)
    held = [(r[2], r[1]) for r in rows if r[3]]
    train = [(r[2], r[1]) for r in rows if not r[3]]
    assert len(held) >= 200
    assert auc(held) >= 0.75
    mean_p = sum(p for p, _ in train) / len(train)
    mean_y = sum(y for _, y in train) / len(train)
    assert abs(mean_p - mean_y) <= 0.03


def test_segments_cover_every_customer_once(spark, sf_small):
    rows = rows_of(models.customer_segments(spark, sf_small))
    assert len(rows) == len({r[0] for r in rows})
    assert {r[1] for r in rows} <= set(range(models.SEGMENTS))


def test_anomaly_scores_are_account_z_scores(spark, odd_dir):
    rows = rows_of(models.transaction_anomaly_scores(spark, odd_dir))
    by_account = {}
    for r in rows:
        if r[3] is not None and math.isfinite(r[3]):
            by_account.setdefault(r[1], []).append(r[3])
    for r in rows:
        amounts = by_account.get(r[1], [])
        if r[3] is None or not math.isfinite(r[3]):
            assert r[7] is None
            continue
        n = len(amounts)
        if len(set(amounts)) == 1:
            assert abs(r[7]) < 1
            continue
        mean = sum(amounts) / n
        std = math.sqrt(sum((a - mean) ** 2 for a in amounts) / (n - 1))
        assert math.isclose(r[7], abs(r[3] - mean) / std, rel_tol=1e-6, abs_tol=1e-9)
        assert r[8] == (r[7] >= models.ANOMALY_Z)
