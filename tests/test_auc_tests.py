"""Comparison of two AUCs against a direct computation over all pairs of rows."""

from __future__ import annotations

import math

import pytest

from furlong.operators import auc_tests
from furlong.operators import scoring as sc
from furlong.plans import jobs


def test_differences_equal_all_pairs(spark, small_dir):
    models = [jobs.model(spark, small_dir, i) for i in (2, 1)]
    rows = jobs.test_rows(spark, small_dir)
    scored = sc.raw_score(sc.raw_score(rows, models[1], "a"), models[0], "b").select("next_top3", "a", "b").toPandas()
    positive = scored.next_top3 == 1
    v, w = [], []
    for name in "ab":
        p, n = scored[name][positive].round(9).to_numpy(), scored[name][~positive].round(9).to_numpy()
        right = (p[:, None] > n) + 0.5 * (p[:, None] == n)
        v.append(right.mean(axis=1))
        w.append(right.mean(axis=0))
    error = math.sqrt((v[1] - v[0]).var(ddof=1) / len(v[0]) + (w[1] - w[0]).var(ddof=1) / len(w[0]))
    found = auc_tests.compare_aucs(rows, models).collect()
    assert len(found) == 1 and found[0][:2] == (1, 2)
    z = (v[1].mean() - v[0].mean()) / error
    assert found[0][2:7] == pytest.approx((v[0].mean(), v[1].mean(), v[1].mean() - v[0].mean(), error, z), abs=1e-9)
    assert 0 <= found[0].p_value <= 1 and found[0].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_differences_of_few_rows(spark, small_dir):
    models = [jobs.model(spark, small_dir, i) for i in (1, 2)]
    rows = jobs.test_rows(spark, small_dir)
    one = auc_tests.compare_aucs(rows.filter("next_top3 = 1").limit(1).union(rows.filter("next_top3 = 0").limit(5)), models).first()
    assert one.auc_a is not None and one.std_error is None and one.z is None and one.p_value is None
    none = auc_tests.compare_aucs(rows.limit(0), models).first()
    assert none.auc_a is None and none.difference is None and none.p_value is None
    same = [models[0], sc.TreeModel(models[0].nodes, models[0].feature_names, models[0].cat_cols, model_id=5)]
    equal = auc_tests.compare_aucs(rows, same).first()
    assert (equal.difference, equal.std_error, equal.z, equal.p_value) == (0.0, 0.0, None, None)
