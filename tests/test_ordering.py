"""Order statistics over many ranges: hot values, NULL groups, plans without a global window."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from furlong.operators import metrics as met
from furlong.operators import ordering as od
from furlong.operators import splits as spl
from furlong.plans import jobs
from tests.conftest import assert_rows_equal


@pytest.mark.parametrize("ranges", [None, 1, 13])
def test_positions_with_hot_value(spark, ranges):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 50, 3000).astype(float)
    keys[:1200] = 7.0  # one value holding 40% of the rows
    rows = [(i, float(k)) for i, k in enumerate(rng.permutation(keys))]
    df = spark.createDataFrame(rows, "id long, k double")
    got = {r.id: r.position for r in od.positions(df, ["k", "id"], ranges=ranges).collect()}
    assert got == {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}


@pytest.mark.parametrize("ranges", [None, 17])
def test_grouped_positions_and_auc_with_null_group(spark, ranges):
    rng = np.random.default_rng(5)
    rows = [(i, None if i % 7 == 0 else int(i % 3), float(rng.integers(0, 60)), int(rng.integers(0, 2))) for i in range(2500)]
    df = spark.createDataFrame(rows, "id long, g int, k double, y int")
    places = {r.id: r.position for r in od.positions(df, ["k", "id"], ["g"], ranges=ranges).collect()}
    aucs = {r.g: r.auc for r in met.auc_table(df, "k", "y", ["g"], ranges=ranges).collect()}
    for group in (None, 0, 1, 2):
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[2], r[0]))
        assert [places[r[0]] for r in members] == list(range(1, len(members) + 1))
        pos, neg = (np.array([r[2] for r in members if r[3] == y]) for y in (1, 0))
        wins = (pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()
        assert aucs[group] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_results_do_not_depend_on_ranges(spark, sf_dir):
    current = jobs.current(spark, sf_dir)
    split = [spl.chronological_split(current, ranges=n).select("entry_id", "position", "split").collect() for n in (None, 23)]
    assert_rows_equal(*split)
    preds = jobs.holdout_predictions(spark, sf_dir)
    for metric in (met.auc_table, met.roc_curve, met.score_box_stats):
        assert_rows_equal(metric(preds, ranges=19).collect(), metric(preds).collect())


def test_no_window_gathers_the_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 as k", "cast(id % 2 as int) as y")
    plan = od.positions(df, ["k", "id"])._jdf.queryExecution().optimizedPlan().toString()
    # The only window without partitions orders one total per range.
    assert plan.count("Window [") == 1 and plan.index("Window [") < plan.index("Aggregate [")


def test_approximate_metrics_stay_close(spark, sf_dir):
    preds = jobs.holdout_predictions(spark, sf_dir)
    exact = met.roc_auc(preds).first()
    approx = met.approx_roc_auc(preds).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.auc - exact.auc) <= 0.005
    values = {}
    for r in preds.select("true_label", "pred_prob").collect():
        values.setdefault(r.true_label, []).append(r.pred_prob)
    for r in met.approx_score_quantiles(preds).collect():
        v = sorted(values[r.true_label])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and any((r.p - 0.001) * n <= k <= (r.p + 0.001) * n + 1 for k in ranks)


def test_jobs_leave_nothing_cached(spark, sf_dir):
    spark.catalog.clearCache()
    for job in (jobs.roc_curve, jobs.label_slice, jobs.model_compare):
        job(spark, sf_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_nth_value_equals_sorting(spark):
    values = [2**62, -(2**40), 5, 5, 5, 5, 6, 7, 10**9, 10**9 + 1, 0] + [5] * 30 + list(range(0, 9_000_000, 300_001))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    for n in (1, 2, 3, 20, 36, 40, len(values) - 2, len(values)):
        assert od.nth_value(df, "v", n) == (ordered[n - 1], sum(v < ordered[n - 1] for v in values))


@pytest.mark.parametrize("ratio", [0.0, 0.1, 0.5, 0.7, 0.99, 1.0])
def test_split_by_date_is_the_chronological_split(spark, ratio):
    # A third of the rows share a date, some have none.
    rows = [(i * 7919 % 1000, None if i % 17 == 0 else dt.date(2020, 1, 1) if i % 3 == 0 else dt.date(2019, 1 + i % 12, 1 + i % 28)) for i in range(300)]
    df = spark.createDataFrame(rows, "entry_id long, prev_date date")
    placed = spl.chronological_split(df, train_ratio=ratio).select("entry_id", "split")
    assert sorted(spl.split_by_date(df, train_ratio=ratio).select("entry_id", "split").collect()) == sorted(placed.collect())
    assert spl.split_by_date(df.limit(0)).count() == 0


def test_current_entries_need_no_large_tasks(spark, sf_dir):
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32kb", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        parts = len(jobs.current(spark, sf_dir).inputFiles())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert parts > 2
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
