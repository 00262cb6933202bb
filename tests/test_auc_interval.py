"""The AUC's interval against draws made one by one, and its coverage of a known AUC."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furlong.operators import auc_interval as ai
from furlong.plans import jobs


def direct_auc(scores: np.ndarray, positive: np.ndarray, times: np.ndarray) -> float:
    p, n = scores[positive], scores[~positive]
    better = (p[:, None] > n) + 0.5 * (p[:, None] == n)
    return times[positive] @ better @ times[~positive] / (times[positive].sum() * times[~positive].sum())


def made_up(seed: int, groups: int, per_group: int = 8) -> pd.DataFrame:
    """Rows made up for the test: runners of a race share a shift of their scores and their luck."""
    rng = np.random.default_rng(seed)
    race = np.repeat(np.arange(groups), per_group)
    label = (rng.random(len(race)) < np.repeat(rng.uniform(0.1, 0.6, groups), per_group)).astype(int)
    score = rng.normal(size=len(race)) + label + np.repeat(rng.normal(size=groups), per_group)
    return pd.DataFrame({"entry_id": np.arange(len(race)), "race_id": race, "true_label": label, "pred_prob": score.round(1)})


def test_spans_join_to_the_auc_of_each_draw():
    rows = made_up(1, 40).sort_values("pred_prob")
    scores, positive = rows["pred_prob"].to_numpy(), rows["true_label"].to_numpy() == 1
    times = ai.times_drawn(rows["race_id"].to_numpy(), 16, 3)
    for size in (1, 3, 50, 400):  # single rows hold ties with both neighbours
        spans = [ai.span_of(scores[at : at + size], positive[at : at + size], times[at : at + size]) for at in range(0, len(rows), size)]
        total = spans[0]
        for span in spans[1:]:
            total = total + span
        np.testing.assert_allclose(total.pairs / (total.pos * total.neg), [direct_auc(scores, positive, t) for t in times.T])


def test_times_drawn_are_poisson_numbers():
    times = ai.times_drawn(np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 2000), 500, 7)
    shares = [(times == k).mean() for k in range(5)]
    assert shares == pytest.approx([math.exp(-1) / math.factorial(k) for k in range(5)], abs=0.003)
    assert abs(np.corrcoef(times[:50])[np.triu_indices(50, 1)]).max() < 0.25


def test_interval_equals_draws_of_whole_groups(spark):
    rows = made_up(2, 150)
    rows["race_id"] = rows["race_id"].astype("Int64").where(rows["race_id"] > 9)  # rows without a race are drawn alone
    found = ai.auc_interval(spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "entry_id long, race_id long, true_label int, pred_prob double"), "race_id").first()
    scores, positive = rows["pred_prob"].to_numpy(), rows["true_label"].to_numpy() == 1
    group = pd.factorize(rows["race_id"].fillna(-1 - rows["entry_id"]))[0]
    n = group.max() + 1
    rng = np.random.default_rng(5)
    drawn = [direct_auc(scores, positive, np.bincount(rng.integers(0, n, n), minlength=n)[group].astype(float)) for _ in range(3000)]
    low, high = np.quantile(drawn, [0.025, 0.975])
    assert found.n_groups == n and found.auc == pytest.approx(direct_auc(scores, positive, np.ones(len(rows))))
    assert (found.low, found.high) == pytest.approx((low, high), abs=(high - low) / 10)


def test_intervals_hold_the_true_value_at_the_stated_rate():
    everyone = made_up(3, 20_000)
    ranks = everyone["pred_prob"].rank()
    p = everyone["true_label"].sum()
    truth = (ranks[everyone["true_label"] == 1].sum() - p * (p + 1) / 2) / (p * (len(everyone) - p))
    held = 0
    for seed in range(200):
        rows = made_up(1000 + seed, 100).sort_values("pred_prob")
        total = ai.span_of(rows["pred_prob"].to_numpy(), rows["true_label"].to_numpy() == 1, ai.times_drawn(rows["race_id"].to_numpy(), 400, seed))
        low, high = np.quantile(total.pairs / (total.pos * total.neg), [0.025, 0.975])
        held += low <= truth <= high
    assert 0.89 <= held / 200 <= 0.99


def test_holdout_interval_and_odd_rows(spark, small_dir):
    found = jobs.auc_interval(spark, small_dir).first()
    assert found.low < found.auc < found.high and found.auc == pytest.approx(jobs.roc_auc(spark, small_dir).first().auc)
    preds = jobs.holdout_predictions(spark, small_dir)
    races = [r.race_id for r in preds.select("race_id").collect()]
    real = [r for r in races if r not in (None, jobs.FEED_DEFAULT_RACE_ID)]
    assert found.n_groups == len(set(real)) + len(races) - len(real)
    assert jobs.auc_interval(spark, small_dir).first() == found
    assert tuple(ai.auc_interval(preds.limit(0), "race_id").first()) == (None, None, None, 0)
    assert tuple(ai.auc_interval(preds.filter("true_label = 1").limit(1), F.lit(5)).first()) == (None, None, None, 1)
