"""Calibration, drift and month-by-month tables against brute force and their totals."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.operators import calibration, drift
from furlong.operators import metrics as met
from furlong.plans import jobs


def closest_rising(points: list[tuple[float, int]]) -> dict[float, float]:
    """At each score, the highest of the lowest mean outcomes of the spans around it."""
    scores = sorted({s for s, _ in points})
    mean = lambda a, b: np.mean([y for s, y in points if a <= s <= b])
    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_calibration_is_the_closest_rising_function(spark):
    rng = np.random.default_rng(2)
    points = [(float(s) / 10, int(rng.random() < s / 20)) for s in rng.integers(0, 20, 150)]
    known = spark.createDataFrame([*points, (0.3, None)], "raw double, next_top3 int")
    expected = closest_rising(points)
    scores = [*expected, -5.0, 9.0, 0.55]
    cards = spark.createDataFrame([(s,) for s in scores], "raw double")
    got = {r.raw: r.top3_prob for r in calibration.calibrate(cards, known).collect()}
    assert all(got[s] == pytest.approx(p, abs=1e-12) for s, p in expected.items())
    assert got[-5.0] == pytest.approx(expected[min(expected)]) and got[9.0] == pytest.approx(expected[max(expected)])
    assert got[0.55] == pytest.approx((expected[0.5] + expected[0.6]) / 2)
    assert {r.top3_prob for r in calibration.calibrate(cards, known.limit(0)).collect()} == {None}


def test_calibration_scores_known_rows_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(number):
        scored.add(1)
        return number / 100

    known = spark.range(100).select(score("id").alias("raw"), (F.col("id") % 2).alias("next_top3"))
    assert calibration.calibrate(spark.createDataFrame([(0.5,)], "raw double"), known).count() == 1
    assert scored.value == 100


def brute_drift(train: list, cards: list, numeric: bool) -> float:
    known = sorted(v for v in train if v is not None)
    edges = [known[math.ceil(i * len(known) / 10) - 1] for i in range(1, 10)] if numeric else []
    group = lambda v: v if v is None or not numeric else sum(e < v for e in edges)
    p, q = Counter(map(group, train)), Counter(map(group, cards))
    shares = [(p[g] / len(train) or 1e-4, q[g] / len(cards) or 1e-4) for g in {*p, *q}]
    return sum((b - a) * math.log(b / a) for a, b in shares)


def test_drift_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    draw = lambda n, shift: [
        (None if rng.random() < 0.1 else float(rng.integers(0, 12) ** 2 + shift), [None, "a", " a", "b"][rng.integers(0, 4 - shift)])
        for _ in range(n)
    ]
    train, cards = draw(400, 0), [*draw(90, 1), (math.nan, "new")]
    schema = "x double, sex string"
    frames = [spark.createDataFrame(rows, schema) for rows in (train, cards)]
    found = {r.feature: r for r in drift.feature_drift(*frames, ["x", "sex"], ["sex"]).collect()}
    plain = [(None if x is not None and math.isnan(x) else x, s) for x, s in cards]
    for i, name in enumerate(["x", "sex"]):
        sides = [r[i] for r in train], [r[i] for r in plain]
        assert found[name].drift == pytest.approx(brute_drift(*sides, name == "x"), abs=1e-9)
        assert found[name].missing_train == pytest.approx(sides[0].count(None) / len(train))
        assert found[name].missing_cards == pytest.approx(sides[1].count(None) / len(cards))
    same = drift.feature_drift(frames[0], frames[0], ["x", "sex"], ["sex"]).collect()
    assert [r.drift for r in same] == [0.0, 0.0]
    for sides in ((frames[0], frames[1].limit(0)), (frames[0].limit(0), frames[1]), (frames[0].limit(0), frames[1].limit(0))):
        assert {tuple(r)[1:] for r in drift.feature_drift(*sides, ["x", "sex"], ["sex"]).collect()} == {(None, None, None)}


def test_months_add_up_to_all_bins(spark, sf_dir):
    preds = jobs.holdout_predictions(spark, sf_dir)
    sums = defaultdict(lambda: [0, 0])
    for r in met.calibration_by_period(preds).collect():
        sums[r.bin][0] += r["count"]
        sums[r.bin][1] += r.positive_count
    assert dict(sums) == {r.bin: [r["count"], r.positive_count] for r in met.calibration_bins(preds).collect()}


def test_monthly_shap_averages_to_the_whole(spark, small_dir):
    months = jobs.shap_by_month(spark, small_dir).collect()
    sums, sizes = defaultdict(float), defaultdict(set)
    for r in months:
        sums[r.feature] += r.n * r.mean_abs_shap
        sizes[r.month].add(r.n)
    assert all(len(n) == 1 for n in sizes.values())
    total = sum(n for group in sizes.values() for n in group)
    whole = {r.feature: r.mean_abs_shap for r in jobs.global_shap(spark, small_dir).collect()}
    assert {f: s / total for f, s in sums.items()} == pytest.approx(whole)


def test_delivered_lines_score_like_cards(spark, small_dir):
    lines = jobs.csv_ingest(spark, small_dir).filter("prev_rank > 1")
    scored = jobs.delivery_predict(spark, small_dir)
    assert scored.columns == [*lines.columns, "pred_prob", "pred_label"]
    assert scored.drop("pred_prob", "pred_label").exceptAll(lines).isEmpty() and scored.count() == lines.count()


def test_higher_scores_never_get_lower_probabilities(spark, small_dir):
    cards = sorted((r.pred_prob, r.top3_prob) for r in jobs.calibrated_cards(spark, small_dir).collect())
    assert cards and all(a[1] <= b[1] + 1e-12 for a, b in zip(cards, cards[1:]))
