"""Monitoring jobs on small hand-built rows: ties, one-runner races, NULL keys and dates."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from furlong.operators import metrics as met
from furlong.operators import scoring as sc

D = dt.date


def test_pick_hit_rates_matches_brute_force(spark):
    rows = [
        # race 1: a score tie at 0.8 is broken by the lower entry id
        (1, 1, 0.9, 1),
        (3, 1, 0.8, 1),
        (2, 1, 0.8, 0),
        (4, 1, 0.1, 1),
        # race 2: one runner only
        (5, 2, 0.5, 0),
        # race 3: a missing outcome
        (6, 3, 0.7, None),
        (7, 3, 0.6, 1),
        (8, 3, 0.2, 0),
        # rows without a race are not picked and not in the base rate
        (9, None, 0.99, 1),
        (10, None, 0.98, 1),
    ]
    df = spark.createDataFrame(rows, "entry_id long, race_id long, pred_prob double, true_label int")
    got = {r["pick"]: r for r in met.pick_hit_rates(df).collect()}

    by_race = defaultdict(list)
    for e, race, p, y in rows:
        if race is not None:
            by_race[race].append((-p, e, y))
    expected = defaultdict(lambda: [0, 0])
    for runners in by_race.values():
        for pick, (_, _, y) in enumerate(sorted(runners)[:3], start=1):
            expected[pick][0] += 1
            expected[pick][1] += int(y == 1)
    labels = [y for _, race, _, y in rows if race is not None and y is not None]
    base = sum(labels) / len(labels)

    assert sorted(got) == sorted(expected) == [1, 2, 3]
    for pick, (n, hits) in expected.items():
        assert got[pick]["n_races"] == n
        assert got[pick]["hits"] == hits
        assert math.isclose(got[pick]["hit_rate"], hits / n)
        assert math.isclose(got[pick]["base_rate"], base)
    # the tie in race 1 goes to entry 2 (a miss), so pick 2 holds one hit of three
    assert (got[2]["n_races"], got[2]["hits"]) == (2, 1)


def test_card_exposure_single_runner_and_missing_card(spark):
    rows = [
        (1, 10, 0.2, 0),
        (2, 10, 0.6, 1),
        (3, 10, 0.7, 1),
        (4, 11, 0.4, 0),
        (5, None, 0.9, 1),
    ]
    df = spark.createDataFrame(rows, "entry_id long, card_race_id long, pred_prob double, pred_label int")
    got = {r["card_race_id"]: r for r in sc.card_exposure(df).collect()}
    assert set(got) == {10, 11, None}
    c = got[10]
    probs = [0.2, 0.6, 0.7]
    mean = sum(probs) / 3
    std = math.sqrt(sum((p - mean) ** 2 for p in probs) / 2)
    assert (c["n_runners"], c["n_picks"], c["min_prob"], c["max_prob"]) == (3, 2, 0.2, 0.7)
    assert math.isclose(c["mean_prob"], mean) and math.isclose(c["std_prob"], std)
    assert got[11]["n_runners"] == 1 and got[11]["std_prob"] is None
    assert got[None]["n_picks"] == 1
