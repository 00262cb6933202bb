"""Exact AUCs of many rounds from packed scores."""

import numpy as np
import pandas as pd
import pytest

from furlong.operators.auc_curves import PACKED, aucs, packed
from furlong.operators.scoring import TreeModel


def direct_auc(score, outcome):
    pos, neg = score[outcome == 1], score[outcome == 0]
    return float(((pos[:, None] > neg) + (pos[:, None] == neg) / 2).mean())


def stumps(values):
    rows = []
    for tree, (cut, low, high) in enumerate(values):
        rows.append((tree, 0, "x", cut, None, True, 1.0, 2.0, np.nan, 2, 1.0))
        rows += [(tree, node, None, np.nan, None, None, np.nan, np.nan, v, 1, np.nan) for node, v in ((1, low), (2, high))]
    columns = ["tree_id", "node_id", "feature", "threshold", "left_categories", "missing_left", "left_id", "right_id", "value", "cover", "gain"]
    return TreeModel(pd.DataFrame(rows, columns=columns), ["x"])


def test_scores_travel_in_few_bytes():
    score, outcome = np.random.default_rng(3).random(10_000), np.arange(10_000) % 2
    packs = packed([(1, score)], outcome)
    assert packs["pos"].map(len).sum() + packs["neg"].map(len).sum() == 4 * 10_000


def test_one_outcome_has_no_auc(spark):
    packs = packed([(1, np.array([0.1, 0.2])), (2, np.array([0.2, 0.1]))], np.array([1.0, np.nan]))
    assert aucs(spark.createDataFrame(packs, PACKED)) == {1: None, 2: None}
