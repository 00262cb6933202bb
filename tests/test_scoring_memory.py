"""Scoring a batch takes little memory and does not walk trees, however many a model has."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from furlong.operators import scoring
from furlong.operators.scoring import TreeModel, flatten_model, raw_scores


def test_memory_does_not_grow_with_trees():
    rows = []
    for tree in range(300):
        rows.append((tree, 0, "x", 0.5, None, True, 1.0, 2.0, np.nan, 2, 1.0))
        rows += [(tree, node, None, np.nan, None, None, np.nan, np.nan, float(node), 1, np.nan) for node in (1, 2)]
    columns = ["tree_id", "node_id", "feature", "threshold", "left_categories", "missing_left", "left_id", "right_id", "value", "cover", "gain"]
    flat = flatten_model(TreeModel(pd.DataFrame(rows, columns=columns), ["x"]))
    x = np.linspace(0, 1, 10_000)[:, None]
    tracemalloc.start()
    raw = raw_scores(flat, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert raw.tolist() == np.where(x[:, 0] <= 0.5, 300.0, 600.0).tolist()
    assert peak < 10_000 * 300 * 8  # one value for each row and tree


def random_model(rng, n_trees, depth):
    """Full trees on two numbers and a category, some with a missing threshold or a missing child."""
    rows, inner = [], 2**depth - 1
    for tree in range(n_trees):
        for node in range(2 * inner + 1):
            feature = rng.choice(["x", "y", "kind"]) if node < inner else None
            threshold = round(rng.normal(), 1) if feature in ("x", "y") and rng.random() > 0.05 else np.nan
            named = list(rng.choice(["a", "b", "c"], 2, replace=False)) if feature == "kind" else None
            left = 2.0 * node + 1 if node < inner and rng.random() > 0.05 else np.nan
            rows.append((tree, node, feature, threshold, named, bool(rng.random() < 0.5), left, 2.0 * node + 2, rng.normal(), 1, np.nan))
    columns = ["tree_id", "node_id", "feature", "threshold", "left_categories", "missing_left", "left_id", "right_id", "value", "cover", "gain"]
    return flatten_model(TreeModel(pd.DataFrame(rows, columns=columns), ["x", "y", "kind"], ["kind"]))


@pytest.mark.parametrize(("depth", "walked"), [(1, False), (4, False), (6, False), (8, True)])
def test_scores_are_those_of_walked_trees(monkeypatch, depth, walked):
    rng = np.random.default_rng(depth)
    flat = random_model(rng, 70, depth)
    rows = pd.DataFrame({"x": rng.normal(size=5000).round(1), "y": rng.normal(size=5000), "kind": rng.choice(["a", "b", "c", "other"], 5000).astype(object)})
    for column, missing in (("x", np.nan), ("y", np.inf), ("kind", None)):
        rows.loc[rng.random(5000) < 0.1, column] = missing
    X = scoring.encode_matrix(flat, rows)
    expected = np.zeros(5000)
    for values in scoring.leaves_by_tree(flat, X):
        expected += values
    calls, walk = [], scoring.leaves_by_tree
    monkeypatch.setattr(scoring, "leaves_by_tree", lambda *given: calls.append(1) or walk(*given))
    assert raw_scores(flat, X).tolist() == scoring.snap_array(expected).tolist()
    assert bool(calls) == walked
    assert raw_scores(flat, X[:0]).tolist() == []
