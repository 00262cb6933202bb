"""Hand-made rows at the edges of metrics, scoring and study operators."""

from __future__ import annotations

from furlong.operators import metrics, scoring


def test_approximate_auc_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "pred_prob double, true_label int")
    assert metrics.approx_roc_auc(empty).first().asDict() == {"auc": None, "n_pos": 0, "n_neg": 0}


def test_split_without_threshold_sends_values_right(spark):
    nodes = spark.createDataFrame(
        [(1, 0, 0, "x", None, None, True, 1, 2, None, 3, 1.0), (1, 0, 1, None, None, None, None, None, None, -1.0, 1, None), (1, 0, 2, None, None, None, None, None, None, 1.0, 2, None)],
        "model_id long, tree_id int, node_id int, feature string, threshold double, left_categories array<string>, missing_left boolean, left_id int, right_id int, value double, cover long, gain double",
    )
    meta = spark.createDataFrame(
        [(1, ["x"], [], ["x"], 0.5, 1, [], "2024-01-01")],
        "model_id long, feature_names array<string>, cat_cols array<string>, num_cols array<string>, prob_threshold double, num_trees int, best_params array<struct<name string, value double>>, saved_at string",
    )
    rows = spark.createDataFrame([(5.0,), (None,)], "x double")
    scored = scoring.raw_score(rows, scoring.model_from_tables(nodes, meta, model_id=1)).collect()
    assert [r["raw"] for r in scored] == [1.0, -1.0]
