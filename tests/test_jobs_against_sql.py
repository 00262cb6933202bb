"""Every deterministic job against a plain SQL statement of its result (DuckDB)."""

from __future__ import annotations

import pytest

from furlong.plans import expected_sql as q
from furlong.plans import jobs
from tests.conftest import assert_rows_equal

CASES = {
    "entry_dedupe": q.CURRENT_ENTRIES_SQL,
    "eligible_rows": q.ELIGIBLE_ROWS_SQL,
    "entry_issues": q.ENTRY_ISSUES_SQL,
    "table_profile": q.TABLE_PROFILE_SQL,
    "chronological_split": q.CHRONOLOGICAL_SPLIT_SQL,
    "split_counts": q.SPLIT_COUNTS_SQL,
    "straddling_races": q.STRADDLING_RACES_SQL,
    "gap_to_best": q.GAP_TO_BEST_SQL,
    "soft_label": q.SOFT_LABEL_SQL,
    "training_frame": q.TRAINING_FRAME_SQL,
    "label_slice": q.LABEL_SLICE_SQL,
    "feature_projection": q.FEATURE_PROJECTION_SQL,
    "category_encode": q.CATEGORY_ENCODE_SQL,
    "group_kfold": q.GROUP_KFOLD_SQL,
    "fold_summary": q.FOLD_SUMMARY_SQL,
    "raw_score": q.RAW_SCORE_SQL,
    "prob_and_label": q.PROB_AND_LABEL_SQL,
    "prediction_frame": q.PREDICTION_FRAME_SQL,
    "roc_auc": q.ROC_AUC_SQL,
    "roc_curve": q.ROC_CURVE_SQL,
    "confusion_matrix": q.CONFUSION_MATRIX_SQL,
    "classification_report": q.CLASSIFICATION_REPORT_SQL,
    "threshold_sweep": q.THRESHOLD_SWEEP_SQL,
    "calibration_bins": q.CALIBRATION_BINS_SQL,
    "score_histogram": q.SCORE_HISTOGRAM_SQL,
    "score_box_stats": q.SCORE_BOX_STATS_SQL,
    "top_predictions": q.TOP_PREDICTIONS_SQL,
    "error_counts": q.ERROR_COUNTS_SQL,
    "high_confidence": q.HIGH_CONFIDENCE_SQL,
    "misclassified_rows": q.MISCLASSIFIED_ROWS_SQL,
    "auc_by_month": q.AUC_BY_MONTH_SQL,
    "model_summary": q.MODEL_SUMMARY_SQL,
    "model_truncate": q.MODEL_TRUNCATE_SQL,
    "feature_importance": q.FEATURE_IMPORTANCE_SQL,
    "importance_compare": q.IMPORTANCE_COMPARE_SQL,
    "model_compare": q.MODEL_COMPARE_SQL,
    "card_top3_picks": q.CARD_TOP3_PICKS_SQL,
    "batch_scored_cards": q.BATCH_PREDICT_SQL,
    "model_load": q.MODEL_LOAD_SQL,
    "early_stopping": q.EARLY_STOPPING_SQL,
    "trial_pruning": q.TRIAL_PRUNING_SQL,
    "trial_history": q.TRIAL_HISTORY_SQL,
    "best_trial": q.BEST_TRIAL_SQL,
    "param_importance": q.PARAM_IMPORTANCE_SQL,
    "study_resume_state": q.STUDY_RESUME_STATE_SQL,
    "label_param_grid": q.LABEL_PARAM_GRID_SQL,
    "label_drift": q.LABEL_DRIFT_SQL,
    "card_exposure": q.CARD_EXPOSURE_SQL,
    "fold_balance_by_month": q.FOLD_BALANCE_BY_MONTH_SQL,
    "race_pick_hits": q.RACE_PICK_HITS_SQL,
    "auc_by_iteration": q.AUC_BY_ITERATION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    actual = df.collect()
    expected = duck.execute(CASES[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols, (df.columns, cols)
    assert_rows_equal(actual, expected)


ODD_CASES = sorted(set(CASES) - {"auc_by_iteration", "model_compare"})


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    from tests.conftest import duck_for

    con = duck_for(odd_dir)
    df = getattr(jobs, name)(spark, odd_dir)
    expected = con.execute(CASES[name]).fetchall()
    assert_rows_equal(df.collect(), expected)
