"""Named jobs over a folder of tables.

Each job takes a session and a folder holding the Parquet tables
(``entries``, ``upcoming_entries``, ``entry_files``, ``model_nodes``,
``model_meta``, ``study_trials``, ``trial_curves``) and returns a DataFrame.
They compose the operators with the workflow's default settings: a 70%
date split of the current entries, model 1 for evaluation with a fixed 0.5
threshold, model 2 for race-card scoring with its saved threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import auc_interval as aint
from furlong.operators import auc_tests
from furlong.operators import calibration as cal
from furlong.operators import drift as dr
from furlong.operators import entries as ent
from furlong.operators import explain as ex
from furlong.operators import features as feat
from furlong.operators import folds as fld
from furlong.operators import form as frm
from furlong.operators import labels as lab
from furlong.operators import metrics as met
from furlong.operators import models as mdl
from furlong.operators import scoring as sc
from furlong.operators import splits as spl
from furlong.operators import study as st
from furlong.sources import entry_files as ef
from furlong.sources import package as pkg
from furlong.sources import reports as rep
from furlong.schema import ENTRY_COLUMNS, FEED_DEFAULT_RACE_ID, PREDICTION_COLUMNS
from furlong.session import scratch_path, small_tasks, stored
from furlong.streaming import jobs as sj
from furlong.streaming import upkeep

TRAIN_RATIO = 0.7
EVAL_MODEL_ID = 1
CARD_MODEL_ID = 2
EVAL_THRESHOLD = 0.5


# ------------------------------------------------------------------ readers


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _stored_current(entries: DataFrame) -> DataFrame:
    with small_tasks(entries.sparkSession):
        return stored(ent.current_entries(entries), "current-entries")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries: the latest loaded version of every entry, stored."""
    return _stored_current(read_table(spark, data_dir, "entries"))


# Entry columns the split, label, fold, scoring and explanation jobs read. The
# delivered horse name and file name are left out before the dedupe shuffle:
# copies sharing an id and load time are identical, so pruning them first
# keeps the same winners while every row shuffles fewer bytes.
MODELLING_COLUMNS = [c for c in ENTRY_COLUMNS if c not in ("horse_name", "source_file")]


def stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries with the columns for modelling, stored as the split reads them more than once."""
    return _stored_current(read_table(spark, data_dir, "entries").select(*MODELLING_COLUMNS))


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries with ``split``."""
    return spl.split_by_date(stored_entries(spark, data_dir), train_ratio=TRAIN_RATIO)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows of the training part."""
    return spl.split_part(split_frame(spark, data_dir), "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows of the test part."""
    return spl.split_part(split_frame(spark, data_dir), "test")


def model(spark: SparkSession, data_dir: str, model_id: int) -> sc.TreeModel:
    return sc.model_from_tables(
        read_table(spark, data_dir, "model_nodes"), read_table(spark, data_dir, "model_meta"), model_id
    )


def model_nodes(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    return read_table(spark, data_dir, "model_nodes").filter(F.col("model_id") == model_id)


def holdout_predictions(spark: SparkSession, data_dir: str, model_id: int = EVAL_MODEL_ID) -> DataFrame:
    """Eligible test rows scored by a model at the fixed 0.5 threshold."""
    preds = sc.prediction_frame(test_rows(spark, data_dir), model(spark, data_dir, model_id), EVAL_THRESHOLD)
    with small_tasks(spark):
        return stored(preds.select(*PREDICTION_COLUMNS), "predictions")


# ------------------------------------------------------------ entry tables


def entry_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(*ENTRY_COLUMNS)


def eligible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.eligible_rows(current(spark, data_dir)).select(*ENTRY_COLUMNS)


def entry_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.entry_issues(current(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.table_profile(read_table(spark, data_dir, "entries"))


# ------------------------------------------------------- splits and labels


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = spl.chronological_split(stored_entries(spark, data_dir), train_ratio=TRAIN_RATIO)
    return placed.select("entry_id", "prev_date", "position", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spl.split_counts(split_frame(spark, data_dir))


def straddling_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return spl.straddling_races(split_frame(spark, data_dir))


def gap_to_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.gap_to_best(current(spark, data_dir)).select(
        "entry_id", "race_id", "prev_margin", "best_margin", "gap"
    )


def soft_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.soft_label(current(spark, data_dir)).select(
        "entry_id", "race_id", "prev_rank", "prev_margin", "gap", "y_soft"
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.training_frame(train_rows(spark, data_dir))


def label_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a strong losing run predict a top-three finish next time?"""
    return lab.label_slice(stored(lab.training_frame(train_rows(spark, data_dir)), "labelled"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the soft label separate next-race outcomes in every month alike?"""
    return lab.label_drift(stored(lab.training_frame(train_rows(spark, data_dir), keep=["prev_date"]), "labelled"))


def label_param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_param_grid(train_rows(spark, data_dir))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return fld.group_kfold(train_rows(spark, data_dir), 5).select("entry_id", "race_id", "fold")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fld.fold_summary(train_rows(spark, data_dir), 5)


def fold_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the race-grouped folds spread every month evenly?"""
    return fld.fold_balance(fld.group_kfold(train_rows(spark, data_dir), 5))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, EVAL_MODEL_ID)
    rows = ent.eligible_rows(current(spark, data_dir))
    return feat.feature_projection(rows, m.feature_names, m.cat_cols)


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_frame(spark, data_dir)
    dictionary = feat.fit_category_dictionary(spl.split_part(split, "train"), "sex")
    rows = ent.eligible_rows(split)
    return feat.encode_category(rows, dictionary, "sex").select("entry_id", "sex", "sex_code")


# ------------------------------------------------------------------ scoring


def raw_score(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ent.eligible_rows(current(spark, data_dir))
    return sc.raw_score(rows, model(spark, data_dir, EVAL_MODEL_ID)).select("entry_id", "raw")


def prob_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, EVAL_MODEL_ID)
    rows = sc.raw_score(ent.eligible_rows(current(spark, data_dir)), m)
    return sc.prob_and_label(rows, m.prob_threshold).select("entry_id", "raw", "pred_prob", "pred_label")


def prediction_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_predictions(spark, data_dir)


# ------------------------------------------------------------------ metrics


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.roc_auc(holdout_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.roc_curve(holdout_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.confusion_matrix(holdout_predictions(spark, data_dir), EVAL_THRESHOLD)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.classification_report(holdout_predictions(spark, data_dir), EVAL_THRESHOLD)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.threshold_sweep(holdout_predictions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.calibration_bins(holdout_predictions(spark, data_dir), 10)


def calibration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do equal scores mean equal chances in every month?"""
    return met.calibration_by_period(holdout_predictions(spark, data_dir), 10)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.score_histogram(holdout_predictions(spark, data_dir), 50)


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.score_box_stats(holdout_predictions(spark, data_dir))


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.top_predictions(holdout_predictions(spark, data_dir), 10).select(
        "position", "entry_id", "race_id", "prev_rank", "pred_prob", "true_label"
    )


def race_pick_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the runners that met in a previous race, how often do the three highest-scored finish their next races in the top three?"""
    preds = holdout_predictions(spark, data_dir)
    # Runners under the feed's default id never met: it stands for many lost race ids.
    return met.pick_hit_rates(preds.filter(F.col("race_id") != FEED_DEFAULT_RACE_ID))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.error_counts(holdout_predictions(spark, data_dir))


def high_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.high_confidence(holdout_predictions(spark, data_dir), 0.7)


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.misclassified_rows(holdout_predictions(spark, data_dir)).select(
        "entry_id", "race_id", "prev_rank", "pred_prob", "true_label", "pred_label", "error_kind"
    )


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.auc_by_period(holdout_predictions(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.approx_roc_auc(holdout_predictions(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.approx_score_quantiles(holdout_predictions(spark, data_dir))


# ------------------------------------------------------------------- models


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.model_summary(read_table(spark, data_dir, "model_nodes"))


def model_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.truncate_model(model_nodes(spark, data_dir, CARD_MODEL_ID), 120)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, EVAL_MODEL_ID)
    return mdl.feature_importance(model_nodes(spark, data_dir, EVAL_MODEL_ID), m.feature_names, "gain", 30)


def importance_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, EVAL_MODEL_ID)
    return mdl.importance_compare(model_nodes(spark, data_dir, EVAL_MODEL_ID), m.feature_names, 20)


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = [r[0] for r in read_table(spark, data_dir, "model_meta").select("model_id").orderBy("model_id").collect()]
    models = [model(spark, data_dir, i) for i in ids]
    return mdl.model_compare(test_rows(spark, data_dir), models)


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain the holdout AUC is; runners of a race stay together, lost race ids join nothing."""
    race = F.when(F.col("race_id") != FEED_DEFAULT_RACE_ID, F.col("race_id"))
    return aint.auc_interval(holdout_predictions(spark, data_dir), race)


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is one saved model better than another on the holdout, or is the difference chance?"""
    ids = [r[0] for r in read_table(spark, data_dir, "model_meta").select("model_id").collect()]
    return auc_tests.compare_aucs(test_rows(spark, data_dir), [model(spark, data_dir, i) for i in ids])


def auc_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.auc_by_iteration(test_rows(spark, data_dir), model(spark, data_dir, CARD_MODEL_ID))


def batch_scored_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = read_table(spark, data_dir, "upcoming_entries")
    return sc.batch_predict(cards, model(spark, data_dir, CARD_MODEL_ID))


def card_top3_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.top_picks_per_group(batch_scored_cards(spark, data_dir), "card_race_id", 3).select(
        "card_race_id", F.col("pick").cast("int"), "entry_id", "horse_id", "pred_prob"
    )


def calibrated_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of upcoming runners as top-three probabilities, learned from the holdout's outcomes."""
    m = model(spark, data_dir, CARD_MODEL_ID)
    known = sc.raw_score(test_rows(spark, data_dir), m).select("raw", "next_top3")
    cards = sc.raw_score(ent.eligible_rows(read_table(spark, data_dir, "upcoming_entries")), m)
    scored = sc.prob_and_label(cards, m.prob_threshold)
    return cal.calibrate(scored, known).select("entry_id", "card_race_id", "horse_id", "pred_prob", "top3_prob")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the upcoming cards look like the rows that models are fitted on?"""
    m = model(spark, data_dir, CARD_MODEL_ID)
    cards = ent.eligible_rows(read_table(spark, data_dir, "upcoming_entries"))
    return dr.feature_drift(train_rows(spark, data_dir), cards, m.feature_names, m.cat_cols)


def card_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how lately and how well every upcoming runner ran, as known before its card."""
    return frm.card_form(read_table(spark, data_dir, "upcoming_entries"), read_table(spark, data_dir, "entries"))


def card_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runners of each upcoming card the model picks, and how far apart it scores them."""
    return sc.card_exposure(batch_scored_cards(spark, data_dir))


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return pkg.model_features(read_table(spark, data_dir, "model_meta"), read_table(spark, data_dir, "model_nodes"))


# -------------------------------------------------------------- study logs


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.early_stopping(read_table(spark, data_dir, "trial_curves"), 200)


def trial_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.trial_pruning(read_table(spark, data_dir, "study_trials"), read_table(spark, data_dir, "trial_curves"))


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.trial_history(read_table(spark, data_dir, "study_trials"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.best_trial_params(read_table(spark, data_dir, "study_trials"))


def param_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.param_importance(read_table(spark, data_dir, "study_trials"))


def study_resume_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.study_resume_state(read_table(spark, data_dir, "study_trials"), 100)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the race cards with model 2's package and write them to a table.

    The scored table is written under the session's checkpoint root and read
    back, the way a scheduled scoring run hands its output to consumers.
    """
    out = scratch_path(spark, "scored_cards")
    batch_scored_cards(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------- files and reports


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file into typed rows; malformed lines go to quarantine."""
    out = scratch_path(spark, "ingest")
    entries_path, _ = ef.ingest_entry_files(read_table(spark, data_dir, "entry_files"), out)
    return spark.read.parquet(entries_path).select(*ef.TYPED_COLUMNS)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines whose field count differs from their file's header."""
    _, rejects = ef.parse_entry_files(read_table(spark, data_dir, "entry_files"))
    return rejects


def delivery_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lines of delivered files with model 2's package: typed, quarantined and scored tables."""
    root = scratch_path(spark, "scored_deliveries")
    entries_path, _ = ef.ingest_entry_files(read_table(spark, data_dir, "entry_files"), root)
    lines = spark.read.parquet(entries_path).select(*ef.TYPED_COLUMNS)
    sc.batch_predict(lines, model(spark, data_dir, CARD_MODEL_ID)).write.parquet(f"{root}/scored")
    return spark.read.parquet(f"{root}/scored")


def predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdout predictions report and return the file read back."""
    path = rep.write_predictions_csv(holdout_predictions(spark, data_dir), scratch_path(spark, "predictions_csv"))
    schema = "race_id bigint, prev_rank int, prev_margin double, true_label int, pred_prob double, pred_label int"
    return spark.read.option("header", True).schema(schema).csv(path)


def report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gain-importance and calibration reports; one row per written report."""
    root = scratch_path(spark, "reports")
    m = model(spark, data_dir, EVAL_MODEL_ID)
    imp = mdl.feature_importance(model_nodes(spark, data_dir, EVAL_MODEL_ID), m.feature_names, "gain", 30)
    rep.write_bom_csv(imp.orderBy("position").select("feature", "importance"), f"{root}/feature_importance", True)
    bins = rep.calibration_report(met.calibration_bins(holdout_predictions(spark, data_dir), 10))
    rep.write_bom_csv(bins, f"{root}/calibration", True)
    counts = []
    for name in ("feature_importance", "calibration"):
        n = spark.read.option("header", True).csv(f"{root}/{name}").count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "report string, n_rows long")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save model 1 as a package and return its metadata read back."""
    path = scratch_path(spark, "model_package")
    meta = read_table(spark, data_dir, "model_meta").filter(F.col("model_id") == EVAL_MODEL_ID).first()
    pkg.save_model_package(
        model_nodes(spark, data_dir, EVAL_MODEL_ID),
        path,
        list(meta["feature_names"]),
        list(meta["cat_cols"] or []),
        [(p["name"], p["value"]) for p in (meta["best_params"] or [])],
        meta["prob_threshold"] if meta["prob_threshold"] is not None else 0.5,
        EVAL_MODEL_ID,
    )
    return pkg.read_package_metadata(spark, path).select(
        "model_id", "feature_names", "cat_cols", "num_cols", "prob_threshold", "num_features", "num_trees", "saved_at"
    )


# -------------------------------------------------------------- explanation


def _shap_inputs(spark: SparkSession, data_dir: str):
    """Eligible training rows with the category code, and the evaluation model."""
    split = split_frame(spark, data_dir)
    train = spl.split_part(split, "train")
    dictionary = feat.fit_category_dictionary(train, "sex")
    rows = feat.encode_category(train, dictionary, "sex", "sex_code")
    return rows, model(spark, data_dir, EVAL_MODEL_ID)


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m = _shap_inputs(spark, data_dir)
    return ex.tree_shap(rows, m)


def shap_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m = _shap_inputs(spark, data_dir)
    values = {f: f for f in m.feature_names}
    values["sex"] = "sex_code"
    return ex.shap_with_features(ex.tree_shap(rows, m, value_columns=values))


def global_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m = _shap_inputs(spark, data_dir)
    return ex.global_shap(ex.tree_shap(rows, m), 20)


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features work together in the evaluation model, over all training rows."""
    return ex.shap_interactions(train_rows(spark, data_dir), model(spark, data_dir, EVAL_MODEL_ID))


def shap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the model lean on different features over time?"""
    return ex.shap_by_month(train_rows(spark, data_dir), model(spark, data_dir, EVAL_MODEL_ID))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m = _shap_inputs(spark, data_dir)
    return ex.shap_dependence(rows, m, "body_weight", "weight_change", 5000).select(
        "entry_id", "feature_value", "shap", "color_value"
    )


def top_feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, m = _shap_inputs(spark, data_dir)
    imp = mdl.feature_importance(model_nodes(spark, data_dir, EVAL_MODEL_ID), m.feature_names, "gain", 3)
    top = [r.feature for r in imp.orderBy("position").collect()]
    values = {f: f for f in m.feature_names}
    values["sex"] = "sex_code"
    return ex.top_feature_dependence(rows, m, top, 5000, value_columns=values)


# ---------------------------------------------------------------- streaming


def stream_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the race-card table as a stream into a Parquet table and read the table back."""
    root = scratch_path(spark, "stream_cards")
    base = data_dir.rstrip("/")
    cards = sj.read_parquet_stream(spark, f"{base}/upcoming_entries*.parquet", sj.CARD_SCHEMA, base)
    query = sj.start_card_scoring(cards, model(spark, data_dir, CARD_MODEL_ID), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_entry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery-file table as a stream into typed and quarantine tables."""
    root = scratch_path(spark, "stream_ingest")
    base = data_dir.rstrip("/")
    files = sj.read_parquet_stream(spark, f"{base}/entry_files*.parquet", sj.ENTRY_FILE_SCHEMA, base)
    query = sj.start_entry_ingest(files, f"{root}/entries", f"{root}/rejects", f"{root}/checkpoint")
    query.awaitTermination()
    return sj.read_ingested(spark, f"{root}/entries").select(*ef.TYPED_COLUMNS)


def entry_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current entries up to date from a stream of deliveries, and read the table back."""
    root = scratch_path(spark, "current_entries")
    base = data_dir.rstrip("/")
    schema = read_table(spark, data_dir, "entries").select(*ENTRY_COLUMNS).schema
    deliveries = sj.read_parquet_stream(spark, f"{base}/entries*.parquet", schema, base)
    upkeep.start_upkeep(deliveries, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return upkeep.read_current(spark, f"{root}/table", schema)
