"""Training jobs and the end-to-end workflow.

These jobs fit models, so their cost is set by the boosting budget.
``boosted_fit`` and ``final_train_eval`` fit one model on all rows, and ``cross_validate``
one for each fold, with resumable boosting (:mod:`furlong.operators.boosting`);
``param_search`` and ``full_workflow`` need hundreds of fits and run
them side by side on a bounded sample (:mod:`furlong.operators.sampled_fit`). Defaults follow the workflow: learning
rate 0.05, at most 5000 rounds, 200 rounds of patience, five grouped folds
and a 100-trial search.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import boosting as bst
from furlong.operators import entries as ent
from furlong.operators import explain as ex
from furlong.operators import features as feat
from furlong.operators import folds as fld
from furlong.operators import labels as lab
from furlong.operators import metrics as met
from furlong.operators import models as mdl
from furlong.operators import sampled_fit as sf
from furlong.operators import scoring as sc
from furlong.operators import search as srch
from furlong.operators import splits as spl
from furlong.operators import study as st
from furlong.operators import training as tr
from furlong.operators import walk_forward as wf
from furlong.plans import jobs
from furlong.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, PREDICTION_COLUMNS
from furlong.session import checkpoint_root, scratch_path, stored
from furlong.sources import package as pkg
from furlong.sources import reports as rep


MAX_ROUNDS = 5000
PATIENCE = 200
N_SPLITS = 5
N_TRIALS = 100
SEED = 7


def _train_parts(spark: SparkSession, data_dir: str):
    split = jobs.split_frame(spark, data_dir)
    return split, spl.split_part(split, "train"), spl.split_part(split, "test")


@dataclass
class TrainingFit:
    """A model and the number of rows that it was fitted on."""

    model: sc.TreeModel
    n_train: int


def fit_on_training_rows(
    train_rows: DataFrame,
    alpha: float,
    gamma: float,
    params: tr.TreeParams,
    max_rounds: int = MAX_ROUNDS,
    patience: int = PATIENCE,
    seed: int = SEED,
    folder: str | None = None,
) -> TrainingFit:
    """Label the training rows, fit, and stop on AUC of those same rows.

    With ``folder``, a stopped run goes on from the trees in it.
    """
    frame = stored(lab.training_frame(train_rows, alpha, gamma), "labelled-training-rows")
    model = bst.fit_forests(frame, ["y_soft"], ["next_top3"], params, NUMERIC_FEATURES, CATEGORICAL_FEATURES, max_rounds, patience, seed, folder)[0]
    return TrainingFit(model, frame.count())


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to the soft label (alpha 3, gamma 0.3, learning rate 0.05); the model as a node table."""
    _, train, _ = _train_parts(spark, data_dir)
    return tr.node_table(fit_on_training_rows(train, 3.0, 0.3, tr.TreeParams(learning_rate=0.05)).model)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model would have done in use: each year scored by a model fitted on the years before."""
    rows = stored(ent.eligible_rows(ent.current_entries(jobs.read_table(spark, data_dir, "entries").select(*jobs.MODELLING_COLUMNS))), "eligible")
    years, _, _ = wf.walk_forward(rows, tr.TreeParams(learning_rate=0.05), MAX_ROUNDS, PATIENCE, SEED)
    return years.select("year", "n_train", "n_valid", "n_test", "num_trees", "auc")


def continue_model(
    train_rows: DataFrame, model: sc.TreeModel, max_trees: int = MAX_ROUNDS, patience: int = PATIENCE, seed: int = SEED, folder: str | None = None
) -> sc.TreeModel:
    """``model`` with further trees, fitted to what its scores leave of the soft label of ``train_rows``.

    Stops as :func:`fit_on_training_rows` does, the model as it stands being the first round to
    beat. Its own trees stay as they are; new ones are numbered on from the highest of them.
    """
    frame = stored(sc.raw_score(lab.training_frame(train_rows, 3.0, 0.3), model, "saved_score"), "scored-training-rows")
    room = max(0, max_trees - model.num_trees)
    if not room or frame.isEmpty():
        return model
    numeric = [c for c in model.feature_names if c not in model.cat_cols]
    params = tr.TreeParams(learning_rate=0.05)
    added = bst.fit_forests(frame, ["y_soft"], ["next_top3"], params, numeric, model.cat_cols, room, patience, seed, folder, "saved_score")[0]
    nodes = added.nodes.assign(tree_id=added.nodes["tree_id"] + int(model.nodes["tree_id"].max()) + 1)
    return replace(model, nodes=pd.concat([model.nodes, nodes], ignore_index=True) if len(nodes) else model.nodes)


def model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 1 continued on the training rows, as a node table."""
    _, train, _ = _train_parts(spark, data_dir)
    return tr.node_table(continue_model(train, jobs.model(spark, data_dir, jobs.EVAL_MODEL_ID)))


def score_folds(
    folds: DataFrame,
    values: dict[str, float],
    n_splits: int = N_SPLITS,
    max_rounds: int = MAX_ROUNDS,
    patience: int = PATIENCE,
    seed: int = SEED,
    folder: str | None = None,
) -> list[srch.FoldResult]:
    """For each fold, a model fitted on all labelled rows of the others and judged on all rows of the fold.

    ``folds`` are eligible training rows with their ``fold``; ``values`` are label and tree
    parameters. A race lies in one fold, so its labels are the same whichever folds are fitted.
    The models grow side by side. With ``folder``, a stopped run goes on from the trees in it.
    """
    labelled = lab.soft_label(folds, values.get("alpha", 3.0), values.get("gamma", 0.3))
    inside = [F.col("fold") == f for f in range(n_splits)]
    rows = stored(
        labelled.select(
            "fold",
            "next_top3",
            *FEATURES,
            *[F.when(~held, F.col("y_soft")).alias(f"label_{f}") for f, held in enumerate(inside)],
            *[F.when(held, F.col("next_top3")).alias(f"outcome_{f}") for f, held in enumerate(inside)],
        ),
        "labelled-folds",
    )
    n_train = rows.agg(*[F.count(f"label_{f}") for f in range(n_splits)]).first()
    labels, outcomes = [f"label_{f}" for f in range(n_splits)], [f"outcome_{f}" for f in range(n_splits)]
    params = tr.TreeParams.from_dict(values)
    models = bst.fit_forests(rows, labels, outcomes, params, NUMERIC_FEATURES, CATEGORICAL_FEATURES, max_rounds, patience, seed, folder)
    results = []
    for f, model in enumerate(models):
        found = met.roc_auc(sc.raw_score(rows.filter(inside[f]), model), "raw", "next_top3").first()
        auc = float("nan") if found.auc is None else found.auc
        results.append(srch.FoldResult(f, n_train[f], found.n_pos + found.n_neg, model.num_trees, auc, []))
    return results


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped five-fold cross-validated AUC for alpha 3, gamma 0.3, learning rate 0.05."""
    _, train, _ = _train_parts(spark, data_dir)
    folds = stored(fld.group_kfold(train, N_SPLITS), "folds")
    return srch.cv_table(spark, score_folds(folds, {"alpha": 3.0, "gamma": 0.3, "learning_rate": 0.05}))


def param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """A study of 100 trials; one row per trial.

    The log lies in the shared checkpoint folder, one folder per table folder. A study that
    was stopped goes on from its log, also in a new session; after a finished one, a new one starts.
    """
    _, train, _ = _train_parts(spark, data_dir)
    root = f"{checkpoint_root(spark)}/furlong/studies/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    study = srch.Study.unfinished(spark, root, N_TRIALS)
    sample = sf.draw_sample(train, fld.group_kfold(train, N_SPLITS))
    return srch.parallel_search(study, sample, N_TRIALS, N_SPLITS, MAX_ROUNDS, PATIENCE, SEED)


def best_settings(trials: DataFrame, study_id: int = 1) -> tuple[float, float, tr.TreeParams, dict[str, float]]:
    """Label and tree parameters of a study's best trial."""
    rows = st.best_trial_params(trials.filter(F.col("study_id") == study_id)).collect()
    values = {r.param: r.value for r in rows}
    return values.get("alpha", 3.0), values.get("gamma", 0.3), tr.TreeParams.from_dict(values), values


@dataclass
class FinalFit:
    fit: TrainingFit
    n_test: int
    test_auc: float | None
    predictions: DataFrame
    package: str


def refit_and_evaluate(
    spark: SparkSession, data_dir: str, trials: DataFrame, study_id: int = 1, max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE
) -> FinalFit:
    """Refit on all eligible training rows with the best parameters, save the model as a package, and take its holdout AUC."""
    _, train, test = _train_parts(spark, data_dir)
    alpha, gamma, params, values = best_settings(trials, study_id)
    fit = fit_on_training_rows(train, alpha, gamma, params, max_rounds, patience)
    package = scratch_path(spark, "final_model")
    pkg.save_model_package(
        tr.node_table(fit.model), package, fit.model.feature_names, fit.model.cat_cols, sorted(values.items()), jobs.EVAL_THRESHOLD
    )
    preds = stored(sc.prediction_frame(test, fit.model, jobs.EVAL_THRESHOLD).select(*PREDICTION_COLUMNS), "predictions")
    auc = met.roc_auc(preds).first()
    return FinalFit(fit, int(auc.n_pos + auc.n_neg), auc.auc, preds, package)


def final_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with study 1's best trial and save the model as a package; one summary row."""
    final = refit_and_evaluate(spark, data_dir, jobs.read_table(spark, data_dir, "study_trials"), 1)
    row = [(final.fit.n_train, final.n_test, final.fit.model.num_trees, final.test_auc)]
    return spark.createDataFrame(row, "n_train long, n_test long, num_trees int, test_auc double")


@dataclass
class AnalysisReport:
    """Evaluation and explanation tables of one model on the holdout."""

    predictions: DataFrame
    tables: dict[str, DataFrame]
    paths: dict[str, str]


def analysis_report(
    spark: SparkSession,
    train_rows: DataFrame,
    test_rows: DataFrame,
    model: sc.TreeModel,
    nodes: DataFrame,
    out_dir: str,
    threshold: float = 0.5,
) -> AnalysisReport:
    """Score the holdout, evaluate, explain, and write the three CSV reports."""
    preds = stored(sc.prediction_frame(test_rows, model, threshold).select(*PREDICTION_COLUMNS), "predictions")
    imp = mdl.feature_importance(nodes, model.feature_names, "gain", 30)
    bins = met.calibration_bins(preds, 10)
    dictionary = feat.fit_category_dictionary(train_rows, "sex")
    coded = feat.encode_category(train_rows, dictionary, "sex", "sex_code")
    values = {f: f for f in model.feature_names}
    values["sex"] = "sex_code"
    shap = ex.tree_shap(coded, model, value_columns=values)
    top3 = [r.feature for r in imp.orderBy("position").limit(3).collect()]
    tables = {
        "feature_importance": imp,
        "importance_compare": mdl.importance_compare(nodes, model.feature_names, 20),
        "score_histogram": met.score_histogram(preds, 50),
        "score_box_stats": met.score_box_stats(preds),
        "roc_curve": met.roc_curve(preds),
        "roc_auc": met.roc_auc(preds),
        "confusion_matrix": met.confusion_matrix(preds, threshold),
        "classification_report": met.classification_report(preds, threshold),
        "calibration_bins": bins,
        "tree_shap": shap,
        "global_shap": ex.global_shap(shap, 20),
        "top_feature_dependence": ex.top_feature_dependence(coded, model, top3, 5000, value_columns=values),
    }
    paths = {
        "predictions": rep.write_predictions_csv(preds, f"{out_dir}/predictions"),
        "feature_importance": rep.write_bom_csv(
            imp.orderBy("position").select("feature", "importance"), f"{out_dir}/feature_importance", True
        ),
        "calibration": rep.write_bom_csv(rep.calibration_report(bins), f"{out_dir}/calibration", True),
    }
    return AnalysisReport(preds, tables, paths)


def report_tables(spark: SparkSession, data_dir: str) -> AnalysisReport:
    """Model 1 on the holdout: predictions, every evaluation and explanation table, and the paths of the CSV reports."""
    _, train, test = _train_parts(spark, data_dir)
    model = jobs.model(spark, data_dir, jobs.EVAL_MODEL_ID)
    nodes = jobs.model_nodes(spark, data_dir, jobs.EVAL_MODEL_ID)
    return analysis_report(spark, train, test, model, nodes, scratch_path(spark, "report"))


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports of :func:`report_tables`; returns its predictions."""
    return report_tables(spark, data_dir).predictions


def full_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, split, tune (resuming a stopped study), refit, evaluate, report and save."""
    entries = jobs.read_table(spark, data_dir, "entries")
    profile = {r.column_name: r.present for r in jobs.ent.table_profile(entries).collect()}
    missing = [c for c, present in profile.items() if not present]
    if missing:
        raise ValueError(f"entry table lacks required or feature columns: {missing}")
    split, train, test = _train_parts(spark, data_dir)
    counts = {r.split: r for r in spl.split_counts(split).collect()}
    print("split sizes (rows, eligible rows):", {k: (v.n_rows, v.n_eligible) for k, v in counts.items()})

    trials = stored(param_search(spark, data_dir).withColumn("study_id", F.lit(1)), "trials")
    n_trials = trials.count()
    best_cv = trials.filter(F.col("state") == "COMPLETE").agg(F.max("value")).first()[0]
    values = best_settings(trials, 1)[3]
    print("best parameters:", values)
    model = sf.fit_model(spark, sf.draw_sample(train), values, MAX_ROUNDS, PATIENCE, SEED)
    root = scratch_path(spark, "workflow")
    nodes = tr.node_table(model)
    report = analysis_report(spark, train, test, model, nodes, f"{root}/reports")
    test_auc = met.roc_auc(report.predictions).first().auc
    pkg.save_model_package(
        nodes, f"{root}/model", model.feature_names, model.cat_cols, sorted(values.items()), 0.5
    )
    row = [
        (
            int(counts["train"].n_rows),
            int(counts["test"].n_rows),
            int(counts["train"].n_eligible),
            int(counts["test"].n_eligible),
            int(n_trials),
            best_cv,
            test_auc,
            model.num_trees,
        )
    ]
    schema = (
        "n_train long, n_test long, n_eligible_train long, n_eligible_test long, n_trials int, "
        "best_cv_auc double, test_auc double, num_trees int"
    )
    return spark.createDataFrame(row, schema)
