"""Evaluation of scored rows: AUC, ROC, confusion tables, calibration and score summaries.

Every metric takes a DataFrame with a score column and a 0/1 label column, so
the same code serves holdout predictions, per-fold validation and
per-iteration curves. Exact rank statistics work on the ranges of
:mod:`furlong.operators.ordering`; nothing orders the whole table in one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.ordering import in_ranges, positions
from furlong.operators.scoring import top_picks_per_group
from furlong.session import stored


# ---------------------------------------------------------------- ROC and AUC


def _score_counts(df: DataFrame, score: str, label: str, group_cols: list[str]) -> DataFrame:
    """Positives and negatives per distinct score (and group): a partial aggregate."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def auc_table(
    df: DataFrame,
    score: str = "pred_prob",
    label: str = "true_label",
    group_cols: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve per group, with ``n_pos`` and ``n_neg``.

    ``auc = sum(pos * (neg_below + neg / 2)) / (P * N)`` over distinct
    scores: the share of (positive, negative) pairs ranked correctly, ties
    counting one half. NULL when a class is absent.
    """
    group_cols = list(group_cols)
    return auc_from_counts(_score_counts(df, score, label, group_cols), score, group_cols, ranges)


def auc_from_counts(
    counts: DataFrame,
    score: str = "pred_prob",
    group_cols: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
) -> DataFrame:
    """:func:`auc_table` from per-score ``pos`` and ``neg`` counts.

    A caller that needs other per-score totals as well aggregates the rows
    once and hands the counts here, so the rows are scanned (and scored) once.
    """
    group_cols = list(group_cols)
    below = Window.partitionBy(*group_cols, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_range = (
        in_ranges(counts.select(*group_cols, score, "pos", "neg"), [*group_cols, score], ranges)
        .withColumn("_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
        .groupBy(*group_cols, "_range")
        .agg(
            F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / F.lit(2.0))).alias("_num"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
    )
    # One row per group and range: the negatives of earlier ranges lie below all positives of a range.
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        per_range.withColumn("_earlier", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
        .groupBy(*group_cols)
        .agg(
            F.sum(F.col("_num") + F.col("pos") * F.col("_earlier")).alias("_num"),
            F.sum("pos").alias("n_pos"),
            F.sum("neg").alias("n_neg"),
        )
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return totals.select(
        *group_cols,
        auc.alias("auc"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
    )


def roc_auc(df: DataFrame, score: str = "pred_prob", label: str = "true_label") -> DataFrame:
    """One row: exact AUC, positives and negatives. Empty input gives a NULL AUC and zero counts."""
    spark = df.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_k"))
    res = auc_table(df, score, label).withColumn("_k", F.lit(1))
    return one.join(res, "_k", "left").select(
        "auc",
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
    )


def roc_curve(
    df: DataFrame,
    score: str = "pred_prob",
    label: str = "true_label",
    drop_intermediate: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """False- and true-positive rates at each distinct threshold, descending.

    Points other than the first and last are dropped when both cumulative
    counts change by equal steps on either side. A start point with a NULL
    threshold and zero rates comes first; ``point`` numbers the kept rows
    from 0. A step is what its score adds, so a point is compared with the
    next one of its range, and the last of a range with the next range's first.
    """
    steps = stored(
        in_ranges(_score_counts(df, score, label, []).withColumn("_desc", -F.col(score)), ["_desc"], ranges), "roc-steps"
    )
    step = F.struct("pos", "neg")
    # One row per range, which a single window can order at any scale.
    by_range = Window.orderBy("_range")
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy("_range").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.min_by(step, "_desc").alias("_first"))
    starts = parts.select(
        "_range",
        F.coalesce(F.sum("_p").over(before), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_fp"),
        F.lead("_first").over(by_range).alias("_next_first"),
        (F.row_number().over(by_range) == 1).alias("_top_range"),
    )
    inside = Window.partitionBy("_range").orderBy("_desc")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = steps.join(F.broadcast(starts), "_range").select(
        F.col(score).alias("threshold"),
        "_desc",
        (F.col("_tp") + F.sum("pos").over(so_far)).alias("tp"),
        (F.col("_fp") + F.sum("neg").over(so_far)).alias("fp"),
        step.alias("_step"),
        F.coalesce(F.lead(step).over(inside), F.col("_next_first")).alias("_next"),
        (F.col("_top_range") & (F.row_number().over(inside) == 1)).alias("_top"),
    )
    if drop_intermediate:
        points = points.filter(F.col("_top") | F.col("_next").isNull() | (F.col("_step") != F.col("_next")))
    numbered = positions(points.select("threshold", "_desc", "tp", "fp"), ["_desc"], name="point", ranges=ranges)
    start = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).alias("tp"), F.lit(0).alias("fp"), F.lit(0).alias("point")
    )
    # The class totals are one row, attached by a constant key.
    totals = parts.agg(F.sum("_p").alias("P"), F.sum("_n").alias("N")).withColumn("_one", F.lit(1))
    return start.unionByName(numbered.drop("_desc")).withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").select(
        F.col("point").cast("int").alias("point"),
        "threshold",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def _quantile_edges(df: DataFrame, key: str, n_bins: int) -> list[float]:
    """Edges at approximate quantiles of ``key``; a value that alone fills a bin gets its own bin."""
    quantiles = df.stat.approxQuantile(key, [i / n_bins for i in range(1, n_bins)], 1.0 / (4 * n_bins))
    hot = {q for q, following in zip(quantiles, quantiles[1:]) if q == following}
    edges = set(quantiles) | {math.nextafter(v, math.inf) for v in hot}
    return [-math.inf, *sorted(e for e in edges if math.isfinite(e)), math.inf]


def approx_roc_auc(
    df: DataFrame,
    score: str = "pred_prob",
    label: str = "true_label",
    n_bins: int = 2000,
) -> DataFrame:
    """Approximate AUC for very large scored tables, with exact class counts.

    Scores are cut at ``n_bins`` approximate quantiles (values that alone
    fill a bin get their own bin) and rows of one bin are treated as ties.
    The error is at most half the largest share of negatives in a bin
    holding distinct scores, about ``1 / (2 * n_bins)``. Two passes: one
    quantile sketch, one grouped count; the bin table is tiny.
    """
    clean = df.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    splits = _quantile_edges(clean, "_s", n_bins)
    if len(splits) < 3:  # no scores at all
        splits = [float("-inf"), 0.0, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin").transform(clean)
    per_bin = binned.groupBy("_bin").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("neg_before", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_num"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"),
    )
    return totals.select(
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
    )


# ------------------------------------------------------- thresholded counts


def confusion_matrix(
    df: DataFrame, threshold: float = 0.5, score: str = "pred_prob", label: str = "true_label"
) -> DataFrame:
    """Four rows (true, predicted) with counts; empty cells are kept as 0."""
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    cells = [(t, p) for t in (0, 1) for p in (0, 1)]
    counts = df.agg(
        *[
            F.count_if((F.col(label) == t) & (pred == p)).alias(f"c{t}{p}")
            for t, p in cells
        ]
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("true_label"),
                        F.lit(p).alias("predicted"),
                        F.col(f"c{t}{p}").cast("long").alias("n"),
                    )
                    for t, p in cells
                ]
            )
        ).alias("c")
    ).select("c.*")


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(
    df: DataFrame, threshold: float = 0.5, score: str = "pred_prob", label: str = "true_label"
) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    A zero denominator gives 0. Computed from one aggregate pass.
    """
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    y = F.col(label)
    c = df.agg(
        F.count_if((y == 0) & (pred == 0)).cast("double").alias("tn"),
        F.count_if((y == 0) & (pred == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (pred == 0)).cast("double").alias("fn"),
        F.count_if((y == 1) & (pred == 1)).cast("double").alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, s0)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, s1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    acc = _safe_div(tn + tp, total)

    def row(name, precision, recall, f1score, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1score.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row(
            "weighted avg",
            _safe_div(p0 * s0 + p1 * s1, total),
            _safe_div(r0 * s0 + r1 * s1, total),
            _safe_div(f0 * s0 + f1 * s1, total),
            total,
        ),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def threshold_sweep(
    df: DataFrame,
    thresholds: tuple[float, ...] = (0.3, 0.4, 0.5, 0.6, 0.7),
    score: str = "pred_prob",
    label: str = "true_label",
) -> DataFrame:
    """Confusion counts and accuracy at several thresholds from a single scan."""
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, t in enumerate(thresholds):
        pred = F.col(score) >= F.lit(float(t))
        aggs += [
            F.count_if((y == 0) & ~pred).alias(f"tn{i}"),
            F.count_if((y == 0) & pred).alias(f"fp{i}"),
            F.count_if((y == 1) & ~pred).alias(f"fn{i}"),
            F.count_if((y == 1) & pred).alias(f"tp{i}"),
        ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tn{i}").cast("long").alias("tn"),
            F.col(f"fp{i}").cast("long").alias("fp"),
            F.col(f"fn{i}").cast("long").alias("fn"),
            F.col(f"tp{i}").cast("long").alias("tp"),
            F.when(F.col("_n") > 0, (F.col(f"tn{i}") + F.col(f"tp{i}")) / F.col("_n")).alias("accuracy"),
        )
        for i, t in enumerate(thresholds)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def error_counts(df: DataFrame, pred_label: str = "pred_label", label: str = "true_label") -> DataFrame:
    """False positives and false negatives from the stored predicted labels."""
    return df.agg(
        F.count_if((F.col(pred_label) == 1) & (F.col(label) == 0)).cast("long").alias("false_positives"),
        F.count_if((F.col(pred_label) == 0) & (F.col(label) == 1)).cast("long").alias("false_negatives"),
    )


def high_confidence(
    df: DataFrame, cutoff: float = 0.7, score: str = "pred_prob", label: str = "true_label"
) -> DataFrame:
    """How many rows score at least ``cutoff`` and how often they are positive."""
    sel = F.col(score) >= F.lit(float(cutoff))
    out = df.agg(
        F.count_if(sel).cast("long").alias("n_selected"),
        F.count_if(sel & (F.col(label) == 1)).cast("long").alias("n_hits"),
    )
    return out.withColumn(
        "hit_rate", F.when(F.col("n_selected") > 0, F.col("n_hits") / F.col("n_selected"))
    )


def misclassified_rows(df: DataFrame, pred_label: str = "pred_label", label: str = "true_label") -> DataFrame:
    """Rows whose stored predicted label disagrees with the outcome, by error kind."""
    return df.filter(F.col(pred_label) != F.col(label)).withColumn(
        "error_kind",
        F.when(F.col(pred_label) == 1, F.lit("false_positive")).otherwise(F.lit("false_negative")),
    )


def top_predictions(df: DataFrame, k: int = 10, score: str = "pred_prob", key: str = "entry_id") -> DataFrame:
    """The ``k`` highest-scored rows (ties by key), numbered from 1.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top
    ``k`` and only those reach the final merge.
    """
    top = df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.withColumn("position", F.row_number().over(w))


# ------------------------------------------------------------- binned summaries


def _linspace_edges(lo: float, hi: float, n_bins: int) -> list[float]:
    return [float(x) for x in np.linspace(lo, hi, n_bins + 1)]


def calibration_edges(lo: float, hi: float, n_bins: int) -> list[float]:
    """Equal-width edges over the observed range, right-closed bins.

    The lowest edge is lowered by 0.1% of the range so the minimum falls in
    bin 1; constant input is first widened by 0.1% each way (0.001 at zero).
    """
    if lo == hi:
        lo = lo - (0.001 * abs(lo) if lo != 0 else 0.001)
        hi = hi + (0.001 * abs(hi) if hi != 0 else 0.001)
        return _linspace_edges(lo, hi, n_bins)
    edges = _linspace_edges(lo, hi, n_bins)
    edges[0] -= (hi - lo) * 0.001
    return edges


def _edge_lookup(edges: list[float], idx):
    arr = F.array(*[F.lit(e) for e in edges])
    return F.element_at(arr, idx)


def equal_width_bins(df: DataFrame, score: str, n_bins: int = 10) -> DataFrame:
    """Add ``bin`` (1..n_bins), ``bin_left`` and ``bin_right`` on the calibration rule.

    Two passes: a min/max aggregate (two numbers reach the driver), then a
    narrow projection comparing each score with literal edges.
    """
    lo, hi = df.agg(F.min(score), F.max(score)).first()
    if lo is None:
        return df.withColumn("bin", F.lit(None).cast("int")).withColumn(
            "bin_left", F.lit(None).cast("double")
        ).withColumn("bin_right", F.lit(None).cast("double"))
    edges = calibration_edges(float(lo), float(hi), n_bins)
    s = F.col(score)
    bin_no = F.lit(1)
    for e in edges[1:-1]:
        bin_no = bin_no + (s > F.lit(e)).cast("int")
    return (
        df.withColumn("bin", bin_no.cast("int"))
        .withColumn("bin_left", _edge_lookup(edges, F.col("bin")))
        .withColumn("bin_right", _edge_lookup(edges, F.col("bin") + 1))
    )


def calibration_bins(
    df: DataFrame, n_bins: int = 10, score: str = "pred_prob", label: str = "true_label"
) -> DataFrame:
    """Count, positives and positive rate per non-empty equal-width score bin."""
    binned = equal_width_bins(df, score, n_bins)
    return (
        binned.groupBy("bin", "bin_left", "bin_right")
        .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col(label) == 1).alias("positive_count"))
        .select(
            "bin",
            "bin_left",
            "bin_right",
            ((F.col("bin_left") + F.col("bin_right")) / 2).alias("bin_center"),
            F.col("count").cast("long"),
            F.col("positive_count").cast("long"),
            (F.col("positive_count") / F.col("count")).alias("accuracy"),
        )
    )


def calibration_by_period(
    df: DataFrame,
    n_bins: int = 10,
    date_col: str = "prev_date",
    score: str = "pred_prob",
    label: str = "true_label",
    unit: str = "month",
) -> DataFrame:
    """:func:`calibration_bins` per calendar period, with the same bin edges in every period.

    Rows without a date form one group with a NULL period.
    """
    binned = equal_width_bins(df, score, n_bins).withColumn(unit, F.trunc(F.col(date_col), unit))
    return (
        binned.groupBy(unit, "bin", "bin_left", "bin_right")
        .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col(label) == 1).alias("positive_count"))
        .withColumn("accuracy", F.col("positive_count") / F.col("count"))
    )


def score_histogram(
    df: DataFrame, n_bins: int = 50, score: str = "pred_prob", label: str = "true_label"
) -> DataFrame:
    """Equal-width histogram of scores per class, each over its own range.

    Bins are left-closed except the last, which also holds the maximum;
    empty bins are kept. A constant class spans value - 0.5 to value + 0.5.
    """
    ranges = df.groupBy(label).agg(F.min(score).alias("lo"), F.max(score).alias("hi")).collect()
    spark = df.sparkSession
    if not ranges:
        return spark.createDataFrame(
            [], "true_label int, bin int, bin_left double, bin_right double, count long"
        )
    cases_bin = None
    bin_rows = []
    for r in ranges:
        lo, hi = float(r["lo"]), float(r["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges = _linspace_edges(lo, hi, n_bins)
        s = F.col(score)
        b = F.lit(1)
        for e in edges[1:-1]:
            b = b + (s >= F.lit(e)).cast("int")
        cond = F.col(label) == F.lit(r[label])
        cases_bin = F.when(cond, b) if cases_bin is None else cases_bin.when(cond, b)
        for i in range(n_bins):
            bin_rows.append((int(r[label]), i + 1, edges[i], edges[i + 1]))
    counts = df.withColumn("_bin", cases_bin).groupBy(label, "_bin").agg(F.count(F.lit(1)).alias("count"))
    frame = spark.createDataFrame(bin_rows, "true_label int, bin int, bin_left double, bin_right double")
    joined = frame.join(
        F.broadcast(counts.select(F.col(label).alias("true_label"), F.col("_bin").alias("bin"), "count")),
        ["true_label", "bin"],
        "left",
    )
    return joined.select(
        "true_label", "bin", "bin_left", "bin_right", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def exact_quantiles(
    df: DataFrame,
    score: str,
    group_col: str,
    probs: tuple[float, ...],
    key: str,
    ranges: int | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position ``p(n-1)``).

    The few wanted positions are broadcast, so all quantiles are picked from the
    ordered rows in one pass. Returns ``group_col, p, value, n``.
    """
    ranked = positions(df.select(group_col, score, key), [score, key], [group_col], ranges=ranges)
    place = F.col("p") * (F.col("n") - 1)
    wanted = (
        df.groupBy(group_col)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_part", place - F.floor(place))
        .withColumn("position", F.explode(F.array_distinct(F.array(F.floor(place) + 1, F.ceil(place) + 1))))
    )
    return (
        ranked.join(F.broadcast(wanted), [group_col, "position"])
        .groupBy(group_col, "p", "n", "_part")
        .agg(F.min(score).alias("_low"), F.max(score).alias("_high"))
        .select(group_col, "p", (F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_part")).alias("value"), "n")
    )


def score_box_stats(
    df: DataFrame,
    score: str = "pred_prob",
    label: str = "true_label",
    key: str = "entry_id",
    ranges: int | None = None,
) -> DataFrame:
    """Quartiles, whiskers and outlier counts per class, as a box plot shows.

    Whiskers are the furthest values within 1.5 IQR of the box.
    """
    q = exact_quantiles(df, score, label, (0.25, 0.5, 0.75), key, ranges)
    box = q.groupBy(label).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = df.select(label, score).join(F.broadcast(box), label)
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    s = F.col(score)
    whisk = fenced.groupBy(label).agg(
        F.min(F.when(s >= low_fence, s)).alias("whisker_low"),
        F.max(F.when(s <= high_fence, s)).alias("whisker_high"),
        F.count_if((s < low_fence) | (s > high_fence)).alias("n_outliers"),
    )
    return box.join(whisk, label).select(
        F.col(label).alias("true_label"),
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("n_outliers").cast("long"),
    )


def approx_score_quantiles(
    df: DataFrame,
    probs: tuple[float, ...] | None = None,
    score: str = "pred_prob",
    label: str = "true_label",
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate score percentiles per class from a mergeable sketch.

    ``percentile_approx`` aggregates partially on the map side; with
    ``accuracy`` A the rank error is at most n / A.
    """
    if probs is None:
        probs = tuple(round(0.05 * i, 2) for i in range(1, 20))
    agg = df.groupBy(label).agg(
        F.percentile_approx(score, list(probs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    pa = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        F.col(label).alias("true_label"),
        F.col("n").cast("long").alias("n"),
        F.posexplode(pa).alias("_i", "p"),
        "_v",
    ).select("true_label", "p", F.element_at("_v", F.col("_i") + 1).alias("value"), "n")


def auc_by_period(
    df: DataFrame,
    date_col: str = "prev_date",
    score: str = "pred_prob",
    label: str = "true_label",
    unit: str = "month",
) -> DataFrame:
    """Rows, positives, positive rate and AUC per calendar period of ``date_col``.

    Rows without a date form one group with a NULL period.
    """
    with_month = df.withColumn("month", F.trunc(F.col(date_col), unit))
    stats = with_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_pos")
    )
    aucs = auc_table(with_month, score, label, ["month"]).select(F.col("month").alias("_m"), "auc")
    return stats.join(aucs, stats["month"].eqNullSafe(aucs["_m"]), "left").select(
        "month",
        F.col("n").cast("long"),
        F.col("n_pos").cast("long"),
        (F.col("n_pos") / F.col("n")).alias("positive_rate"),
        "auc",
    )


__all__ = [
    "auc_table",
    "roc_auc",
    "roc_curve",
    "approx_roc_auc",
    "confusion_matrix",
    "classification_report",
    "threshold_sweep",
    "error_counts",
    "high_confidence",
    "misclassified_rows",
    "top_predictions",
    "calibration_edges",
    "equal_width_bins",
    "calibration_bins",
    "calibration_by_period",
    "score_histogram",
    "exact_quantiles",
    "score_box_stats",
    "approx_score_quantiles",
    "auc_by_period",
]


def pick_hit_rates(
    preds: DataFrame,
    group_col: str = "race_id",
    k: int = 3,
    score: str = "pred_prob",
    label: str = "true_label",
) -> DataFrame:
    """How often the ``k`` highest-scored runners of each group have a positive outcome.

    One row per pick position 1..k: groups that have such a pick, hits and hit
    rate, beside ``base_rate``, the positive share of all rows with a group. When
    grouped by the previous race, runners that met there are ranked against each
    other, but their outcomes come from different later races; the rates tell how
    well scores rank former rivals, not how picks on one race card would do.
    The picks come from the two-stage salted top-k, so a large race does not
    land in one task; rows without a race are left out.
    """
    raced = preds.filter(F.col(group_col).isNotNull())
    picks = top_picks_per_group(raced, group_col, k, score)
    per_pick = picks.groupBy("pick").agg(
        F.count(F.lit(1)).alias("n_races"),
        F.count_if(F.col(label) == 1).alias("hits"),
    )
    base = raced.agg(F.avg(F.col(label).cast("double")).alias("base_rate")).withColumn("_one", F.lit(1))
    return per_pick.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one").select(
        F.col("pick").cast("int").alias("pick"),
        F.col("n_races").cast("long"),
        F.col("hits").cast("long"),
        (F.col("hits") / F.col("n_races")).alias("hit_rate"),
        "base_rate",
    )
