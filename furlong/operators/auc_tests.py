"""Whether one model ranks the same rows better than another, or only seems to by chance.

The AUC is a mean over positive rows of the share of negative rows below them, and over
negative rows of the share of positive rows above them. How much these shares differ between
two models from row to row gives the standard error of the difference of their AUCs (DeLong,
DeLong and Clarke-Pearson 1988).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.ordering import in_ranges
from furlong.operators.scoring import TreeModel, raw_score
from furlong.session import stored


def counts_below(scores: DataFrame) -> DataFrame:
    """For each ``model`` and ``score``: its rows of either ``label``, ``pos`` and ``neg``, and all those below."""
    counts = scores.groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    placed = stored(in_ranges(counts, ["model", "score"]), "score-ranges")
    earlier = Window.partitionBy("model").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("model", "_range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    before = before.select("model", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "pn"])
    here = Window.partitionBy("model", "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("p_here", F.coalesce(F.sum("pos").over(here), F.lit(0))).withColumn("n_here", F.coalesce(F.sum("neg").over(here), F.lit(0)))
    return within.join(F.broadcast(before), ["model", "_range"]).select(
        "model", "score", "pos", "neg", (F.col("p_here") + F.col("p_before")).alias("pos_below"), (F.col("n_here") + F.col("n_before")).alias("neg_below")
    )


def compare_aucs(rows: DataFrame, models: list[TreeModel], label: str = "next_top3", decimals: int = 9) -> DataFrame:
    """One row for each pair of ``models``, the one with the lower id first.

    ``auc_a``, ``auc_b`` and their ``difference``; its ``std_error``, NULL with fewer than two
    rows of either outcome; ``z``, and ``p_value``, the chance that a standard normal value lies
    at least as far from 0, both NULL without an error above 0. Scores equal after rounding to
    ``decimals`` count as ties. Rows need a 0 or 1 in ``label``; others take no part.
    """
    spark, models = rows.sparkSession, sorted(models, key=lambda m: m.model_id)
    scored = rows.filter(F.col(label).isin(0, 1))
    for i, model in enumerate(models):
        scored = raw_score(scored, model, f"_raw{i}")
    each = F.array(*[F.struct(F.lit(i).alias("model"), F.round(f"_raw{i}", decimals).alias("score")) for i in range(len(models))])
    long = stored(
        scored.select(F.col(label).alias("label"), F.monotonically_increasing_id().alias("row"), each.alias("_scores")).select("row", "label", F.inline("_scores")),
        "scores-by-model",
    )
    n_pos, n_neg = long.filter("model = 0").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    below = (F.col("neg_below") + F.col("neg") / 2) / n_neg if n_neg else F.lit(None)
    above = (n_pos - F.col("pos_below") - F.col("pos") / 2) / n_pos if n_pos else F.lit(None)
    shares = long.join(counts_below(long), ["model", "score"]).withColumn("share", F.when(F.col("label") == 1, below).otherwise(above))
    by_row = shares.groupBy("row", "label").agg(*[F.max(F.when(F.col("model") == i, F.col("share"))).alias(f"_m{i}") for i in range(len(models))])
    pairs = [(a, b) for b in range(len(models)) for a in range(b)]
    found = by_row.groupBy("label").agg(
        F.count(F.lit(1)),
        *[F.avg(f"_m{i}").alias(f"mean{i}") for i in range(len(models))],
        *[F.var_samp(F.col(f"_m{b}") - F.col(f"_m{a}")).alias(f"var{a}_{b}") for a, b in pairs],
    )
    stats = {r.label: r for r in found.collect()}
    out = []
    for a, b in pairs:
        auc_a, auc_b = (stats[1][f"mean{i}"] if 1 in stats else None for i in (a, b))
        difference = None if auc_a is None else auc_b - auc_a
        error = math.sqrt(stats[1][f"var{a}_{b}"] / n_pos + stats[0][f"var{a}_{b}"] / n_neg) if min(n_pos, n_neg) > 1 else None
        z = difference / error if error else None
        p_value = None if z is None else math.erfc(abs(z) / math.sqrt(2))
        out.append((int(models[a].model_id), int(models[b].model_id), auc_a, auc_b, difference, error, z, p_value))
    return spark.createDataFrame(
        out, "model_a long, model_b long, auc_a double, auc_b double, difference double, std_error double, z double, p_value double"
    )
