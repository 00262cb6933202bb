"""Turning model scores into probabilities learned from known outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import stored


def calibrate(scored: DataFrame, known: DataFrame, raw: str = "raw", label: str = "next_top3", name: str = "top3_prob") -> DataFrame:
    """Add ``name``: the share of positive outcomes to expect at a row's raw score.

    The calibration is the non-decreasing function of the score that lies closest to the
    outcomes of ``known``, a straight line between known scores and level beyond them. Scores
    are rounded to nine decimals. Outcomes are averaged per score first and stored, so the fit,
    which reads its input several times, reads distinct scores only. Without known outcomes
    ``name`` is NULL.
    """
    per_score = stored(
        known.filter(F.col(label).isNotNull())
        .groupBy(F.round(raw, 9).alias("_score"))
        .agg(F.avg(F.col(label).cast("double")).alias("_share"), F.count(F.lit(1)).cast("double").alias("_rows")),
        "outcomes-by-score",
    )
    if per_score.isEmpty():
        return scored.withColumn(name, F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="_score", labelCol="_share", weightCol="_rows", predictionCol=name).fit(per_score)
    return fit.transform(scored.withColumn("_score", F.round(raw, 9))).drop("_score")
