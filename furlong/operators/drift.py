"""Do the rows to be scored look like the rows a model was fitted on?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import nan_to_null
from furlong.operators.ordering import in_ranges
from furlong.session import stored

GROUPS = 10
# Stands in for a share of zero, whose logarithm does not exist.
LEAST_SHARE = 1e-4


def _value_counts(rows: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Rows per feature and value: ``number`` for numeric features, ``text`` for categories, neither if missing."""
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("feature"), nan_to_null(c).cast("double").alias("number"), no_text.alias("text")) for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), no_number.alias("number"), F.col(c).alias("text")) for c in categorical]
    return rows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.feature", "cell.number", "cell.text").agg(
        F.count(F.lit(1)).alias("n")
    )


def group_edges(counts: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Per feature, the smallest values with at least 1, 2 ... ``groups - 1`` parts of all rows at or below them.

    Exact: values are ordered in ranges, and rows below a range come from totals per range.
    """
    ordered = stored(in_ranges(counts.filter("number is not null").select("feature", "number", "n"), ["feature", "number"]), "values")
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per feature and range, at most the features plus the partitions.
    starts = ordered.groupBy("feature", "_range").agg(F.sum("n").alias("_n")).select(
        "feature", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(feature).alias("_all")
    )
    inside = Window.partitionBy("feature", "_range").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ordered.join(F.broadcast(starts), ["feature", "_range"]).withColumn("_upto", F.col("_before") + F.sum("n").over(inside))
    # The value at which i parts are reached: parts up to it, less the parts up to the value before.
    parts = F.floor(F.col("_upto") * groups / F.col("_all")) - F.floor((F.col("_upto") - F.col("n")) * groups / F.col("_all"))
    first_part = F.floor((F.col("_upto") - F.col("n")) * groups / F.col("_all")) + 1
    return (
        reached.filter((parts > 0) & (first_part < groups))
        .select("feature", "number", F.explode(F.sequence(first_part, F.least(first_part + parts - 1, F.lit(groups - 1)))).alias("_part"))
        .groupBy("feature")
        .agg(F.collect_list("number").alias("edges"))
    )


def feature_drift(train: DataFrame, scored: DataFrame, features: list[str], categorical: list[str]) -> DataFrame:
    """Population stability index of each feature between training rows and rows to score.

    Numbers are grouped at the tenths of the training values, categories by their exact text,
    and missing values form a group of their own. ``drift`` sums ``(q - p) ln(q / p)`` over the
    groups, where p and q are a group's shares of training and scored rows. All results are
    NULL when either side has no rows.
    """
    numeric = [f for f in features if f not in categorical]
    known = stored(_value_counts(train, numeric, categorical), "value-counts")
    new = _value_counts(scored, numeric, categorical)
    both = known.withColumn("m", F.lit(0)).unionByName(new.withColumnRenamed("n", "m").withColumn("n", F.lit(0)))
    above = F.size(F.filter("edges", lambda edge: edge < F.col("number")))
    # One row per numeric feature.
    grouped = both.join(F.broadcast(group_edges(known)), "feature", "left").withColumn(
        "group", F.when(F.col("number").isNotNull(), F.coalesce(above, F.lit(0)).cast("string")).otherwise(F.col("text"))
    )
    per_feature = Window.partitionBy("feature")
    shares = (
        grouped.groupBy("feature", "group")
        .agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
        .select(
            "feature",
            F.col("group").isNull().alias("missing"),
            F.try_divide("n", F.sum("n").over(per_feature)).alias("p"),
            F.try_divide("m", F.sum("m").over(per_feature)).alias("q"),
        )
    )
    p, q = (F.when(F.col(c) == 0, F.lit(LEAST_SHARE)).otherwise(F.col(c)) for c in ("p", "q"))
    absent = [F.coalesce(F.sum(F.when(F.col("missing"), F.col(c))), F.lit(0.0)) for c in ("p", "q")]
    complete = F.count("p") * F.count("q") > 0
    found = shares.groupBy("feature").agg(
        F.when(complete, F.sum((q - p) * F.ln(q / p))).alias("drift"),
        F.when(complete, absent[0]).alias("missing_train"),
        F.when(complete, absent[1]).alias("missing_cards"),
    )
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(F.broadcast(found), "feature", "left")
