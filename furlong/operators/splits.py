"""Chronological train/test split and its checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.operators.entries import eligible_rows
from furlong.operators.ordering import nth_value, positions

# Days since the epoch given to a missing date so that it sorts last.
_MISSING_DATE_KEY = 2**31 - 1


def _date_key(date_col: str) -> Column:
    return F.coalesce(F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date")), F.lit(_MISSING_DATE_KEY))


def split_by_date(df: DataFrame, date_col: str = "prev_date", key: str = "entry_id", train_ratio: float = 0.7) -> DataFrame:
    """Add ``split`` as :func:`chronological_split` does, without numbering the rows.

    Only the last training row is looked for; each row then tells its part from its own date
    and key. ``df`` is read several times, so it should be stored; its keys must be integers.
    """
    cut = int(float(df.count()) * float(train_ratio))
    if not cut:
        return df.withColumn("split", F.lit("test"))
    keyed = df.select(key, _date_key(date_col).alias("_date_key"))
    day, before = nth_value(keyed, "_date_key", cut)
    last, _ = nth_value(keyed.filter(F.col("_date_key") == day), key, cut - before)
    in_train = (_date_key(date_col) < day) | ((_date_key(date_col) == day) & (F.col(key) <= last))
    return df.withColumn("split", F.when(in_train, "train").otherwise("test"))


def chronological_split(
    df: DataFrame,
    date_col: str = "prev_date",
    key: str = "entry_id",
    train_ratio: float = 0.7,
    ranges: int | None = None,
) -> DataFrame:
    """Earliest ``train_ratio`` of rows are 'train', the rest 'test'.

    Rows are ordered by date (missing dates last) and then by the unique
    ``key``; ``cut = floor(n * train_ratio)`` is computed in double precision
    over all rows, winners included. Adds ``position`` (1-based) and ``split``.
    The order is found over ranges of (date, key), so no task sees more than a
    range of rows even when one date holds a large share of them.
    Positions are computed on the (key, date) projection only and joined back
    on the key, so the full rows keep their partitioning.
    """
    keyed = df.select(key, _date_key(date_col).alias("_date_key"))
    n = df.count()
    cut = int(float(n) * float(train_ratio))
    placed = positions(keyed, ["_date_key", key], ranges=ranges).select(
        key,
        "position",
        F.when(F.col("position") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
    return df.join(placed, key, "inner")


def split_counts(split_df: DataFrame) -> DataFrame:
    """Rows, eligible rows and eligible positives per part; both parts always present."""
    eligible = F.col("prev_rank") > 1
    counts = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(eligible).alias("n_eligible"),
        F.count_if(eligible & (F.col("next_top3") == 1)).alias("n_positive"),
    )
    spark = split_df.sparkSession
    parts = spark.createDataFrame([("train",), ("test",)], "split string")
    return parts.join(F.broadcast(counts), "split", "left").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_eligible", "n_positive")],
    )


def straddling_races(split_df: DataFrame, race_col: str = "race_id") -> DataFrame:
    """Races with rows on both sides of the split: a leakage check."""
    return (
        split_df.filter(F.col(race_col).isNotNull())
        .groupBy(race_col)
        .agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        )
        .filter((F.col("n_train") > 0) & (F.col("n_test") > 0))
        .select(race_col, F.col("n_train").cast("long"), F.col("n_test").cast("long"))
    )


def split_part(split_df: DataFrame, part: str, eligible_only: bool = True) -> DataFrame:
    """Rows of one part, optionally only the eligible ones, without helper columns."""
    rows = split_df.filter(F.col("split") == part).drop("position", "split")
    return eligible_rows(rows) if eligible_only else rows
