"""Global order statistics without gathering rows in one task.

A window with no ``partitionBy`` moves every row into one task. The date split, fold
assignment, exact AUC, ROC points and exact quantiles need a place in a global order, so they
share one plan for tables of every size: rows are range-partitioned on the whole order, whose
last key is unique, so that no value, however frequent, fills a partition alone. What lies
before a range is then known from one row of totals per range (and group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import stored

# monotonically_increasing_id keeps the partition number above this bit and counts rows below it.
_ROW_BITS = 33


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order``, with the number of each row's range as ``_range``.

    Without ``ranges`` the session's shuffle partitions are used, and adaptive execution joins
    small neighbours. Rows equal in ``order`` share a range. A plan that reads the result twice
    must store it in between, as ranges are drawn anew each time.
    """
    cut = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    return cut.withColumn("_range", F.spark_partition_id())


def positions(
    df: DataFrame,
    keys: list[str],
    group_cols: list[str] | tuple[str, ...] = (),
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``keys`` order within its group.

    ``keys`` must be unique within a group. Group columns may hold NULL, which forms a group
    of its own. Rows are numbered in one sorted pass and stored; each group's rows before a
    range come from the counts per group and range.
    """
    groups = list(group_cols)
    order = [*groups, *keys]
    numbered = stored(
        in_ranges(df, order, ranges).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).drop("_range"),
        "ordered",
    ).withColumn("_range", F.shiftright("_row", _ROW_BITS))
    parts = numbered.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("_range").alias("_start_range"),
        *[F.col(c).alias(f"_start_{c}") for c in groups],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = [F.col("_range") == F.col("_start_range")] + [F.col(c).eqNullSafe(F.col(f"_start_{c}")) for c in groups]
    # Without groups there is one start per partition, which is small at any scale.
    placed = numbered.join(starts if groups else F.broadcast(starts), reduce(lambda a, b: a & b, same))
    return placed.select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))


_BUCKETS = 4096


def nth_value(df: DataFrame, col: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value (from 1) of an integer column, and how many rows lie below it.

    Rows are neither sorted nor moved: each pass counts them in at most 4096 buckets and goes
    on inside the one that holds the ``n``-th. A pass narrows the range by that factor, so six
    suffice for any 64-bit value. ``df`` should be stored, and needs ``n`` rows without NULL.
    """
    low, high = df.agg(F.min(col), F.max(col)).first()
    below = 0
    while low < high:
        width = (high - low) // _BUCKETS + 1
        inside = df.filter(F.col(col).between(low, high)).withColumn("_bucket", F.expr(f"(`{col}` - {low}) div {width}"))
        for r in inside.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("low"), F.max(col).alias("high")).orderBy("_bucket").collect():
            if below + r.n >= n:
                low, high = r.low, r.high
                break
            below += r.n
    return low, below
