"""How certain an AUC is, when rows come in groups that share their luck.

The groups are drawn again many times, each with all its rows, and the AUC of every draw is
taken. How often a group is in a draw is a Poisson number with mean 1 that follows from a hash of
the group and the draw, so every task knows it without a table of draws, and all draws are judged
in one pass over the rows. (Drawing a fixed number of groups instead would make no difference
beyond a handful of groups.)

Rows lie in ranges of their scores. What a range adds to each draw's AUC depends on the others
only through a few sums, so ranges are summed up alone and joined in order of score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.operators.metrics import roc_auc
from furlong.session import ship_library

DRAWS = 1024
SHARE = 64  # draws whose sums travel together
ROWS = 1024  # rows weighted at a time
SUMS = ["pairs", "pos", "neg", "first_pos", "first_neg", "last_pos", "last_neg"]


def _poisson_table(bits: int = 16) -> np.ndarray:
    """Poisson numbers with mean 1, as often among all ``bits``-bit numbers as they are likely."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(1 << bits) + 0.5) / (1 << bits)).astype(np.float64)


_TIMES = _poisson_table()


def times_drawn(groups: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each group (row), a 64-bit hash, is in each draw (column)."""
    mixed = groups.astype(np.int64).view(np.uint64)[:, None] + (np.arange(draws, dtype=np.uint64) + np.uint64(seed * draws + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return _TIMES[mixed >> np.uint64(48)]


@dataclass
class Span:
    """Rows between two scores, summed up for each draw.

    ``pairs`` counts a positive above a negative row as 1 and beside one as a half. The rows at
    the lowest and the highest score are counted apart, as a neighbour may hold the same score.
    """

    low: float
    high: float
    pairs: np.ndarray
    pos: np.ndarray
    neg: np.ndarray
    first_pos: np.ndarray
    first_neg: np.ndarray
    last_pos: np.ndarray
    last_neg: np.ndarray

    def __add__(self, after: Span) -> Span:
        """This span and one that starts at its highest score or above."""
        pairs = self.pairs + after.pairs + after.pos * self.neg
        first, last = [self.first_pos, self.first_neg], [after.last_pos, after.last_neg]
        if self.high == after.low:
            pairs = pairs + (self.last_pos * after.first_neg - self.last_neg * after.first_pos) / 2
            if self.low == self.high:
                first = [self.first_pos + after.first_pos, self.first_neg + after.first_neg]
            if after.low == after.high:
                last = [self.last_pos + after.last_pos, self.last_neg + after.last_neg]
        return Span(self.low, after.high, pairs, self.pos + after.pos, self.neg + after.neg, *first, *last)


def span_of(scores: np.ndarray, positive: np.ndarray, times: np.ndarray) -> Span:
    """Sum up rows in ascending order of their ``scores``."""
    starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
    pos = np.add.reduceat(times * positive[:, None], starts, axis=0)
    neg = np.add.reduceat(times * ~positive[:, None], starts, axis=0)
    pairs = (pos * (np.cumsum(neg, axis=0) - neg / 2)).sum(0)
    return Span(scores[0], scores[-1], pairs, pos.sum(0), neg.sum(0), pos[0], neg[0], pos[-1], neg[-1])


def _sum_ranges(draws: int, seed: int):
    def sum_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                here = span_of(part["score"].to_numpy(), part["label"].to_numpy() == 1, times_drawn(part["group"].to_numpy(), draws, seed))
                span = here if span is None else span + here
        if span is not None:
            shares = range(0, draws, SHARE)
            columns = {name: [getattr(span, name)[at : at + SHARE].tolist() for at in shares] for name in SUMS}
            yield pd.DataFrame({"share": list(shares), "low": span.low, "high": span.high, **columns})

    return sum_range


def _join_ranges(ranges: pd.DataFrame) -> pd.DataFrame:
    ordered = ranges.sort_values(["low", "high"])
    total = reduce(Span.__add__, [Span(r.low, r.high, *[np.array(getattr(r, name)) for name in SUMS]) for r in ordered.itertuples()])
    both = (total.pos > 0) & (total.neg > 0)
    return pd.DataFrame({"auc": total.pairs[both] / (total.pos[both] * total.neg[both])})


def auc_interval(
    rows: DataFrame, group: str | Column, score: str = "pred_prob", label: str = "true_label", key: str = "entry_id",
    level: float = 0.95, draws: int = DRAWS, seed: int = 7,
) -> DataFrame:
    """One row: the exact ``auc``, the interval from ``low`` to ``high`` around it, and ``n_groups``.

    Rows with equal ``group`` are drawn together; one where it is NULL is a group of its own, known
    by its ``key``. ``label`` is 1 or 0; other rows, and those without a score, take no part. Draws
    with one outcome only do not count. ``low`` and ``high`` are NULL if ``auc`` is. The same
    ``seed`` gives the same interval, however the rows are stored.
    """
    spark = rows.sparkSession
    ship_library(spark)
    group = F.col(group) if isinstance(group, str) else group
    judged = rows.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()).withColumn("_group", group)
    n_groups = judged.groupBy("_group").count().agg(F.sum(F.when(F.col("_group").isNull(), F.col("count")).otherwise(1))).first()[0] or 0
    auc = roc_auc(judged, score, label).first().auc
    low = high = None
    if auc is not None:
        hashed = F.when(F.col("_group").isNull(), F.xxhash64(F.lit("row"), key)).otherwise(F.xxhash64(F.lit("group"), "_group"))
        narrow = judged.select(hashed.alias("group"), F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"), F.col(key).alias("key"))
        # The key keeps a frequent score from filling a range.
        placed = narrow.repartitionByRange("score", "key").sortWithinPartitions("score").drop("key")
        sums = placed.mapInPandas(_sum_ranges(draws, seed), ", ".join(["share int, low double, high double", *[f"{name} array<double>" for name in SUMS]]))
        found = sums.groupBy("share").applyInPandas(_join_ranges, "auc double").toPandas()["auc"]
        if len(found):
            low, high = (float(q) for q in np.quantile(found, [(1 - level) / 2, (1 + level) / 2]))
    return spark.createDataFrame([(auc, low, high, int(n_groups))], "auc double, low double, high double, n_groups long")
