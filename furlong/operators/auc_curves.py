"""Exact AUCs of many score columns of the same rows, such as the scores after each boosting round.

As a table of their own, rows times rounds would take many times the space of the rows. So each
batch of rows packs the scores of a round, four bytes each, by score range. The packs of a round
and range are then sorted and counted together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from furlong.functions import RAW_SCALE

PACKED = "curve int, range long, pos binary, neg binary"
_LOW_BITS = 28
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _pieces(raw: np.ndarray) -> dict[int, bytes]:
    """Sorted scores by range, as offsets in it; equal scores are those equal after snapping."""
    units = np.sort(np.floor(raw * RAW_SCALE + 0.5).astype(np.int64))
    place = units >> _LOW_BITS
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(units)]
    low = (units & ((1 << _LOW_BITS) - 1)).astype(np.uint32)
    return {int(place[a]): low[a:b].tobytes() for a, b in zip(cuts, cuts[1:]) if b > a}


def packed(curves: Iterable[tuple[int, np.ndarray]], outcome: np.ndarray) -> pd.DataFrame:
    """Scores of (number, scores) pairs against a 0/1 ``outcome``; other outcomes take no part."""
    positive, negative, rows = outcome == 1, outcome == 0, []
    for number, raw in curves:
        pos, neg = _pieces(raw[positive]), _pieces(raw[negative])
        # A curve without outcomes still has a row, and an AUC that is not known.
        rows += [(number, r, pos.get(r, b""), neg.get(r, b"")) for r in pos.keys() | neg.keys() or {0}]
    return pd.DataFrame(rows, columns=["curve", "range", "pos", "neg"])


def _count_pairs(key: tuple, packs: pd.DataFrame) -> pd.DataFrame:
    """Twice the pairs in the right order within a range, ties counting half."""
    pos, neg = (np.sort(np.frombuffer(b"".join(packs[c]), np.uint32)) for c in ("pos", "neg"))
    pairs = int(np.searchsorted(neg, pos, "left").sum() + np.searchsorted(neg, pos, "right").sum())
    return pd.DataFrame({"curve": [key[0]], "range": [key[1]], "pairs": [pairs], "n_pos": [len(pos)], "n_neg": [len(neg)]})


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query within the block as soon as it ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def aucs(packs: DataFrame) -> dict[int, float | None]:
    """The exact AUC of each curve; None if an outcome is absent."""
    counted = packs.groupBy("curve", "range").applyInPandas(_count_pairs, "curve int, range long, pairs long, n_pos long, n_neg long")
    with _shuffles_deleted(packs.sparkSession):
        ranges = counted.collect()
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for r in sorted(ranges, key=lambda r: (r.curve, r.range)):
        total = totals[r.curve]
        total[0] += r.pairs + 2 * r.n_pos * total[2]
        total[1] += r.n_pos
        total[2] += r.n_neg
    return {c: right / (2 * pos * neg) if pos and neg else None for c, (right, pos, neg) in totals.items()}
