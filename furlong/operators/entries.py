"""Entry-table maintenance: current versions, eligibility, data issues, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import is_missing
from furlong.schema import (
    CATEGORICAL_FEATURES,
    FEED_DEFAULT_RACE_ID,
    NUMERIC_FEATURES,
    REQUIRED_COLUMNS,
    SEX_CODES,
)


def current_entries(entries: DataFrame, key: str = "entry_id", version: str = "loaded_at") -> DataFrame:
    """One row per entry: the version with the greatest ``loaded_at``.

    Rows sharing key and version are identical copies, so any of them may
    win. Written as a grouped ``max_by`` rather than a ranking window so the
    map side already collapses repeats and corrections: a key holding a large
    share of the rows is pre-aggregated before the shuffle. Merging the same
    delivery twice, or deliveries in any order, gives the same result.
    """
    cols = entries.columns
    others = [c for c in cols if c != key]
    latest = entries.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def merge_deliveries(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the current table: later ``loaded_at`` replaces earlier."""
    return current_entries(current.unionByName(delivery))


def eligible_rows(df: DataFrame, rank_col: str = "prev_rank") -> DataFrame:
    """Entries that lost their previous race: ``rank > 1``.

    Winners, rank 0 (did not finish) and missing ranks are dropped. A NaN
    rank would compare above 1 in Spark, so a floating rank is guarded.
    """
    rank = F.col(rank_col)
    cond = rank > 1
    if dict(df.dtypes).get(rank_col) in ("double", "float"):
        cond = cond & ~F.isnan(rank)
    return df.filter(cond)


ISSUE_NAMES = [
    "missing_race",
    "default_race",
    "missing_date",
    "missing_rank",
    "rank_zero",
    "missing_margin",
    "missing_feature",
    "unknown_sex",
]


def entry_issues(current: DataFrame) -> DataFrame:
    """One row per entry and data problem that makes it unusable or suspect."""
    any_feature_missing = None
    for c in NUMERIC_FEATURES:
        m = is_missing(c)
        any_feature_missing = m if any_feature_missing is None else (any_feature_missing | m)
    checks = {
        "missing_race": F.col("race_id").isNull(),
        "default_race": F.col("race_id") == F.lit(FEED_DEFAULT_RACE_ID),
        "missing_date": F.col("prev_date").isNull(),
        "missing_rank": F.col("prev_rank").isNull(),
        "rank_zero": F.col("prev_rank") == 0,
        "missing_margin": is_missing("prev_margin"),
        "missing_feature": any_feature_missing,
        "unknown_sex": F.col("sex").isNull() | ~F.col("sex").isin(SEX_CODES),
    }
    flagged = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    )
    return current.select(
        "entry_id", F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("issue")
    )


def table_profile(
    entries: DataFrame,
    required: list[str] | None = None,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
) -> DataFrame:
    """Size of the table and presence, kind and missing count of each checked column.

    All counts come from one aggregate pass; NaN counts as missing for
    floating columns.
    """
    required = REQUIRED_COLUMNS if required is None else required
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    categorical = CATEGORICAL_FEATURES if categorical is None else categorical
    types = dict(entries.dtypes)
    checked = [(c, "required", None) for c in required]
    checked += [(c, "feature", "numeric") for c in numeric]
    checked += [(c, "feature", "category") for c in categorical]

    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for i, (c, _, _) in enumerate(checked):
        if c in types:
            miss = F.col(c).isNull()
            if types[c] in ("double", "float"):
                miss = miss | F.isnan(c)
            aggs.append(F.count_if(miss).alias(f"_m{i}"))
    totals = entries.agg(*aggs)

    rows = []
    for i, (c, role, kind) in enumerate(checked):
        present = c in types
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(role).alias("role"),
                F.lit(kind).cast("string").alias("kind"),
                F.lit(present).alias("present"),
                F.col("_n_rows").cast("long").alias("n_rows"),
                F.lit(len(entries.columns)).alias("n_columns"),
                (F.col(f"_m{i}") if present else F.lit(None)).cast("long").alias("n_missing"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
