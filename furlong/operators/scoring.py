"""Scoring rows with a tree-ensemble model stored as a node table.

A model is a set of binary trees. A row goes left at a numeric split when its
value is ``<= threshold``, at a categorical split when its value is exactly in
``left_categories``; a NULL or NaN value goes left when ``missing_left`` is
true. The raw score is the sum of the reached leaf values over all trees.

A pandas UDF walks all trees level by level with NumPy over each Arrow batch; the
flattened model travels as a broadcast variable. Leaf values are added tree by tree and the
sum is snapped to 10 decimals, so that equal scores stay equal. Scoring is narrow (no
shuffle): a table is scored in one map stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import RAW_SCALE, sigmoid
from furlong.operators.entries import eligible_rows
from furlong.session import ship_library


@dataclass
class TreeModel:
    """A tree ensemble with the metadata scoring needs.

    ``nodes`` is a pandas frame in node-table form; a model is small compared
    with the data, so it is held on the driver and shipped to executors.
    """

    nodes: pd.DataFrame
    feature_names: list[str]
    cat_cols: list[str] = field(default_factory=list)
    prob_threshold: float = 0.5
    model_id: int | None = None
    best_params: list[tuple[str, float]] = field(default_factory=list)

    @property
    def num_trees(self) -> int:
        return int(self.nodes["tree_id"].nunique())

    def truncated(self, k: int) -> "TreeModel":
        """The first ``k`` boosting rounds (trees with ``tree_id < k``)."""
        return TreeModel(
            self.nodes[self.nodes["tree_id"] < k].reset_index(drop=True),
            list(self.feature_names),
            list(self.cat_cols),
            self.prob_threshold,
            self.model_id,
            list(self.best_params),
        )


def model_from_tables(nodes: DataFrame, meta: DataFrame | None, model_id: int | None) -> TreeModel:
    """Collect one model's nodes (bounded by the model size) and its metadata row."""
    if model_id is not None and "model_id" in nodes.columns:
        nodes = nodes.filter(F.col("model_id") == F.lit(model_id))
    cols = [
        "tree_id",
        "node_id",
        "feature",
        "threshold",
        "left_categories",
        "missing_left",
        "left_id",
        "right_id",
        "value",
        "cover",
        "gain",
    ]
    pdf = nodes.select(*cols).dropDuplicates(["tree_id", "node_id"]).toPandas()
    pdf = pdf.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    feature_names: list[str]
    cat_cols: list[str] = []
    threshold = 0.5
    best_params: list[tuple[str, float]] = []
    row = None
    if meta is not None:
        m = meta
        if model_id is not None and "model_id" in meta.columns:
            m = meta.filter(F.col("model_id") == F.lit(model_id))
        row = m.first()
    if row is not None:
        d = row.asDict(recursive=True)
        feature_names = list(d["feature_names"])
        cat_cols = list(d.get("cat_cols") or [])
        threshold = 0.5 if d.get("prob_threshold") is None else float(d["prob_threshold"])
        best_params = [(p["name"], p["value"]) for p in (d.get("best_params") or [])]
    else:
        feature_names = sorted(pdf["feature"].dropna().unique().tolist())
    return TreeModel(pdf, feature_names, cat_cols, threshold, model_id, best_params)


def _is_leaf(row) -> bool:
    return row["feature"] is None or (isinstance(row["feature"], float) and np.isnan(row["feature"]))


def _node_id(value) -> int | None:
    """A child pointer as an int, or None when it is missing."""
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return None
    return int(value)


def _leaf_value(row) -> float:
    """A leaf's value; a leaf without a value contributes 0."""
    v = row["value"]
    return 0.0 if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


@dataclass
class FlatModel:
    """All trees of a model flattened into NumPy arrays (global node index)."""

    feature_names: list[str]
    cat_features: list[str]
    categories: list[str]
    feat: np.ndarray
    thr: np.ndarray
    is_cat: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    catmask: np.ndarray
    roots: np.ndarray
    tree_ids: np.ndarray
    max_depth: int

    @cached_property
    def blocks(self) -> list[TreeBlock] | None:
        """All trees for scoring without walking them; None if one has too many leaves."""
        if self.max_depth >= MASK_BITS:
            return None
        trees = [_leaf_masks(self, int(root)) for root in self.roots]
        if any(len(leaves) > MASK_BITS for _, leaves in trees):
            return None
        return [_tree_block(self, trees[i : i + BLOCK_TREES]) for i in range(0, len(trees), BLOCK_TREES)]


def flatten_model(model: TreeModel) -> FlatModel:
    nodes = model.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    index = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
    names = list(model.feature_names)
    extra = sorted(set(nodes["feature"].dropna()) - set(names))
    names += extra
    fpos = {f: i for i, f in enumerate(names)}
    categories = sorted(
        {str(c) for cats in nodes["left_categories"] if cats is not None for c in cats}
    )
    cpos = {c: i for i, c in enumerate(categories)}
    # One extra node at the end: a zero-valued leaf that stands in for any
    # missing child, so a broken path adds 0.
    n = len(nodes) + 1
    zero = n - 1
    feat = np.full(n, -1, dtype=np.int64)
    thr = np.zeros(n)
    is_cat = np.zeros(n, dtype=bool)
    missing_left = np.zeros(n, dtype=bool)
    left = np.arange(n, dtype=np.int64)
    right = np.arange(n, dtype=np.int64)
    value = np.zeros(n)
    cover = np.zeros(n)
    catmask = np.zeros((n, max(1, len(categories))), dtype=bool)
    cat_features = set(model.cat_cols)

    def child(tree_id, pointer) -> int:
        c = _node_id(pointer)
        return zero if c is None else index.get((int(tree_id), c), zero)

    for i, r in enumerate(nodes.to_dict("records")):
        cover[i] = float(r["cover"]) if r["cover"] is not None else 0.0
        if _is_leaf(r):
            value[i] = _leaf_value(r)
            continue
        feat[i] = fpos[r["feature"]]
        missing_left[i] = bool(r["missing_left"]) if r["missing_left"] is not None else False
        left[i] = child(r["tree_id"], r["left_id"])
        right[i] = child(r["tree_id"], r["right_id"])
        cats = r["left_categories"]
        if r["feature"] in cat_features or cats is not None:
            is_cat[i] = True
            cat_features.add(r["feature"])
            for c in cats if cats is not None else []:
                catmask[i, cpos[str(c)]] = True
        else:
            # No value lies at or below a missing threshold, so such a split sends every value right.
            thr[i] = np.nan if r["threshold"] is None else float(r["threshold"])
    roots = np.array(
        [index[(int(t), 0)] for t in sorted(nodes["tree_id"].unique())], dtype=np.int64
    )
    depth = 0
    cur = roots.copy()
    while True:
        inner = feat[cur] >= 0
        if not inner.any():
            break
        depth += 1
        cur = np.concatenate([left[cur[inner]], right[cur[inner]]])
    return FlatModel(
        names,
        [f for f in names if f in cat_features],
        categories,
        feat,
        thr,
        is_cat,
        missing_left,
        left,
        right,
        value,
        cover,
        catmask,
        roots,
        np.array(sorted(nodes["tree_id"].unique())),
        depth,
    )


def encode_matrix(flat: FlatModel, pdf: pd.DataFrame) -> np.ndarray:
    """Rows x features matrix: numeric values (NaN when missing), category codes.

    A category value gets its index in the model's category list, ``-2`` when
    the model never names it (it then goes right at every split) and NaN when
    NULL.
    """
    n = len(pdf)
    X = np.full((n, len(flat.feature_names)), np.nan)
    cpos = {c: float(i) for i, c in enumerate(flat.categories)}
    for j, f in enumerate(flat.feature_names):
        if f not in pdf.columns:
            continue
        col = pdf[f]
        if f in flat.cat_features:
            X[:, j] = [np.nan if v is None else cpos.get(str(v), -2.0) for v in col.tolist()]
        else:
            X[:, j] = pd.to_numeric(col, errors="coerce").astype("float64").to_numpy()
    return X


MASK_BITS = 64
BLOCK_TREES = 64
BLOCK_ROWS = 2048  # at a time, as what they need fits the processor's cache


@dataclass
class SplitTable:
    """What a feature's value leaves of each tree's leaves, as bits, by code of the value.

    Codes count the ``thresholds`` below a number, or are those of categories, then one for
    other categories; the last code is that of a missing value.
    """

    feature: int
    thresholds: np.ndarray | None
    masks: np.ndarray

    def reachable(self, X: np.ndarray) -> np.ndarray:
        x, missing = X[:, self.feature], len(self.masks) - 1
        if self.thresholds is None:
            codes = np.where(x >= 0, x, missing - 1)
        else:
            codes = np.searchsorted(self.thresholds, x)
        return self.masks.take(np.where(np.isnan(x), missing, codes).astype(np.int64), axis=0)


@dataclass
class TreeBlock:
    """Some trees by feature. A row ends at the first leaf that all of its values leave."""

    tables: list[SplitTable]
    values: np.ndarray

    def leaf_values(self, X: np.ndarray) -> np.ndarray:
        """Rows x trees matrix of reached leaf values."""
        left = np.full((len(X), len(self.values)), ~np.uint64(0))
        for table in self.tables:
            left &= table.reachable(X)
        first = np.bitwise_count(~left & (left - np.uint64(1)))
        return self.values.ravel().take(first + np.arange(0, self.values.size, MASK_BITS))


def _leaf_masks(flat: FlatModel, node: int) -> tuple[list[tuple[int, int]], list[float]]:
    """A tree's inner nodes, each with the bits of the leaves on its left, and the leaf values from left to right."""
    if flat.feat[node] < 0:
        return [], [flat.value[node]]
    (left, values), (right, others) = (_leaf_masks(flat, int(side[node])) for side in (flat.left, flat.right))
    return [(node, (1 << len(values)) - 1), *left, *((n, mask << len(values)) for n, mask in right)], values + others


def _tree_block(flat: FlatModel, trees: list[tuple[list[tuple[int, int]], list[float]]]) -> TreeBlock:
    values = np.zeros((len(trees), MASK_BITS))
    splits: dict[tuple[int, bool], list[tuple[int, int, int]]] = {}
    for tree, (nodes, leaves) in enumerate(trees):
        values[tree, : len(leaves)] = leaves
        for node, mask in nodes:
            splits.setdefault((int(flat.feat[node]), bool(flat.is_cat[node])), []).append((tree, node, mask))
    tables = []
    for (feature, named), found in splits.items():
        known = flat.thr[[node for _, node, _ in found]]
        thresholds = None if named else np.unique(known[~np.isnan(known)])
        n_codes = flat.catmask.shape[1] + 1 if named else len(thresholds) + 1
        masks = np.full((n_codes + 1, len(trees)), ~np.uint64(0))
        for tree, node, mask in found:
            right = np.ones(n_codes + 1, bool)
            if named:
                right[: n_codes - 1] = ~flat.catmask[node]
            elif not np.isnan(flat.thr[node]):
                right[: np.searchsorted(thresholds, flat.thr[node]) + 1] = False
            right[-1] = not flat.missing_left[node]
            masks[right, tree] &= ~np.uint64(mask)
        tables.append(SplitTable(feature, thresholds, masks))
    return TreeBlock(tables, values)


def leaves_by_tree(flat: FlatModel, X: np.ndarray) -> Iterator[np.ndarray]:
    """The leaf value that each row reaches, tree by tree.

    One tree at a time needs a few values a row in memory, however many trees there are.
    """
    n = len(X)
    cells, rows = np.asarray(X, float).ravel("F"), np.arange(n)
    column = np.maximum(flat.feat, 0) * n
    children = np.stack([flat.left, flat.right], axis=1).ravel()
    missing = bool(np.isnan(cells).any())
    for root in flat.roots:
        at = np.full(n, root)
        while True:
            inner = flat.feat[at] >= 0
            if not inner.any():
                break
            x = cells[column[at] + rows]
            right = ~(x <= flat.thr[at])
            named = np.flatnonzero(flat.is_cat[at])
            if len(named):
                code = x[named]
                known = code >= 0
                right[named] = ~(flat.catmask[at[named], np.where(known, code, 0).astype(np.int64)] & known)
            if missing:
                gone = np.flatnonzero(np.isnan(x))
                right[gone] = ~flat.missing_left[at[gone]]
            at = children[2 * at + right]  # both children of a leaf are the leaf
        yield flat.value[at]


def leaf_values(flat: FlatModel, X: np.ndarray) -> np.ndarray:
    """Rows x trees matrix of reached leaf values."""
    out = np.empty((len(X), len(flat.roots)))
    for tree, values in enumerate(leaves_by_tree(flat, X)):
        out[:, tree] = values
    return out


def raw_scores(flat: FlatModel, X: np.ndarray) -> np.ndarray:
    """Row sums of the leaf values.

    NumPy's pairwise summation would depend on the number of trees; adding tree by tree
    gives a truncated model the scores of the full one after as many rounds.
    """
    raw = np.zeros(len(X))
    if flat.blocks is None:
        for values in leaves_by_tree(flat, X):
            raw += values
        return snap_array(raw)
    for start in range(0, len(X), BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        for block in flat.blocks:
            for values in block.leaf_values(X[rows]).T:
                raw[rows] += values
    return snap_array(raw)


def snap_array(x: np.ndarray) -> np.ndarray:
    """NumPy twin of :func:`furlong.functions.snap_raw`."""
    return np.floor(x * RAW_SCALE + 0.5) / RAW_SCALE


def _feature_struct(flat: FlatModel, df: DataFrame) -> Column:
    present = [f for f in flat.feature_names if f in df.columns]
    return F.struct(*[F.col(f) for f in present])


def raw_score_udf_column(model: TreeModel, df: DataFrame) -> Column:
    """The raw score as a pandas UDF over an Arrow batch of feature structs."""
    spark = df.sparkSession
    ship_library(spark)
    flat = spark.sparkContext.broadcast(flatten_model(model))

    @F.pandas_udf(T.DoubleType())
    def _raw(features: pd.DataFrame) -> pd.Series:
        fm = flat.value
        return pd.Series(raw_scores(fm, encode_matrix(fm, features)))

    return _raw(_feature_struct(flat.value, df))


# --------------------------------------------------------------- public API


def raw_score(df: DataFrame, model: TreeModel, name: str = "raw") -> DataFrame:
    """Add the raw ensemble score."""
    missing = [f for f in model.feature_names if f not in df.columns and f in set(model.nodes["feature"].dropna())]
    if missing:
        raise ValueError(f"scored table lacks model features: {missing}")
    return df.withColumn(name, raw_score_udf_column(model, df))


def prob_and_label(
    df: DataFrame, threshold: float, raw: str = "raw", link: str = "sigmoid"
) -> DataFrame:
    """``pred_prob`` from the raw score and ``pred_label = pred_prob >= threshold``.

    With the default sigmoid link the score is not a calibrated probability:
    the model regresses a label in (0, 1), so scores cluster above 0.5.
    """
    prob = sigmoid(raw) if link == "sigmoid" else F.col(raw)
    return df.withColumn("pred_prob", prob).withColumn(
        "pred_label", (F.col("pred_prob") >= F.lit(float(threshold))).cast("int")
    )


def prediction_frame(
    test_rows: DataFrame,
    model: TreeModel,
    threshold: float = 0.5,
    label_col: str = "next_top3",
) -> DataFrame:
    """Eligible holdout rows scored by ``model`` with ``true_label`` attached."""
    scored = raw_score(eligible_rows(test_rows), model)
    return prob_and_label(scored, threshold).withColumn("true_label", F.col(label_col)).drop("raw")


def batch_predict(
    df: DataFrame, model: TreeModel, rank_col: str = "prev_rank"
) -> DataFrame:
    """Score a table from a model package: all input columns plus ``pred_prob``, ``pred_label``.

    Rows are filtered to ``rank > 1`` only when the table has the rank
    column; the saved threshold decides the label. One narrow stage.
    """
    rows = eligible_rows(df, rank_col) if rank_col in df.columns else df
    scored = raw_score(rows, model)
    return prob_and_label(scored, model.prob_threshold).drop("raw")


def card_exposure(
    scored: DataFrame, group_col: str = "card_race_id", score: str = "pred_prob", label: str = "pred_label"
) -> DataFrame:
    """Per race card: scored runners, picks at or above the saved threshold and
    the spread of scores.

    A card where every runner is a pick, or none is, or whose scores hardly
    differ, is one where the model says little. One grouped aggregate with a
    map-side partial, so a card holding many runners costs no more than its
    share of the scan.
    """
    return scored.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_runners"),
        F.count_if(F.col(label) == 1).cast("long").alias("n_picks"),
        F.min(score).alias("min_prob"),
        F.max(score).alias("max_prob"),
        F.avg(score).alias("mean_prob"),
        F.stddev_samp(score).alias("std_prob"),
    )


def top_picks_per_group(
    scored: DataFrame,
    group_col: str = "card_race_id",
    k: int = 3,
    score: str = "pred_prob",
    key: str = "entry_id",
    salt_buckets: int = 16,
) -> DataFrame:
    """The ``k`` highest-scored rows of each group, numbered ``pick`` 1..k.

    Two-stage top-k: first within (group, hash salt), which spreads a large
    group over several tasks, then within the group over at most
    ``k * salt_buckets`` survivors.
    """
    order = [F.col(score).desc(), F.col(key).asc()]
    salted = scored.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group_col, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(group_col).orderBy(*order)
    return (
        stage1.withColumn("pick", F.row_number().over(w2))
        .filter(F.col("pick") <= k)
        .drop("_salt", "_r")
    )
