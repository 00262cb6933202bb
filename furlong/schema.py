"""Column names of the entry tables and the default feature preset."""

from __future__ import annotations

from pyspark.sql import types as T

# Previous-race id written by the feed when the real id was lost.
FEED_DEFAULT_RACE_ID = 1900010100000000

# Columns the training workflow needs besides the features.
REQUIRED_COLUMNS = ["prev_rank", "race_id", "prev_margin", "next_top3", "prev_date"]

# The seven numeric features and the one categorical feature, in model order.
NUMERIC_FEATURES = [
    "body_weight",
    "weight_change",
    "carried_weight",
    "carried_ratio",
    "career_starts",
    "rest_interval",
    "starts_since_layoff",
]
CATEGORICAL_FEATURES = ["sex"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Sex codes a clean row carries: male, female, gelding.
SEX_CODES = ["牡", "牝", "セ"]

ENTRY_COLUMNS = [
    "entry_id",
    "race_id",
    "horse_id",
    "horse_name",
    "prev_date",
    "prev_rank",
    "prev_margin",
    "next_top3",
    *NUMERIC_FEATURES,
    "sex",
    "source_file",
    "loaded_at",
]

PREDICTION_COLUMNS = [
    "entry_id",
    "race_id",
    "prev_date",
    "prev_rank",
    "prev_margin",
    "true_label",
    "pred_prob",
    "pred_label",
]

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_categories", T.ArrayType(T.StringType())),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cover", T.LongType()),
        T.StructField("gain", T.DoubleType()),
    ]
)

PARAMS_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
)
