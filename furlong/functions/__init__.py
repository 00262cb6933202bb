"""Column expressions shared by the operators."""

from furlong.functions.columns import (
    is_missing,
    RAW_SCALE,
    nan_to_null,
    sigmoid,
    snap_raw,
    soft_label_expr,
)

__all__ = ["RAW_SCALE", "is_missing", "nan_to_null", "sigmoid", "snap_raw", "soft_label_expr"]
