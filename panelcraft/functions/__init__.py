"""Column-level helpers: pure expressions that stay inside whole-stage codegen."""

from panelcraft.functions.columns import (
    all_present,
    clamp,
    finite_or_null,
    is_missing,
    label_top_n,
    log_positive,
    missing_count,
    nan_to_null,
    simple_return,
)

__all__ = [
    "all_present",
    "clamp",
    "finite_or_null",
    "is_missing",
    "label_top_n",
    "log_positive",
    "missing_count",
    "nan_to_null",
    "simple_return",
]
