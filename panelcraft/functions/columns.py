"""Scalar column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they compile into the
surrounding whole-stage-codegen span; none calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means "missing" in vendor files; Spark treats it as a number, so null it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c: Column | str) -> Column:
    """Null for NaN, +Infinity and -Infinity; other values unchanged."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True when a field is null, or NaN for a floating column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def all_present(cols, floating_cols=()) -> Column:
    """True when every column is non-null and every floating column is not NaN.

    A zero or infinite value is present; only null and NaN count as missing.
    """
    floating = set(floating_cols)
    conds = [~is_missing(c, c in floating) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def missing_count(cols, floating_cols=()) -> Column:
    """Number of missing (null or NaN) fields among ``cols``."""
    floating = set(floating_cols)
    parts = [is_missing(c, c in floating).cast("int") for c in cols]
    return reduce(lambda a, b: a + b, parts)


def simple_return(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous, null when previous is null or zero."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev)


def clamp(c: Column | str, lower, upper) -> Column:
    """Clip into [lower, upper]; a null input stays null (never becomes a bound).

    ``least(greatest(x, lo), hi)`` would turn a null into a bound, so the clip is
    written as a CASE expression.
    """
    c = _col(c)
    lo, hi = F.lit(lower).cast("double"), F.lit(upper).cast("double")
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def log_positive(c: Column | str) -> Column:
    """Natural log, null when the argument is null, zero or negative."""
    c = _col(c)
    return F.when(c > 0, F.log(c))


def label_top_n(rank: Column | str, top_n: int = 10) -> Column:
    """'BUY' for ranks up to ``top_n`` (ties at the cut included), else 'HOLD'."""
    return F.when(_col(rank) <= F.lit(top_n), F.lit("BUY")).otherwise(F.lit("HOLD"))
