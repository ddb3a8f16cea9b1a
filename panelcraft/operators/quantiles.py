"""Pooled quantiles of a column: exact (interpolated) and approximate.

Spark's exact ``percentile`` aggregate gathers every distinct value into one task,
which does not scale.  :func:`exact_quantiles` instead locates each needed order
statistic with bounded work per task:

1. one pass computes the count and a quantile sketch (``percentile_approx``);
2. the sketch brackets each wanted rank; a second pass counts the values below
   and inside the bracket;
3. once a bracket holds at most ``max_bracket_rows`` values, those values are
   sorted in one task and the order statistic is read off; a larger bracket is
   narrowed again with a sketch of just its values.

Only a handful of scalars ever reach the driver.  Quantiles then enter later
plans as literals, so winsorizing is a narrow projection with no join.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
MAX_BRACKET_ROWS = 1_000_000
DIRECT_ROWS = 250_000


def _direct(values: DataFrame, ranks) -> dict:
    """Sort every value in one task (callers bound the count) and read the ranks."""
    row = values.agg(F.sort_array(F.collect_list("x")).alias("s")).select(
        *[F.element_at("s", r + 1).alias(f"r{r}") for r in ranks]).first()
    return {r: row[f"r{r}"] for r in ranks}


def _count_in(values: DataFrame, brackets) -> dict:
    """Per rank: values below its bracket and values inside it, in one pass."""
    x = F.col("x")
    row = values.agg(*[
        c for r, (a, b) in brackets.items() for c in (
            F.sum(F.when(x < a, 1).otherwise(0)).alias(f"b{r}"),
            F.sum(F.when((x >= a) & (x <= b), 1).otherwise(0)).alias(f"i{r}"))
    ]).first()
    return {r: (row[f"b{r}"] or 0, row[f"i{r}"] or 0) for r in brackets}


def _halve(values: DataFrame, r: int, a: float, b: float):
    """Keep the half of [a, b] (split by value) that holds rank ``r``."""
    mid = a + (b - a) / 2.0
    upto = values.agg(F.sum(F.when(F.col("x") <= mid, 1).otherwise(0))).first()[0] or 0
    return (a, mid) if r < upto else (math.nextafter(mid, math.inf), b)


def _bracketed(values: DataFrame, brackets: dict, max_rows: int, accuracy: int) -> dict:
    """Exact order statistics from value brackets meant to hold each rank.

    A bracket that holds its rank and at most ``max_rows`` values is sorted in
    one task.  A larger one is narrowed with a sketch of its own values; when a
    sketch misses its rank or stops shrinking (heavy ties), the bracket is
    halved by value instead, so every round shrinks it.
    """
    x = F.col("x")
    out: dict = {}
    active = dict(brackets)
    while active:
        counts = _count_in(values, active)
        small, nxt, sketches = {}, {}, []
        for r, (a, b) in active.items():
            below, inside = counts[r]
            if not (below <= r < below + inside):
                lo, hi = values.agg(F.min("x"), F.max("x")).first()
                nxt[r] = _halve(values, r, lo, hi) if (a, b) == (lo, hi) else (lo, hi)
            elif a == b:
                out[r] = a
            elif inside <= max_rows:
                small[r] = (a, b, below)
            else:
                local = (r - below) / max(inside - 1, 1)
                margin = 2.0 / accuracy
                qs = [max(0.0, local - margin), min(1.0, local + margin)]
                sketches.append((r, a, b, F.percentile_approx(F.when((x >= a) & (x <= b), x), qs, accuracy)))
        if small:
            picks = values.agg(*[
                F.sort_array(F.collect_list(F.when((x >= a) & (x <= b), x))).alias(f"s{r}")
                for r, (a, b, _) in small.items()
            ]).select(*[F.element_at(f"s{r}", r - below + 1).alias(f"v{r}")
                        for r, (_, _, below) in small.items()]).first()
            out.update({r: picks[f"v{r}"] for r in small})
        if sketches:
            row = values.agg(*[q.alias(f"q{r}") for r, _, _, q in sketches]).first()
            for r, a, b, _ in sketches:
                qa, qb = row[f"q{r}"]
                nxt[r] = _halve(values, r, a, b) if (qa, qb) == (a, b) else (qa, qb)
        active = nxt
    return out


def exact_quantiles(df: DataFrame, column: str, probs, max_bracket_rows: int = MAX_BRACKET_ROWS,
                    accuracy: int = DEFAULT_ACCURACY, direct_rows: int = DIRECT_ROWS):
    """Linearly interpolated quantiles over all non-null values of ``column``.

    For p the value sits at position h = p (n - 1) of the ascending values
    x_0 .. x_{n-1}: x_floor(h) + (h - floor(h)) (x_floor(h)+1 - x_floor(h)).
    Returns ``(list_of_quantiles, n)``; quantiles are None when n = 0.

    The single value column is persisted for the few passes and released
    before returning.  Pass one computes n together with a sketch bracket per
    quantile; up to ``direct_rows`` values are then sorted directly, more go
    through the bracketed selection.
    """
    values = (df.select(F.col(column).cast("double").alias("x"))
              .where(F.col("x").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        margin = 2.0 / accuracy
        qs = [q for p in probs for q in (max(0.0, p - margin), min(1.0, p + margin))]
        first = values.agg(F.count(F.lit(1)).alias("n"),
                           F.percentile_approx("x", qs, accuracy).alias("q")).first()
        n = first["n"]
        if n == 0:
            return [None for _ in probs], 0
        positions = [p * (n - 1) for p in probs]
        wanted = {}
        for i, h in enumerate(positions):
            bracket = (first["q"][2 * i], first["q"][2 * i + 1])
            for r in (math.floor(h), min(math.floor(h) + 1, n - 1)):
                wanted[r] = bracket
        if n <= min(direct_rows, max_bracket_rows):
            stats = _direct(values, sorted(wanted))
        else:
            stats = _bracketed(values, wanted, max_bracket_rows, accuracy)
    finally:
        values.unpersist()
    result = []
    for h in positions:
        k = math.floor(h)
        lo, hi = stats[k], stats[min(k + 1, n - 1)]
        result.append(lo + (h - k) * (hi - lo))
    return result, n


def quantile_bounds(df: DataFrame, column: str = "ret_adj", lower: float = 0.01, upper: float = 0.99,
                    **kwargs):
    """Exact pooled winsorization bounds ``(lower_bound, upper_bound, n)``."""
    (lo, hi), n = exact_quantiles(df, column, [lower, upper], **kwargs)
    return lo, hi, n


def approx_quantile_bounds(df: DataFrame, column: str = "ret_adj", lower: float = 0.01,
                           upper: float = 0.99, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate bounds from one sketch pass, as a one-row DataFrame.

    ``percentile_approx`` returns observed values whose rank is within
    n / ``accuracy`` of the exact position, so the default accuracy keeps the
    rank error a tenth of 0.001 n.  Memory is bounded by the sketch, not by n.
    """
    x = F.col(column).cast("double")
    agg = df.where(x.isNotNull()).agg(
        F.percentile_approx(x, [lower, upper], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("q")[0].alias("lower_bound"), F.col("q")[1].alias("upper_bound"),
                      F.col("n").cast("bigint").alias("n"))


def grouped_quantile_bounds(df: DataFrame, by, column: str = "ret_adj", lower: float = 0.01,
                            upper: float = 0.99, max_group_rows: int = MAX_BRACKET_ROWS) -> DataFrame:
    """Exact interpolated bounds per group, as a DataFrame (by..., lower_bound, upper_bound).

    Groups with at most ``max_group_rows`` values are sorted in one task each and
    read off in a single pass; larger groups go through :func:`exact_quantiles`.
    The number of groups must be small (one row per group reaches the driver).
    """
    by = list(by)
    x = F.col(column).cast("double")
    values = df.where(x.isNotNull()).select(*by, x.alias("x"))
    sizes = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    large = [r for r in sizes.collect() if r["n"] > max_group_rows]
    small = sizes.where(F.col("n") <= max_group_rows)

    def at(p):
        h = F.lit(p) * (F.col("n") - 1)
        k = F.floor(h)
        lo = F.element_at("s", (k + 1).cast("int"))
        hi = F.element_at("s", F.least(k + 2, F.col("n")).cast("int"))
        return lo + (h - k) * (hi - lo)

    exact = (values.join(small.select(*by), by, "left_semi")
             .groupBy(*by).agg(F.sort_array(F.collect_list("x")).alias("s"), F.count(F.lit(1)).alias("n"))
             .select(*by, at(lower).alias("lower_bound"), at(upper).alias("upper_bound")))
    if not large:
        return exact
    rows = []
    for r in large:
        cond = None
        for b in by:
            c = F.col(b) == F.lit(r[b])
            cond = c if cond is None else cond & c
        (lo, hi), _ = exact_quantiles(values.where(cond), "x", [lower, upper])
        rows.append(tuple(r[b] for b in by) + (lo, hi))
    schema = exact.schema
    return exact.unionByName(df.sparkSession.createDataFrame(rows, schema))
