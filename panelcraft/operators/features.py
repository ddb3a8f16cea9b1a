"""Per-ticker time-series features and per-month cross-sectional z-scores.

Offsets count rows within a ticker (``ROWS`` frames, never ``RANGE``), so a
missing month is bridged silently.  A rolling result is null unless every row
of its frame exists and holds a value: Spark aggregates partial frames, so each
frame is guarded by ``count(col) == length``.

All series features share one window specification, so Spark plans a single
exchange by ticker and a single sort for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import clamp, log_positive
from panelcraft.schemas import FEATURE_NAMES

RAW_FEATURES = list(FEATURE_NAMES)
ZSCORED = RAW_FEATURES + ["target"]


def winsorize(df: DataFrame, lower, upper, column: str = "ret_adj", out: str = "ret_win") -> DataFrame:
    """Clamp ``column`` to [lower, upper] as ``out``; missing stays missing."""
    if lower is None or upper is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, clamp(column, lower, upper))


def _series(by, order) -> Window:
    return Window.partitionBy(*by).orderBy(order)


def rolling_sum(c: str, start: int, end: int, by=("ticker",), order="trade_date") -> Column:
    """Sum over rows start..end relative to the current row; null unless all present."""
    frame = _series(by, order).rowsBetween(start, end)
    length = end - start + 1
    return F.when(F.count(c).over(frame) == length, F.sum(c).over(frame))


def rolling_std(c: str, start: int, end: int, by=("ticker",), order="trade_date") -> Column:
    """Sample standard deviation over rows start..end; null unless all present."""
    frame = _series(by, order).rowsBetween(start, end)
    length = end - start + 1
    return F.when(F.count(c).over(frame) == length, F.stddev_samp(c).over(frame))


def forward_returns(df: DataFrame, by=("ticker",), order="trade_date") -> DataFrame:
    """target_raw = next row's ret_adj (unclipped); target = next row's ret_win."""
    w = _series(by, order)
    return (df.withColumn("target_raw", F.lead("ret_adj", 1).over(w))
            .withColumn("target", F.lead("ret_win", 1).over(w)))


def reversal(df: DataFrame, by=("ticker",), order="trade_date") -> DataFrame:
    """rev_1m = previous row's ret_win; the sign is not flipped."""
    return df.withColumn("rev_1m", F.lag("ret_win", 1).over(_series(by, order)))


def momentum(df: DataFrame, by=("ticker",), order="trade_date") -> DataFrame:
    """mom_6m / mom_12m: plain sums of ret_win over rows t-6..t-2 and t-12..t-2."""
    return (df.withColumn("mom_6m", rolling_sum("ret_win", -6, -2, by, order))
            .withColumn("mom_12m", rolling_sum("ret_win", -12, -2, by, order)))


def volatility(df: DataFrame, by=("ticker",), order="trade_date") -> DataFrame:
    """vol_3m / vol_6m: sample deviation of ret_win over rows t-3..t-1 and t-6..t-1."""
    return (df.withColumn("vol_3m", rolling_std("ret_win", -3, -1, by, order))
            .withColumn("vol_6m", rolling_std("ret_win", -6, -1, by, order)))


def size_liquidity(df: DataFrame) -> DataFrame:
    """log_size = ln(close x volume) when positive (traded value, not market value);
    turnover = volume as a double (not divided by shares outstanding)."""
    value = F.col("close") * F.col("volume").cast("double")
    return (df.withColumn("log_size", log_positive(value))
            .withColumn("turnover", F.col("volume").cast("double")))


def series_features(df: DataFrame, by=("ticker",), order="trade_date") -> DataFrame:
    """All per-ticker features and targets in one window pass."""
    out = forward_returns(df, by, order)
    out = reversal(out, by, order)
    out = momentum(out, by, order)
    out = volatility(out, by, order)
    return size_liquidity(out)


MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a small derived frame and mark it for broadcast after checking its size.

    The frame is checkpointed (so it is computed once and its row count is
    exact), then hinted for broadcast only when it has at most ``max_rows``
    rows; otherwise it is returned as is and joined with a shuffle.
    """
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small


def cross_sectional_zscore(df: DataFrame, columns=ZSCORED, by=("trade_date",),
                           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``<col>_z`` = (x - mean) / sample deviation over the non-null x of the date.

    Null when x is null, when the date has fewer than two values, or when the
    deviation is zero.  No row is dropped.

    Plan: the per-date statistics are one aggregate (map-side combined) with one
    row per date, joined back by broadcast once their row count is checked.
    Their size is the number of distinct dates, not of tickers, so a wide
    cross-section is never gathered into a single task the way a window by
    date would.
    """
    by = list(by)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    stats = df.groupBy(*by).agg(*aggs)
    joined = df.join(broadcast_if_small(stats, max_broadcast_rows), by, "left")
    zs = []
    for c in columns:
        m, s, n = F.col(f"_m_{c}"), F.col(f"_s_{c}"), F.col(f"_n_{c}")
        zs.append(F.when((n >= 2) & (s != 0), (F.col(c) - m) / s).alias(f"{c}_z"))
    return joined.select(*df.columns, *zs)
