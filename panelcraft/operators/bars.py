"""Bars: resampling prints, unpivoting vendor frames, picking bar versions.

Vendor files repeat bars: every monthly delivery carries the previous month's
complete bar and the current month's partial one, some files land twice, and
fields go missing.  These operators reduce that to one bar per symbol and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import all_present, missing_count, simple_return
from panelcraft.schemas import BAR_FIELDS, PRICE_FIELDS


def bar_is_complete(fields=BAR_FIELDS) -> Column:
    """All six bar fields non-null and not NaN; a zero or infinite price counts."""
    return all_present(list(fields), floating_cols=[f for f in fields if f != "volume"])


def complete_bars(df: DataFrame, fields=BAR_FIELDS) -> DataFrame:
    """Drop every bar with any missing field, even one no later step uses."""
    return df.where(bar_is_complete(fields))


def period_start(ts: Column, unit: str) -> Column:
    """First day of the calendar ``unit`` ('day', 'week' or 'month') holding ``ts``."""
    day = F.to_date(ts)
    if unit == "day":
        return day
    if unit == "week":
        return F.trunc(day, "week")
    if unit == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unsupported bar unit: {unit}")


def _ohlc(price: str, order: list[str]) -> list[Column]:
    """open/close by an ordering; among rows tying on it open takes the smallest
    price and close the largest (struct comparison ends with the price)."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(price).alias("p")))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(price).alias("p")))
    return [
        first["p"].alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        last["p"].alias("close"),
    ]


_EPOCH = dt.datetime(1970, 1, 1)


def time_id_key(ts: str, tie: str) -> Column:
    """An exact, order-preserving number for (ts, tie), with ``tie`` a bigint.

    Microseconds since the epoch scaled by 2^64, plus the tie shifted to be
    non-negative: comparing keys compares ts first and tie second.  As a
    DECIMAL(38,0) it is a fixed-width aggregation buffer, so ``min_by`` /
    ``max_by`` over it plan as a hash aggregate, where a struct ordering would
    force a sort of every input row.
    """
    at = F.col(ts).cast("timestamp_ntz")
    span = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    offset = F.lit(str(2 ** 63)).cast("decimal(38,0)")
    # From the clock's parts, which no session time zone shifts.
    seconds = F.datediff(at, F.lit(_EPOCH).cast("date")).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    micros = (seconds + F.extract(F.lit("SECOND"), at)) * 1_000_000
    return micros.cast("decimal(38,0)") * span + (F.col(tie).cast("decimal(38,0)") + offset)


def resample_prints(
    prints: DataFrame,
    unit: str = "month",
    symbol: str = "symbol",
    ts: str = "ts",
    price: str = "price",
    size: str = "size",
    trade_id: str = "trade_id",
) -> DataFrame:
    """One OHLCV bar per symbol and calendar period from intraday trade prints.

    Copies of a trade (same ``trade_id``, identical rows) count once and prints
    without a price are ignored.  open/close are the prices of the first/last
    trade by (ts, trade_id); every sale condition counts; arrival time plays
    no part.

    Plan: two hash aggregates.  Removing copies shuffles on the whole print,
    which spreads a hot symbol evenly; the bar aggregate then combines
    map-side, so a symbol holding a large share of all prints is reduced to one
    partial row per task before the second, small, shuffle.
    """
    trades = (prints.where(F.col(price).isNotNull())
              .select(symbol, ts, price, size, trade_id)
              .distinct()
              .withColumn("_key", time_id_key(ts, trade_id)))
    return (trades
            .groupBy(F.col(symbol).alias("symbol"), period_start(F.col(ts), unit).alias("trade_date"))
            .agg(F.min_by(price, "_key").alias("open"),
                 F.max(price).alias("high"),
                 F.min(price).alias("low"),
                 F.max_by(price, "_key").alias("close"),
                 F.sum(size).cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("trade_count")))


def resample_events(
    events: DataFrame,
    unit: str = "day",
    entity: str = "user_id",
    ts: str = "ts",
    value: str = "value",
    event_id: str = "event_id",
) -> DataFrame:
    """OHLC bars from an event stream: price = ``value``, symbol = ``entity`` as text.

    Rows missing the entity, time or value (or with a NaN value) are ignored.
    open/close by (ts, event_id), ties resolved to the smallest/largest price;
    volume counts rows, repeated rows included.
    """
    rows = events.where(F.col(entity).isNotNull() & F.col(ts).isNotNull()
                        & F.col(value).isNotNull() & ~F.isnan(value))
    return (rows
            .groupBy(F.col(entity).cast("string").alias("symbol"),
                     period_start(F.col(ts), unit).alias("trade_date"))
            .agg(*_ohlc(value, [ts, event_id]), F.count(F.lit(1)).alias("volume")))


def unpivot_wide_bars(wide: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Turn a wide vendor frame (one bar struct per symbol column) into long bars.

    The symbol is the column name upper-cased with ``_`` read as ``.``
    (``qzn_ol`` is ``QZN.OL``).  A null struct is "no bar that month" and gives
    no row; null or NaN fields inside a struct are kept as stored.
    """
    symbol_cols = [c for c in wide.columns if c != date_col]
    long = wide.unpivot([date_col], symbol_cols, "column", "bar")
    return (long.where(F.col("bar").isNotNull())
            .select(F.upper(F.translate("column", "_", ".")).alias("symbol"),
                    F.col(date_col).alias("trade_date"),
                    *[F.col(f"bar.{f}").alias(f) for f in BAR_FIELDS]))


def latest_bar_versions(feed: DataFrame) -> DataFrame:
    """The feed's current view: one complete bar per (symbol, trade_date).

    The bar comes from the greatest delivery that holds a complete copy, and
    within it from the copy landed last; identical copies count once and the
    latest landing time is reported.  An incomplete later copy never replaces a
    complete earlier one, and a month's partial bar stays until replaced.
    One aggregate with map-side combine; the struct ordering is
    (delivery_id, delivered_at, fields) so ties resolve deterministically.
    """
    version = F.max(F.struct("delivery_id", "delivered_at", *BAR_FIELDS)).alias("v")
    return (complete_bars(feed)
            .groupBy("symbol", "trade_date").agg(version)
            .select("symbol", "trade_date", *[F.col(f"v.{f}").alias(f) for f in BAR_FIELDS],
                    F.col("v.delivery_id").alias("delivery_id"),
                    F.col("v.delivered_at").alias("delivered_at")))


def newest_delivery(feed: DataFrame) -> DataFrame:
    """Rows of the greatest delivery_id, whenever they landed (re-landings included).

    The maximum is a scalar subquery that Spark evaluates once and applies as a
    filter; no join is needed.
    """
    newest = feed.select(F.max("delivery_id")).scalar()
    return feed.where(F.col("delivery_id") == newest)


def distinct_complete_bars(rows: DataFrame, by=()) -> DataFrame:
    """Complete bars, one per (``by``..., symbol, trade_date); differing copies
    resolved by the latest ``delivered_at``."""
    keys = [*by, "symbol", "trade_date"]
    version = F.max(F.struct("delivered_at", *BAR_FIELDS)).alias("v")
    return (complete_bars(rows)
            .groupBy(*keys).agg(version)
            .select(*keys, *[F.col(f"v.{f}").alias(f) for f in BAR_FIELDS]))


def latest_bars(bars: DataFrame, n: int = 2, by: str = "symbol", order: str = "trade_date") -> DataFrame:
    """The ``n`` most recent bars per symbol with ``recency`` 1 (latest), 2, ...

    ``row_number <= n`` over a descending window plans as a WindowGroupLimit, so
    each task keeps only n rows per symbol before the window sort.
    """
    w = Window.partitionBy(by).orderBy(F.col(order).desc())
    return (bars.withColumn("recency", F.row_number().over(w))
            .where(F.col("recency") <= n))


def bar_returns(bars: DataFrame, by: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Price and adjusted return of every bar against the symbol's previous bar.

    Offsets count rows, so a missing month is bridged.  Null on a symbol's first
    bar and when the previous value is null or zero.
    """
    w = Window.partitionBy(by).orderBy(order)
    return (bars
            .withColumn("ret", simple_return("close", F.lag("close").over(w)))
            .withColumn("ret_adj", simple_return("adj_close", F.lag("adj_close").over(w)))
            .withColumn("bar_number", F.row_number().over(w)))


def recent_bars(
    feed: DataFrame,
    universe: DataFrame,
    lookback_months: int = 2,
    as_of=None,
) -> DataFrame:
    """Recent bars for a universe of symbols from landed vendor files.

    Keeps bars of symbols in ``universe`` (exact match) dated from the first day
    of the month ``lookback_months - 1`` months before ``as_of``'s month through
    ``as_of``.  ``as_of`` defaults to the date of the latest landing.  Each
    (symbol, trade_date) keeps one copy: from its greatest delivery, the one
    landed last, and among those the one with the fewest missing fields.
    Incomplete bars are kept as stored.
    """
    if as_of is None:
        as_of_col = F.to_date(feed.select(F.max("delivered_at")).scalar())
    else:
        as_of_col = F.lit(as_of).cast("date")
    start = F.add_months(F.trunc(as_of_col, "month"), -(lookback_months - 1))
    rows = (feed.join(universe.select("symbol").distinct(), "symbol", "left_semi")
            .where((F.col("trade_date") >= start) & (F.col("trade_date") <= as_of_col)))
    holes = missing_count(list(BAR_FIELDS), floating_cols=list(PRICE_FIELDS))
    version = F.max(F.struct("delivery_id", "delivered_at", (-holes).alias("neg_missing"),
                             *BAR_FIELDS)).alias("v")
    return (rows.groupBy("symbol", "trade_date").agg(version)
            .select("symbol", "trade_date", *[F.col(f"v.{f}").alias(f) for f in BAR_FIELDS],
                    F.col("v.delivery_id").alias("delivery_id")))


def delivery_summary(feed: DataFrame) -> DataFrame:
    """Per delivery: landing window, size, symbols, bars and complete bars covered."""
    complete = bar_is_complete()
    return (feed.groupBy("delivery_id").agg(
        F.min("delivered_at").alias("first_landed"),
        F.max("delivered_at").alias("last_landed"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("symbol", "trade_date").alias("bars"),
        F.count_distinct(F.when(complete, F.col("symbol")), F.col("trade_date")).alias("complete_bars"),
        F.min("trade_date").alias("min_trade_date"),
        F.max("trade_date").alias("max_trade_date"),
    ))
