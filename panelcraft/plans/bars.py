"""Jobs over landed vendor bars and trade prints: resamples, views and deltas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.plans.sql import missing, present
from panelcraft.schemas import BAR_FIELDS
from panelcraft.sources.tables import read_table

log = logging.getLogger(__name__)

_FIELDS = ", ".join(BAR_FIELDS)
_COMPLETE = " AND ".join([present(c) for c in BAR_FIELDS if c != "volume"] + ["volume IS NOT NULL"])


def _struct(*names) -> str:
    return "struct_pack(" + ", ".join(f"{n} := {n}" for n in names) + ")"


def _ohlcv_sql(source: str, period: str, price: str, order: str) -> str:
    s = f"struct_pack(o1 := ts, o2 := {order}, p := {price})"
    return (f"min({s}).p AS open, max({price}) AS high, min({price}) AS low, max({s}).p AS close")


# ----------------------------------------------------------- trades -> bars

def monthly_bars_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """One monthly OHLCV bar per symbol from the intraday trade prints."""
    return B.resample_prints(read_table(spark, root, "trades"), unit="month")


def _trade_bars_sql(period: str) -> str:
    return f"""
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades WHERE price IS NOT NULL)
SELECT symbol, CAST({period} AS DATE) AS trade_date, {_ohlcv_sql('t', period, 'price', 'trade_id')},
       CAST(sum(size) AS BIGINT) AS volume, count(DISTINCT trade_id) AS trade_count
FROM t GROUP BY ALL"""


MONTHLY_BARS_FROM_TRADES_SQL = _trade_bars_sql("date_trunc('month', ts)")


def daily_bars_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """One daily OHLCV bar per symbol and trading day from the trade prints."""
    return B.resample_prints(read_table(spark, root, "trades"), unit="day")


DAILY_BARS_FROM_TRADES_SQL = _trade_bars_sql("CAST(ts AS DATE)")


def event_bars_resample(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC bars from the event stream, first/last by (ts, event_id)."""
    return B.resample_events(read_table(spark, root, "events"), unit="day")


EVENT_BARS_RESAMPLE_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS symbol, CAST(ts AS DATE) AS trade_date,
       {_ohlcv_sql('events', '', 'value', 'event_id')}, count(*) AS volume
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {present('value')}
GROUP BY ALL"""


# ----------------------------------------------------------- vendor frames

def _wide(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_wide")


def unpivot_vendor_frame(spark: SparkSession, root: str) -> DataFrame:
    """The wide vendor download as one long bar row per symbol and month."""
    return B.unpivot_wide_bars(_wide(spark, root))


_UNPIVOT_CTE = f"""
u AS (SELECT upper(replace(col, '_', '.')) AS symbol, trade_date,
             {', '.join(f'bar.{c} AS {c}' for c in BAR_FIELDS)}
      FROM (UNPIVOT vendor_wide ON COLUMNS(* EXCLUDE trade_date) INTO NAME col VALUE bar))"""
UNPIVOT_VENDOR_FRAME_SQL = f"WITH {_UNPIVOT_CTE} SELECT * FROM u"


def wide_frame_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest complete bar in the wide download, with both returns.

    Symbols skipped for having fewer than two complete bars are logged, those of columns
    without any bar included.
    """
    wide = _wide(spark, root)
    for row in _skipped(wide).collect():  # one row for each column at most
        log.warning("wide frame: skipped %s (%s, %d complete bars)", row["symbol"], row["reason"], row["bars"])
    return R.records_from_bars(B.complete_bars(B.unpivot_wide_bars(wide)), read_table(spark, root, "securities"))


def _skipped(wide: DataFrame) -> DataFrame:
    bars = B.unpivot_wide_bars(wide)
    columns = wide.sparkSession.createDataFrame(
        [(c.upper().replace("_", "."),) for c in wide.columns if c != "trade_date"], "symbol string")
    empty = columns.join(bars, "symbol", "left_anti").selectExpr("symbol", "'short_history' AS reason", "0L AS bars")
    return R.short_history(bars).unionByName(empty)


def wide_frame_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of the wide download skipped for having under two complete bars."""
    return _skipped(_wide(spark, root))


def _delta_sql(bars_cte: str) -> str:
    return f"""
{bars_cte},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS recency FROM bars),
l AS (SELECT * FROM r WHERE recency = 1), p AS (SELECT * FROM r WHERE recency = 2)
SELECT l.trade_date, coalesce(s.isin, l.symbol) AS ticker, 'Ordinary Shares' AS security_type,
       l.close, l.volume,
       CASE WHEN p.close = 0 THEN NULL ELSE (l.close - p.close) / p.close END AS ret,
       CASE WHEN p.adj_close = 0 THEN NULL ELSE (l.adj_close - p.adj_close) / p.adj_close END AS ret_adj
FROM l JOIN p ON l.symbol = p.symbol LEFT JOIN securities s ON s.symbol = l.symbol"""


WIDE_FRAME_DELTA_SQL = _delta_sql(f"WITH {_UNPIVOT_CTE}, bars AS (SELECT * FROM u WHERE {_COMPLETE})")


# ----------------------------------------------------------- bar feed

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_feed")


def complete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar with all six fields present, unchanged."""
    return B.complete_bars(_feed(spark, root))


COMPLETE_BARS_SQL = f"SELECT * FROM bar_feed WHERE {_COMPLETE}"


def bar_feed_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The feed's current view: one complete bar per symbol and month."""
    return B.latest_bar_versions(_feed(spark, root))


_LATEST_VERSIONS_CTE = f"""
v AS (SELECT symbol, trade_date, max({_struct('delivery_id', 'delivered_at', *BAR_FIELDS)}) AS v
      FROM bar_feed WHERE {_COMPLETE} GROUP BY ALL),
lv AS (SELECT symbol, trade_date, {', '.join(f'v.{c} AS {c}' for c in BAR_FIELDS)},
              v.delivery_id AS delivery_id, v.delivered_at AS delivered_at FROM v)"""
BAR_FEED_LATEST_VERSIONS_SQL = f"WITH {_LATEST_VERSIONS_CTE} SELECT * FROM lv"


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Price and adjusted returns of every current bar against the previous one."""
    view = B.bar_returns(B.latest_bar_versions(_feed(spark, root)))
    return view.select("symbol", "trade_date", "close", "adj_close", "ret", "ret_adj")


def _lag_ret(c: str, name: str) -> str:
    prev = f"lag({c}) OVER (PARTITION BY symbol ORDER BY trade_date)"
    return f"CASE WHEN {prev} = 0 THEN NULL ELSE ({c} - {prev}) / {prev} END AS {name}"


BAR_RETURNS_SQL = (f"WITH {_LATEST_VERSIONS_CTE} SELECT symbol, trade_date, close, adj_close, "
                   f"{_lag_ret('close', 'ret')}, {_lag_ret('adj_close', 'ret_adj')} FROM lv")


def map_isin(spark: SparkSession, root: str) -> DataFrame:
    """Every feed symbol translated to the identifier the raw panel stores."""
    return R.symbol_map(_feed(spark, root), read_table(spark, root, "securities"))


MAP_ISIN_SQL = """
SELECT f.symbol, coalesce(s.isin, f.symbol) AS ticker, s.isin IS NOT NULL AS mapped
FROM (SELECT DISTINCT symbol FROM bar_feed) f LEFT JOIN securities s ON s.symbol = f.symbol"""


def _newest_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.distinct_complete_bars(B.newest_delivery(_feed(spark, root)))


def latest_bar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The last two complete bars per symbol in the newest delivery."""
    pairs = B.latest_bars(_newest_bars(spark, root), n=2)
    return pairs.select("symbol", pairs["recency"].cast("int").alias("recency"), "trade_date", *BAR_FIELDS)


_NEWEST_CTE = f"""
d AS (SELECT * FROM bar_feed WHERE delivery_id = (SELECT max(delivery_id) FROM bar_feed)),
dv AS (SELECT symbol, trade_date, max({_struct('delivered_at', *BAR_FIELDS)}) AS v
       FROM d WHERE {_COMPLETE} GROUP BY ALL),
bars AS (SELECT symbol, trade_date, {', '.join(f'v.{c} AS {c}' for c in BAR_FIELDS)} FROM dv)"""
LATEST_BAR_PAIRS_SQL = f"""WITH {_NEWEST_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS recency FROM bars)
SELECT symbol, CAST(recency AS INTEGER) AS recency, trade_date, {_FIELDS} FROM r WHERE recency <= 2"""


def monthly_delta(spark: SparkSession, root: str) -> DataFrame:
    """One raw record per symbol from the newest delivery, keyed by ISIN.

    How many universe symbols the delivery cannot turn into a record is logged by reason
    (see :func:`rejected_symbols` for the symbols).
    """
    securities = read_table(spark, root, "securities")
    rejected = R.rejected_symbols(B.newest_delivery(_feed(spark, root)), securities)
    for row in rejected.groupBy("reason").count().collect():
        log.warning("newest delivery: %d symbols rejected (%s)", row["count"], row["reason"])
    return R.records_from_bars(_newest_bars(spark, root), securities)


MONTHLY_DELTA_SQL = _delta_sql(f"WITH {_NEWEST_CTE}")


def rejected_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the newest delivery cannot turn into a raw record, with a reason."""
    feed = _feed(spark, root)
    return R.rejected_symbols(B.newest_delivery(feed), read_table(spark, root, "securities"))


REJECTED_SYMBOLS_SQL = f"""
WITH d AS (SELECT * FROM bar_feed WHERE delivery_id = (SELECT max(delivery_id) FROM bar_feed)),
landed AS (SELECT CAST(min(delivered_at) AS DATE) AS dd FROM d),
per AS (SELECT symbol, count(DISTINCT CASE WHEN {_COMPLETE} THEN trade_date END) AS bars FROM d GROUP BY symbol),
listed AS (SELECT DISTINCT symbol FROM securities, landed
           WHERE listed_on <= dd AND (delisted_on IS NULL OR delisted_on >= dd)),
u AS (SELECT coalesce(per.symbol, listed.symbol) AS symbol, per.bars
      FROM per FULL OUTER JOIN listed ON per.symbol = listed.symbol)
SELECT symbol, CASE WHEN bars IS NULL THEN 'no_bars' ELSE 'short_history' END AS reason,
       CAST(coalesce(bars, 0) AS BIGINT) AS bars
FROM u WHERE coalesce(bars, 0) < 2"""


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Raw records for every month of the feed's history."""
    view = B.latest_bar_versions(_feed(spark, root))
    return R.records_from_bars(view, read_table(spark, root, "securities"), latest_only=False)


HISTORY_BACKFILL_SQL = f"""
WITH {_LATEST_VERSIONS_CTE},
r AS (SELECT symbol, trade_date, close, volume, {_lag_ret('close', 'ret')}, {_lag_ret('adj_close', 'ret_adj')},
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM lv)
SELECT r.trade_date, coalesce(s.isin, r.symbol) AS ticker, 'Ordinary Shares' AS security_type,
       r.close, r.volume, r.ret, r.ret_adj
FROM r LEFT JOIN securities s ON s.symbol = r.symbol WHERE rn > 1"""


def recent_universe_bars(spark: SparkSession, root: str) -> DataFrame:
    """The security master's bars of the last two months up to the latest landing."""
    return B.recent_bars(_feed(spark, root), read_table(spark, root, "securities"), lookback_months=2)


_MISSING = " + ".join(
    [f"CAST(({missing(c)}) AS INTEGER)" for c in BAR_FIELDS if c != "volume"]
    + ["CAST((volume IS NULL) AS INTEGER)"])
RECENT_UNIVERSE_BARS_SQL = f"""
WITH a AS (SELECT CAST(max(delivered_at) AS DATE) AS as_of FROM bar_feed),
r AS (SELECT b.*, -({_MISSING}) AS neg_missing FROM bar_feed b, a
      WHERE b.symbol IN (SELECT symbol FROM securities)
        AND b.trade_date >= CAST(date_trunc('month', a.as_of) - INTERVAL 1 MONTH AS DATE)
        AND b.trade_date <= a.as_of),
v AS (SELECT symbol, trade_date, max({_struct('delivery_id', 'delivered_at', 'neg_missing', *BAR_FIELDS)}) AS v
      FROM r GROUP BY ALL)
SELECT symbol, trade_date, {', '.join(f'v.{c} AS {c}' for c in BAR_FIELDS)}, v.delivery_id AS delivery_id FROM v"""


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed delivery: size, landing window, months covered, complete bars."""
    return B.delivery_summary(_feed(spark, root))


DELIVERY_SUMMARY_SQL = f"""
SELECT delivery_id, min(delivered_at) AS first_landed, max(delivered_at) AS last_landed,
       count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, trade_date)) AS bars,
       count(DISTINCT CASE WHEN {_COMPLETE} THEN (symbol, trade_date) END) AS complete_bars,
       min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date
FROM bar_feed GROUP BY delivery_id"""
