"""Jobs over whole panels: corrections, renamed securities, order and feature quintiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions import simple_return
from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.operators.ranking import order_panel
from panelcraft.plans import sql as S
from panelcraft.plans.bars import (
    BAR_FEED_LATEST_VERSIONS_SQL, HISTORY_BACKFILL_SQL, MONTHLY_BARS_FROM_TRADES_SQL, history_backfill)
from panelcraft.plans.features import clean_raw_panel, feature_build
from panelcraft.schemas import MODEL_FEATURES, RAW
from panelcraft.sources.sinks import replace_table
from panelcraft.sources.tables import read_table, work_location

log = logging.getLogger(__name__)

KEY = ["trade_date", "ticker"]


# ----------------------------------------------------------- corrections

def restate(stored: DataFrame, vendor: DataFrame) -> DataFrame:
    """The stored panel with the vendor's values where it has a usable row.

    A vendor row is usable when its close is above 0, its close and returns are finite and
    no other such row has its key.  ``status`` tells ``replaced``, ``added`` and ``kept``
    rows apart.  A stored security type stays.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("close", "ret", "ret_adj")]
    values = F.struct("security_type", "close", "volume", "ret", "ret_adj")
    usable = (vendor.where((F.col("close") > 0) & finite[0] & finite[1] & finite[2])
              .groupBy(*KEY).agg(F.count("*").alias("rows"), F.first(values).alias("new"))
              .where("rows = 1").drop("rows"))
    both = stored.select(*KEY, values.alias("old")).join(usable, KEY, "full_outer")
    newest = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
              for c in ("close", "volume", "ret", "ret_adj")]
    status = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced"))
    return both.select(*KEY, F.coalesce("old.security_type", "new.security_type").alias("security_type"),
                       *newest, status.alias("status"))


def raw_restatement(spark: SparkSession, root: str) -> DataFrame:
    """The raw panel corrected from the vendor's newest bars, written as a new table.

    Vendor rows that were not used are counted in the log, as are the stored keys that
    the cleaning drops.
    """
    vendor = history_backfill(spark, root)
    location = work_location(spark, "market-raw-restated")
    replace_table(restate(clean_raw_panel(spark, root), vendor), location)
    result = spark.read.parquet(location)
    log.info("raw_restatement: %d vendor rows not used",
             vendor.count() - result.where("status <> 'kept'").count())
    return result


RAW_RESTATEMENT_SQL = f"""
WITH {S.clean_ctes()},
h AS ({HISTORY_BACKFILL_SQL}),
v AS (SELECT *, count(*) OVER (PARTITION BY trade_date, ticker) AS n FROM h
      WHERE close > 0 AND isfinite(close) AND isfinite(ret) AND isfinite(ret_adj)),
u AS (SELECT * FROM v WHERE n = 1)
SELECT coalesce(c.trade_date, u.trade_date) AS trade_date, coalesce(c.ticker, u.ticker) AS ticker,
       coalesce(c.security_type, u.security_type) AS security_type,
       {', '.join(f'CASE WHEN u.n = 1 THEN u.{c} ELSE c.{c} END AS {c}' for c in ('close', 'volume', 'ret', 'ret_adj'))},
       CASE WHEN u.n IS NULL THEN 'kept' WHEN c.ticker IS NULL THEN 'added' ELSE 'replaced' END AS status
FROM clean c FULL OUTER JOIN u ON c.trade_date = u.trade_date AND c.ticker = u.ticker"""


# ----------------------------------------------------------- renamed securities

def lasting_tickers(prints: DataFrame, history: DataFrame) -> DataFrame:
    """``prints`` with ``ticker``: the last ISIN of the security that used the symbol that day.

    Securities are looked up once per symbol and day, so the join back to the prints
    spreads a much traded symbol over its days.
    """
    newest = history.groupBy("security_id").agg(F.max(F.struct("valid_from", "isin"))["isin"].alias("last_isin"))
    used = history.join(newest, "security_id").select("symbol", "valid_from", "valid_to", "last_isin")
    prints = prints.withColumn("day", F.to_date("ts"))
    days = (prints.select("symbol", "day").distinct().join(used, "symbol")
            .where((F.col("valid_from") <= F.col("day"))
                   & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
            .groupBy("symbol", "day").agg(F.max_by("last_isin", "valid_from").alias("last_isin")))
    return (prints.join(days, ["symbol", "day"], "left")
            .withColumn("ticker", F.coalesce("last_isin", "symbol")).drop("day", "last_isin"))


def renamed_security_panel(spark: SparkSession, root: str) -> DataFrame:
    """A raw panel from trade prints, unbroken where a security changed its symbol or ISIN."""
    prints = lasting_tickers(read_table(spark, root, "trades"), read_table(spark, root, "identifier_history"))
    bars = B.resample_prints(prints, unit="month", symbol="ticker").withColumn("adj_close", F.col("close"))
    return R.to_raw_records(R.history_records(bars).withColumnRenamed("symbol", "ticker"))


RENAMED_SECURITY_PANEL_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades WHERE price IS NOT NULL),
isins AS (SELECT security_id, max(struct_pack(a := valid_from, b := isin)).b AS isin
          FROM identifier_history GROUP BY ALL),
p AS (SELECT t.trade_id, t.symbol, t.ts, t.price, t.size,
             max(struct_pack(a := h.valid_from, b := i.isin)) FILTER (WHERE h.symbol IS NOT NULL) AS m
      FROM t LEFT JOIN identifier_history h ON h.symbol = t.symbol AND h.valid_from <= CAST(t.ts AS DATE)
           AND (h.valid_to IS NULL OR CAST(t.ts AS DATE) <= h.valid_to)
      LEFT JOIN isins i ON i.security_id = h.security_id GROUP BY ALL),
b AS (SELECT coalesce(m.b, symbol) AS ticker, CAST(date_trunc('month', ts) AS DATE) AS trade_date,
             max(struct_pack(a := ts, b := trade_id, p := price)).p AS close, CAST(sum(size) AS BIGINT) AS volume
      FROM p GROUP BY ALL),
r AS (SELECT *, lag(close) OVER w AS before, row_number() OVER w AS n FROM b
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT trade_date, ticker, 'Ordinary Shares' AS security_type, close, volume,
       CASE WHEN before <> 0 THEN (close - before) / before END AS ret,
       CASE WHEN before <> 0 THEN (close - before) / before END AS ret_adj
FROM r WHERE n > 1"""


# ----------------------------------------------------------- splits and dividends

def with_latest(bars: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``bars`` with the ``column`` that ``values`` had last for the symbol, up to the bar's own date.

    Both series are put in one order by symbol and date, so no bar meets more than one value.
    """
    value = F.struct(F.col("trade_date"), F.col(column)).alias("_value")
    series = (bars.select("symbol", "trade_date", F.struct(*bars.columns).alias("_bar"), F.lit(None).alias("_value"))
              .unionByName(values.select("symbol", "trade_date", F.lit(None).alias("_bar"), value)))
    upto = Window.partitionBy("symbol").orderBy("trade_date")  # rows of one date see each other
    return (series.withColumn("_last", F.last("_value", ignorenulls=True).over(upto)).where("_bar IS NOT NULL")
            .select("_bar.*", F.col(f"_last.{column}").alias(column)))


def adjusted_trade_records(bars: DataFrame, view: DataFrame, securities: DataFrame) -> DataFrame:
    """Raw records of trade bars, with their ``symbol``; ``ret_adj`` allows for splits and dividends.

    The vendor's newest bars in ``view`` give the factor between adjusted and plain close.
    Where a bar or the one before has none, ``ret_adj`` is the plain return.
    """
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("close", "adj_close")]
    factors = view.where(usable[0] & usable[1]).select(
        "symbol", "trade_date", (F.col("adj_close") / F.col("close")).alias("factor"))
    series = Window.partitionBy("symbol").orderBy("trade_date")
    adjusted = F.col("close") * F.col("factor")
    records = (with_latest(bars, factors, "factor")
               .withColumn("ret", simple_return("close", F.lag("close").over(series)))
               .withColumn("_adjusted", simple_return(adjusted, F.lag(adjusted).over(series)))
               .withColumn("ret_adj", F.coalesce("_adjusted", "ret"))
               .withColumn("_n", F.row_number().over(series)).where("_n > 1"))
    return R.to_raw_records_with(R.map_identifiers(records, securities), ("symbol",))


def adjusted_trade_panel(spark: SparkSession, root: str) -> DataFrame:
    """A raw panel from trade prints in which a split or dividend is no price change."""
    return adjusted_trade_records(B.resample_prints(read_table(spark, root, "trades"), unit="month"),
                                  B.latest_bar_versions(read_table(spark, root, "bar_feed")),
                                  read_table(spark, root, "securities"))


ADJUSTED_TRADE_PANEL_SQL = f"""
WITH bars AS ({MONTHLY_BARS_FROM_TRADES_SQL}),
f AS (SELECT symbol, trade_date, adj_close / close AS factor FROM ({BAR_FEED_LATEST_VERSIONS_SQL})
      WHERE close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close)),
b AS (SELECT bars.*, f.factor FROM bars ASOF LEFT JOIN f ON f.symbol = bars.symbol AND f.trade_date <= bars.trade_date),
r AS (SELECT *, lag(close) OVER w AS before, lag(factor) OVER w AS factor_before, row_number() OVER w AS n FROM b
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT r.symbol, r.trade_date, coalesce(s.isin, r.symbol) AS ticker, 'Ordinary Shares' AS security_type, close, volume,
       CASE WHEN before <> 0 THEN (close - before) / before END AS ret,
       CASE WHEN before <> 0 THEN coalesce(close * factor / (before * factor_before), close / before) - 1 END AS ret_adj
FROM r LEFT JOIN securities s ON s.symbol = r.symbol WHERE n > 1"""


# ----------------------------------------------------------- order and quintiles

def ordered_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean raw panel by ticker, then date, with each row's ``position`` from 1.

    Rows are numbered within their ticker; only the tickers' row counts, one row each,
    are summed up in a single task.
    """
    panel = clean_raw_panel(spark, root).checkpoint()
    before = Window.orderBy("ticker").rowsBetween(Window.unboundedPreceding, -1)
    starts = (panel.groupBy("ticker").agg(F.count("*").alias("rows"))
              .select("ticker", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date"))
    numbered = panel.withColumn("place", place).join(starts, "ticker")
    return order_panel(numbered.select(*RAW.fieldNames(), (F.col("start") + F.col("place")).alias("position")))


ORDERED_PANEL_SQL = f"""
WITH {S.clean_ctes()}
SELECT {', '.join(RAW.fieldNames())}, row_number() OVER (ORDER BY ticker, trade_date) AS position FROM clean"""


def feature_quintile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per month and feature, the mean next-month return of each fifth of the tickers.

    Equal values share a fifth.  One task ranks one month's tickers by one feature.
    """
    long = (feature_build(spark, root)
            .unpivot(["trade_date", "ticker", "target_raw"], list(MODEL_FEATURES), "feature", "value")
            .where("value IS NOT NULL"))
    month = Window.partitionBy("trade_date", "feature")
    below, names = F.rank().over(month.orderBy("value")) - 1, F.count("*").over(month)
    return (long.withColumn("quintile", (1 + F.floor(5 * below / names)).cast("int"))
            .groupBy("trade_date", "feature", "quintile")
            .agg(F.count("*").alias("names"), F.avg("target_raw").alias("mean_return")))


FEATURE_QUINTILE_RETURNS_SQL = S.feature_table_sql() + f""",
l AS (UNPIVOT features ON {', '.join(MODEL_FEATURES)} INTO NAME feature VALUE value),
q AS (SELECT *, CAST(1 + (5 * (rank() OVER (PARTITION BY trade_date, feature ORDER BY value) - 1))
                     // count(*) OVER (PARTITION BY trade_date, feature) AS INTEGER) AS quintile FROM l)
SELECT trade_date, feature, quintile, count(*) AS names, avg(target_raw) AS mean_return FROM q GROUP BY ALL"""
