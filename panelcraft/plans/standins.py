"""Stand-in panels derived from other tables, for scale and gap testing.

* Supplier panel: order lines grouped by supplier and ship month give a price
  (revenue per unit) and a volume (units) per month, nearly without gaps.
* Part panel: the same by part, with many missing months, which the row-offset
  windows bridge.
* Trade panel: monthly bars resampled from trade prints, the heaviest input,
  where one symbol holds a tenth of all prints.

Each becomes a raw panel (trade_date, ticker, security_type, close, volume,
ret, ret_adj) that the regular feature and signal jobs consume unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions import simple_return
from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.plans import sql as S
from panelcraft.plans.features import build_features, momentum_ranks
from panelcraft.sources.tables import read_table

# -------------------------------------------------------------- order lines

def order_line_bars(lines: DataFrame, entity: str = "l_suppkey") -> DataFrame:
    """One price/volume bar per ``entity`` and ship month from order lines.

    volume = units shipped (sum of quantity, truncated); close = revenue with
    each price rounded to cents, per unit; adj_close = the same net of discount
    (discount rounded to two decimals).  Money is summed as decimals, so the
    result does not depend on the order rows are added in.  Nulls drop out of
    the sums; prices are null when no units were shipped.
    """
    price = F.col("l_extendedprice").cast("decimal(18,2)")
    net = price * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)"))
    qty = F.sum("l_quantity")
    rows = lines.where(F.col(entity).isNotNull() & F.col("l_shipdate").isNotNull())
    agg = (rows.groupBy(F.col(entity).alias("entity_key"),
                        F.trunc(F.to_date("l_shipdate"), "month").alias("trade_date"))
           .agg(F.sum(price).cast("double").alias("_rev"), F.sum(net).cast("double").alias("_net"),
                qty.alias("_qty")))
    def per_unit(c):
        return F.when(F.col("_qty") != 0, F.col(c) / F.col("_qty"))

    return agg.select(
        F.col("entity_key").cast("string").alias("symbol"), "entity_key", "trade_date",
        per_unit("_rev").alias("close"), per_unit("_net").alias("adj_close"),
        F.col("_qty").cast("bigint").alias("volume"))


def panel_records(bars: DataFrame) -> DataFrame:
    """Bars -> raw rows: every bar but the symbol's first, with both returns."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (bars
            .withColumn("ret", simple_return("close", F.lag("close").over(w)))
            .withColumn("ret_adj", simple_return("adj_close", F.lag("adj_close").over(w)))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") > 1).drop("_rn"))


def supplier_panel(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Raw supplier panel keyed by supplier name when known, else by the number."""
    rows = panel_records(order_line_bars(lines, "l_suppkey"))
    names = suppliers.select(F.col("s_suppkey").alias("entity_key"), "s_name")
    named = rows.join(names, "entity_key", "left")
    return R.to_raw_records(named.withColumn("ticker", F.coalesce("s_name", "symbol")))


def part_panel(lines: DataFrame) -> DataFrame:
    """Raw part panel keyed by part number."""
    rows = panel_records(order_line_bars(lines, "l_partkey"))
    return R.to_raw_records(rows.withColumn("ticker", F.col("symbol")))


def supplier_panel_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price and volume bars per supplier from the order lines."""
    return order_line_bars(read_table(spark, root, "lineitem")).drop("entity_key")


def _bars_sql(entity: str) -> str:
    return f"""
SELECT CAST({entity} AS VARCHAR) AS symbol, CAST(date_trunc('month', l_shipdate) AS DATE) AS trade_date,
       CASE WHEN sum(l_quantity) <> 0 THEN
         CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) / sum(l_quantity) END AS close,
       CASE WHEN sum(l_quantity) <> 0 THEN
         CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE)
         / sum(l_quantity) END AS adj_close,
       CAST(trunc(sum(l_quantity)) AS BIGINT) AS volume
FROM lineitem WHERE {entity} IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL"""


SUPPLIER_PANEL_BARS_SQL = _bars_sql("l_suppkey")


def _records_cte(entity: str, named: bool) -> str:
    ticker = "coalesce(s.s_name, b.symbol)" if named else "b.symbol"
    join = "LEFT JOIN supplier s ON s.s_suppkey = CAST(b.symbol AS BIGINT)" if named else ""

    def ret(c, name):
        prev = f"lag({c}) OVER (PARTITION BY symbol ORDER BY trade_date)"
        return f"CASE WHEN {prev} = 0 THEN NULL ELSE ({c} - {prev}) / {prev} END AS {name}"

    return f"""
pbars AS ({_bars_sql(entity)}),
pr AS (SELECT *, {ret('close', 'ret')}, {ret('adj_close', 'ret_adj')},
              row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM pbars),
src AS (SELECT b.trade_date, {ticker} AS ticker, 'Ordinary Shares' AS security_type,
               b.close, b.volume, b.ret, b.ret_adj
        FROM pr b {join} WHERE b.rn > 1)"""


SUPPLIER_SOURCE_CTES = _records_cte("l_suppkey", named=True)
PART_SOURCE_CTES = _records_cte("l_partkey", named=False)


def supplier_raw_panel(spark: SparkSession, root: str) -> DataFrame:
    """Supplier bars turned into raw records with both returns."""
    return supplier_panel(read_table(spark, root, "lineitem"), read_table(spark, root, "supplier"))


SUPPLIER_RAW_PANEL_SQL = f"WITH {SUPPLIER_SOURCE_CTES} SELECT * FROM src"


def supplier_momentum_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers with the strongest twelve-month momentum in the latest month."""
    return momentum_ranks(build_features(supplier_raw_panel(spark, root)), latest_only=True)


SUPPLIER_MOMENTUM_LEADERS_SQL = S.momentum_rank_sql(SUPPLIER_SOURCE_CTES, "src", latest_only=True)


def part_panel_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the gappy part panel."""
    return build_features(part_panel(read_table(spark, root, "lineitem")))


PART_PANEL_FEATURES_SQL = S.feature_table_sql(PART_SOURCE_CTES, "src") + "SELECT * FROM features"


# -------------------------------------------------------------- trade prints

def trade_panel(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Raw panel from prints alone: monthly bars, returns, ISIN mapping.

    Prints carry no dividend or split adjustment, so ret_adj equals ret.
    """
    bars = B.resample_prints(trades, unit="month").withColumn("adj_close", F.col("close"))
    rows = panel_records(bars)
    return R.to_raw_records(R.map_identifiers(rows, securities).withColumn("ret_adj", F.col("ret")))


def trade_panel_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly close, volume and returns per ticker built from trade prints."""
    return trade_panel(read_table(spark, root, "trades"), read_table(spark, root, "securities"))


TRADE_SOURCE_CTES = f"""
t AS (SELECT DISTINCT ON (trade_id) * FROM trades WHERE price IS NOT NULL),
tb AS (SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS trade_date,
              max(struct_pack(o1 := ts, o2 := trade_id, p := price)).p AS close,
              CAST(sum(size) AS BIGINT) AS volume FROM t GROUP BY ALL),
tr AS (SELECT *, CASE WHEN lag(close) OVER w = 0 THEN NULL
                      ELSE (close - lag(close) OVER w) / lag(close) OVER w END AS ret,
              row_number() OVER w AS rn
       FROM tb WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
src AS (SELECT tr.trade_date, coalesce(s.isin, tr.symbol) AS ticker, 'Ordinary Shares' AS security_type,
               tr.close, tr.volume, tr.ret, tr.ret AS ret_adj
        FROM tr LEFT JOIN securities s ON s.symbol = tr.symbol WHERE rn > 1)"""
TRADE_PANEL_RETURNS_SQL = f"WITH {TRADE_SOURCE_CTES} SELECT * FROM src"


def trade_panel_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the trade-derived panel."""
    return build_features(trade_panel_returns(spark, root))


TRADE_PANEL_FEATURES_SQL = S.feature_table_sql(TRADE_SOURCE_CTES, "src") + "SELECT * FROM features"
