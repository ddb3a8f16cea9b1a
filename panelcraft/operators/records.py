"""Raw records: symbol -> ISIN mapping and bars -> (trade_date, ticker, returns).

The raw panel stores a security by its ISIN when the security master knows it,
otherwise by the vendor symbol.  A raw record holds a bar's close and volume and
its price and adjusted returns against the symbol's previous complete bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import simple_return
from panelcraft.operators.bars import bar_is_complete
from panelcraft.schemas import RAW

ORDINARY = "Ordinary Shares"


def map_identifiers(df: DataFrame, securities: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Add ``ticker`` (ISIN, or the symbol itself when unmapped) and ``mapped``.

    Symbols match exactly: case and white space matter.  The security master
    has one row per symbol, so the left join never multiplies rows.  No
    broadcast hint: the master grows with the symbol universe, and adaptive
    execution broadcasts it when its measured size is under the threshold.
    """
    master = securities.select(F.col("symbol").alias("_sym"), F.col("isin").alias("_isin"))
    joined = df.join(master, F.col(symbol) == F.col("_sym"), "left")
    return (joined
            .withColumn("ticker", F.coalesce(F.col("_isin"), F.col(symbol)))
            .withColumn("mapped", F.col("_isin").isNotNull())
            .drop("_sym", "_isin"))


def symbol_map(feed: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per distinct feed symbol with its ticker and whether it mapped."""
    return map_identifiers(feed.select("symbol").distinct(), securities).select("symbol", "ticker", "mapped")


def to_raw_records(df: DataFrame, security_type: str = ORDINARY) -> DataFrame:
    """Project the seven raw-panel columns, with a constant security type."""
    return to_raw_records_with(df, (), security_type)


def to_raw_records_with(df: DataFrame, keep=(), security_type: str = ORDINARY) -> DataFrame:
    """The seven raw-panel columns after the ``keep`` columns."""
    return df.select(
        *keep,
        F.col("trade_date").cast("date").alias("trade_date"),
        F.col("ticker").cast("string").alias("ticker"),
        F.lit(security_type).alias("security_type"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("ret").cast("double").alias("ret"),
        F.col("ret_adj").cast("double").alias("ret_adj"),
    )


def latest_deltas(bars: DataFrame, by=()) -> DataFrame:
    """Per symbol (within ``by``), its latest bar L with returns against the bar
    before it P.

    ``bars`` holds one complete bar per (symbol, trade_date).  Symbols with a
    single bar give no row.
    """
    w = Window.partitionBy(*by, "symbol").orderBy(F.col("trade_date").desc())
    return (bars
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_prev_date", F.lead("trade_date").over(w))
            .withColumn("ret", simple_return("close", F.lead("close").over(w)))
            .withColumn("ret_adj", simple_return("adj_close", F.lead("adj_close").over(w)))
            .where((F.col("_rn") == 1) & F.col("_prev_date").isNotNull())
            .drop("_rn", "_prev_date"))


def history_records(bars: DataFrame) -> DataFrame:
    """Every bar but each symbol's first, with returns against the previous bar."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (bars
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("ret", simple_return("close", F.lag("close").over(w)))
            .withColumn("ret_adj", simple_return("adj_close", F.lag("adj_close").over(w)))
            .where(F.col("_rn") > 1)
            .drop("_rn"))


def records_from_bars(bars: DataFrame, securities: DataFrame, latest_only: bool = True, by=()) -> DataFrame:
    """Raw records keyed by ISIN from one-per-month complete bars.

    ``latest_only`` gives one record per symbol (its newest bar, the monthly
    delta); otherwise every bar after the symbol's first becomes a record.
    With ``by`` (latest only) each group, e.g. each delivery, gets its own
    records, and the ``by`` columns are kept in front.
    """
    rows = latest_deltas(bars, by) if latest_only else history_records(bars)
    mapped = map_identifiers(rows, securities)
    return to_raw_records_with(mapped, by)


def short_history(bars: DataFrame, min_bars: int = 2) -> DataFrame:
    """Symbols with fewer than ``min_bars`` complete bars, with the number of those.
    ``bars`` holds the incomplete ones too, so a symbol that has no other is reported."""
    return (bars.groupBy("symbol").agg(F.count_if(bar_is_complete()).alias("bars"))
            .where(F.col("bars") < min_bars)
            .withColumn("reason", F.lit("short_history"))
            .select("symbol", "reason", "bars"))


def rejected_symbols(delivery: DataFrame, securities: DataFrame, min_bars: int = 2) -> DataFrame:
    """Universe symbols a delivery cannot turn into a raw record, with a reason.

    The universe is every symbol with rows in the delivery plus every security
    listed on the delivery date (its earliest landing).  ``no_bars``: the delivery
    has no row of it; ``short_history``: fewer than ``min_bars`` distinct complete
    bars.  One bad symbol thus shows up here instead of failing the batch.
    """
    landed = F.to_date(delivery.select(F.min("delivered_at")).scalar())
    per_symbol = delivery.groupBy("symbol").agg(
        F.count_distinct(F.when(bar_is_complete(), F.col("trade_date"))).alias("bars"))
    listed = (securities
              .where((F.col("listed_on") <= landed)
                     & (F.col("delisted_on").isNull() | (F.col("delisted_on") >= landed)))
              .select("symbol").distinct())
    universe = per_symbol.join(listed, "symbol", "full_outer")
    return (universe
            .where(F.coalesce(F.col("bars"), F.lit(0)) < min_bars)
            .select("symbol",
                    F.when(F.col("bars").isNull(), F.lit("no_bars"))
                     .otherwise(F.lit("short_history")).alias("reason"),
                    F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars")))


RAW_COLUMNS = [f.name for f in RAW.fields]
