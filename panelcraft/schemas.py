"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job from silently accepting a file whose
columns drifted, and lets Spark prune columns without inferring anything.
"""

from pyspark.sql import types as T

BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")

SECURITIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("security_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

RAW = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("security_type", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ret", T.DoubleType()),
    T.StructField("ret_adj", T.DoubleType()),
])

BAR_FEED = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("sale_condition", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SIGNALS = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("predicted_return_z", T.DoubleType()),
    T.StructField("rank_order", T.IntegerType()),
    T.StructField("signal", T.StringType()),
])

FEATURE_NAMES = ("log_size", "turnover", "rev_1m", "mom_6m", "mom_12m", "vol_3m", "vol_6m")
MODEL_FEATURES = tuple(f"{name}_z" for name in FEATURE_NAMES)
LABEL = "target_z"

FEATURES = T.StructType(
    [T.StructField("trade_date", T.DateType()),
     T.StructField("ticker", T.StringType()),
     T.StructField("target_raw", T.DoubleType())]
    + [T.StructField(name, T.DoubleType()) for name in MODEL_FEATURES]
    + [T.StructField(LABEL, T.DoubleType())]
)

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

SUPPLIER = T.StructType([
    T.StructField("s_suppkey", T.LongType()),
    T.StructField("s_name", T.StringType()),
    T.StructField("s_nationkey", T.IntegerType()),
    T.StructField("s_acctbal", T.DoubleType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Tables with a fixed layout; vendor_wide has one struct column per symbol and is
# read as stored.
TABLES = {
    "securities": SECURITIES,
    "market_raw": RAW,
    "bar_feed": BAR_FEED,
    "trades": TRADES,
    "published_signals": SIGNALS,
    "universe_signals": SIGNALS,
    "lineitem": LINEITEM,
    "supplier": SUPPLIER,
    "events": EVENTS,
}
