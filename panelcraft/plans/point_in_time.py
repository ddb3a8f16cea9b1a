"""Features as they stood in each month, for backtests that must not know later data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions import clamp
from panelcraft.operators.features import RAW_FEATURES, broadcast_if_small, cross_sectional_zscore, size_liquidity
from panelcraft.operators.quality import clean_raw_panel
from panelcraft.operators.running_quantiles import running_bounds
from panelcraft.plans import sql as S
from panelcraft.schemas import MODEL_FEATURES
from panelcraft.sources.tables import read_table

COLUMNS = ["trade_date", "ticker", "target_raw", *MODEL_FEATURES, "lower_bound", "upper_bound"]


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)  # null as soon as one is missing


def _deviation(columns: list[Column]) -> Column:
    mean = _sum(columns) / len(columns)
    return F.sqrt(_sum([(c - mean) * (c - mean) for c in columns]) / (len(columns) - 1))


def features_as_known(panel: DataFrame) -> DataFrame:
    """Features of each row of a clean panel from the rows dated up to its own month.

    All returns in a row's windows are clamped to the bounds of the row's month, which are
    given as well.  Only ``target_raw``, the next stored month's return, looks ahead.
    """
    series = Window.partitionBy("ticker").orderBy("trade_date")
    bounds = broadcast_if_small(running_bounds(panel).withColumnRenamed("cut", "trade_date"))
    past = [F.lag("ret_adj", i).over(series).alias(f"_r{i}") for i in range(1, 13)]
    rows = panel.select("*", F.lead("ret_adj").over(series).alias("target_raw"), *past).join(bounds, "trade_date")
    r = [None, *(clamp(f"_r{i}", F.col("lower_bound"), F.col("upper_bound")) for i in range(1, 13))]
    rows = size_liquidity(rows.withColumns({
        "rev_1m": r[1], "mom_6m": _sum(r[2:7]), "mom_12m": _sum(r[2:13]),
        "vol_3m": _deviation(r[1:4]), "vol_6m": _deviation(r[1:7])})).drop(*[f"_r{i}" for i in range(1, 13)])
    return (cross_sectional_zscore(rows.checkpoint(), RAW_FEATURES)
            .where("mom_12m_z IS NOT NULL").select(*COLUMNS))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw panel's features, each month's free of later data."""
    return features_as_known(clean_raw_panel(read_table(spark, root, "market_raw")).checkpoint())


_PAST = [f"CASE WHEN r{i} < lower_bound THEN lower_bound WHEN r{i} > upper_bound THEN upper_bound ELSE r{i} END AS c{i}"
         for i in range(1, 13)]


def _all(function: str, first: int, last: int) -> str:
    names = [f"c{i}" for i in range(first, last + 1)]
    return f"CASE WHEN {' + '.join(names)} IS NOT NULL THEN list_aggregate([{', '.join(names)}], '{function}') END"


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {S.clean_ctes()},
b AS (SELECT d.trade_date, quantile_cont(c.ret_adj, 0.01) AS lower_bound, quantile_cont(c.ret_adj, 0.99) AS upper_bound
      FROM (SELECT DISTINCT trade_date FROM clean) d JOIN clean c ON c.trade_date <= d.trade_date GROUP BY ALL),
p AS (SELECT *, lead(ret_adj) OVER w AS target_raw, {', '.join(f'lag(ret_adj, {i}) OVER w AS r{i}' for i in range(1, 13))}
      FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
c AS (SELECT p.*, lower_bound, upper_bound, {', '.join(_PAST)} FROM p JOIN b ON b.trade_date = p.trade_date),
f AS (SELECT trade_date, ticker, target_raw, lower_bound, upper_bound,
             CASE WHEN close * volume > 0 THEN ln(close * CAST(volume AS DOUBLE)) END AS log_size,
             CAST(volume AS DOUBLE) AS turnover, c1 AS rev_1m, {_all('sum', 2, 6)} AS mom_6m, {_all('sum', 2, 12)} AS mom_12m,
             {_all('stddev_samp', 1, 3)} AS vol_3m, {_all('stddev_samp', 1, 6)} AS vol_6m FROM c),
z AS (SELECT trade_date, ticker, target_raw, {', '.join(S._z(c) for c in S.FEATURE_COLUMNS)}, lower_bound, upper_bound FROM f)
SELECT * FROM z WHERE mom_12m_z IS NOT NULL"""
