"""Keeping the feature table right after corrections to the raw panel.

The table is kept by month (see :mod:`panelcraft.sources.parts`).  A correction reaches the
rows whose windows or next stored month use a changed value, and through the monthly mean and
deviation all rows of their months.  Only those months are built again, with the winsorization
bounds that the other months were built with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.plans.features import feature_frame, select_model_rows
from panelcraft.schemas import FEATURES
from panelcraft.sources.parts import read_parts, replace_parts

KEY = ["trade_date", "ticker"]
#: How many of a ticker's rows before and after a row its features use.
ROWS_BEFORE, ROWS_AFTER = 12, 1


def _near(condition: str, before: int, after: int) -> Column:
    """Whether a column is true from ``before`` rows before to ``after`` rows after, by ticker."""
    series = Window.partitionBy("ticker").orderBy("trade_date")
    return F.coalesce(F.max(condition).over(series.rowsBetween(-before, after)), F.lit(False))


def store_features(features: DataFrame, location: str) -> None:
    """Write a whole feature table by month; months of an earlier table stay if they are not in it."""
    features = features.checkpoint()
    replace_parts(features, features, location, FEATURES, "trade_date", KEY)


def stored_features(spark: SparkSession, location: str) -> DataFrame:
    return read_parts(spark, location, FEATURES, "trade_date")


def reached_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months in which a row of the clean panel ``after`` can have other features than in ``before``.

    Rows of both panels form one series for each ticker.  Where a row came or went, later
    windows hold other rows; it counts as changed, so those rows are reached as well.
    """
    values = F.struct("close", "volume", "ret_adj")
    both = before.select(*KEY, values.alias("old")).join(after.select(*KEY, values.alias("new")), KEY, "full_outer")
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    return (both.withColumn("changed", changed)
            .withColumn("reached", _near("changed", ROWS_BEFORE, ROWS_AFTER))
            .where("reached").select("trade_date").distinct())


def features_of_months(panel: DataFrame, months: DataFrame, bounds) -> DataFrame:
    """Feature rows of some months of a clean panel, from the rows that their windows use."""
    wanted = panel.join(months.select("trade_date", F.lit(True).alias("wanted")), "trade_date", "left")
    rows = wanted.withColumn("used", _near("wanted", ROWS_AFTER, ROWS_BEFORE)).where("used").drop("used", "wanted")
    return select_model_rows(feature_frame(rows, bounds).join(months, "trade_date", "left_semi"))


def restate_features(spark: SparkSession, before: DataFrame, after: DataFrame, location: str, bounds) -> DataFrame:
    """Bring the table at ``location``, built from the clean panel ``before``, in line with ``after``.

    Readers find the old table until all reached months are written and their key holds.  When
    a run stops, repeat it with the same panels; with equal panels nothing is written.  Returns
    the reached months.
    """
    months = reached_months(before, after).checkpoint()
    if not months.isEmpty():
        replace_parts(features_of_months(after, months, bounds), months, location, FEATURES, "trade_date", KEY)
    return months
