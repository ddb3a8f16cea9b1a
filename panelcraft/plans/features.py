"""The feature table: raw panel -> cleaned, winsorized, windowed, z-scored rows.

``build_features`` is one lazy plan apart from the two pooled bounds, which are
computed first (exactly, see :mod:`panelcraft.operators.quantiles`) and enter
the plan as literals.  Because the bounds pool the whole history, a full rebuild
moves past features on every run; ``bounds=`` freezes them instead.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import features as single
from panelcraft.operators.features import cross_sectional_zscore, series_features, winsorize
from panelcraft.operators.quality import (
    clean_raw_panel as clean_panel,
    conflicting_keys,
    key_violations,
    panel_gaps as gaps,
    quality_report,
)
from panelcraft.operators.quantiles import approx_quantile_bounds, quantile_bounds
from panelcraft.operators.ranking import label_signals, rank_desc, rank_desc_split
from panelcraft.plans import sql as S
from panelcraft.schemas import FEATURES, LABEL, MODEL_FEATURES, RAW
from panelcraft.sources.tables import read_table, table_path, validate_schema

log = logging.getLogger(__name__)

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]


def winsorized_panel(panel: DataFrame, bounds=None):
    """Add ``ret_win`` to a clean panel; returns (frame, (lower, upper, n))."""
    if bounds is None:
        bounds = quantile_bounds(panel, "ret_adj")
    lo, hi = bounds[0], bounds[1]
    return winsorize(panel, lo, hi), bounds


def feature_frame(panel: DataFrame, bounds=None, by=("ticker",)) -> DataFrame:
    """Every clean-panel row with raw features, targets and z-scores (no row dropped).

    The windowed frame is checkpointed before the z-scores: both the per-date
    statistics and the rows they are joined back to then read it, instead of
    recomputing the panel and its windows twice, and the lineage back to the
    raw scan is cut.
    """
    win, _ = winsorized_panel(panel, bounds)
    return cross_sectional_zscore(series_features(win, by=by).checkpoint())


def select_model_rows(frame: DataFrame, keep_unlabeled: bool = False) -> DataFrame:
    """Keep rows with mom_12m_z (and target_z unless ``keep_unlabeled``); 11 columns."""
    cond = F.col("mom_12m_z").isNotNull()
    if not keep_unlabeled:
        cond = cond & F.col(LABEL).isNotNull()
    return frame.where(cond).select(*FEATURE_COLUMNS)


def build_features(raw: DataFrame, keep_unlabeled: bool = False, bounds=None) -> DataFrame:
    """Raw panel as stored -> feature table (see ``select_model_rows``).

    The clean panel is checkpointed first: the bounds passes and the window
    pass then read it instead of deriving it again from its source, which for
    the resampled panels means not scanning the prints or order lines twice.
    """
    return select_model_rows(feature_frame(clean_panel(raw).checkpoint(), bounds), keep_unlabeled)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(read_table(spark, root, "market_raw"))


# ---------------------------------------------------------------- entry points

def clean_raw_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw panel with one unambiguous row per (trade_date, ticker).

    The keys dropped because their copies disagree are counted and logged.
    """
    raw = read_table(spark, root, "market_raw")
    log.info("clean_raw_panel: %d conflicting keys dropped", conflicting_keys(raw).count())
    return clean_panel(raw)


CLEAN_RAW_PANEL_SQL = f"WITH {S.clean_ctes()} SELECT * FROM clean"


def panel_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys that break the (trade_date, ticker) primary key."""
    return key_violations(read_table(spark, root, "market_raw"))


PANEL_KEY_VIOLATIONS_SQL = """
SELECT trade_date, ticker,
       CASE WHEN trade_date IS NULL OR ticker IS NULL THEN 'null_key' ELSE 'duplicate' END AS kind,
       count(*) AS row_count,
       count(DISTINCT (security_type, close, volume, ret, ret_adj)) AS versions
FROM market_raw GROUP BY trade_date, ticker
HAVING count(*) > 1 OR trade_date IS NULL OR ticker IS NULL
"""


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many stored raw rows break each named check, after validating the
    stored schema against the declared one."""
    validate_schema(spark, table_path(root, "market_raw"), RAW)
    return quality_report(read_table(spark, root, "market_raw"))


def _bad_sql(c: str) -> str:
    return f"({c} IS NULL OR NOT isfinite({c}))"


RAW_QUALITY_REPORT_SQL = f"""
WITH rows_ AS (
  SELECT
    sum(CASE WHEN ticker IS NULL OR trim(ticker) = '' THEN 1 ELSE 0 END) AS null_ticker,
    sum(CASE WHEN close IS NULL OR {S.missing('close')} OR close <= 0 THEN 1 ELSE 0 END) AS nonpositive_close,
    sum(CASE WHEN {_bad_sql('ret')} THEN 1 ELSE 0 END) AS bad_ret,
    sum(CASE WHEN {_bad_sql('ret_adj')} THEN 1 ELSE 0 END) AS bad_ret_adj,
    sum(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) AS missing_volume,
    sum(CASE WHEN volume < 0 THEN 1 ELSE 0 END) AS negative_volume,
    sum(CASE WHEN volume = 0 THEN 1 ELSE 0 END) AS zero_volume,
    sum(CASE WHEN day(trade_date) <> 1 THEN 1 ELSE 0 END) AS not_month_start,
    sum(CASE WHEN security_type IS NULL THEN 1 ELSE 0 END) AS missing_security_type
  FROM market_raw),
copies AS (SELECT trade_date, ticker, count(*) AS n FROM market_raw
           GROUP BY trade_date, ticker, security_type, close, volume, ret, ret_adj),
keys AS (SELECT count(*) AS versions, sum(n) AS n, sum(n - 1) AS repeats FROM copies GROUP BY trade_date, ticker),
groups_ AS (SELECT coalesce(sum(repeats), 0) AS repeated_row,
                   coalesce(sum(CASE WHEN versions > 1 THEN n END), 0) AS conflicting_key FROM keys)
SELECT check_name, CAST(offending_rows AS BIGINT) AS offending_rows FROM (
  UNPIVOT (SELECT * FROM rows_, groups_) ON COLUMNS(*) INTO NAME check_name VALUE offending_rows)"""


def panel_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside each ticker's stored history."""
    return gaps(_clean(spark, root))


PANEL_GAPS_SQL = f"""
WITH {S.clean_ctes()},
months AS (SELECT DISTINCT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM clean),
steps AS (SELECT ticker, month, lag(month) OVER (PARTITION BY ticker ORDER BY month) AS prev FROM months),
holes AS (SELECT ticker, prev, month, CAST(datediff('month', prev, month) - 1 AS INTEGER) AS gap
          FROM steps WHERE prev IS NOT NULL AND datediff('month', prev, month) > 1)
SELECT ticker, CAST(m AS DATE) AS missing_month, gap AS gap_length
FROM holes, LATERAL (SELECT unnest(generate_series(prev + INTERVAL 1 MONTH, month - INTERVAL 1 MONTH,
                                                    INTERVAL 1 MONTH)) AS m)
"""


def return_quantile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact pooled 1%/99% quantiles of ret_adj, with the number of values."""
    lo, hi, n = quantile_bounds(_clean(spark, root), "ret_adj")
    return spark.createDataFrame([(lo, hi, n)], "lower_bound double, upper_bound double, n bigint")


RETURN_QUANTILE_BOUNDS_SQL = f"WITH {S.clean_ctes()},{S.bounds_cte()} SELECT * FROM bounds"


def approx_return_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The same bounds from a quantile sketch, for histories too large to sort."""
    return approx_quantile_bounds(_clean(spark, root), "ret_adj")


def winsorized_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row's ret_adj clamped to the pooled bounds as ret_win."""
    win, _ = winsorized_panel(_clean(spark, root))
    return win.select("trade_date", "ticker", "ret_adj", "ret_win")


WINSORIZED_RETURNS_SQL = (f"WITH {S.clean_ctes()},{S.bounds_cte()},{S.WIN_CTE} "
                          "SELECT trade_date, ticker, ret_adj, ret_win FROM win")

FROZEN_CUTOFF = dt.date(2024, 12, 1)


def winsorize_frozen(panel: DataFrame, cutoff=FROZEN_CUTOFF) -> DataFrame:
    """Clamp every row to bounds computed only from rows dated on or before ``cutoff``."""
    lo, hi, _ = quantile_bounds(panel.where(F.col("trade_date") <= F.lit(cutoff)), "ret_adj")
    return (winsorize(panel, lo, hi)
            .select("trade_date", "ticker", "ret_adj", "ret_win",
                    F.lit(lo).cast("double").alias("lower_bound"),
                    F.lit(hi).cast("double").alias("upper_bound")))


def winsorize_frozen_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Winsorize with bounds frozen from the history up to 2024-12-01."""
    return winsorize_frozen(_clean(spark, root), FROZEN_CUTOFF)


_FROZEN_WHERE = "AND trade_date <= DATE '2024-12-01'"
WINSORIZE_FROZEN_BOUNDS_SQL = (
    f"WITH {S.clean_ctes()},{S.bounds_cte(_FROZEN_WHERE)},{S.WIN_CTE} "
    "SELECT trade_date, ticker, ret_adj, ret_win, lower_bound, upper_bound FROM win, bounds")


def _frame(spark, root, cols):
    return feature_frame(_clean(spark, root)).select("trade_date", "ticker", *cols)


def _winsorized(spark, root):
    return winsorized_panel(_clean(spark, root))[0]


def _frame_sql(cols):
    return f"{S.feature_ctes()} SELECT trade_date, ticker, {', '.join(cols)} FROM z"


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next stored month's raw and winsorized adjusted return per ticker."""
    return single.forward_returns(_winsorized(spark, root)).select("trade_date", "ticker", "target_raw", "target")


FORWARD_RETURNS_SQL = _frame_sql(["target_raw", "target"])


def reversal_1m(spark: SparkSession, root: str) -> DataFrame:
    """Previous stored month's winsorized return (sign not flipped)."""
    return single.reversal(_winsorized(spark, root)).select("trade_date", "ticker", "rev_1m")


REVERSAL_1M_SQL = _frame_sql(["rev_1m"])


def momentum_features(spark: SparkSession, root: str) -> DataFrame:
    """Six- and twelve-month momentum that skips the latest month."""
    return single.momentum(_winsorized(spark, root)).select("trade_date", "ticker", "mom_6m", "mom_12m")


MOMENTUM_FEATURES_SQL = _frame_sql(["mom_6m", "mom_12m"])


def volatility_features(spark: SparkSession, root: str) -> DataFrame:
    """Three- and six-month volatility of the preceding winsorized returns."""
    return single.volatility(_winsorized(spark, root)).select("trade_date", "ticker", "vol_3m", "vol_6m")


VOLATILITY_FEATURES_SQL = _frame_sql(["vol_3m", "vol_6m"])


def size_liquidity_features(spark: SparkSession, root: str) -> DataFrame:
    """Log traded value and share volume per row."""
    return single.size_liquidity(_clean(spark, root)).select("trade_date", "ticker", "log_size", "turnover")


SIZE_LIQUIDITY_FEATURES_SQL = _frame_sql(["log_size", "turnover"])


def cross_sectional_zscores(spark: SparkSession, root: str) -> DataFrame:
    """The eight features and target standardized within each month, no row dropped."""
    return _frame(spark, root, [f"{c}_z" for c in S.ZSCORED])


CROSS_SECTIONAL_ZSCORES_SQL = _frame_sql([f"{c}_z" for c in S.ZSCORED])


def feature_build(spark: SparkSession, root: str) -> DataFrame:
    """The feature table rebuilt from the whole stored raw panel."""
    return build_features(read_table(spark, root, "market_raw"))


FEATURE_BUILD_SQL = S.feature_table_sql() + "SELECT * FROM features"


def feature_build_unlabeled(spark: SparkSession, root: str) -> DataFrame:
    """The feature table keeping each ticker's newest, not yet labelled, month."""
    return build_features(read_table(spark, root, "market_raw"), keep_unlabeled=True)


FEATURE_BUILD_UNLABELED_SQL = S.feature_table_sql(keep_unlabeled=True) + "SELECT * FROM features"


def momentum_ranks(features: DataFrame, latest_only: bool, top_n=10) -> DataFrame:
    """Rank feature rows by mom_12m_z within each month, optionally the latest only.

    Ranking the whole history uses the split rank, so one month holding a large
    share of the rows is still ranked by many tasks; a single month is one
    cross-section of the universe and ranks with a plain window.
    """
    rows = features.where(F.col("mom_12m_z").isNotNull())
    if latest_only:
        rows = rows.where(F.col("trade_date") == features.select(F.max("trade_date")).scalar())
    picked = rows.select("trade_date", "ticker", "mom_12m_z")
    ranked = rank_desc(picked, "mom_12m_z") if latest_only else rank_desc_split(picked, "mom_12m_z")
    return ranked if top_n is None else label_signals(ranked, top_n)


def rank_within_month(spark: SparkSession, root: str) -> DataFrame:
    """Every month's tickers ranked by twelve-month momentum z-score."""
    return momentum_ranks(feature_build(spark, root), latest_only=False, top_n=None)


RANK_WITHIN_MONTH_SQL = S.momentum_rank_sql(latest_only=False, with_signal=False)


def momentum_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The latest feature month ranked by twelve-month momentum, BUY for the top ten."""
    return momentum_ranks(feature_build(spark, root), latest_only=True)


MOMENTUM_LEADERS_SQL = S.momentum_rank_sql(latest_only=True)


def momentum_signal_history(spark: SparkSession, root: str) -> DataFrame:
    """A model-free signal history: every month's momentum ranking and labels."""
    return momentum_ranks(feature_build(spark, root), latest_only=False)


MOMENTUM_SIGNAL_HISTORY_SQL = S.momentum_rank_sql(latest_only=False)


def training_rows(features: DataFrame, latest) -> DataFrame:
    """Rows before the latest month with all seven features and the label."""
    return (features.where(F.col("trade_date") < F.lit(latest))
            .na.drop(subset=list(MODEL_FEATURES) + [LABEL])
            .select("trade_date", "ticker", *MODEL_FEATURES, LABEL))


def scoring_rows(features: DataFrame, latest) -> DataFrame:
    """Rows of the latest month with all seven features; the label is not required."""
    return (features.where(F.col("trade_date") == F.lit(latest))
            .na.drop(subset=list(MODEL_FEATURES))
            .select("trade_date", "ticker", *MODEL_FEATURES, LABEL))


def latest_month(features: DataFrame):
    """Greatest trade_date of a feature table (driver scalar), None when empty."""
    return features.agg(F.max("trade_date")).first()[0]


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The rows the models learn from."""
    features = feature_build(spark, root)
    return training_rows(features, features.select(F.max("trade_date")).scalar())


def scoring_set(spark: SparkSession, root: str) -> DataFrame:
    """The rows to be scored."""
    features = feature_build(spark, root)
    return scoring_rows(features, features.select(F.max("trade_date")).scalar())


_SET_COLS = ", ".join(["trade_date", "ticker"] + S.MODEL_FEATURES + ["target_z"])
_ALL_FEATS = " AND ".join(f"{c} IS NOT NULL" for c in S.MODEL_FEATURES)
TRAINING_SET_SQL = (S.feature_table_sql() + f"SELECT {_SET_COLS} FROM features WHERE trade_date < "
                    f"(SELECT max(trade_date) FROM features) AND {_ALL_FEATS} AND target_z IS NOT NULL")
SCORING_SET_SQL = (S.feature_table_sql() + f"SELECT {_SET_COLS} FROM features WHERE trade_date = "
                   f"(SELECT max(trade_date) FROM features) AND {_ALL_FEATS}")


def drift_by_month(frame: DataFrame, columns=S.FEATURE_COLUMNS) -> DataFrame:
    """Per month and raw feature: values present, mean and sample deviation.

    A monitor for vendor or panel changes before z-scoring hides them: the
    features are unpivoted to long form and aggregated in one grouped pass.
    """
    long = frame.unpivot(["trade_date"], list(columns), "feature", "value")
    return long.groupBy("trade_date", "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly level and dispersion of each raw feature over the clean panel."""
    return drift_by_month(series_features(_winsorized(spark, root)))


_DRIFT_LONG = " UNION ALL ".join(
    f"SELECT trade_date, '{c}' AS feature, {c} AS value FROM z" for c in S.FEATURE_COLUMNS)
FEATURE_DRIFT_SQL = f"""{S.feature_ctes()},
long AS ({_DRIFT_LONG})
SELECT trade_date, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM long GROUP BY trade_date, feature"""
