"""Signal generation: split at the latest month, fit, score, average, rank, label.

The latest feature month is scored; every earlier month with all seven features
and the label trains the models.  The training rows are checkpointed to the
session's shared checkpoint directory before fitting, which cuts the feature
plan's lineage: the iterative fits, and a lost executor, re-read those rows
instead of recomputing windows and quantiles.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators.models import (
    NoTrainingRows,
    fit_boosted,
    fit_forest,
    fit_ridge,
    predict_with,
    stable_training_layout,
)
from panelcraft.operators.quality import audit_signals, clean_raw_panel
from panelcraft.operators.ranking import label_signals, rank_desc, top_rows
from panelcraft.plans.features import (
    build_features,
    feature_build,
    latest_month,
    scoring_rows,
    training_rows,
)
from panelcraft.plans.sql import clean_ctes
from panelcraft.plans.standins import supplier_raw_panel
from panelcraft.schemas import MODEL_FEATURES, SIGNALS
from panelcraft.sources.tables import read_table

ALL_MODELS = ("ridge", "forest", "boosted")
PREDICTION = {"ridge": "pred_ridge", "forest": "pred_forest", "boosted": "pred_boosted"}
SIGNAL_COLUMNS = [f.name for f in SIGNALS.fields]


def split_sets(features: DataFrame):
    """(train, score, latest): rows before the latest month and rows of it.

    ``train`` is checkpointed; fitting with no training rows raises
    :class:`NoTrainingRows`.
    """
    latest = latest_month(features)
    if latest is None:
        raise NoTrainingRows("the feature table is empty: nothing to train on")
    train = training_rows(features, latest).checkpoint()
    if train.isEmpty():
        raise NoTrainingRows(f"no training rows before {latest}")
    return train, scoring_rows(features, latest), latest


def layout_partitions(n: int, rows_per_partition: int = 10_000, enough: int = 25,
                      most_rows: int = 250_000) -> int:
    """Partitions for ``n`` training rows: about ``rows_per_partition`` rows each, up to
    ``enough`` partitions; these then fill up to ``most_rows`` rows before more are added.

    Every round of a tree fit sends the statistics of all open nodes from each partition and
    a task result to Spark's driver, so partitions cost more than the rows in them.
    The count depends on the rows alone.  A forest draws its samples per partition, so
    the same table gives the same model on any cluster."""
    return max(1, min(math.ceil(n / rows_per_partition), enough), math.ceil(n / most_rows))


def boosting_partitions(n: int) -> int:
    """Partitions for boosting on ``n`` rows: fewer and larger ones than for a forest.

    Each of the many rounds grows one small tree, so a task does little for a row and its
    own cost counts for more."""
    return layout_partitions(n, rows_per_partition=50_000, enough=12, most_rows=500_000)


PARTITIONS = {"forest": layout_partitions, "boosted": boosting_partitions}
FITS = {"forest": fit_forest, "boosted": fit_boosted}


def fit_trees(train: DataFrame, n: int, model: str):
    """Fit a ``forest`` or ``boosted`` trees on the ``n`` rows of ``train``, laid out for that model."""
    layout = stable_training_layout(train, PARTITIONS[model](n)).persist()
    try:
        return FITS[model](layout)
    finally:
        layout.unpersist()


def score_with_models(train: DataFrame, score: DataFrame, models=ALL_MODELS) -> DataFrame:
    """Fit each model on ``train`` and add its prediction column to ``score``."""
    out = score
    ridge = None
    if "ridge" in models:
        ridge = fit_ridge(train)
        out = ridge.predict(out, PREDICTION["ridge"])
    trees = [m for m in models if m in ("forest", "boosted")]
    if trees:
        n = ridge.training_rows if ridge else train.count()
        # The two fits are independent Spark jobs; running them side by side
        # keeps the cluster busy while each waits on its own iterations.
        with ThreadPoolExecutor(max_workers=len(trees)) as pool:
            models_ = dict(zip(trees, pool.map(lambda m: fit_trees(train, n, m), trees)))
        for m in trees:
            out = predict_with(models_[m], out, PREDICTION[m])
    return out


def ensemble(scored: DataFrame, models=ALL_MODELS) -> DataFrame:
    """Equal-weight mean of the model predictions as ``predicted_return_z``."""
    total = sum((F.col(PREDICTION[m]) for m in models[1:]), F.col(PREDICTION[models[0]]))
    return scored.withColumn("predicted_return_z", total / F.lit(float(len(models))))


def rank_and_label(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the month by predicted_return_z (ties share the lowest rank) and label."""
    ranked = label_signals(rank_desc(scored, "predicted_return_z"), top_n)
    return ranked.select(*SIGNAL_COLUMNS)


def empty_signals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SIGNALS)


def build_signals(features: DataFrame, models=ALL_MODELS, top_n: int = 10) -> DataFrame:
    """Train on all earlier months, score the latest, rank and label BUY/HOLD.

    No scoring rows gives an empty frame with the signal schema.
    """
    train, score, _ = split_sets(features)
    if score.isEmpty():
        return empty_signals(features.sparkSession)
    return rank_and_label(ensemble(score_with_models(train, score, models), models), top_n)


def model_predictions(features: DataFrame, models=ALL_MODELS) -> DataFrame:
    """Each model's prediction for every scoring row, with their mean."""
    train, score, _ = split_sets(features)
    scored = ensemble(score_with_models(train, score, models), models)
    return scored.select("trade_date", "ticker", *[PREDICTION[m] for m in models], "predicted_return_z")


# ---------------------------------------------------------------- entry points

def ridge_fit(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients (seven features, then the intercept) and training rows."""
    train, _, _ = split_sets(feature_build(spark, root))
    model = fit_ridge(train)
    rows = [(f, w, model.training_rows) for f, w in zip(MODEL_FEATURES, model.weights)]
    rows.append(("intercept", model.intercept, model.training_rows))
    return spark.createDataFrame(rows, "term string, coefficient double, training_rows bigint")


def _single_model(spark: SparkSession, root: str, model: str) -> DataFrame:
    train, score, _ = split_sets(feature_build(spark, root))
    scored = score_with_models(train, score, (model,))
    return scored.select("trade_date", "ticker", F.col(PREDICTION[model]).alias("prediction"))


def random_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest predictions for the latest month's scoring rows."""
    return _single_model(spark, root, "forest")


def boosted_trees_fit(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree predictions for the latest month's scoring rows."""
    return _single_model(spark, root, "boosted")


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The three models' predictions side by side with their equal-weight mean."""
    return model_predictions(feature_build(spark, root))


def signal_generation(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble signals for the latest feature month."""
    return build_signals(feature_build(spark, root))


def signal_generation_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge-only signals for the latest feature month."""
    return build_signals(feature_build(spark, root), models=("ridge",))


def signal_generation_unlabeled(spark: SparkSession, root: str) -> DataFrame:
    """Signals for the true latest month, whose outcome is not known yet."""
    features = build_features(read_table(spark, root, "market_raw"), keep_unlabeled=True)
    return build_signals(features)


def supplier_signals_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge-only signals for the latest month of the supplier stand-in panel."""
    return build_signals(build_features(supplier_raw_panel(spark, root)), models=("ridge",))


def top_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-ranked new signals in display order."""
    return top_rows(signal_generation(spark, root), 10)


def published_signal_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the published signal table that break its rank, label or key laws."""
    return audit_signals(read_table(spark, root, "published_signals"))


PUBLISHED_SIGNAL_AUDIT_SQL = """
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY trade_date ORDER BY predicted_return_z DESC) AS rk,
         count(*) OVER (PARTITION BY trade_date, ticker) AS copies
  FROM published_signals)
SELECT DISTINCT trade_date, ticker, reason FROM (
  SELECT trade_date, ticker, 'rank_mismatch' AS reason FROM r WHERE rank_order <> rk
  UNION ALL SELECT trade_date, ticker, 'label_mismatch' FROM r
    WHERE signal <> CASE WHEN rank_order <= 10 THEN 'BUY' ELSE 'HOLD' END
  UNION ALL SELECT trade_date, ticker, 'duplicate_key' FROM r WHERE copies > 1)"""


def realized_outcomes(published: DataFrame, panel: DataFrame) -> DataFrame:
    """Each published signal with the realized adjusted return of the ticker's
    next stored month (null when that month is not stored yet).

    Copies of a published row count once.  The published month itself need not be
    stored: in one window from the latest month back, each signal takes the return of
    the last panel row before it.
    """
    signals = published.dropDuplicates(["trade_date", "ticker"]).select(
        "trade_date", "ticker", F.struct("signal", "rank_order", "predicted_return_z").alias("published"))
    rows = signals.unionByName(panel.select("trade_date", "ticker", F.struct("ret_adj").alias("stored")),
                               allowMissingColumns=True)
    later = (Window.partitionBy("ticker").orderBy(F.desc("trade_date"), F.col("stored").isNotNull())
             .rowsBetween(Window.unboundedPreceding, -1))
    following = F.last("stored", ignorenulls=True).over(later)
    return (rows.withColumn("next", following).where("published is not null")
            .select("trade_date", "ticker", "published.*", F.col("next.ret_adj").alias("realized_return")))


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each published signal turned out: the next stored month's adjusted return."""
    panel = clean_raw_panel(read_table(spark, root, "market_raw"))
    return realized_outcomes(read_table(spark, root, "published_signals"), panel)


def signal_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per month and label: signals, how many have an outcome, mean realized return
    and the share of positive outcomes."""
    out = signal_outcomes(spark, root)
    r = F.col("realized_return")
    return out.groupBy("trade_date", "signal").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(r).alias("with_outcome"),
        F.avg(r).alias("mean_realized_return"),
        F.try_divide(F.sum(F.when(r > 0, 1).otherwise(0)), F.count(r)).alias("positive_share"))


_OUTCOMES_CTES = f"""WITH {clean_ctes()},
pub AS (SELECT DISTINCT * FROM published_signals),
outcomes AS (SELECT p.trade_date, p.ticker, p.signal, p.rank_order, p.predicted_return_z, f.ret_adj AS realized_return
             FROM pub p ASOF LEFT JOIN clean f ON f.ticker = p.ticker AND p.trade_date < f.trade_date)"""
SIGNAL_OUTCOMES_SQL = _OUTCOMES_CTES + " SELECT * FROM outcomes"
SIGNAL_HIT_RATES_SQL = _OUTCOMES_CTES + """
SELECT trade_date, signal, count(*) AS signals, count(realized_return) AS with_outcome,
       avg(realized_return) AS mean_realized_return,
       sum(CASE WHEN realized_return > 0 THEN 1 ELSE 0 END) / count(realized_return) AS positive_share
FROM outcomes GROUP BY trade_date, signal"""


def portfolio_returns(outcomes: DataFrame) -> DataFrame:
    """Per published month: the equal-weight realized return of the BUY names beside that
    of all names, and both compounded over the months so far.

    Names without a known outcome do not count towards the mean; months without any leave
    the compound return as it was.
    """
    buy = F.when(F.col("signal") == "BUY", F.col("realized_return"))
    months = outcomes.groupBy("trade_date").agg(
        F.count_if(F.col("signal") == "BUY").alias("buy_names"), F.count(F.lit(1)).alias("all_names"),
        F.count(buy).alias("buy_known"), F.count("realized_return").alias("all_known"),
        F.avg(buy).alias("buy_return"), F.avg("realized_return").alias("all_return"))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per month

    def compound(column):
        return F.coalesce(F.product(1 + F.col(column)).over(so_far), F.lit(1.0)) - 1

    return months.select("*", compound("buy_return").alias("buy_compound"),
                         compound("all_return").alias("all_compound"))


def buy_portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Whether the BUY signals of the whole universe paid, month by month and compounded."""
    panel = clean_raw_panel(read_table(spark, root, "market_raw"))
    return portfolio_returns(realized_outcomes(read_table(spark, root, "universe_signals"), panel))


BUY_PORTFOLIO_RETURNS_SQL = _OUTCOMES_CTES.replace("published_signals", "universe_signals") + """,
months AS (SELECT trade_date, count(*) FILTER (signal = 'BUY') AS buy_names, count(*) AS all_names,
                  count(realized_return) FILTER (signal = 'BUY') AS buy_known, count(realized_return) AS all_known,
                  avg(realized_return) FILTER (signal = 'BUY') AS buy_return, avg(realized_return) AS all_return
           FROM outcomes GROUP BY trade_date)
SELECT *, coalesce(product(1 + buy_return) OVER (ORDER BY trade_date), 1) - 1 AS buy_compound,
       coalesce(product(1 + all_return) OVER (ORDER BY trade_date), 1) - 1 AS all_compound
FROM months"""


def buy_turnover(published: DataFrame) -> DataFrame:
    """Per published month: BUY names, and how many are new, kept or dropped
    against the previous published month (the first month has all new)."""
    buys = published.where(F.col("signal") == "BUY").select("trade_date", "ticker").distinct()
    months = published.select("trade_date").distinct()
    steps = months.withColumn("prev_date", F.lag("trade_date").over(Window.orderBy("trade_date")))
    cur = buys.join(steps, "trade_date")
    before = buys.select(F.col("trade_date").alias("prev_date"), "ticker")
    kept = cur.join(before, ["prev_date", "ticker"], "left_semi")
    dropped = (before.join(steps, "prev_date")
               .join(buys, ["trade_date", "ticker"], "left_anti"))

    def per_month(df, name):
        return df.groupBy("trade_date").agg(F.count(F.lit(1)).alias(name))

    out = (months.join(per_month(cur, "buy_count"), "trade_date", "left")
           .join(per_month(kept, "kept_buys"), "trade_date", "left")
           .join(per_month(dropped, "dropped_buys"), "trade_date", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "trade_date",
        F.coalesce("buy_count", zero).alias("buy_count"),
        (F.coalesce("buy_count", zero) - F.coalesce("kept_buys", zero)).alias("new_buys"),
        F.coalesce("kept_buys", zero).alias("kept_buys"),
        F.coalesce("dropped_buys", zero).alias("dropped_buys"))


def signal_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How much the BUY list changes from one published month to the next."""
    return buy_turnover(read_table(spark, root, "published_signals"))


SIGNAL_TURNOVER_SQL = """
WITH buys AS (SELECT DISTINCT trade_date, ticker FROM published_signals WHERE signal = 'BUY'),
months AS (SELECT DISTINCT trade_date FROM published_signals),
steps AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date FROM months),
cur AS (SELECT b.trade_date, b.ticker, s.prev_date FROM buys b JOIN steps s ON s.trade_date = b.trade_date),
kept AS (SELECT c.trade_date FROM cur c JOIN buys p ON p.trade_date = c.prev_date AND p.ticker = c.ticker),
dropped AS (SELECT s.trade_date FROM steps s JOIN buys p ON p.trade_date = s.prev_date
            WHERE NOT EXISTS (SELECT 1 FROM buys b WHERE b.trade_date = s.trade_date AND b.ticker = p.ticker))
SELECT m.trade_date,
       (SELECT count(*) FROM cur c WHERE c.trade_date = m.trade_date) AS buy_count,
       (SELECT count(*) FROM cur c WHERE c.trade_date = m.trade_date)
         - (SELECT count(*) FROM kept k WHERE k.trade_date = m.trade_date) AS new_buys,
       (SELECT count(*) FROM kept k WHERE k.trade_date = m.trade_date) AS kept_buys,
       (SELECT count(*) FROM dropped d WHERE d.trade_date = m.trade_date) AS dropped_buys
FROM months m"""
