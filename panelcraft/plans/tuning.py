"""Choosing the models' settings by their error on later months."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators.models import (
    NoTrainingRows, fit_boosted, fit_forest, predict_with, ridge_statistics, solve_ridge, stable_training_layout)
from panelcraft.plans.features import feature_build
from panelcraft.plans.signals import PARTITIONS
from panelcraft.schemas import LABEL, MODEL_FEATURES

FIRST_VALIDATION_DATE = dt.date(2020, 1, 1)
PENALTIES = (0.1, 1.0, 10.0, 100.0)
DEPTHS = (3, 5, 7)
LEARNING_RATES = (0.02, 0.05, 0.1)


def compare_settings(features: DataFrame, split: dt.date = FIRST_VALIDATION_DATE, penalties=PENALTIES,
                     depths=DEPTHS, learning_rates=LEARNING_RATES, parallel_fits: int = 6) -> DataFrame:
    """Mean squared error on the rows from ``split`` on, for each candidate fitted on those before.

    One row per candidate: ``model``, ``setting``, the row counts, ``mse`` and whether it is
    the ``best`` of its model (the smallest setting among equals).  Rows that miss a feature
    or the label are left out; :class:`NoTrainingRows` tells when either side has no rows.

    One aggregate serves all ridge penalties, the tree fits run side by side, and all
    predictions are compared in one pass over the later rows.
    """
    rows = features.na.drop(subset=[*MODEL_FEATURES, LABEL]).select("trade_date", "ticker", *MODEL_FEATURES, LABEL)
    rows = rows.checkpoint()
    later = F.col("trade_date") >= F.lit(split)
    training, scored = rows.where(~later), rows.where(later)
    n = dict(rows.groupBy(later.alias("later")).count().collect())
    if len(n) < 2:
        raise NoTrainingRows(f"rows both before {split} and from then on are needed")
    statistics = ridge_statistics(training).first()
    candidates = [("ridge", p) for p in penalties]
    for i, (_, penalty) in enumerate(candidates):
        scored = solve_ridge(statistics, alpha=penalty).predict(scored, f"p{i}")
    fits = ([("random_forest", float(d), lambda rows, d=d: fit_forest(rows, depth=d)) for d in depths]
            + [("boosted_trees", r, lambda rows, r=r: fit_boosted(rows, learning_rate=r)) for r in learning_rates])
    layouts = {name: stable_training_layout(training, PARTITIONS[model](n[False])).persist()
               for name, model in (("random_forest", "forest"), ("boosted_trees", "boosted"))}
    try:
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            models = list(pool.map(lambda fit: fit[2](layouts[fit[0]]), fits))
    finally:
        for layout in layouts.values():
            layout.unpersist()
    for (name, setting, _), model in zip(fits, models):
        scored = predict_with(model, scored, f"p{len(candidates)}")
        candidates.append((name, setting))
    errors = scored.agg(*[F.avg((F.col(f"p{i}") - F.col(LABEL)) ** 2) for i in range(len(candidates))]).first()
    result = rows.sparkSession.createDataFrame(
        [(*candidate, n[False], n[True], mse) for candidate, mse in zip(candidates, errors)],
        "model string, setting double, training_rows bigint, validation_rows bigint, mse double")
    order = Window.partitionBy("model").orderBy("mse", "setting")
    return result.withColumn("best", F.row_number().over(order) == 1)


def model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """How ten settings of the three models, fitted before 2020, do on the months since."""
    return compare_settings(feature_build(spark, root))
