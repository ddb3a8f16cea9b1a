"""Regressors that score the latest month: ridge, random forest, boosted trees.

Ridge is fitted from sufficient statistics: one distributed aggregate computes
n, the feature and label sums and the cross-product sums (Xᵀ X, Xᵀ y), and the
driver solves the 7 x 7 normal equations.  Only those scalars reach the driver,
and the fitted model scores rows with a plain column expression, so scoring
stays inside whole-stage codegen.

The tree models are Spark MLlib estimators.  A seeded MLlib forest repeats only
on the same partitioning, so training rows are hash-partitioned by ticker and
sorted within partitions before fitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.schemas import LABEL, MODEL_FEATURES


class NoTrainingRows(ValueError):
    """Raised when a model is asked to fit on an empty training set."""


@dataclass(frozen=True)
class RidgeModel:
    """Linear model b + x . w fitted by ridge regression."""

    features: tuple
    weights: tuple
    intercept: float
    training_rows: int

    def prediction(self) -> Column:
        terms = [F.col(f) * F.lit(float(w)) for f, w in zip(self.features, self.weights)]
        return reduce(lambda a, b: a + b, terms, F.lit(float(self.intercept)))

    def predict(self, df: DataFrame, out: str = "pred_ridge") -> DataFrame:
        return df.withColumn(out, self.prediction())


def ridge_statistics(train: DataFrame, features=MODEL_FEATURES, label: str = LABEL, by=()) -> DataFrame:
    """Sufficient statistics for ridge: n, sums, and cross-product sums, per group."""
    feats = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy")]
    aggs += [F.sum(f).alias(f"s_{i}") for i, f in enumerate(feats)]
    aggs += [F.sum(F.col(f) * F.col(label)).alias(f"sxy_{i}") for i, f in enumerate(feats)]
    for i, fi in enumerate(feats):
        for j in range(i, len(feats)):
            aggs.append(F.sum(F.col(fi) * F.col(feats[j])).alias(f"sxx_{i}_{j}"))
    grouped = train.groupBy(*by) if by else train
    return grouped.agg(*aggs)


def solve_ridge(stats, features=MODEL_FEATURES, alpha: float = 1.0) -> RidgeModel:
    """Solve min Σ(y - b - x·w)² + alpha Σ w² from one row of ridge statistics.

    The penalty applies to the summed (not averaged) squared error, the
    intercept is not penalized and features are used as given: with centred
    cross products C_xx, C_xy, w = (C_xx + alpha I)⁻¹ C_xy and b = ȳ - x̄·w.
    """
    k = len(features)
    n = int(stats["n"] or 0)
    if n == 0:
        raise NoTrainingRows("no training rows: the ridge model cannot be fitted")
    sx = np.array([stats[f"s_{i}"] for i in range(k)], dtype=float)
    sxy = np.array([stats[f"sxy_{i}"] for i in range(k)], dtype=float)
    sxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = stats[f"sxx_{i}_{j}"]
    mx, my = sx / n, float(stats["sy"]) / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(k), cxy)
    b = my - float(mx @ w)
    return RidgeModel(tuple(features), tuple(float(v) for v in w), float(b), n)


def fit_ridge(train: DataFrame, features=MODEL_FEATURES, label: str = LABEL, alpha: float = 1.0) -> RidgeModel:
    """Fit ridge on ``train`` with one aggregate pass."""
    return solve_ridge(ridge_statistics(train, features, label).first(), features, alpha)


def assemble(df: DataFrame, features=MODEL_FEATURES, out: str = "features") -> DataFrame:
    """Pack the feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def stable_training_layout(train: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition by ticker and sort within partitions so that seeded
    sampling sees the same rows in the same order on every run."""
    return (train.repartition(partitions, "ticker")
            .sortWithinPartitions("trade_date", "ticker"))


def fit_forest(train: DataFrame, features=MODEL_FEATURES, label: str = LABEL, trees: int = 100,
               depth: int = 7, min_leaf: int = 20, seed: int = 123):
    """Random forest: bootstrap samples, every feature tried at each split."""
    est = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                maxDepth=depth, minInstancesPerNode=min_leaf,
                                featureSubsetStrategy="all", subsamplingRate=1.0,
                                bootstrap=True, impurity="variance", seed=seed)
    return est.fit(assemble(train, features))


def fit_boosted(train: DataFrame, features=MODEL_FEATURES, label: str = LABEL, rounds: int = 100,
                depth: int = 2, learning_rate: float = 0.05, subsample: float = 0.6, seed: int = 123):
    """Gradient-boosted trees on squared error.

    MLlib fits each later tree to the negative gradient of (y - F)², which is
    twice the residual, so a step size of ``learning_rate / 2`` gives each tree
    the shrinkage that ``learning_rate`` means for a residual-fitting booster.
    """
    est = GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth,
                       stepSize=learning_rate / 2.0, subsamplingRate=subsample,
                       lossType="squared", seed=seed)
    return est.fit(assemble(train, features))


def predict_with(model, df: DataFrame, out: str, features=MODEL_FEATURES) -> DataFrame:
    """Append ``out`` with the predictions of a fitted MLlib model."""
    scored = model.setPredictionCol(out).transform(assemble(df, features))
    return scored.drop("features")
