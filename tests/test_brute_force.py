"""Queries without a SQL statement, checked against slower direct versions."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.operators.quality import clean_raw_panel
from panelcraft.operators.quantiles import approx_quantile_bounds
from panelcraft.plans.features import build_features, training_rows, scoring_rows
from panelcraft.plans.signals import build_signals
from panelcraft.schemas import MODEL_FEATURES
from panelcraft.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "market_raw")


def rows_by_key(df):
    return {(r["trade_date"], r["ticker"]): r for r in df.collect()}


def test_ridge_signals_match_numpy(spark, raw):
    feats = build_features(raw)
    latest = feats.agg(F.max("trade_date")).first()[0]
    train = training_rows(feats, latest).toPandas()
    score = scoring_rows(feats, latest).toPandas()
    X, y = train[list(MODEL_FEATURES)].to_numpy(), train["target_z"].to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(len(MODEL_FEATURES)), Xc.T @ yc)
    pred = dict(zip(score["ticker"], y.mean() - X.mean(0) @ w + score[list(MODEL_FEATURES)].to_numpy() @ w))
    got = {r["ticker"]: r for r in build_signals(feats, models=("ridge",)).collect()}
    assert got.keys() == pred.keys()
    for t, r in got.items():
        assert r["predicted_return_z"] == pytest.approx(pred[t], abs=1e-10)
        assert r["rank_order"] == 1 + sum(v > pred[t] for v in pred.values())
        assert r["signal"] == ("BUY" if r["rank_order"] <= 10 else "HOLD")


def test_approximate_bounds_rank_error(spark, raw):
    clean = clean_raw_panel(raw)
    row = approx_quantile_bounds(clean).first()
    values = np.sort(np.array([r[0] for r in clean.select("ret_adj").collect() if r[0] is not None]))
    n = len(values)
    assert row["n"] == n
    for p, v in ((0.01, row["lower_bound"]), (0.99, row["upper_bound"])):
        lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
        target = p * (n - 1) + 1
        assert v in values and min(abs(lo - target), abs(hi - target)) <= 0.001 * n or lo <= target <= hi
