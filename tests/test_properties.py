"""Properties of the feature build: order-free, and stable under frozen bounds."""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcraft.operators.quality import clean_raw_panel
from panelcraft.plans.features import build_features, winsorize_frozen
from panelcraft.schemas import MODEL_FEATURES, RAW


def panel_rows(seed, tickers=6, months=30):
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(tickers):
        price = 50.0
        for i in range(int(rng.integers(months - 10, months + 1))):
            r = float(rng.normal(0.0, 0.08))
            price *= 1 + r
            day = dt.date(2020 + i // 12, i % 12 + 1, 1)
            rows.append((day, f"T{t}", "Ordinary Shares", price, int(rng.integers(0, 5000)), r, r))
    return rows


def as_map(df):
    return {(r["trade_date"], r["ticker"]): r for r in df.collect()}


def assert_close(a, b, cols):
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or x == pytest.approx(y, abs=1e-9), (k, c)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_order_and_partitioning_do_not_matter(spark, seed, parts):
    rows = panel_rows(seed)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = build_features(spark.createDataFrame(rows, RAW))
    b = build_features(spark.createDataFrame(shuffled, RAW).repartition(parts))
    assert_close(as_map(a), as_map(b), ["target_raw", *MODEL_FEATURES, "target_z"])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), shock=st.floats(-0.9, 5.0))
def test_frozen_bounds_keep_the_past(spark, seed, shock):
    rows = panel_rows(seed)
    cutoff = dt.date(2021, 6, 1)
    later = [(d, t, s, c * (1 + shock), v, r + shock, r + shock) if d > cutoff else (d, t, s, c, v, r, ra)
             for d, t, s, c, v, r, ra in rows]
    base = winsorize_frozen(clean_raw_panel(spark.createDataFrame(rows, RAW)), cutoff)
    moved = winsorize_frozen(clean_raw_panel(spark.createDataFrame(later, RAW)), cutoff)
    early = F.col("trade_date") <= F.lit(cutoff)
    assert_close(as_map(base.where(early)), as_map(moved.where(early)), ["ret_win", "lower_bound", "upper_bound"])
    bounds = tuple(base.select("lower_bound", "upper_bound").first()) + (0,)
    fa = build_features(spark.createDataFrame(rows, RAW), bounds=bounds).where(F.col("trade_date") < F.lit(cutoff))
    fb = build_features(spark.createDataFrame(later, RAW), bounds=bounds).where(F.col("trade_date") < F.lit(cutoff))
    assert_close(as_map(fa), as_map(fb), list(MODEL_FEATURES))
