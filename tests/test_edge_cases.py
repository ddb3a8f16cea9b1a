"""Hand-computed cases for returns, winsorizing, windows, z-scores and ranks.

Inputs are small frames built here; expected values follow from the definitions.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.operators.features import cross_sectional_zscore, series_features, size_liquidity
from panelcraft.operators.models import NoTrainingRows, fit_ridge
from panelcraft.operators.quality import clean_raw_panel, key_violations
from panelcraft.plans.features import build_features, winsorized_panel
from panelcraft.plans.signals import build_signals
from panelcraft.schemas import BAR_FEED, FEATURES, RAW, SECURITIES, SIGNALS


def month(i, start=2020):
    return dt.date(start + i // 12, i % 12 + 1, 1)


def bar_row(symbol, i, close, adj, open_=1.0, delivery=1):
    return (delivery, dt.datetime(2021, 1, 3), symbol, month(i), open_, 1.0, 1.0, close, adj, 100)


def test_returns_and_zero_price(spark):
    feed = spark.createDataFrame(
        [bar_row("A", 0, 100.0, 50.0), bar_row("A", 1, 110.0, 56.0),
         bar_row("Z", 0, 0.0, 0.0), bar_row("Z", 1, 5.0, 5.0)], BAR_FEED)
    out = {r["symbol"]: r for r in B.bar_returns(B.latest_bar_versions(feed))
           .where(F.col("bar_number") == 2).collect()}
    assert out["A"]["ret"] == pytest.approx(0.10)
    assert out["A"]["ret_adj"] == pytest.approx(0.12)
    assert out["Z"]["ret"] is None and out["Z"]["ret_adj"] is None


def test_short_history_is_rejected_not_failed(spark):
    feed = spark.createDataFrame([bar_row("S", 0, 10.0, 10.0), bar_row("S", 1, 11.0, 11.0, open_=None),
                                  bar_row("A", 0, 1.0, 1.0), bar_row("A", 1, 2.0, 2.0)], BAR_FEED)
    securities = spark.createDataFrame([], SECURITIES)
    records = R.records_from_bars(B.distinct_complete_bars(feed), securities).collect()
    assert [r["ticker"] for r in records] == ["A"]
    rejected = R.rejected_symbols(feed, securities).collect()
    assert [(r["symbol"], r["reason"], r["bars"]) for r in rejected] == [("S", "short_history", 1)]


def test_short_history_counts_symbols_without_complete_bars(spark):
    feed = spark.createDataFrame([bar_row("N", 0, 10.0, 10.0, open_=None), bar_row("A", 0, 1.0, 1.0),
                                  bar_row("A", 1, 2.0, 2.0)], BAR_FEED)
    assert [tuple(r) for r in R.short_history(feed).collect()] == [("N", "short_history", 0)]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_winsorize_bounds_and_missing(spark, missing):
    rows = [(month(i), "T", "Ordinary Shares", 1.0, 1, 0.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, missing])]
    win, (lo, hi, n) = winsorized_panel(clean_raw_panel(_raw(spark, rows)))
    assert n == 4 and lo == pytest.approx(1.03) and hi == pytest.approx(9.79)
    got = [r["ret_win"] for r in win.orderBy("trade_date").collect()]
    assert got[:4] == pytest.approx([1.03, 2.0, 3.0, 9.79]) and got[4] is None


def ramp(spark, drop=(), null=()):
    schema = T.StructType(RAW.fields + [T.StructField("ret_win", T.DoubleType())])
    rows = [(month(i), "T", "Ordinary Shares", 10.0, 5, 0.0, 0.0, None if i in null else i / 100)
            for i in range(15) if i not in drop]
    frame = series_features(spark.createDataFrame(rows, schema))
    return {r["trade_date"]: r for r in frame.collect()}


def test_ramp_windows(spark):
    r = ramp(spark)
    at = r[month(12)]
    assert at["rev_1m"] == pytest.approx(0.11)
    assert at["mom_6m"] == pytest.approx(0.40)
    assert at["mom_12m"] == pytest.approx(0.55)
    assert at["vol_3m"] == pytest.approx(0.01)
    assert at["vol_6m"] == pytest.approx(0.018708, abs=1e-6)
    assert at["target"] == pytest.approx(0.13)
    assert r[month(11)]["mom_12m"] is None
    first_non_null = {c: min(i for i in range(15) if r[month(i)][c] is not None)
                      for c in ["rev_1m", "vol_3m", "mom_6m", "vol_6m", "mom_12m"]}
    assert first_non_null == {"rev_1m": 1, "vol_3m": 3, "mom_6m": 6, "vol_6m": 6, "mom_12m": 12}


def test_null_inside_frame(spark):
    at = ramp(spark, null={7})[month(12)]
    assert at["mom_6m"] is None and at["mom_12m"] is None and at["vol_6m"] is None
    assert at["vol_3m"] == pytest.approx(0.01)


def test_missing_month_is_bridged_by_rows(spark):
    assert ramp(spark, drop={11})[month(12)]["rev_1m"] == pytest.approx(0.10)


def test_zero_volume(spark):
    row = spark.createDataFrame([(month(0), "T", "Ordinary Shares", 10.0, 0, 0.0, 0.0)], RAW)
    out = size_liquidity(row).first()
    assert out["log_size"] is None and out["turnover"] == 0.0


def test_zscores_per_date(spark):
    rows = [(month(0), "a", 1.0), (month(0), "b", 2.0), (month(0), "c", 3.0),
            (month(1), "a", 5.0), (month(2), "a", 2.0), (month(2), "b", 2.0), (month(2), "c", None)]
    df = spark.createDataFrame(rows, "trade_date date, ticker string, x double")
    got = {(r["trade_date"], r["ticker"]): r["x_z"] for r in cross_sectional_zscore(df, ["x"]).collect()}
    assert [got[(month(0), t)] for t in "abc"] == pytest.approx([-1.0, 0.0, 1.0])
    assert got[(month(1), "a")] is None
    assert got[(month(2), "a")] is None and got[(month(2), "b")] is None and got[(month(2), "c")] is None


def mock_panel(spark, tickers=("AAA", "BBB", "CCC"), months=15, seed=42):
    rng = np.random.default_rng(seed)
    rows = []
    for t in tickers:
        price = 100 + rng.uniform(-5, 5)
        for i in range(months):
            r = float(rng.normal(0.01, 0.03))
            price *= 1 + r
            rows.append((month(i, 2025), t, None, float(price), int(rng.integers(900, 1200)), r, r))
    return _raw(spark, rows)


def test_newest_month_rows(spark):
    panel = mock_panel(spark)
    assert build_features(panel).count() == 6
    assert build_features(panel, keep_unlabeled=True).count() == 9
    assert build_features(panel).schema == FEATURES


def test_key_violations(spark):
    rows = [(month(1), "A", "x", 1.0, 1, 0.0, 0.0), (month(1), "A", "x", 1.0, 1, 0.0, 0.0),
            (month(1), None, "x", 1.0, 1, 0.0, 0.0), (month(2), "A", "x", 1.0, 1, 0.0, 0.0)]
    got = sorted((r["kind"], r["row_count"], r["versions"]) for r in key_violations(_raw(spark, rows)).collect())
    assert got == [("duplicate", 2, 1), ("null_key", 1, 1)]


def test_conflicting_copies_are_dropped(spark):
    rows = [(month(1), "A", "x", 1.0, 1, 0.0, float("nan")), (month(1), "A", "x", 1.0, 1, 0.0, None),
            (month(1), "B", "x", 1.0, 1, 0.0, 0.1), (month(1), "B", "x", 2.0, 1, 0.0, 0.1)]
    got = clean_raw_panel(_raw(spark, rows)).collect()
    assert [(r["ticker"], r["ret_adj"]) for r in got] == [("A", None)]


def test_ridge_closed_form(spark):
    df = spark.createDataFrame([(-1.0, -1.0), (0.0, 1.0), (1.0, 3.0)], "x double, y double")
    model = fit_ridge(df, features=("x",), label="y", alpha=1.0)
    assert model.weights[0] == pytest.approx(4 / 3) and model.intercept == pytest.approx(1.0)


def test_no_training_rows_is_an_error(spark):
    feats = spark.createDataFrame([(month(0), "a", 0.1) + (0.5,) * 8], FEATURES)
    with pytest.raises(NoTrainingRows):
        build_signals(feats, models=("ridge",))


def test_no_scoring_rows_gives_empty_signals(spark):
    rows = [(month(i), t, 0.1) + tuple(float(j + i) for j in range(8)) for i in range(3) for t in "abc"]
    rows += [(month(3), t, 0.1, None) + (0.5,) * 7 for t in "abc"]
    out = build_signals(spark.createDataFrame(rows, FEATURES), models=("ridge",))
    assert out.schema == SIGNALS and out.count() == 0


def test_ridge_matches_numpy_on_features(spark):
    panel = mock_panel(spark, tickers=[f"T{i}" for i in range(12)], months=40, seed=7)
    feats = build_features(panel)
    latest = feats.agg(F.max("trade_date")).first()[0]
    from panelcraft.plans.features import training_rows
    train = training_rows(feats, latest)
    pdf = train.toPandas()
    from panelcraft.schemas import MODEL_FEATURES
    X, y = pdf[list(MODEL_FEATURES)].to_numpy(), pdf["target_z"].to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    b = y.mean() - X.mean(0) @ w
    model = fit_ridge(train)
    assert np.allclose(model.weights, w, atol=1e-10) and math.isclose(model.intercept, b, abs_tol=1e-10)


def test_buy_turnover(spark):
    from panelcraft.plans.signals import buy_turnover

    rows = [(month(0), "a", 0.0, 1, "BUY"), (month(0), "b", 0.0, 2, "BUY"), (month(0), "c", 0.0, 3, "HOLD"),
            (month(1), "b", 0.0, 1, "BUY"), (month(1), "c", 0.0, 2, "BUY"), (month(1), "c", 0.0, 2, "BUY"),
            (month(2), "a", 0.0, 1, "HOLD")]
    got = {r["trade_date"]: tuple(r)[1:] for r in buy_turnover(spark.createDataFrame(rows, SIGNALS)).collect()}
    assert got == {month(0): (2, 2, 0, 0), month(1): (2, 1, 1, 1), month(2): (0, 0, 0, 2)}
