"""Realized returns of published BUY lists, worked out by hand."""

import datetime as dt

import pytest

from panelcraft.plans.signals import portfolio_returns

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def test_compound_skips_months_without_outcome(spark):
    rows = [(JAN, "BUY", None), (FEB, "BUY", 0.10), (FEB, "BUY", 0.30), (FEB, "HOLD", -0.10),
            (MAR, "BUY", None), (MAR, "HOLD", 0.50), (APR, "BUY", -0.50), (APR, "BUY", None)]
    outcomes = spark.createDataFrame(rows, "trade_date date, signal string, realized_return double")
    found = {r[0]: tuple(r)[1:] for r in portfolio_returns(outcomes).collect()}
    assert found[JAN] == (1, 1, 0, 0, None, None, 0.0, 0.0)
    assert found[FEB] == pytest.approx((2, 3, 2, 3, 0.2, 0.1, 0.2, 0.1))
    assert found[MAR][:5] == (1, 2, 0, 1, None)
    assert found[MAR][5:] == pytest.approx((0.5, 0.2, 0.65))
    assert found[APR] == pytest.approx((2, 2, 1, 1, -0.5, -0.5, -0.4, -0.175))
