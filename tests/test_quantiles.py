"""Exact quantiles match NumPy's linear interpolation, on every code path."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcraft.operators.quantiles import exact_quantiles, grouped_quantile_bounds


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


@pytest.mark.parametrize("max_rows", [1_000_000, 50, 5])
def test_bracketed_selection_matches_numpy(spark, max_rows):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.standard_t(3, size=2000)] + [0.0] * 700 + [None] * 10
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    got, n = exact_quantiles(frame(spark, values), "x", probs, max_bracket_rows=max_rows, accuracy=100,
                             direct_rows=min(max_rows, 1000))
    finite = np.array([v for v in values if v is not None])
    assert n == len(finite)
    assert got == pytest.approx(list(np.quantile(finite, probs)), rel=0, abs=1e-12)


def test_empty_and_single(spark):
    assert exact_quantiles(frame(spark, [None]), "x", [0.01]) == ([None], 0)
    assert exact_quantiles(frame(spark, [4.5]), "x", [0.01, 0.99]) == ([4.5, 4.5], 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=60))
def test_ties_and_small_inputs(spark, ints):
    values = [float(v) for v in ints]
    got, _ = exact_quantiles(frame(spark, values), "x", [0.01, 0.99], max_bracket_rows=4, accuracy=50,
                             direct_rows=2)
    assert got == pytest.approx(list(np.quantile(values, [0.01, 0.99])), abs=1e-12)


def test_grouped_bounds(spark):
    rows = [("a", float(v)) for v in range(101)] + [("b", 1.0), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    for limit in (1000, 10):
        got = {r["g"]: (r["lower_bound"], r["upper_bound"])
               for r in grouped_quantile_bounds(df, ["g"], "x", max_group_rows=limit).collect()}
        assert got["a"] == pytest.approx((1.0, 99.0)) and got["b"] == pytest.approx((1.02, 2.98))
