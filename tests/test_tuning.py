"""Settings are compared on later months; ridge errors match NumPy."""

import datetime as dt
import os

import numpy as np
import pytest

from panelcraft.operators.models import NoTrainingRows
from panelcraft.plans.features import feature_build
from panelcraft.plans.tuning import compare_settings
from panelcraft.schemas import LABEL, MODEL_FEATURES

SPLIT = dt.date(2020, 1, 1)


def test_errors_on_later_months(spark, data_dir):
    features = feature_build(spark, os.path.join(data_dir, "sf0.001")).checkpoint()
    result = compare_settings(features, depths=(3, 5), learning_rates=(0.05,)).collect()
    data = features.toPandas().dropna(subset=[*MODEL_FEATURES, LABEL])
    before = data["trade_date"] < SPLIT
    x, y = data[list(MODEL_FEATURES)].to_numpy(), data[LABEL].to_numpy()
    xt, yt = x[before], y[before]
    for row in result:
        assert (row.training_rows, row.validation_rows) == (before.sum(), (~before).sum())
        assert np.isfinite(row.mse)
        if row.model == "ridge":
            xc, yc = xt - xt.mean(0), yt - yt.mean()
            w = np.linalg.solve(xc.T @ xc + row.setting * np.eye(x.shape[1]), xc.T @ yc)
            errors = (x[~before] - xt.mean(0)) @ w + yt.mean() - y[~before]
            assert row.mse == pytest.approx((errors ** 2).mean(), rel=1e-9)
    for model, count in (("ridge", 4), ("random_forest", 2), ("boosted_trees", 1)):
        rows = [r for r in result if r.model == model]
        assert len(rows) == count
        assert [r.setting for r in rows if r.best] == [min(rows, key=lambda r: (r.mse, r.setting)).setting]
    with pytest.raises(NoTrainingRows):
        compare_settings(features, split=dt.date(1990, 1, 1))
