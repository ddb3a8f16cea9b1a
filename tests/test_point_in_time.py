"""Later data never moves earlier features."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcraft.operators.quality import clean_raw_panel
from panelcraft.plans.features import feature_build_unlabeled
from panelcraft.plans.point_in_time import features_as_known
from panelcraft.schemas import MODEL_FEATURES
from panelcraft.sources.tables import read_table


def features(df):
    return {(r.trade_date, r.ticker): [r[c] or 0.0 for c in MODEL_FEATURES] for r in df.collect()}


def test_later_rows_change_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    panel = clean_raw_panel(read_table(spark, root, "market_raw")).checkpoint()
    whole, cut = features_as_known(panel), dt.date(2015, 6, 1)
    early = F.col("trade_date") <= cut
    expected, got = features(whole.where(early)), features(features_as_known(panel.where(early)))
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in got)
    newest = F.col("trade_date") == panel.agg(F.max("trade_date")).first()[0]
    got, expected = features(whole.where(newest)), features(feature_build_unlabeled(spark, root).where(newest))
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in got)
