"""Laws of the learned models, which have no fixed values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from panelcraft.plans.features import build_features
from panelcraft.plans.signals import PREDICTION, score_with_models, split_sets
from panelcraft.sources.tables import read_table


@pytest.fixture(scope="module")
def sets(spark, data_dir):
    feats = build_features(read_table(spark, os.path.join(data_dir, "sf0.001"), "market_raw"))
    train, score, _ = split_sets(feats)
    return train, score


def test_tree_models_obey_their_laws(sets):
    train, score = sets
    lo, hi = train.agg(F.min("target_z"), F.max("target_z")).first()
    scored = score_with_models(train, score, ("ridge", "forest", "boosted")).collect()
    again = {r["ticker"]: r for r in score_with_models(train, score, ("forest", "boosted")).collect()}
    assert scored
    for r in scored:
        for m in ("ridge", "forest", "boosted"):
            assert math.isfinite(r[PREDICTION[m]])
        assert lo - 1e-12 <= r["pred_forest"] <= hi + 1e-12
        assert r["pred_forest"] == again[r["ticker"]]["pred_forest"]
        assert r["pred_boosted"] == again[r["ticker"]]["pred_boosted"]


def test_equal_features_get_equal_predictions(sets):
    train, score = sets
    twin = score.limit(1).withColumn("ticker", F.lit("TWIN"))
    out = score_with_models(train, score.limit(1).unionByName(twin), ("forest",)).collect()
    assert len({r["pred_forest"] for r in out}) == 1
