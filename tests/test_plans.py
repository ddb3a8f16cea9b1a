"""Plan shape: no Python in the feature plan, pushdown and pruning at the scan."""

import os

from panelcraft.operators.features import series_features, winsorize
from panelcraft.operators.quality import clean_raw_panel
from panelcraft.plans.features import build_features
from panelcraft.operators.bars import complete_bars
from panelcraft.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "market_raw")
    windows = series_features(winsorize(clean_raw_panel(raw), -0.5, 0.5))
    feats = build_features(raw)
    for plan in (plan_text(windows), plan_text(feats)):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    window_plan = plan_text(windows)
    assert window_plan.count("Window [") == 1 and "partitionBy" not in window_plan
    assert "hashpartitioning(ticker" in window_plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "bar_feed")
    plan = plan_text(complete_bars(feed).select("symbol", "close"))
    assert "PushedFilters: [IsNotNull(open)" in plan
    assert "ReadSchema: struct<symbol:string,open:double" in plan and "delivered_at" not in plan


def test_trade_bars_are_hash_aggregates(spark, data_dir):
    from panelcraft.operators.bars import resample_prints

    prints = read_table(spark, os.path.join(data_dir, "sf0.001"), "trades")
    plan = plan_text(resample_prints(prints))
    assert "SortAggregate" not in plan and plan.count("HashAggregate") >= 4
    assert "ReadSchema: struct<trade_id:bigint,symbol:string,ts:timestamp_ntz,price:double,size:bigint>" in plan
