"""A restated feature table equals a full rebuild with the same bounds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcraft.operators.quality import clean_raw_panel
from panelcraft.operators.quantiles import quantile_bounds
from panelcraft.plans import restatement as S
from panelcraft.plans.features import build_features
from panelcraft.sources import parts
from panelcraft.sources.tables import read_table


def rows(df):
    return {(r.trade_date, r.ticker): tuple(r)[2:] for r in df.collect()}


def assert_close(got, expected):
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert [v is None for v in values] == [v is None for v in expected[key]], key
        assert [v or 0 for v in values] == pytest.approx([v or 0 for v in expected[key]], rel=1e-9, abs=1e-9), key


@pytest.fixture(scope="module")
def panels(spark, data_dir):
    """The stored panel, and one with a changed, a removed and a new row in different months."""
    panel = clean_raw_panel(read_table(spark, os.path.join(data_dir, "sf0.001"), "market_raw")).checkpoint()
    long = panel.groupBy("ticker").agg(F.min("trade_date").alias("d"), F.count("*").alias("n")).where("n > 60")
    a, b, c = [r.ticker for r in long.orderBy("ticker").limit(3).collect()]
    day = dt.date(2019, 5, 1)
    after = (panel.where(~((F.col("ticker") == b) & (F.col("trade_date") == dt.date(2021, 3, 1))))
             .withColumn("ret_adj", F.when((F.col("ticker") == a) & (F.col("trade_date") == day), 0.01)
                         .otherwise(F.col("ret_adj"))))
    new = panel.where((F.col("ticker") == c)).orderBy("trade_date").limit(1).withColumn(
        "trade_date", F.to_date(F.lit("2012-02-15")))
    return panel, after.unionByName(new).checkpoint(), quantile_bounds(panel, "ret_adj")


def test_restated_table_equals_a_rebuild(spark, panels, workdir, monkeypatch):
    before, after, bounds = panels
    table = os.path.join(workdir, "features")
    S.store_features(build_features(before, bounds=bounds), table)
    old = rows(S.stored_features(spark, table))

    with monkeypatch.context() as patch:  # a key that breaks leaves the old table
        patch.setattr(S, "features_of_months", lambda panel, months, bounds: build_features(
            before, bounds=bounds).withColumn("ticker", F.lit("SAME")))
        with pytest.raises(parts.KeyViolation):
            S.restate_features(spark, before, after, table, bounds)
    assert rows(S.stored_features(spark, table)) == old

    months = {r.trade_date for r in S.restate_features(spark, before, after, table, bounds).collect()}
    got = rows(S.stored_features(spark, table))
    assert_close(got, rows(build_features(after, bounds=bounds)))
    assert 0 < len(months) < 60
    # Months out of reach keep their rows bit for bit.
    assert {k: v for k, v in got.items() if k[0] not in months} == {k: v for k, v in old.items() if k[0] not in months}
    assert S.restate_features(spark, after, after, table, bounds).isEmpty()


def test_corrections_in_steps_equal_one_correction(spark, panels, workdir):
    before, after, bounds = panels
    table = os.path.join(workdir, "features")
    S.store_features(build_features(before, bounds=bounds), table)
    early = F.col("trade_date") < dt.date(2019, 1, 1)
    halfway = after.where(early).unionByName(before.where(~early)).checkpoint()
    S.restate_features(spark, before, halfway, table, bounds)
    S.restate_features(spark, halfway, after, table, bounds)
    assert_close(rows(S.stored_features(spark, table)), rows(build_features(after, bounds=bounds)))
