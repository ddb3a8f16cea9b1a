"""Results do not follow the session's time zone, overwrite mode or parallelism."""

import datetime as dt

from pyspark.sql import functions as F

from panelcraft.operators.bars import resample_prints
from panelcraft.operators.quality import quality_report
from panelcraft.plans.signals import boosting_partitions, layout_partitions, realized_outcomes
from panelcraft.schemas import RAW
from panelcraft.sources.sinks import replace_table


def test_open_and_close_ignore_time_zone(spark):
    rows = [(1, "A", dt.datetime(2025, 3, 9, 2, 30), 10.0, 1), (2, "A", dt.datetime(2025, 3, 9, 3, 15, 0, 7), 20.0, 1)]
    prints = spark.createDataFrame(rows, "trade_id long, symbol string, ts timestamp_ntz, price double, size long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        bar = resample_prints(prints).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (bar.open, bar.close) == (10.0, 20.0)


def test_replace_drops_old_months_in_dynamic_sessions(spark, workdir):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_table(spark.range(10).withColumn("month", F.col("id") % 2), f"{workdir}/t", ["month"])
        replace_table(spark.range(10).withColumn("month", F.lit(1)), f"{workdir}/t", ["month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert {r.month for r in spark.read.parquet(f"{workdir}/t").collect()} == {1}


def test_training_layout_follows_the_rows():
    assert [layout_partitions(n) for n in (0, 10_000, 10_001, 250_000)] == [1, 1, 2, 25]


def test_training_layout_of_large_tables_grows_slowly():
    assert [layout_partitions(n) for n in (250_001, 5_000_000, 6_250_001, 30_000_000)] == [25, 25, 26, 120]


def test_boosting_runs_few_large_tasks():
    assert [boosting_partitions(n) for n in (0, 50_000, 450_000, 4_500_000, 27_000_000)] == [1, 1, 9, 12, 54]


def test_quality_checks_on_empty_and_blank(spark):
    empty = spark.createDataFrame([], RAW)
    assert {r.offending_rows for r in quality_report(empty).collect()} == {0}
    blank = spark.createDataFrame([(dt.date(2025, 1, 1), "\t", "x", 1.0, 1, 0.0, 0.0)], RAW)
    assert {r.check_name: r.offending_rows for r in quality_report(blank).collect()}["null_ticker"] == 1


def test_outcome_when_published_month_is_not_stored(spark):
    published = spark.createDataFrame([(dt.date(2025, m, 1), "A", 0.1, 1, "BUY") for m in (1, 2, 4)],
                                      "trade_date date, ticker string, predicted_return_z double, rank_order int, signal string")
    panel = spark.createDataFrame([(dt.date(2025, m, 1), "A", m / 10) for m in (1, 3, 4)],
                                  "trade_date date, ticker string, ret_adj double")
    got = {r.trade_date.month: r.realized_return for r in realized_outcomes(published, panel).collect()}
    assert got == {1: 0.3, 2: 0.3, 4: None}
