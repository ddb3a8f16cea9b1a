"""Rerun safety of the append, replace, merge and monthly jobs, and the JDBC sink."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from panelcraft.schemas import FEATURES, RAW
from panelcraft.sources import sinks
from panelcraft.sources.sinks import append_new_keys, append_newer, merge_by_key
from panelcraft.sources.tables import read_location, read_table

FEB, MAR = dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def raw_row(day, ticker, close=1.0):
    return (day, ticker, "Ordinary Shares", close, 10, 0.0, 0.0)


def keys(df):
    return sorted((r["trade_date"], r["ticker"]) for r in df.collect())


@pytest.mark.parametrize("mode", ["watermark", "keys"])
def test_append_modes_and_rerun(spark, workdir, mode):
    table = os.path.join(workdir, "raw")
    spark.createDataFrame([raw_row(FEB, "A")], RAW).write.parquet(table)
    batch = spark.createDataFrame([raw_row(FEB, "A", 2.0), raw_row(FEB, "B"), raw_row(MAR, "A")], RAW)
    append = append_newer if mode == "watermark" else append_new_keys
    first = append(spark, batch, table, RAW)
    expected = [(MAR, "A")] if mode == "watermark" else [(FEB, "B"), (MAR, "A")]
    assert keys(first) == expected
    assert append(spark, batch, table, RAW).count() == 0
    assert len(keys(read_location(spark, table, RAW))) == 1 + len(expected)


def test_missing_table_admits_everything(spark, workdir):
    table = os.path.join(workdir, "none")
    batch = spark.createDataFrame([raw_row(FEB, "A")], RAW)
    assert append_newer(spark, batch, table, RAW).count() == 1


def test_watermark_append_completes_a_stopped_write(spark, workdir, monkeypatch):
    table = os.path.join(workdir, "raw")
    append_newer(spark, spark.createDataFrame([raw_row(FEB, "A")], RAW), table, RAW)
    batch = spark.createDataFrame([raw_row(FEB, "LATE"), *(raw_row(MAR, t) for t in "ABCD")], RAW)
    add = sinks._add_rows

    def stop_halfway(rows, location):
        if location != table:
            return add(rows, location)
        add(rows.where(F.col("ticker").isin("A", "B")), location)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_add_rows", stop_halfway)
        with pytest.raises(OSError):
            append_newer(spark, batch, table, RAW)
    assert keys(append_newer(spark, batch, table, RAW)) == [(MAR, "C"), (MAR, "D")]
    late = spark.createDataFrame([raw_row(MAR, "E")], RAW)
    assert append_newer(spark, late, table, RAW).count() == 0
    assert keys(read_location(spark, table, RAW)) == [(FEB, "A"), *((MAR, t) for t in "ABCD")]


def test_key_append_completes_a_partial_write(spark, workdir):
    table = os.path.join(workdir, "raw")
    batch = spark.createDataFrame([raw_row(FEB, t) for t in "ABCD"], RAW)
    batch.where(F.col("ticker").isin("A", "B")).write.parquet(table)
    assert keys(append_new_keys(spark, batch, table, RAW)) == [(FEB, "C"), (FEB, "D")]
    assert len(keys(read_location(spark, table, RAW))) == 4


def test_merge_by_key_touches_only_its_month(spark, workdir):
    table = os.path.join(workdir, "features")
    old = [(FEB, "A", 1.0) + (0.0,) * 8, (MAR, "A", 1.0) + (0.0,) * 8, (MAR, "B", 1.0) + (0.0,) * 8]
    spark.createDataFrame(old, FEATURES).write.partitionBy("trade_date").parquet(table)
    upd = spark.createDataFrame([(MAR, "A", 2.0) + (0.0,) * 8, (MAR, "C", 3.0) + (0.0,) * 8], FEATURES)
    merge_by_key(spark, upd, table, FEATURES)
    merge_by_key(spark, upd, table, FEATURES)
    got = {(r["trade_date"], r["ticker"]): r["target_raw"] for r in read_location(spark, table, FEATURES).collect()}
    assert got == {(FEB, "A"): 1.0, (MAR, "A"): 2.0, (MAR, "B"): 1.0, (MAR, "C"): 3.0}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_landed_bars_read_back_in_other_formats(spark, data_dir, workdir, fmt):
    from panelcraft.sources.landing import read_landed_bars

    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "bar_feed")
    path = os.path.join(workdir, fmt)
    writer = feed.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    else:
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    back = read_landed_bars(spark, path, fmt)
    assert back.schema == feed.schema
    def rendered(rows):
        # NaN never equals itself, so rows are compared by their text.
        return sorted(tuple(str(v) for v in r) for r in rows)

    assert rendered(back.collect()) == rendered(feed.collect())


def test_schema_validation(spark, workdir):
    from panelcraft.sources.tables import SchemaMismatch, validate_schema

    good, bad = os.path.join(workdir, "good"), os.path.join(workdir, "bad")
    spark.createDataFrame([raw_row(FEB, "A")], RAW).write.parquet(good)
    validate_schema(spark, good, RAW)
    spark.createDataFrame([(FEB, "A", "1")], "trade_date date, ticker string, close string").write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="close: string instead of double"):
        validate_schema(spark, bad, RAW)


def test_command_line_runs_a_job(spark, data_dir, workdir):
    from panelcraft.__main__ import main

    out = os.path.join(workdir, "bars")
    main(["job", "panelcraft.plans.bars:monthly_bars_from_trades",
          "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["job", "os:system", "--tables", data_dir, "--out", out])
