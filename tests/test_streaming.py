"""Streams converge to their batch results, across restarts and replays."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelcraft.operators.bars import resample_prints
from panelcraft.schemas import BAR_FEED, RAW, SECURITIES, TRADES
from panelcraft.streaming import deliveries
from panelcraft.streaming.deliveries import ingest_deliveries, ingested_panel, ingested_rows
from panelcraft.streaming import trade_bars
from panelcraft.streaming.trade_bars import compact_bars, current_bars, run_trade_bars


def t(day, hour):
    return dt.datetime(2024, 1, day, hour)


def print_row(tid, sym, ts, price, size, received):
    return (tid, sym, ts, price, size, "X", None, received)


def land(spark, rows, schema, folder, name, mtime):
    tmp = folder + "_tmp_" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dest = os.path.join(folder, name + ".parquet")
    shutil.copy(os.path.join(tmp, part), dest)
    os.utime(dest, (mtime, mtime))


def test_trade_bars_restart_late_prints_and_copies(spark, workdir):
    landing, bars, ckpt = (os.path.join(workdir, n) for n in ("landing", "bars", "ckpt"))
    first = [print_row(1, "A", t(2, 10), 10.0, 5, t(2, 10)), print_row(2, "A", t(3, 10), 12.0, 1, t(3, 10)),
             print_row(3, "B", t(3, 11), None, 1, t(3, 11))]
    # A late print for January arriving in February, and a copy of trade 2.
    second = [print_row(4, "A", t(1, 9), 9.0, 2, dt.datetime(2024, 2, 1, 9)),
              print_row(2, "A", t(3, 10), 12.0, 1, t(3, 10)),
              print_row(5, "A", dt.datetime(2024, 2, 5, 9), 20.0, 3, dt.datetime(2024, 2, 5, 9))]
    # A file held back for a month: a print never seen before, and a copy.
    third = [print_row(6, "C", t(4, 9), 7.0, 1, t(4, 9)), print_row(1, "A", t(2, 10), 10.0, 5, t(2, 10))]
    land(spark, first, TRADES, landing, "p1", 1.6e9)
    run_trade_bars(spark, landing, bars, ckpt)
    land(spark, second, TRADES, landing, "p2", 1.6e9 + 60)
    run_trade_bars(spark, landing, bars, ckpt)
    land(spark, third, TRADES, landing, "p3", 1.6e9 + 120)
    run_trade_bars(spark, landing, bars, ckpt)
    expected = resample_prints(spark.createDataFrame(first + second + third, TRADES))
    got = sorted(map(tuple, current_bars(spark, bars).collect()))
    assert got == sorted(map(tuple, expected.collect()))
    jan = [r for r in got if r[0] == "A" and r[1] == dt.date(2024, 1, 1)][0]
    assert jan[2] == 9.0 and jan[5] == 12.0 and jan[6] == 8 and jan[7] == 3
    compact_bars(spark, bars, bars + "_compact")
    assert sorted(map(tuple, current_bars(spark, bars + "_compact").collect())) == got


def test_trade_bars_repeat_a_batch_that_stopped_halfway(spark, workdir, monkeypatch):
    landing, bars, ckpt = (os.path.join(workdir, n) for n in ("landing", "bars", "ckpt"))
    files = [[print_row(1, "A", t(2, 10), 10.0, 5, t(2, 10))],
             [print_row(2, "A", t(3, 10), 12.0, 1, t(3, 10)), print_row(1, "A", t(2, 10), 10.0, 5, t(2, 10))]]
    land(spark, files[0], TRADES, landing, "p0", 1.6e9)
    run_trade_bars(spark, landing, bars, ckpt)

    def stop(*args):
        raise OSError("stopped")  # the trade ids are stored, but not yet the bars

    land(spark, files[1], TRADES, landing, "p1", 1.6e9 + 60)
    with monkeypatch.context() as patch:
        patch.setattr(trade_bars, "replace_parts", stop)
        with pytest.raises(StreamingQueryException):
            run_trade_bars(spark, landing, bars, ckpt)
    run_trade_bars(spark, landing, bars, ckpt)
    assert [tuple(r)[2:] for r in current_bars(spark, bars).collect()] == [(10.0, 12.0, 10.0, 12.0, 6, 2)]


def bar(delivery, landed, sym, month, close):
    return (delivery, landed, sym, dt.date(2024, month, 1), 1.0, 1.0, 1.0, close, close, 100)


def test_delivery_ingest_resumes_and_ignores_relandings(spark, workdir):
    landing, raw, ckpt = (os.path.join(workdir, n) for n in ("landing", "raw", "ckpt"))
    securities = spark.createDataFrame([("A", "ISIN_A", "a", None, "NOK", dt.date(2000, 1, 1), None)], SECURITIES)
    spark.createDataFrame([(dt.date(2024, 1, 1), "ISIN_A", "x", 1.0, 1, 0.0, 0.0)], RAW).write.parquet(raw)
    d1 = [bar(1, t(3, 1), "A", 1, 10.0), bar(1, t(3, 1), "A", 2, 11.0), bar(1, t(3, 1), "B", 1, 5.0),
          bar(1, t(3, 1), "B", 2, 6.0)]
    d2 = [bar(2, t(4, 1), "A", 2, 11.0), bar(2, t(4, 1), "A", 3, 12.1)]
    land(spark, d1, BAR_FEED, landing, "d1", 1.6e9)
    ingest_deliveries(spark, landing, securities, raw, ckpt)
    land(spark, d1, BAR_FEED, landing, "d1-again", 1.6e9 + 30)
    land(spark, d2, BAR_FEED, landing, "d2", 1.6e9 + 60)
    ingest_deliveries(spark, landing, securities, raw, ckpt)
    ingest_deliveries(spark, landing, securities, raw, ckpt)
    got = sorted((r["trade_date"], r["ticker"]) for r in ingested_panel(spark, raw).collect())
    assert got == [(dt.date(2024, 1, 1), "ISIN_A"), (dt.date(2024, 2, 1), "B"),
                   (dt.date(2024, 2, 1), "ISIN_A"), (dt.date(2024, 3, 1), "ISIN_A")]
    mar = ingested_rows(spark, raw).where(F.col("trade_date") == dt.date(2024, 3, 1)).first()
    assert abs(mar["ret"] - 0.1) < 1e-12


def revisions():
    """Files of three deliveries: the first lands in two parts, the second after the third."""
    half = [bar(1, t(3, 1), "A", 1, 10.0), bar(1, t(3, 1), "A", 2, 11.0), bar(1, t(3, 1), "B", 1, 5.0),
            (*bar(1, t(3, 1), "A", 3, 12.0)[:9], None)]
    # The missing volume of March arrives, and with it a bar of a symbol that had only one.
    rest = [bar(1, t(3, 9), "A", 3, 12.0), bar(1, t(3, 9), "B", 2, 6.0)]
    second = [bar(2, t(4, 1), "A", 2, 20.0), bar(2, t(4, 1), "A", 3, 30.0), bar(2, t(4, 1), "A", 4, 40.0)]
    third = [bar(3, t(5, 1), "A", 3, 12.0), bar(3, t(5, 1), "A", 4, 13.0), bar(3, t(5, 1), "B", 4, 7.0)]
    return [("d1", half), ("d3", third), ("d1-rest", rest), ("d2", second)]


def ingest_all(spark, folder, files, together):
    landing, raw, ckpt = (os.path.join(folder, n) for n in ("landing", "raw", "ckpt"))
    securities = spark.createDataFrame([("A", "ISIN_A", "a", None, "NOK", dt.date(2000, 1, 1), None)], SECURITIES)
    spark.createDataFrame([(dt.date(2024, 1, 1), "ISIN_A", "x", 1.0, 1, 0.0, 0.0)], RAW).write.parquet(raw)
    for i, (name, rows) in enumerate(files):
        land(spark, rows, BAR_FEED, landing, name, 1.6e9 + 60 * i)
        if not together:
            ingest_deliveries(spark, landing, securities, raw, ckpt)
    ingest_deliveries(spark, landing, securities, raw, ckpt)
    return sorted(map(tuple, ingested_rows(spark, raw).collect()))


def test_deliveries_give_the_same_rows_in_any_landing_order(spark, workdir):
    files = revisions()
    expected = ingest_all(spark, os.path.join(workdir, "together"), files, together=True)
    assert [(r[0].month, r[1], round(r[5], 9)) for r in expected] == [
        (2, "B", 0.2), (3, "ISIN_A", round(1 / 11, 9)), (4, "ISIN_A", round(1 / 3, 9))]
    for name, order in (("forward", files), ("backward", files[::-1])):
        assert ingest_all(spark, os.path.join(workdir, name), order, together=False) == expected


def test_delivery_ingest_repeats_a_batch_that_stopped_halfway(spark, workdir, monkeypatch):
    files = revisions()
    expected = ingest_all(spark, os.path.join(workdir, "whole"), files, together=True)
    replace, calls = deliveries.replace_parts, []

    def stop_once(*args):
        calls.append(args)
        # The revised delivery's records are stored, but not yet the rows that follow from them.
        if len(calls) == 6:
            raise OSError("stopped")
        replace(*args)

    folder = os.path.join(workdir, "stopped")
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "replace_parts", stop_once)
        with pytest.raises(StreamingQueryException):
            ingest_all(spark, folder, files[:3], together=False)
    securities = spark.createDataFrame([("A", "ISIN_A", "a", None, "NOK", dt.date(2000, 1, 1), None)], SECURITIES)
    landing, raw, ckpt = (os.path.join(folder, n) for n in ("landing", "raw", "ckpt"))
    land(spark, files[3][1], BAR_FEED, landing, "d2", 1.6e9 + 600)
    ingest_deliveries(spark, landing, securities, raw, ckpt)
    assert sorted(map(tuple, ingested_rows(spark, raw).collect())) == expected
