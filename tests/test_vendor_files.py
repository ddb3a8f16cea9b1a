"""Odd vendor lines and downloads with other symbols, in small examples made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcraft.plans.vendor_files import downloads_history
from panelcraft.schemas import SECURITIES
from panelcraft.sources.text_bars import load_bar_lines, parse_bar_lines

LINES = {
    "A;2024-02-29;1;2.5;-3;4;5;6": None,
    "A;2024-01-01;;;;;;": None,
    " A ;0001-01-01;1;1;1;1;1;9223372036854775807": None,
    "": "field_count",
    "A;2024-01-01;1;1;1;1;1;1;": "field_count",
    ";2024-13-01;x;1;1;1;1;1": "symbol",
    "A;2023-02-29;x;1;1;1;1;1": "trade_date",
    "A; 2024-01-01;1;1;1;1;1;1": "trade_date",
    "A;0000-01-01;1;1;1;1;1;1": "trade_date",
    "A;2024-1-01;1;1;1;1;1;1": "trade_date",
    "A;2024-01-01;1,5;1;1;1;1;1": "number",
    "A;2024-01-01;1e3;1;1;1;1;1": "number",
    "A;2024-01-01;NaN;1;1;1;1;1": "number",
    "A;2024-01-01;1.;1;1;1;1;1": "number",
    "A;2024-01-01;1;1;1;1;1;1.0": "number",
    "A;2024-01-01;1;1;1;1;1;9223372036854775808": "number",
    "A;2024-01-01;1;1;1;1;1;1\n": "number",
    "A;2024-01-01;١;1;1;1;1;1": "number",
}


def test_each_line_is_a_bar_or_has_a_reason(spark, workdir):
    lines = spark.createDataFrame([(1, i, line) for i, line in enumerate(LINES)], "file_id long, line_no long, line string")
    rows = {r.line: r for r in parse_bar_lines(lines).collect()}
    assert {line: r.error for line, r in rows.items()} == LINES
    first = rows["A;2024-02-29;1;2.5;-3;4;5;6"]
    assert tuple(first)[4:] == ("A", dt.date(2024, 2, 29), 1.0, 2.5, -3.0, 4.0, 5.0, 6)
    assert all(tuple(r)[4:] == (None,) * 8 for r in rows.values() if r.error)
    bars, rejects = os.path.join(workdir, "bars"), os.path.join(workdir, "rejects")
    load_bar_lines(lines, bars, rejects)
    assert spark.read.parquet(bars).count() == 3
    assert {r.line: r.error for r in spark.read.parquet(rejects).collect()} == {k: v for k, v in LINES.items() if v}


def download(spark, bars):
    """A wide download from {symbol column: {month: (close, adjusted close)}}."""
    months = sorted({m for series in bars.values() for m in series})
    kind = "struct<open:double,high:double,low:double,close:double,adj_close:double,volume:bigint>"
    rows = [(dt.date(2024, m, 1), *((1.0, 1.0, 1.0, *s[m], 7) if m in s else None for s in bars.values())) for m in months]
    return spark.createDataFrame(rows, "trade_date date, " + ", ".join(f"{c} {kind}" for c in bars))


def test_downloads_of_other_symbols_form_one_history(spark):
    securities = spark.createDataFrame([("B.OL", "ISIN_B", "b", None, "NOK", None, None)], SECURITIES)
    old = {"a_ol": {1: (10.0, 5.0), 2: (11.0, 6.0)}, "b_ol": {1: (1.0, 1.0), 2: (2.0, 4.0), 3: (3.0, 6.0)}}
    middle = {"b_ol": {2: (2.0, 40.0), 3: (4.0, 60.0)}, "c_st": {2: (1.0, 1.0), 4: (2.0, 3.0)}}
    new = {"d": {4: (5.0, 5.0), 5: (6.0, 6.0)}, "c_st": {4: (2.0, 3.0)}}
    result = downloads_history([download(spark, d) for d in (old, middle, new)], securities)
    rows = {(r.symbol, r.trade_date.month): (r.ticker, r.ret, r.ret_adj) for r in result.collect()}
    assert rows == {("A.OL", 2): ("A.OL", pytest.approx(0.1), pytest.approx(0.2)), ("B.OL", 2): ("ISIN_B", 1.0, 3.0),
                    ("B.OL", 3): ("ISIN_B", 1.0, 0.5), ("C.ST", 4): ("C.ST", 1.0, 2.0),
                    ("D", 5): ("D", pytest.approx(0.2), pytest.approx(0.2))}
    reordered = [download(spark, dict(reversed(d.items()))) for d in (old, middle, new)]
    assert downloads_history(reordered, securities).exceptAll(result).isEmpty()
    assert result.select(F.count("*")).first()[0] == 5
