"""Parts are replaced as a whole; a rejected write leaves the table as it was."""

import datetime as dt
import os

import pytest

from panelcraft.schemas import SIGNALS
from panelcraft.sources.parts import KeyViolation, read_parts, replace_parts

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
KEY = ["trade_date", "ticker"]


def rows(spark, *keys):
    return spark.createDataFrame([(day, ticker, score, 1, "BUY") for day, ticker, score in keys], SIGNALS)


def stored(spark, table, **kwargs):
    return sorted((r.trade_date, r.ticker, r.predicted_return_z)
                  for r in read_parts(spark, table, SIGNALS, "trade_date", **kwargs).collect())


def test_parts_are_replaced_whole(spark, workdir):
    table = os.path.join(workdir, "signals")
    assert stored(spark, table) == []
    first = rows(spark, (JAN, "A", 1.0), (JAN, "B", 2.0), (FEB, "A", 3.0))
    replace_parts(first, first, table, SIGNALS, "trade_date", KEY)
    replace_parts(rows(spark, (JAN, "C", 4.0)), first.where("trade_date = '2024-01-01'"), table, SIGNALS, "trade_date", KEY)
    assert stored(spark, table) == [(JAN, "C", 4.0), (FEB, "A", 3.0)]
    assert len(stored(spark, table, before=2)) == 3
    replace_parts(rows(spark), first.where("ticker = 'B'"), table, SIGNALS, "trade_date", KEY)
    assert stored(spark, table) == [(FEB, "A", 3.0)]


@pytest.mark.parametrize("bad", [[(JAN, "A", 1.0), (JAN, "A", 2.0)], [(JAN, None, 1.0)]])
def test_broken_key_leaves_the_table(spark, workdir, bad):
    table = os.path.join(workdir, "signals")
    good = rows(spark, (JAN, "A", 1.0))
    replace_parts(good, good, table, SIGNALS, "trade_date", KEY)
    with pytest.raises(KeyViolation):
        replace_parts(rows(spark, *bad), good, table, SIGNALS, "trade_date", KEY)
    assert stored(spark, table) == [(JAN, "A", 1.0)]
