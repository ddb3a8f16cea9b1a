"""Vendor text files: lines of eight fields, read as typed bars or set aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.schemas import PRICE_FIELDS

FIELDS = ("symbol", "trade_date", *PRICE_FIELDS, "volume")
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
WHOLE = r"^-?[0-9]+\z"


def parse_bar_lines(lines: DataFrame, line: str = "line", separator: str = ";") -> DataFrame:
    """``lines`` with ``error`` and the bar fields that each line holds.

    A good line has a symbol, a real date (YYYY-MM-DD, from year 1 on), five decimal numbers
    and a whole one, in this order; an empty number is null.  Nothing is trimmed.  ``error`` is
    null for a good line, else the first check it fails: ``field_count``, ``symbol``,
    ``trade_date`` or ``number``; its fields are all null then.  Each line stands for itself.
    """
    parts = F.split(line, separator, -1)
    text = {name: F.get(parts, F.lit(i)) for i, name in enumerate(FIELDS)}
    value = {"symbol": text["symbol"], "trade_date": text["trade_date"].try_cast("date"),
             **{c: text[c].try_cast("double") for c in PRICE_FIELDS}, "volume": text["volume"].try_cast("bigint")}

    def bad_number(name: str) -> Column:
        good = text[name].rlike(WHOLE if name == "volume" else DECIMAL) & value[name].isNotNull()
        return (text[name] != "") & ~good

    good_date = text["trade_date"].rlike(DATE) & value["trade_date"].isNotNull() & (text["trade_date"] >= "0001")
    error = (F.when(F.coalesce(F.size(parts), F.lit(0)) != len(FIELDS), "field_count")
             .when(text["symbol"] == "", "symbol")
             .when(~good_date, "trade_date")
             .when(reduce(Column.__or__, map(bad_number, (*PRICE_FIELDS, "volume"))), "number"))
    return (lines.withColumn("error", error)
            .select("*", *[F.when(F.col("error").isNull(), value[c]).alias(c) for c in FIELDS]))


def load_bar_lines(lines: DataFrame, bars_location: str, rejects_location: str) -> DataFrame:
    """Append the good lines' bars to one table and the other lines, with their reason, to another.

    Returns all lines as :func:`parse_bar_lines` does.
    """
    parsed = parse_bar_lines(lines)
    good = F.col("error").isNull()
    parsed.where(good).drop("line", "error").write.mode("append").parquet(bars_location)
    parsed.where(~good).drop(*FIELDS).write.mode("append").parquet(rejects_location)
    return parsed
