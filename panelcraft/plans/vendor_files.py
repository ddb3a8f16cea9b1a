"""Jobs over vendor files that vary: text lines of any quality, wide downloads of any symbols."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.plans.sql import present
from panelcraft.schemas import BAR_FIELDS, PRICE_FIELDS, RAW
from panelcraft.sources.tables import read_table, work_location
from panelcraft.sources.text_bars import DATE, DECIMAL, FIELDS, WHOLE, load_bar_lines


def vendor_text_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the vendor's text files with its bar or the reason why it has none.

    Bars and rejected lines are written to a table each.
    """
    return load_bar_lines(read_table(spark, root, "vendor_lines"), work_location(spark, "text-bars"),
                          work_location(spark, "rejected-lines"))


def _good_number(name: str) -> str:
    pattern, kind = (WHOLE, "BIGINT") if name == "volume" else (DECIMAL, "DOUBLE")
    return (f"({name} = '' OR (regexp_full_match({name}, '{pattern.strip('^').removesuffix(chr(92) + 'z')}') "
            f"AND TRY_CAST({name} AS {kind}) IS NOT NULL))")


VENDOR_TEXT_INGEST_SQL = f"""
WITH s AS (SELECT *, string_split(line, ';') AS f FROM vendor_lines),
t AS (SELECT file_id, line_no, line, len(f) AS n, {', '.join(f'f[{i + 1}] AS {c}' for i, c in enumerate(FIELDS))} FROM s),
e AS (SELECT *, CASE WHEN n <> 8 THEN 'field_count' WHEN symbol = '' THEN 'symbol'
  WHEN NOT regexp_full_match(trade_date, '{DATE[1:-2]}') OR trade_date < '0001'
       OR TRY_CAST(trade_date AS DATE) IS NULL THEN 'trade_date'
  WHEN NOT ({' AND '.join(_good_number(c) for c in (*PRICE_FIELDS, 'volume'))}) THEN 'number' END AS error FROM t)
SELECT file_id, line_no, line, error, CASE WHEN error IS NULL THEN symbol END AS symbol,
       CASE WHEN error IS NULL THEN TRY_CAST(trade_date AS DATE) END AS trade_date,
       {', '.join(f'CASE WHEN error IS NULL THEN TRY_CAST({c} AS DOUBLE) END AS {c}' for c in PRICE_FIELDS)},
       CASE WHEN error IS NULL THEN TRY_CAST(volume AS BIGINT) END AS volume
FROM e"""


def downloads_history(downloads: list[DataFrame], securities: DataFrame) -> DataFrame:
    """Raw records, with their ``symbol``, of wide downloads given from the oldest to the newest.

    Their symbol columns may differ.  Adjusted closes of different downloads have different
    bases, so returns are formed within each; where several have a record for a symbol and
    date, the newest download's counts.
    """
    records = [R.records_from_bars(B.complete_bars(B.unpivot_wide_bars(wide)), securities, latest_only=False,
                                   by=("symbol",)).withColumn("download", F.lit(i))
               for i, wide in enumerate(downloads)]
    values = F.struct(*[c for c in RAW.fieldNames() if c != "trade_date"])
    return (reduce(DataFrame.unionByName, records).groupBy("symbol", "trade_date")
            .agg(F.max_by(values, "download").alias("r")).select("symbol", "trade_date", "r.*"))


def wide_download_history(spark: SparkSession, root: str) -> DataFrame:
    """One raw history from both archived wide downloads."""
    return downloads_history([read_table(spark, root, name) for name in ("vendor_wide_old", "vendor_wide")],
                             read_table(spark, root, "securities"))


def _download_sql(table: str, rank: int) -> str:
    complete = " AND ".join([*(present(c) for c in PRICE_FIELDS), "volume IS NOT NULL"])
    previous = "lag({0}) OVER (PARTITION BY symbol ORDER BY trade_date)"
    returns = ", ".join(f"CASE WHEN {previous.format(c)} <> 0 THEN ({c} - {previous.format(c)}) / {previous.format(c)} "
                        f"END AS {name}" for c, name in (("close", "ret"), ("adj_close", "ret_adj")))
    return f"""
SELECT {rank} AS rank, symbol, trade_date, close, volume, {returns},
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
FROM (SELECT upper(replace(col, '_', '.')) AS symbol, trade_date, {', '.join(f'bar.{c} AS {c}' for c in BAR_FIELDS)}
      FROM (UNPIVOT {table} ON COLUMNS(* EXCLUDE trade_date) INTO NAME col VALUE bar))
WHERE {complete}"""


WIDE_DOWNLOAD_HISTORY_SQL = f"""
WITH r AS ({_download_sql('vendor_wide_old', 0)} UNION ALL {_download_sql('vendor_wide', 1)}),
k AS (SELECT *, max(rank) OVER (PARTITION BY symbol, trade_date) AS newest FROM r WHERE n > 1)
SELECT k.symbol, k.trade_date, coalesce(s.isin, k.symbol) AS ticker, 'Ordinary Shares' AS security_type,
       close, volume, ret, ret_adj
FROM k LEFT JOIN securities s ON s.symbol = k.symbol WHERE rank = newest"""
