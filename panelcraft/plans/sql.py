"""SQL restatements (DuckDB dialect) of what the feature jobs return.

They are plain restatements of the definitions, used by the tests to check the
Spark plans: cleaning, pooled interpolated quantiles, row-offset windows and
per-date z-scores.  Each public constant is a complete query over the stored
tables registered as views under their names.
"""

FEATURE_COLUMNS = ["log_size", "turnover", "rev_1m", "mom_6m", "mom_12m", "vol_3m", "vol_6m"]
ZSCORED = FEATURE_COLUMNS + ["target"]
MODEL_FEATURES = [f"{c}_z" for c in FEATURE_COLUMNS]


def present(c: str) -> str:
    """True when ``c`` is neither null nor NaN (infinity is present).

    Written with isfinite/isinf, which classify every stored NaN reliably."""
    return f"(isfinite({c}) OR isinf({c}))"


def missing(c: str) -> str:
    """True when ``c`` is null or NaN."""
    return f"NOT coalesce({present(c)}, false)"


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


def clean_ctes(source: str = "market_raw") -> str:
    """CTEs ``norm`` and ``clean``: markers nulled, repeats merged, conflicts dropped."""
    return f"""
norm AS (
  SELECT trade_date, ticker, security_type, {_finite('close')}, volume,
         {_finite('ret')}, {_finite('ret_adj')}
  FROM {source}),
dist AS (SELECT DISTINCT * FROM norm),
clean AS (
  SELECT trade_date, ticker, security_type, close, volume, ret, ret_adj FROM (
    SELECT *, count(*) OVER (PARTITION BY trade_date, ticker) AS versions FROM dist)
  WHERE versions = 1)"""


def bounds_cte(where: str = "") -> str:
    """CTE ``bounds``: interpolated 1% and 99% quantiles of ret_adj over ``clean``."""
    return f"""
bounds AS (
  SELECT quantile_cont(ret_adj, 0.01) AS lower_bound, quantile_cont(ret_adj, 0.99) AS upper_bound,
         count(ret_adj) AS n
  FROM clean WHERE ret_adj IS NOT NULL {where})"""


WIN_CTE = """
win AS (
  SELECT c.*, CASE WHEN c.ret_adj < b.lower_bound THEN b.lower_bound
                   WHEN c.ret_adj > b.upper_bound THEN b.upper_bound
                   ELSE c.ret_adj END AS ret_win
  FROM clean c, bounds b)"""


def _frame(start: int, end: int) -> str:
    return (f"(PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {start} PRECEDING "
            f"AND {end} PRECEDING)")


def _rolling(fn: str, start: int, end: int, name: str) -> str:
    length = start - end + 1
    fr = _frame(start, end)
    return f"CASE WHEN count(ret_win) OVER {fr} = {length} THEN {fn}(ret_win) OVER {fr} END AS {name}"


SERIES_CTE = f"""
feat AS (
  SELECT trade_date, ticker, close, volume, ret_adj, ret_win,
         lead(ret_adj) OVER (PARTITION BY ticker ORDER BY trade_date) AS target_raw,
         lead(ret_win) OVER (PARTITION BY ticker ORDER BY trade_date) AS target,
         lag(ret_win) OVER (PARTITION BY ticker ORDER BY trade_date) AS rev_1m,
         {_rolling('sum', 6, 2, 'mom_6m')},
         {_rolling('sum', 12, 2, 'mom_12m')},
         {_rolling('stddev_samp', 3, 1, 'vol_3m')},
         {_rolling('stddev_samp', 6, 1, 'vol_6m')},
         CASE WHEN close * CAST(volume AS DOUBLE) > 0 THEN ln(close * CAST(volume AS DOUBLE)) END AS log_size,
         CAST(volume AS DOUBLE) AS turnover
  FROM win)"""


def _z(c: str) -> str:
    d = "(PARTITION BY trade_date)"
    return (f"CASE WHEN count({c}) OVER {d} >= 2 AND stddev_samp({c}) OVER {d} <> 0 "
            f"THEN ({c} - avg({c}) OVER {d}) / stddev_samp({c}) OVER {d} END AS {c}_z")


Z_CTE = f"""
z AS (
  SELECT feat.*, {', '.join(_z(c) for c in ZSCORED)}
  FROM feat)"""

FEATURE_SELECT = ("trade_date, ticker, target_raw, "
                  + ", ".join(f"{c}_z" for c in ZSCORED))


def feature_ctes(source_ctes: str = "", source: str = "market_raw") -> str:
    """All CTEs through ``z`` (every row, z-scored), optionally after source CTEs."""
    head = f"{source_ctes}," if source_ctes else ""
    return f"WITH {head}{clean_ctes(source)},{bounds_cte()},{WIN_CTE},{SERIES_CTE},{Z_CTE}"


def feature_table_sql(source_ctes: str = "", source: str = "market_raw", keep_unlabeled: bool = False) -> str:
    """The feature table: rows with mom_12m_z (and target_z unless unlabeled kept)."""
    cond = "mom_12m_z IS NOT NULL" + ("" if keep_unlabeled else " AND target_z IS NOT NULL")
    return f"{feature_ctes(source_ctes, source)},\nfeatures AS (SELECT {FEATURE_SELECT} FROM z WHERE {cond})\n"


def momentum_rank_sql(source_ctes: str = "", source: str = "market_raw", latest_only: bool = True,
                      with_signal: bool = True) -> str:
    """Rank feature rows by mom_12m_z within each date (optionally the latest only)."""
    base = feature_table_sql(source_ctes, source)
    where = "WHERE mom_12m_z IS NOT NULL"
    if latest_only:
        where += " AND trade_date = (SELECT max(trade_date) FROM features)"
    signal = (", CASE WHEN rank_order <= 10 THEN 'BUY' ELSE 'HOLD' END AS signal"
              if with_signal else "")
    return (base + f""",
ranked AS (
  SELECT trade_date, ticker, mom_12m_z,
         CAST(rank() OVER (PARTITION BY trade_date ORDER BY mom_12m_z DESC) AS INTEGER) AS rank_order
  FROM features {where})
SELECT trade_date, ticker, mom_12m_z, rank_order{signal} FROM ranked""")
