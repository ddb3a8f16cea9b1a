"""panelcraft: DataFrame operators and jobs for monthly equity panels on Spark.

A panel has one row per (trade_date, ticker).  The library turns vendor bars and
trade prints into raw return records, appends them safely, derives winsorized
momentum, reversal, volatility, size and liquidity features standardized within
each month, fits ridge, random-forest and boosted-tree regressors, and ranks the
newest month into BUY/HOLD signals.  Every step is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
