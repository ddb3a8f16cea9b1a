"""Raw-panel hygiene: cleaning, key checks, quality counts, gaps and audits.

Parquet enforces neither NOT NULL nor a primary key, so the stored raw panel can
hold exact repeats, conflicting copies of a key, NaN and infinite returns.  These
operators make that visible and produce the one-row-per-key panel that the
row-offset feature windows need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import finite_or_null, label_top_n
from panelcraft.operators.records import RAW_COLUMNS

KEY = ["trade_date", "ticker"]
VALUE_COLUMNS = ["security_type", "close", "volume", "ret", "ret_adj"]


def normalize_missing(raw: DataFrame, columns=("close", "ret", "ret_adj")) -> DataFrame:
    """NaN, +Infinity and -Infinity become null in the given double columns."""
    out = raw
    for c in columns:
        out = out.withColumn(c, finite_or_null(c))
    return out


def _versions(df: DataFrame) -> DataFrame:
    """Per key: the smallest and largest distinct row (as structs) and row count."""
    row = F.struct(*VALUE_COLUMNS)
    return df.groupBy(*KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                F.count(F.lit(1)).alias("_rows"))


def clean_raw_panel(raw: DataFrame) -> DataFrame:
    """One unambiguous row per (trade_date, ticker).

    Missing-value markers become null, exact repeats count once (null equals
    null), and a key whose rows still differ is dropped entirely; see
    :func:`conflicting_keys`.  Dates are kept as stored and ticker text is not
    trimmed or case-folded.  One aggregate keyed by (trade_date, ticker): a key
    has one version exactly when its smallest and largest rows are equal.
    """
    v = _versions(normalize_missing(raw))
    return (v.where(F.col("_lo") == F.col("_hi"))
            .select(*KEY, *[F.col(f"_lo.{c}").alias(c) for c in VALUE_COLUMNS])
            .select(*RAW_COLUMNS))


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """Keys that :func:`clean_raw_panel` drops because their copies disagree."""
    v = _versions(normalize_missing(raw))
    return v.where(F.col("_lo") != F.col("_hi")).select(*KEY, F.col("_rows").alias("row_count"))


def key_violations(raw: DataFrame) -> DataFrame:
    """Keys breaking the (trade_date, ticker) primary key, as stored.

    ``null_key`` when a key part is null, ``duplicate`` when the key occurs more
    than once; ``versions`` counts distinct rows (NaN equals NaN, null equals
    null) so 1 means exact repeats and more means conflicting values.
    """
    row = F.struct(*VALUE_COLUMNS)
    agg = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"),
                                F.count_distinct(row).alias("versions"))
    null_key = F.col("trade_date").isNull() | F.col("ticker").isNull()
    return (agg.where(null_key | (F.col("row_count") > 1))
            .select(*KEY,
                    F.when(null_key, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("kind"),
                    "row_count", "versions"))


QUALITY_CHECKS = [
    "null_ticker", "repeated_row", "conflicting_key", "nonpositive_close", "bad_ret",
    "bad_ret_adj", "missing_volume", "negative_volume", "zero_volume", "not_month_start",
    "missing_security_type",
]


def _bad_number(c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def quality_report(raw: DataFrame) -> DataFrame:
    """For each named check, how many stored rows break it (0 when clean).

    Row-level checks are conditional counts in one pass.  Repeats and conflicts
    come from one aggregate over whole rows (grouping equates NaN with NaN and
    null with null), rolled up to keys.
    """
    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    close, vol = F.col("close"), F.col("volume")
    row_checks = raw.agg(
        n(F.col("ticker").isNull() | F.col("ticker").rlike(r"^\s*$")).alias("null_ticker"),
        n(close.isNull() | F.isnan(close) | (close <= 0)).alias("nonpositive_close"),
        n(_bad_number("ret")).alias("bad_ret"),
        n(_bad_number("ret_adj")).alias("bad_ret_adj"),
        n(vol.isNull()).alias("missing_volume"),
        n(vol < 0).alias("negative_volume"),
        n(vol == 0).alias("zero_volume"),
        n(F.dayofmonth("trade_date") != 1).alias("not_month_start"),
        n(F.col("security_type").isNull()).alias("missing_security_type"),
    )
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"),
                                              F.sum("copies").alias("rows"),
                                              F.sum(F.col("copies") - 1).alias("repeats"))
    group_checks = per_key.agg(
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("bigint").alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("versions") > 1, F.col("rows"))), F.lit(0))
         .cast("bigint").alias("conflicting_key"),
    )
    def as_rows(df: DataFrame) -> DataFrame:
        names = df.columns
        pairs = ", ".join(f"'{c}', {c}" for c in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, offending_rows)")

    return as_rows(row_checks).unionByName(as_rows(group_checks))


def panel_gaps(panel: DataFrame) -> DataFrame:
    """Months missing inside each ticker's history, with the length of their hole.

    Work is proportional to the output: only the holes between consecutive
    months of a ticker are expanded, never the ticker's whole span.
    """
    months = panel.select("ticker", F.trunc("trade_date", "month").alias("month")).distinct()
    w = Window.partitionBy("ticker").orderBy("month")
    holes = (months.withColumn("prev", F.lag("month").over(w))
             .withColumn("gap", (F.months_between("month", "prev")).cast("int") - 1)
             .where(F.col("gap") > 0))
    return holes.select(
        "ticker",
        F.explode(F.sequence(F.add_months("prev", 1), F.add_months("month", -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("missing_month"),
        F.col("gap").alias("gap_length"))


def audit_signals(signals: DataFrame, score: str = "predicted_return_z", top_n: int = 10) -> DataFrame:
    """Rows of a signal table that break its laws, with the reason.

    ``rank_mismatch``: rank_order is not 1 + the number of rows of the date with
    a strictly greater score; ``label_mismatch``: the label does not follow the
    rank; ``duplicate_key``: the (trade_date, ticker) occurs more than once.
    """
    w = Window.partitionBy("trade_date").orderBy(F.col(score).desc())
    ranked = (signals.withColumn("_rank", F.rank().over(w))
              .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*KEY))))
    reasons = F.array_compact(F.array(
        F.when(F.col("rank_order") != F.col("_rank"), F.lit("rank_mismatch")),
        F.when(F.col("signal") != label_top_n("rank_order", top_n), F.lit("label_mismatch")),
        F.when(F.col("_copies") > 1, F.lit("duplicate_key")),
    ))
    return (ranked.select(*KEY, F.explode(reasons).alias("reason")).distinct())
