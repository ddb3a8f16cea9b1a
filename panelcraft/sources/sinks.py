"""Rerun-safe writes: watermark appends, key appends, replacement and key merges.

Each append first freezes what it is going to write (``checkpoint`` to the
session's shared checkpoint directory) and only then writes it.  The returned
DataFrame therefore still shows the appended rows after the table has grown,
instead of being re-evaluated against the new table contents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from panelcraft.sources.tables import read_location


def latest_value(df: DataFrame, column: str):
    """Greatest value of ``column`` (a driver-side scalar), None when empty."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def newer_than(df: DataFrame, mark, date_col: str = "trade_date") -> DataFrame:
    """Rows dated strictly after ``mark``; every row when the mark is None."""
    return df if mark is None else df.where(F.col(date_col) > F.lit(mark))


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _add_rows(rows: DataFrame, location: str) -> None:
    rows.write.mode("append").parquet(location)


def append_newer(
    spark: SparkSession,
    batch: DataFrame,
    location: str,
    schema: StructType,
    date_col: str = "trade_date",
    keys=("trade_date", "ticker"),
) -> DataFrame:
    """Append the batch rows dated strictly after the table's latest date.

    The mark is table-wide: a late ticker or a correction for a month at or before
    the mark is not appended.  An empty or missing table admits every row.  When
    nothing qualifies nothing is written, so a rerun appends nothing.  Write errors
    propagate.  Returns the appended rows.

    The mark is noted in ``<location>_appends`` before the write and again after it.  If
    a write stopped between the two, the next call goes back to that mark and adds the
    rows whose ``keys`` are not stored yet.
    """
    notes = f"{location.rstrip('/')}_appends"
    note = (StructType().add("append_id", StringType()).add("mark", schema[date_col].dataType)
            .add("finished", BooleanType()))
    stopped = (read_location(spark, notes, note).groupBy("append_id")
               .agg(F.min("mark").alias("mark"), F.max("finished").alias("finished"))
               .where(~F.col("finished")).orderBy(F.asc_nulls_first("mark")).collect())
    table = read_location(spark, location, schema)
    mark = stopped[0]["mark"] if stopped else latest_value(table.select(date_col), date_col)
    rows = newer_than(_conform(batch, schema), mark, date_col)
    if stopped:
        rows = rows.join(newer_than(table, mark, date_col).select(*keys), list(keys), "left_anti")
    rows = rows.select(schema.fieldNames()).checkpoint()

    def take_note(append_ids, finished):
        values = [(i, mark, finished) for i in append_ids]
        _add_rows(spark.createDataFrame(values, note).coalesce(1), notes)

    open_ids = [r["append_id"] for r in stopped]
    if not rows.isEmpty():
        if not open_ids:
            open_ids = [uuid.uuid4().hex]
            take_note(open_ids, False)
        _add_rows(rows, location)
    if open_ids:
        take_note(open_ids, True)
    return rows


def append_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    location: str,
    schema: StructType,
    keys=("trade_date", "ticker"),
) -> DataFrame:
    """Append the batch rows whose key is not stored yet.

    Any stored copy of a key blocks it, whatever its values, and stored rows are
    never touched.  Because the test is per key, a rerun after a partly written
    attempt writes exactly the missing keys.  Returns the appended rows.
    """
    stored = read_location(spark, location, schema).select(*keys)
    rows = _conform(batch, schema).join(stored, list(keys), "left_anti")
    rows = rows.dropDuplicates(list(keys)).checkpoint()
    if not rows.isEmpty():
        rows.write.mode("append").parquet(location)
    return rows


def replace_table(df: DataFrame, location: str, partition_by=None) -> None:
    """Replace a table's rows and schema, whatever overwrite mode the session has.

    Rows of one partition value are gathered first, and large ones split, so that a
    partition gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    location: str,
    schema: StructType,
    keys=("trade_date", "ticker"),
    partition_col: str = "trade_date",
) -> DataFrame:
    """Merge rows into a table partitioned by ``partition_col``.

    Rows whose key exists are replaced, new keys are inserted, and no other row is
    touched: only the partitions that the updates fall in are rewritten, with
    dynamic partition overwrite.  Merging the same rows again changes nothing.
    Returns the merged update rows.
    """
    updates = _conform(updates, schema).checkpoint()
    months = updates.select(partition_col).distinct()
    current = read_location(spark, location, schema)
    kept = (current.join(months, partition_col, "left_semi")
            .join(updates.select(*keys), list(keys), "left_anti"))
    rewritten = _conform(kept.unionByName(updates), schema).checkpoint()
    if not rewritten.isEmpty():
        (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(location))
    return updates
