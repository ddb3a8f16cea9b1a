"""Tables whose parts, such as months or deliveries, are replaced as a whole.

New rows go to a folder of their own.  Only when they are complete and their key holds, one
small file is added to the table's log: it names the parts that these rows now make up.
Readers follow the log, so they find each part either as it was or as it is, never in
between, and a stopped or rejected write changes nothing.  Earlier versions of a part stay in
their folders; writing all parts anew brings a table into one folder again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelcraft.sources.tables import read_location


class KeyViolation(ValueError):
    """Rows about to be stored have a missing or repeated key."""


def check_key(rows: DataFrame, keys) -> None:
    """Raise :class:`KeyViolation` when a key is missing or occurs more than once."""
    missing = " OR ".join(f"{k} IS NULL" for k in keys)
    broken = rows.groupBy(*keys).agg(F.count("*").alias("rows")).where(f"rows > 1 OR {missing}").head(1)
    if broken:
        raise KeyViolation(f"key {tuple(keys)} broken by {broken[0].asDict()}")


def _log(spark: SparkSession, location: str, schema: StructType, part: str) -> DataFrame:
    fields = StructType().add(part, schema[part].dataType).add("number", LongType()).add("version", StringType())
    return read_location(spark, f"{location}/log", fields)


def replace_parts(rows: DataFrame, parts: DataFrame, location: str, schema: StructType, part: str, keys,
                  number: int | None = None) -> None:
    """Make ``rows`` the whole content of every value of column ``part`` that ``parts`` lists.

    A listed part without rows is empty afterwards; other parts stay as they are.  The write
    with the highest ``number`` counts, by default the one made last.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    folder = f"{location}/rows/version={version}"
    rows.select(schema.fieldNames()).write.parquet(folder)
    check_key(spark.read.schema(schema).parquet(folder), keys)
    if number is None:
        number = (_log(spark, location, schema, part).agg(F.max("number")).first()[0] or 0) + 1
    entries = parts.select(part).distinct().select(part, F.lit(number).cast("long").alias("number"),
                                                   F.lit(version).alias("version"))
    entries.coalesce(1).write.mode("append").parquet(f"{location}/log")


def read_parts(spark: SparkSession, location: str, schema: StructType, part: str,
               before: int | None = None) -> DataFrame:
    """The table as it is, or as it was before write ``before``.  A missing table is empty.

    Only folders that still make up a part are read: at most one for each part.
    """
    log = _log(spark, location, schema, part)
    if before is not None:
        log = log.where(F.col("number") < before)
    latest = (log.groupBy(part).agg(F.max(F.struct("number", "version"))["version"].alias("version")))
    versions = [r["version"] for r in latest.select("version").distinct().collect()]
    if not versions:
        return spark.createDataFrame([], schema)
    stored = read_location(spark, f"{location}/rows", StructType([*schema.fields, StructField("version", StringType())]))
    return (stored.where(F.col("version").isin(versions)).join(latest, [part, "version"], "left_semi")
            .select(schema.fieldNames()))
