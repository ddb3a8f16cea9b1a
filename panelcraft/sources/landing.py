"""Landed vendor files: bar deliveries as Parquet, CSV or JSON, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.schemas import BAR_FEED


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet", schema=BAR_FEED) -> DataFrame:
    """Read landed bar files of one format with the declared bar-feed schema.

    CSV files carry a header, which must name the declared columns in order; empty fields read as null and ``NaN`` as NaN.
    JSON files hold one object per line.  Nothing is inferred, so a file whose
    columns drifted fails instead of being read with guessed types.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST")
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    if fmt == "json":
        return (reader.option("mode", "FAILFAST").option("allowNonNumericNumbers", "true")
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))
    raise ValueError(f"unsupported landed file format: {fmt}")
