"""Scans of the stored tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` per table (a
file or a folder of part files).  Reads always use a declared schema, so column
pruning and filter pushdown reach the Parquet scan and a drifted file fails loudly.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcraft import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table by name, with its declared schema when it has one."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def validate_schema(spark: SparkSession, location: str, schema: StructType) -> None:
    """Compare the stored file schema with the declared one (metadata only).

    Every declared column must exist with the declared type; a missing column or
    a changed type raises :class:`SchemaMismatch` before any job uses the data.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
    problems = [f"{f.name}: missing" if f.name not in stored else
                f"{f.name}: {stored[f.name].simpleString()} instead of {f.dataType.simpleString()}"
                for f in schema.fields if stored.get(f.name) != f.dataType]
    if problems:
        raise SchemaMismatch(f"{location}: " + "; ".join(problems))


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; a missing location reads as empty.

    The jobs treat "no table yet" like "empty table": the first run of an append
    job then writes everything, and a feature build over nothing writes nothing.
    """
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def work_location(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names storage that every executor can
    reach, so intermediate tables written here survive a lost executor.  The
    folder is new for every call, so concurrent or repeated runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need shared storage")
    return os.path.join(base.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")
