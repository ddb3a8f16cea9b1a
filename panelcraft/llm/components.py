"""Intermediate tables on shared storage, and connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.sources.tables import work_location


CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that :func:`stored` wrote, by the table that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: For each open :func:`result_of`, the tables stored since.
_scopes: list[list[DataFrame]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to shared storage and read back, which ends their lineage.

    The shuffle files behind them are of no further use and go right after the write.
    """
    spark = df.sparkSession
    location, before = work_location(spark, label), spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(location)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(location)
    _written[table] = location
    if _scopes:
        _scopes[-1].append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that :func:`stored` wrote, once nothing will read them again."""
    for table in tables:
        location = _written.pop(table, None)
        if location is not None:
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def result_of(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stores the rows that ``build`` returns, then discards what was stored to find them."""
    _scopes.append([])
    try:
        rows = build()
    except BaseException:
        discard(*_scopes.pop())
        raise
    inner = _scopes.pop()
    table = stored(rows, label)
    discard(*inner)
    return table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it reaches.

    Each round, every node joins the neighbour that comes first in a fixed random order,
    and the links are redrawn between the joined nodes.  A few rounds suffice, and no node's
    links are gathered in one place: the neighbour is a plain aggregate.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while True:
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        joins = stored(first.select(
            "a", F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a")).alias("root")), "joins")
        to = joins.select(F.col("a").alias("b"), F.col("root").alias("rb"))
        redrawn = stored(links.join(joins, "a").join(to, "b").where("root <> rb")
                         .select(F.col("root").alias("a"), F.col("rb").alias("b")).distinct(), "links")
        discard(links)
        links = redrawn
        if roots is None:
            roots = stored(joins.withColumnRenamed("a", "id"), "roots")
        else:
            moved = joins.select(F.col("a").alias("root"), F.col("root").alias("next"))
            known, roots = roots, stored(roots.join(moved, "root", "left").select(
                "id", F.coalesce("next", "root").alias("root")), "roots")
            discard(known)
        discard(joins)
        if links.isEmpty():
            discard(links)
            break
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
