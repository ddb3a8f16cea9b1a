"""Monthly trade bars kept current as prints arrive.

Prints are read as a file stream.  A print counts once and in its own month, however late it
or a copy of it arrives.  What has to be remembered for that lies in tables, not in the
stream's state: the trade ids counted so far, by month, and each bar with the keys of its
first and last print.  A micro-batch reads the ids and bars of its own months only, so the
memory it takes follows from the batch and not from all prints before it.

Bars are replaced month by month (see :mod:`panelcraft.sources.parts`): readers always find
whole months, and a batch that is repeated after a stop gives the same bars again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructType

from panelcraft.operators.bars import period_start, time_id_key
from panelcraft.schemas import TRADES
from panelcraft.sources.parts import read_parts, replace_parts
from panelcraft.sources.tables import read_location

KEY = ["symbol", "trade_date"]
BAR_COLUMNS = [*KEY, "open", "high", "low", "close", "volume", "trade_count"]
BARS = (StructType().add("symbol", StringType()).add("trade_date", DateType()).add("open", DoubleType())
        .add("high", DoubleType()).add("low", DoubleType()).add("close", DoubleType()).add("volume", LongType())
        .add("trade_count", LongType()).add("first_print", DecimalType(38, 0)).add("last_print", DecimalType(38, 0)))
COUNTED = StructType().add("trade_id", LongType()).add("batch_id", LongType()).add("trade_date", DateType())


def prints_as_bars(prints: DataFrame) -> DataFrame:
    """Each print as the bar of a month in which it is the only one."""
    price, at = F.col("price"), time_id_key("ts", "trade_id").cast("decimal(38,0)")
    return prints.select(
        "symbol", period_start(F.col("ts"), "month").alias("trade_date"), *(price.alias(c) for c in BAR_COLUMNS[2:6]),
        F.col("size").alias("volume"), F.lit(1).cast("long").alias("trade_count"), at.alias("first_print"),
        at.alias("last_print"))


def merge_bars(bars: DataFrame) -> DataFrame:
    """One bar for each symbol and month from bars that cover different prints of it."""
    return bars.groupBy(*KEY).agg(
        F.min_by("open", "first_print").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last_print").alias("close"), F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"), F.min("first_print").alias("first_print"),
        F.max("last_print").alias("last_print"))


def run_trade_bars(spark: SparkSession, landing: str, bars_location: str, checkpoint: str,
                   files_per_batch: int = 1, available_now: bool = True):
    """Run the bar stream; with ``available_now`` it stops when caught up.

    The counted trade ids are kept beside the bars.  Tables and checkpoint belong together.
    """
    counted_location = f"{bars_location.rstrip('/')}_counted"
    stream = spark.readStream.schema(TRADES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prints = (batch.where("price IS NOT NULL").dropDuplicates(["trade_id"])
                  .withColumn("trade_date", period_start(F.col("ts"), "month")))
        months = prints.select("trade_date").distinct().checkpoint()
        of_months = F.col("trade_date").isin([r["trade_date"] for r in months.collect()])
        # Batches up to the last one: a repeated batch must not find its own prints.
        counted = (read_location(session, counted_location, COUNTED)
                   .where(of_months & (F.col("batch_id") < batch_id)).select("trade_date", "trade_id"))
        fresh = prints.join(counted, ["trade_date", "trade_id"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return
        (fresh.select("trade_id", F.lit(batch_id).cast("long").alias("batch_id"), "trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "trade_date").parquet(counted_location))
        earlier = read_parts(session, bars_location, BARS, "trade_date", before=batch_id).where(of_months)
        bars = merge_bars(earlier.unionByName(prints_as_bars(fresh)))
        replace_parts(bars, months, bars_location, BARS, "trade_date", KEY, batch_id)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_bars(spark: SparkSession, bars_location: str) -> DataFrame:
    """The bar table as it is now."""
    return read_parts(spark, bars_location, BARS, "trade_date").select(*BAR_COLUMNS)


def compact_bars(spark: SparkSession, bars_location: str, target: str) -> None:
    """Write the current bars, without earlier versions of any month, as a new table."""
    bars = read_parts(spark, bars_location, BARS, "trade_date")
    replace_parts(bars, bars, target, BARS, "trade_date", KEY)
