"""Ingest vendor deliveries as their files land, in whatever order they do.

The landing folder is read as a file stream with a declared schema.  A delivery is all landed
rows with one delivery_id, so a copy that lands later may revise it, for example by completing
a bar.  The records of every delivery are therefore kept, by delivery.  From them follow the
rows that the stream adds to the raw panel: each (trade_date, ticker) that the panel did not
hold from the start, with the record of the first delivery that has it.

A micro-batch forms the records of its deliveries again, from all their landed rows, and then
the added rows of the months in which these records are or were.  Progress lives in the
checkpoint location, which belongs to the tables: a restart repeats at most one batch, and
that gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from panelcraft.operators import bars as B
from panelcraft.operators import records as R
from panelcraft.schemas import BAR_FEED, RAW
from panelcraft.sources.parts import read_parts, replace_parts
from panelcraft.sources.tables import read_location

KEY = ["trade_date", "ticker"]
RECORDS = StructType([*StructType().add("delivery_id", LongType()), *RAW.fields])


def delivery_records(landed: DataFrame, securities: DataFrame) -> DataFrame:
    """Records of each delivery, one per key: of two symbols with one ISIN the greater record counts."""
    bars = B.distinct_complete_bars(landed, by=("delivery_id",))
    records = R.records_from_bars(bars, securities, by=("delivery_id",))
    values = F.max(F.struct(*[c for c in RAW.fieldNames() if c not in KEY])).alias("r")
    return records.groupBy("delivery_id", *KEY).agg(values).select("delivery_id", *KEY, "r.*")


def added_rows(records: DataFrame, panel: DataFrame) -> DataFrame:
    """Of each key that ``panel`` lacks, the record of the first delivery that has it."""
    first = records.groupBy(*KEY).agg(F.min_by(F.struct(*RAW.fieldNames()), "delivery_id").alias("r")).select("r.*")
    return first.join(panel.select(*KEY), KEY, "left_anti").select(RAW.fieldNames())


def _places(raw_location: str) -> tuple[str, str]:
    base = raw_location.rstrip("/")
    return f"{base}_deliveries", f"{base}_ingested"


def ingested_rows(spark: SparkSession, raw_location: str) -> DataFrame:
    """The rows that the stream has added to the raw panel so far."""
    return read_parts(spark, _places(raw_location)[1], RAW, "trade_date")


def ingested_panel(spark: SparkSession, raw_location: str) -> DataFrame:
    """The raw panel with the rows that the stream has added."""
    return read_location(spark, raw_location, RAW).unionByName(ingested_rows(spark, raw_location))


def ingest_deliveries(spark: SparkSession, landing: str, securities: DataFrame, raw_location: str,
                      checkpoint: str, files_per_batch: int = 8, available_now: bool = True):
    """Run the delivery stream; with ``available_now`` it stops when caught up.

    The table at ``raw_location`` is left as it is.  Records by delivery and added rows are
    kept beside it; :func:`ingested_panel` reads both tables as one.  Returns the streaming
    query (already finished when ``available_now``).
    """
    by_delivery, ingested = _places(raw_location)
    stream = spark.readStream.schema(BAR_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        deliveries = batch.select("delivery_id").distinct().checkpoint()
        ids = [r["delivery_id"] for r in deliveries.collect()]
        if not ids:
            return
        # The filter reaches the Parquet footers, so files of other deliveries are skipped.
        of_batch = F.col("delivery_id").isin(ids)
        landed = session.read.schema(BAR_FEED).parquet(landing).where(of_batch)
        records = delivery_records(landed, securities).checkpoint()
        # As before this batch, also when it is repeated after a stop.
        earlier = read_parts(session, by_delivery, RECORDS, "delivery_id", before=batch_id).where(of_batch)
        months = records.select("trade_date").union(earlier.select("trade_date")).distinct().checkpoint()
        replace_parts(records, deliveries, by_delivery, RECORDS, "delivery_id", ["delivery_id", *KEY], batch_id)
        touched = read_parts(session, by_delivery, RECORDS, "delivery_id").join(months, "trade_date", "left_semi")
        replace_parts(added_rows(touched, read_location(session, raw_location, RAW)), months, ingested, RAW,
                      "trade_date", KEY, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
