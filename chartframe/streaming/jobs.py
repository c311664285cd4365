"""Streaming versions of the monthly line, the file inventory and the log ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartframe.functions.keys import time_bucket
from chartframe.functions.numeric import stable_round
from chartframe.sources import inventory, json_lines


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_line_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, out: str,
                        max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep (t, rows, v) per calendar month of order_ts current as order files arrive.

    Late rows update their month whatever their time (no watermark: months are few,
    so the state stays small). After every batch the complete result replaces
    ``out``; a replayed batch writes the same rows again, so nothing is counted twice.
    """
    orders = _source(spark, source, schema, max_files).filter(F.col("order_ts").isNotNull())
    agg = orders.groupBy(time_bucket(F.col("order_ts"), "month").alias("t")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount").cast("double")).alias("s"))

    def write_current(batch: DataFrame, batch_id: int) -> None:
        batch.select("t", "rows", stable_round(F.col("s")).alias("v")).coalesce(1).write.mode(
            "overwrite").parquet(out)

    return _start(agg.writeStream.outputMode("complete").foreachBatch(write_current), checkpoint, once)


def file_inventory_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, out: str,
                          max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Append newly kept files of arriving listing rows to the inventory table at ``out``.

    A path listed again in a later batch is not appended twice (its key is kept in
    the state store); the file sink commits each batch exactly once.
    """
    listing = _source(spark, source, schema, max_files)
    kept = inventory.inventory(listing).select("rel", "kind", "size", "modified").dropDuplicates(["rel"])
    return _start(kept.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, once)


def event_ingest_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, out: str,
                        max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Parse arriving log lines into ``out/events`` and ``out/quarantine``.

    Each micro-batch is written into its own ``batch_id=<n>`` folder with overwrite,
    so a batch replayed after a stop replaces its own output: every line lands in
    the events table exactly once.
    """
    lines = _source(spark, source, schema, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events, quarantine = json_lines.parse_events(batch)
        events.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, once)
