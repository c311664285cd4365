"""Streaming jobs run over the tables as they stand: every file there is one arrival."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartframe.session import new_work_dir, read_table
from chartframe.streaming import jobs


def _glob(tables: str, name: str) -> str:
    """A file-source path that matches exactly one table file (a stream source needs a pattern)."""
    return os.path.join(tables, f"{name}.parque[t]")


def orders_monthly_line_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly order-amount line kept by a stream over the order exports."""
    work = new_work_dir(spark, "stream-orders")
    schema = read_table(spark, tables, "shop_orders").schema
    q = jobs.monthly_line_stream(spark, _glob(tables, "shop_orders"), schema, f"{work}/checkpoint", f"{work}/line")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/line")


def file_inventory_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The readable-file inventory kept by a stream over listing rows."""
    work = new_work_dir(spark, "stream-inventory")
    schema = read_table(spark, tables, "file_listing").schema
    q = jobs.file_inventory_stream(spark, _glob(tables, "file_listing"), schema, f"{work}/checkpoint",
                                   f"{work}/inventory")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/inventory")


def event_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The typed events table kept by a stream over log lines."""
    work = new_work_dir(spark, "stream-events")
    schema = read_table(spark, tables, "event_lines").schema
    q = jobs.event_ingest_stream(spark, _glob(tables, "event_lines"), schema, f"{work}/checkpoint", work)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/events").select("file", "line_no", "at", "user_id", "page_path", "ms")


ORDERS_MONTHLY_LINE_SQL = """
SELECT strftime(date_trunc('month', order_ts), '%Y-%m-%d') AS t, count(*) AS rows,
       round(CAST(printf('%.12g', sum(CAST(amount AS DOUBLE))) AS DOUBLE), 6) AS v
FROM shop_orders WHERE order_ts IS NOT NULL GROUP BY 1
"""
