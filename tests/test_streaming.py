"""Streaming jobs: batches and restarts give the batch result, nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from chartframe.operators import views
from chartframe.streaming import jobs

ORDERS = "order_ts timestamp_ntz, amount double"


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_monthly_line_stream_with_late_rows_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    os.makedirs(src)
    # made-up order arrivals: the third file holds late rows for an earlier month
    batches = [
        [(dt.datetime(2024, 1, 5), 10.1), (dt.datetime(2024, 1, 20), 0.2), (None, 5.0)],
        [(dt.datetime(2024, 2, 1), 1.0), (dt.datetime(2024, 2, 2), None)],
        [(dt.datetime(2024, 1, 31, 23, 59), 0.7), (dt.datetime(2024, 3, 1), -2.5)],
    ]
    for i, rows in enumerate(batches[:2]):
        land(spark, src, f"part{i}", rows, ORDERS)
    schema = spark.createDataFrame([], ORDERS).schema
    jobs.monthly_line_stream(spark, f"{src}/*", schema, ck, out, max_files=1).awaitTermination()
    first = {r["t"]: (r["rows"], r["v"]) for r in spark.read.parquet(out).collect()}
    assert first == {"2024-01-01": (2, 10.3), "2024-02-01": (2, 1.0)}
    land(spark, src, "part2", batches[2], ORDERS)
    jobs.monthly_line_stream(spark, f"{src}/*", schema, ck, out, max_files=1).awaitTermination()
    got = {r["t"]: (r["rows"], r["v"]) for r in spark.read.parquet(out).collect()}
    everything = spark.createDataFrame([r for b in batches for r in b], ORDERS)
    line = views.view_line(everything, "order_ts", ("sum", "amount"), "month")
    counts = views.view_line(everything, "order_ts", ("count", None), "month")
    want = {r["t"]: r["v"] for r in line.collect()}
    want_rows = {r["t"]: r["v"] for r in counts.collect()}
    assert got == {t: (want_rows[t], want[t]) for t in want}
