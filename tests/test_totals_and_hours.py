"""Inventory totals and hourly lines against plain Python."""

from __future__ import annotations

from collections import defaultdict

from chartframe.jobs import order_views


def test_hourly_output(spark, medium):
    sums = defaultdict(list)
    for r in spark.read.parquet(f"{medium}/machine_log.parquet").select("at", "output_kg").collect():
        if r["at"] is not None:
            sums[r["at"].strftime("%Y-%m-%dT%H:00:00Z")].append(r["output_kg"])
    got = {r.t: r.v for r in order_views.hourly_machine_output(spark, medium).collect()}
    assert got.keys() == sums.keys()
    for hour, values in sums.items():
        known = [v for v in values if v is not None]
        assert (got[hour] is None) if not known else abs(got[hour] - sum(known)) < 1e-5
