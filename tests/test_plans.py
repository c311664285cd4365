"""Plans and sinks: isolated failing views, dashboards, exports, stacking sources."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from chartframe.plans.dashboard import build_dashboard
from chartframe.plans.views import run_views, write_manifest
from chartframe.sinks.export import write_safe_csv


def test_failing_view_does_not_stop_the_run(spark, small):
    df = spark.read.parquet(f"{small}/shop_orders.parquet")
    out = tempfile.mkdtemp(prefix="plan-") + "/run"
    specs = [
        {"id": "v1", "kind": "line", "x": "order_ts", "grain": "month", "measure": {"agg": "sum", "column": "amount"}},
        {"id": "v2", "kind": "bar", "x": "missing", "measure": {"agg": "sum", "column": "amount"}},
        {"id": "v3", "kind": "hist", "x": "unit_price"},
        {"id": "v4", "kind": "pie", "x": "region"},
    ]
    m = {r["view_id"]: r for r in write_manifest(run_views(df, specs, out), out).collect()}
    assert m["v1"]["status"] == "ok" and m["v3"]["status"] == "ok"
    assert m["v2"]["status"] == "failed" and m["v4"]["status"] == "failed"
    assert m["v1"]["row_count"] == spark.read.parquet(f"{out}/views/v1").count()
    assert not os.path.exists(f"{out}/views/v2")


def test_dashboard_refuses_existing_folder(spark, small):
    df = spark.read.parquet(f"{small}/shop_orders.parquet")
    out = tempfile.mkdtemp(prefix="dash-")
    with pytest.raises(FileExistsError):
        build_dashboard(df, {"views": []}, out)
    plan = {"filters": [{"column": "channel", "op": "=", "value": "web"}],
            "kpis": [{"agg": "sum", "column": "amount"}],
            "views": [{"id": "b", "kind": "bar", "x": "region"}],
            "explorer": {"dims": ["order_ts", "region"], "measures": [{"agg": "sum", "column": "amount"}]}}
    m = build_dashboard(df, plan, out + "/page").collect()
    assert [r["status"] for r in m] == ["ok"]
    kept = df.filter("channel = 'web'").count()
    assert spark.read.json(out + "/page/kpis").first()["rows"] == kept
    cube = spark.read.parquet(out + "/page/cube/rows")
    assert cube.filter("grouping = ''").first()["m0"] == kept


def test_safe_csv_file_and_rows(spark):
    # made-up values: formulas, every kind of line break, quotes and missing text
    rows = [(1, "=cmd|' /C calc'!A0", "plain"), (2, "+1", " -x "), (3, "@sum", None), (4, "\tx", 'say "hi", ok'),
            (5, "-5", "line\nbreak"), (6, "", "\rcr"), (7, "a\r\nb", "c\rd"), (8, None, None), (9, '"', "x\n"), (10, "ü\\", "\n\r\n")]
    df = spark.createDataFrame(rows, 'id bigint, a string, `b,"c` string').repartition(3)
    out = tempfile.mkdtemp(prefix="csv-") + "/export.csv"
    back = write_safe_csv(df, out)
    guarded = lambda v: "'" + v if v and v[0] in "=+-@\t\r" else v
    want = [(i, guarded(a), guarded(b)) for i, a, b in rows]
    assert sorted(map(tuple, back.collect())) == want
    with open(out, "rb") as fh:
        raw = fh.read()
    assert raw.startswith(b'\xef\xbb\xbfid,a,"b,""c"\r\n') and raw.endswith(b"\r\n")
    with open(out, encoding="utf-8-sig", newline="") as fh:
        header, *records = csv.reader(fh)
    assert header == df.columns
    assert sorted((int(i), a, b) for i, a, b in records) == [(i, a or "", b or "") for i, a, b in want]


def test_safe_csv_of_no_rows_is_a_header(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/export.csv"
    assert write_safe_csv(spark.createDataFrame([], "id bigint, a string"), out).count() == 0
    with open(out, "rb") as fh:
        assert fh.read() == b"\xef\xbb\xbfid,a\r\n"
