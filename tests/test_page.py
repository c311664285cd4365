"""A page from one scan and the request explorer, against one query or loop for each figure."""

from __future__ import annotations

import json
import re
import statistics
from itertools import combinations

import pytest

from chartframe.jobs import dashboards, explorer
from chartframe.plans import page
from chartframe.plans.page import build_page, view_sums
from chartframe.session import new_work_dir, settle
from tests.conftest import duck


def test_web_page_equals_single_queries(spark, medium):
    con = duck(medium)
    got = {r.view_id: r for r in dashboards.web_order_manifest(spark, medium).collect()}
    web = "FROM shop_orders WHERE channel = 'web'"
    kept, months = con.execute(f"SELECT count(*), count(DISTINCT date_trunc('month', order_ts)) {web}").fetchone()
    assert (got["v1"].kind, got["v1"].kept_rows, got["v1"].row_count, got["v1"].low) == ("line", kept, months, None)
    kept, products = con.execute(f"SELECT count(*), count(DISTINCT product) {web} AND quantity >= 2").fetchone()
    assert (got["v2"].kept_rows, got["v2"].row_count) == (kept, min(15, products))
    own = f"{web} AND (region IS NULL OR region NOT IN ('North', 'South'))"
    kept, prices = con.execute(f"SELECT count(*), list(unit_price) FILTER (isfinite(unit_price)) {own}").fetchone()
    low, high = min(prices), max(prices)
    bins = len({min(int((p - low) / ((high - low) / 30)), 29) for p in prices})
    r = got["v3"]
    assert (r.kept_rows, r.row_count, r.low, r.high, r.median) == (kept, bins, low, high, pytest.approx(statistics.median(prices)))
    assert r.mean == pytest.approx(statistics.fmean(prices))
    assert [(f.column, f.op, f["values"]) for f in r.filters] == [("channel", "=", ["web"]), ("region", "not_in", ["North", "South"])]


def test_page_without_rows(spark):
    orders = spark.createDataFrame([(None, 2.0, "a")], "t timestamp_ntz, x double, k string")
    listing = spark.createDataFrame([], "path string, modified timestamp_ntz, length bigint, is_link boolean, head binary, columns array<string>")
    views = [{"id": "l", "kind": "line", "x": "t"}, {"id": "b", "kind": "bar", "x": "k"}, {"id": "h", "kind": "hist", "x": "x"}]
    rows = lambda value: [(r.view_id, r.kept_rows, r.row_count, r.median) for r in build_page(
        orders, views, [{"column": "k", "op": "=", "value": value}], listing, new_work_dir(spark, "test-page")).orderBy("view_id").collect()]
    assert rows("a") == [("b", 1, 1, None), ("h", 1, 1, 2.0), ("l", 1, 0, None)]
    assert rows("none") == [("b", 0, 0, None), ("h", 0, 0, None), ("l", 0, 0, None)]


def test_page_facts_are_not_computed_by_one_task(spark, small, monkeypatch):
    written = []
    monkeypatch.setattr(page, "settle", lambda df, purpose: written.append(purpose) or settle(df, purpose))
    dashboards.web_order_manifest(spark, small)
    # the single task that writes the manifest reads finished facts
    assert written == ["page-sums", "page-facts", "page-files"]


def test_page_scans_its_table_once(spark, small):
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    sums = view_sums(orders, dashboards.WEB_VIEWS, [{"column": "channel", "op": "=", "value": "web"}])
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EqualTo(channel,web)" in plan


def test_request_explorer_equals_a_loop(spark, medium):
    groups: dict[tuple, list] = {}
    for (body,) in duck(medium).execute("SELECT body FROM event_lines").fetchall():
        try:
            event = json.loads(body.strip())
        except ValueError:
            continue
        if not isinstance(event, dict):
            continue
        at, user, page = event.get("at"), event.get("user") or {}, event.get("page") or {}
        valid = isinstance(at, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", at)
        keys = [at[:8] + "01" if valid else None, user.get("country"), user.get("device"), page.get("path")]
        keys = ["(empty)" if k is None else k for k in keys]
        user_id = None if user.get("id") is None else str(user["id"])
        for dims in [(), *((i,) for i in range(4)), *combinations(range(4), 2)]:
            groups.setdefault((",".join(map(str, dims)), *[keys[i] for i in dims], *[None] * (2 - len(dims))), []).append((user_id, event.get("ms")))
    want = {}
    for key, rows in groups.items():
        times = [ms for _, ms in rows if ms is not None]
        want[key] = (len(rows), len({u for u, _ in rows} - {None}), statistics.median(times) if times else None)
    got = explorer.request_explorer(spark, medium).collect()
    assert {(r.grouping, r.k0, r.k1): (r.m0, r.m1, r.m2) for r in got} == want and len(got) == len(want)
