"""Dashboard runs over the order exports, weather readings and survey answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.operators import text_kinds
from chartframe.plans.dashboard import build_dashboard
from chartframe.plans.page import build_page
from chartframe.plans.views import run_views, write_manifest
from chartframe.session import new_work_dir, read_table

ISOLATION_PLAN = [
    {"id": "v1", "kind": "line", "x": "order_ts", "grain": "month", "measure": {"agg": "sum", "column": "amount"}},
    {"id": "v2", "kind": "bar", "x": "region", "measure": {"agg": "sum", "column": "amount"}, "limit": 15},
    {"id": "v3", "kind": "hist", "x": "unit_price", "bins": 30},
    {"id": "v4", "kind": "bar", "x": "no_such_column", "measure": {"agg": "sum", "column": "amount"}},
]


def plan_with_bad_view(spark: SparkSession, tables: str) -> DataFrame:
    """Four views over the orders, one of them invalid; the manifest records every view."""
    df = read_table(spark, tables, "shop_orders")
    out = new_work_dir(spark, "plan")
    manifest = write_manifest(run_views(df, ISOLATION_PLAN, out), out)
    return manifest.select("view_id", "kind", "status", "row_count", "reason")


REFRESH_PLAN = {
    "filters": [{"column": "channel", "op": "!=", "value": "partner"}],
    "kpis": [{"agg": "sum", "column": "amount"}, {"agg": "sum", "column": "quantity"},
             {"agg": "avg", "column": "unit_price"}, {"agg": "avg", "column": "discount"}],
    "views": [
        {"id": "line", "kind": "line", "x": "order_ts", "grain": "month", "measure": {"agg": "sum", "column": "amount"}},
        {"id": "bar", "kind": "bar", "x": "product", "measure": {"agg": "sum", "column": "amount"}, "limit": 15},
        {"id": "hist", "kind": "hist", "x": "unit_price", "bins": 30},
    ],
}


def refresh_order_page(spark: SparkSession, tables: str) -> DataFrame:
    """One dashboard page over the filtered orders: key numbers, line, bar, histogram, facts."""
    df = read_table(spark, tables, "shop_orders")
    return build_dashboard(df, REFRESH_PLAN, new_work_dir(spark, "dashboard-refresh"))


ORDER_PLAN = {
    "filters": [{"column": "order_ts", "op": "last", "n": 2, "unit": "year"}],
    "kpis": REFRESH_PLAN["kpis"],
    "views": [
        {"id": "v1", "kind": "line", "x": "order_ts", "grain": "month", "measure": {"agg": "sum", "column": "amount"}},
        {"id": "v2", "kind": "line", "x": "order_ts", "grain": "quarter", "measure": {"agg": "sum", "column": "amount"},
         "split": "region"},
        {"id": "v3", "kind": "bar", "x": "product", "measure": {"agg": "sum", "column": "amount"}, "limit": 15},
        {"id": "v4", "kind": "bar", "x": "region", "measure": {"agg": "avg", "column": "unit_price"}, "split": "channel"},
        {"id": "v5", "kind": "hist", "x": "quantity", "bins": 30},
        {"id": "v6", "kind": "scatter", "x": "quantity", "y": "amount", "color": "channel"},
        {"id": "v7", "kind": "heatmap", "x": "region", "y": "channel"},
        {"id": "v8", "kind": "corr", "columns": ["quantity", "unit_price", "discount", "amount"],
         "filters": [{"column": "channel", "op": "not_in", "values": ["partner"]}]},
    ],
    "explorer": {"dims": ["order_ts", "region", "channel"], "grain": "month",
                 "measures": [{"agg": "sum", "column": "amount"}, {"agg": "avg", "column": "unit_price"}]},
}
WEATHER_PLAN = {
    "filters": [],
    "kpis": [{"agg": "avg", "column": "temp_c"}, {"agg": "sum", "column": "rain_mm"}],
    "views": [
        {"id": "v1", "kind": "line", "x": "day", "grain": "month", "measure": {"agg": "avg", "column": "temp_c"},
         "split": "station"},
        {"id": "v2", "kind": "hist", "x": "rain_mm", "bins": 30},
        {"id": "v3", "kind": "corr", "columns": ["temp_c", "rain_mm", "wind_kmh", "humidity_pct"]},
    ],
}
SURVEY_PLAN = {
    "filters": [{"column": "city", "op": "not_null"}],
    "kpis": [{"agg": "avg", "column": "q1"}],
    "views": [
        {"id": "v1", "kind": "bar", "x": "city", "limit": 15},
        {"id": "v2", "kind": "line", "x": "answered_on", "grain": "month"},
        {"id": "v3", "kind": "heatmap", "x": "city", "y": "q1"},
    ],
}


def whole_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """A full build over three tables: filters, key numbers, every view and its facts, the cube."""
    out = new_work_dir(spark, "dashboard")
    survey = read_table(spark, tables, "survey_answers")
    survey = text_kinds.typed_view(survey, ["answered_on"])
    runs = [
        ("shop_orders", read_table(spark, tables, "shop_orders"), ORDER_PLAN),
        ("station_weather", read_table(spark, tables, "station_weather"), WEATHER_PLAN),
        ("survey_answers", survey, SURVEY_PLAN),
    ]
    frames = []
    for name, df, plan in runs:
        m = build_dashboard(df, plan, f"{out}/{name}")
        frames.append(m.withColumn("dataset", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b), frames).select(
        "dataset", "view_id", "kind", "status", "row_count", "truncated", "facts", "reason")


WEB_VIEWS = [
    {"id": "v1", "kind": "line", "x": "order_ts", "grain": "month", "column": "amount"},
    {"id": "v2", "kind": "bar", "x": "product", "column": "amount", "limit": 15,
     "filters": [{"column": "quantity", "op": ">=", "value": 2}]},
    {"id": "v3", "kind": "hist", "x": "unit_price", "bins": 30,
     "filters": [{"column": "region", "op": "not_in", "values": ["North", "South"]}]},
]


def web_order_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A page over the web orders, with each view's filters, kept rows and facts, and the file inventory."""
    page = [{"column": "channel", "op": "=", "value": "web"}]
    orders, listing = read_table(spark, tables, "shop_orders"), read_table(spark, tables, "file_listing")
    return build_page(orders, WEB_VIEWS, page, listing, new_work_dir(spark, "web-page"))


def safe_order_export(spark: SparkSession, tables: str) -> DataFrame:
    """Order rows exported to a spreadsheet-safe CSV file, as written."""
    from chartframe.sinks.export import write_safe_csv

    df = read_table(spark, tables, "shop_orders").select(
        "order_id", "region", "product", "channel", "customer_ref", "note", "source_file")
    return write_safe_csv(df, new_work_dir(spark, "export") + "/orders.csv")
