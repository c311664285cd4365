"""Filters, views, cube and insights on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pandas as pd
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key, time_bucket
from chartframe.operators import cube, filters, insight, views
from chartframe.operators.measures import measure

SCHEMA = "id bigint, ts timestamp_ntz, region string, channel string, qty bigint, amount double, note string"


def orders(spark):
    # made-up orders: nulls in every column, repeated rows, case and space variants
    rows = [
        (1, dt.datetime(2024, 1, 31, 10), "North", "web", 2, 10.0, "ReNew"),
        (2, dt.datetime(2024, 2, 29, 0), " North", "store", 1, 20.5, None),
        (3, dt.datetime(2024, 3, 31, 0), "north", None, None, None, "   "),
        (4, None, None, "web", 5, -3.25, "=cmd"),
        (5, dt.datetime(2024, 4, 1, 0), "South", "partner", 9, 100.0, "renewal"),
        (5, dt.datetime(2024, 4, 1, 0), "South", "partner", 9, 100.0, "renewal"),
        (6, dt.datetime(2023, 12, 31, 23, 59), "NORTH", "web", 3, float("nan"), "x"),
        (7, dt.datetime(2024, 4, 30, 12), "South", "web", 4, 7.0, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def kept_ids(df, specs, base=None):
    return sorted(r["id"] for r in filters.apply_filters(df, specs, base=base).collect())


def test_filter_null_rules(spark):
    df = orders(spark)
    assert kept_ids(df, [{"column": "region", "op": "=", "value": "North"}]) == [1]
    assert kept_ids(df, [{"column": "region", "op": "!=", "value": "North"}]) == [2, 3, 4, 5, 5, 6, 7]
    assert kept_ids(df, [{"column": "channel", "op": "not_in", "values": ["web", "store"]}]) == [3, 5, 5]
    assert kept_ids(df, [{"column": "channel", "op": "in", "values": ["web", "web"]}]) == [1, 4, 6, 7]
    assert kept_ids(df, [{"column": "qty", "op": ">=", "value": 4}, {"column": "amount", "op": "<", "value": 100}]) \
        == [4, 7]
    assert kept_ids(df, [{"column": "note", "op": "contains", "value": "REN"}]) == [1, 5, 5]
    assert kept_ids(df, [{"column": "note", "op": "starts_with", "value": "re"}]) == [1, 5, 5]
    assert kept_ids(df, [{"column": "note", "op": "not_null"}]) == [1, 3, 4, 5, 5, 6]
    assert kept_ids(df, [{"column": "amount", "op": "is_null"}]) == [3]
    assert kept_ids(df, [{"column": "ts", "op": "between", "value": "2024-02-29", "to": "2024-03-31"}]) == [2, 3]


def test_last_period_uses_whole_table(spark):
    df = orders(spark)
    web = filters.apply_filters(df, [{"column": "channel", "op": "=", "value": "web"}])
    # latest order time of the whole table is 2024-04-30 12:00, one month back is 2024-03-30 12:00
    spec = [{"column": "ts", "op": "last", "n": 1, "unit": "month"}]
    assert kept_ids(web, spec, base=df) == [7]
    assert kept_ids(df, spec) == [3, 5, 5, 7]


def test_kept_rows(spark):
    got = {r["set_id"]: (r["kept"], r["no_rows"]) for r in filters.kept_rows(orders(spark), {
        "a": [{"column": "channel", "op": "=", "value": "web"}],
        "b": [{"column": "region", "op": "=", "value": "West"}]}).collect()}
    assert got == {"a": (4, False), "b": (0, True)}


def test_line_split_and_bar(spark):
    df = orders(spark)
    line = {(r["t"], r["g"]): r["v"] for r in views.view_line(df, "ts", ("count", None), "month", "region").collect()}
    assert line[("2024-04-01", "South")] == 3 and ("2024-01-01", "North") in line
    assert all(t is not None for t, _ in line)
    bar = [(r["k"], r["v"]) for r in views.view_bar(df, "region", ("sum", "amount"), limit=3).collect()]
    # NaN sorts above every number, as in the SQL engines; null would sort last
    assert bar[0][0] == "NORTH" and math.isnan(bar[0][1])
    assert bar[1:] == [("South", 207.0), (" North", 20.5)]


def test_hist_modes(spark):
    df = orders(spark)
    ints = {(r["a"], r["b"]): r["v"] for r in views.hist_bins(df, "qty", 30).collect()}
    assert ints == {(0.5, 1.5): 1, (1.5, 2.5): 1, (2.5, 3.5): 1, (3.5, 4.5): 1, (4.5, 5.5): 1, (8.5, 9.5): 2}
    const = views.hist_bins(df.filter(F.col("amount") == 100.0), "amount", 30).collect()
    assert [(r["a"], r["b"], r["v"]) for r in const] == [(99.5, 100.5, 2)]
    bins = views.hist_bins(df, "amount", 5).collect()
    assert sum(r["v"] for r in bins) == 6  # null and NaN ignored
    assert max(r["b"] for r in bins) == 100.0


def test_scatter_sample_is_repeatable(spark):
    df = orders(spark)
    a = [tuple(r) for r in views.view_scatter(df, "qty", "amount", n=3).collect()]
    b = [tuple(r) for r in views.view_scatter(df.repartition(3).orderBy(F.rand(7)), "qty", "amount", n=3).collect()]
    assert a == b and len(a) == 3
    colored = views.view_scatter(df, "qty", "amount", color="channel").collect()
    assert len(colored) == 6 and {r["g"] for r in colored} <= {"web", "store", "partner", "(empty)", "(other)"}


def test_cube_matches_pandas(spark):
    df = orders(spark)
    keys = [dim_key(time_bucket(F.col("ts"), "month")), dim_key(F.col("region")), dim_key(F.col("channel"))]
    got = {(r["grouping"], r["k0"], r["k1"]): (r["m0"], r["m1"]) for r in
           cube.cube(df, keys, {"m0": measure("count"), "m1": measure("sum", "qty")}).collect()}
    pdf = df.toPandas()
    pdf["d0"] = pdf["ts"].map(lambda t: "(empty)" if pd.isna(t) else t.strftime("%Y-%m-01"))
    pdf["d1"] = pdf["region"].fillna("(empty)")
    pdf["d2"] = pdf["channel"].fillna("(empty)")
    want = {("", None, None): (len(pdf), float(pdf["qty"].sum()))}
    for n in (1, 2):
        for combo in itertools.combinations(range(3), n):
            for key, g in pdf.groupby([f"d{i}" for i in combo]):
                key = key if isinstance(key, tuple) else (key,)
                s = g["qty"].sum(min_count=1)
                want[(",".join(map(str, combo)), key[0], key[1] if n == 2 else None)] = (
                    len(g), None if pd.isna(s) else float(s))
    assert got == want


def test_insights(spark):
    rows = spark.createDataFrame([("2024-01-01", 5.0), ("2024-02-01", 9.0), ("2024-03-01", 9.0), ("2024-04-01", None)],
                                 "t string, v double")
    f = insight.line_facts(rows).first()
    assert (f["points"], f["first_v"], f["last_t"], f["peak_t"], f["peak_v"]) == (3, 5.0, "2024-03-01", "2024-02-01", 9.0)
    bars = spark.createDataFrame([("a", 10.0), ("b", 30.0), ("(empty)", 5.0), ("c", None)], "k string, v double")
    b = insight.bar_facts(bars, F.lit(10)).first()
    assert (b["top_k"], b["share_pct"], b["low_k"], b["missing_v"], b["of_about"]) == ("b", 75, "a", 5.0, 10)
    pts = spark.createDataFrame([(float(i), float(2 * i)) for i in range(5)], "x double, y double")
    s = insight.scatter_facts(pts).first()
    assert math.isclose(s["r"], 1.0) and s["strength"] == "strong" and s["direction"] == "positive" and s["too_few"]
