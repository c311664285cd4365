"""Profile rules: roles, grains, interest, missing codes, default aggregates, text kinds."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from chartframe.functions.rules import default_aggregate_of
from chartframe.operators import profile, value_counts

PROFILE = ("column_name string, family string, data_type string, integer boolean, rows bigint, non_null bigint, "
           "distinct_count bigint, min_value double, max_value double")


def roles(spark, rows):
    p = spark.createDataFrame(rows, PROFILE)
    return {r["column_name"]: (r["role"], r["ordered"]) for r in profile.classify(p).collect()}


def test_role_rules(spark):
    got = roles(spark, [
        ("tags", "complex", "array<string>", False, 50, 50, 10, None, None),
        ("blank", "string", "string", False, 50, 0, 0, None, None),
        ("one", "string", "string", False, 50, 50, 1, None, None),
        ("day", "temporal", "date", False, 50, 50, 30, None, None),
        ("flag", "boolean", "boolean", False, 50, 50, 2, None, None),
        ("customer_id", "string", "string", False, 50, 50, 50, None, None),
        ("comment", "string", "string", False, 50, 50, 49, None, None),
        ("city", "string", "string", False, 50, 50, 20, None, None),
        ("product", "string", "string", False, 5000, 5000, 600, None, None),
        ("words", "string", "string", False, 5000, 5000, 2600, None, None),
        ("year", "numeric", "bigint", True, 50, 50, 5, 1999.0, 2024.0),
        ("row_no", "numeric", "bigint", True, 50, 50, 50, 1.0, 50.0),
        ("sparse_key", "numeric", "bigint", True, 50, 50, 50, 1.0, 5000.0),
        ("rating", "numeric", "bigint", True, 50, 50, 5, 1.0, 5.0),
        ("quantity", "numeric", "bigint", True, 50, 50, 5, 1.0, 5.0),
        ("price", "numeric", "double", False, 50, 50, 40, 1.0, 99.0),
    ])
    assert got == {
        "tags": ("complex", False), "blank": ("empty", False), "one": ("constant", False),
        "day": ("temporal", True), "flag": ("dimension", False), "customer_id": ("id", False),
        "comment": ("text", False), "city": ("dimension", False), "product": ("dimension_high", False),
        "words": ("text", False), "year": ("dimension", True), "row_no": ("id", False),
        "sparse_key": ("id", False), "rating": ("dimension", True), "quantity": ("measure", False),
        "price": ("measure", False),
    }


def test_grain_rules(spark):
    schema = "column_name string, data_type string, min_time timestamp_ntz, max_time timestamp_ntz, distinct_count bigint"
    d0 = dt.datetime(2024, 1, 1)
    rows = [("hours", "timestamp_ntz", d0, d0 + dt.timedelta(days=2), 40),
            ("dates", "date", d0, d0 + dt.timedelta(days=2), 3),
            ("days", "timestamp_ntz", d0, d0 + dt.timedelta(days=100), 90),
            ("weeks", "timestamp_ntz", d0, d0 + dt.timedelta(days=300), 290),
            ("months", "timestamp_ntz", d0, d0 + dt.timedelta(days=1000), 900),
            ("years", "timestamp_ntz", d0, d0 + dt.timedelta(days=5000), 4000),
            ("sparse", "date", d0, d0 + dt.timedelta(days=1000), 4),
            ("same", "date", d0, d0, 1), ("none", "date", None, None, 0)]
    got = {r["column_name"]: r["grain"] for r in profile.grain(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"hours": "hour", "dates": "day", "days": "day", "weeks": "week", "months": "month",
                   "years": "year", "sparse": "year", "same": "day", "none": "day"}


def test_interest_and_missing_code(spark):
    df = spark.createDataFrame([(float(v), -999 if i == 0 else i, None if i < 5 else 1.0)
                                for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10])],
                               "a double, temp bigint, c double")
    p = profile.missing_code(profile.interest(profile.profile_counts(df, "t", exact=True)))
    got = {r["column_name"]: (r["interest"], r["code"]) for r in p.collect()}
    assert got["temp"][1] == -999.0 and got["a"][1] is None
    assert got["a"][0] == round(min(3.0, 3.0276503540974917 / 5.5), 3)
    assert got["c"][0] == 0.0  # constant values have no spread


def test_default_aggregate_names():
    assert [default_aggregate_of(n) for n in ["unit_price", "amount", "rain_mm", "rainfall_total", "temp_c",
                                              "n_items", "score", "items", "x"]] == \
        ["avg", "sum", "sum", "sum", "avg", "sum", "avg", "sum", "avg"]


def test_exact_and_approximate_distinct(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (float("nan"), "a"), (float("nan"), None), (None, " a")],
                               "x double, s string")
    exact = {r["column_name"]: r["distinct_count"] for r in profile.distinct_counts(df).collect()}
    approx = {r["column_name"]: r["estimate"] for r in profile.approx_distinct_counts(df).collect()}
    assert exact == {"x": 2, "s": 3} and approx == exact


def test_many_tables_profile_equals_one_by_one(spark, small):
    names = ["shop_orders", "station_weather", "survey_answers"]
    frames = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in names}
    together = {(r["table_name"], r["column_name"]): r.asDict() for r in profile.profile_tables(frames).collect()}
    for n, df in frames.items():
        for r in profile.profile_counts(df, n, exact=True).collect():
            got = together[(n, r["column_name"])]
            for k, v in r.asDict().items():
                if isinstance(v, float):
                    assert v != v and got[k] != got[k] or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), (n, k)
                else:
                    assert got[k] == v, (n, r["column_name"], k)


def explained(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_number_figures_need_no_sorted_values(spark, capsys):
    df = spark.range(100).select("id", (F.col("id") / 7).alias("share"))
    assert "SortAggregate" not in explained(profile.profile_counts(df, "t", medians=False), capsys)


def test_medians_with_and_without_nan(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, nan, 1.0, 5), (3.0, nan, nan, 6), (2.0, nan, 2.0, 7), (2.5, None, nan, None)],
                               "plain double, none double, some double, whole long")
    got = {r["column_name"]: (repr(r["median"]), r["median_no_nan"]) for r in profile.profile_counts(df, "t").collect()}
    assert got == {"plain": ("2.25", 2.25), "none": ("nan", None), "some": ("nan", 1.5), "whole": ("6.0", 6.0)}


def test_values_repeated_in_several_stretches_count_once(spark, monkeypatch):
    monkeypatch.setattr(value_counts, "STRETCH_BYTES", 1)
    df = spark.range(0, 40_000, 1, 2).select(
        (F.col("id") % 7).alias("whole"), F.when(F.col("id") % 3 > 0, F.col("id") % 5 / 4).alias("share"),
        F.when(F.col("id") % 2 > 0, F.concat(F.lit("x"), F.col("id") % 9)).alias("name"))
    got = {r["column_name"]: (r["rows"], r["non_null"], r["distinct_count"], r["median"]) for r in profile.profile_counts(df, "t").collect()}
    assert got == {"whole": (40_000, 40_000, 7, 3.0), "share": (40_000, 26_666, 5, 0.5), "name": (40_000, 20_000, 9, None)}
