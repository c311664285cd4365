"""Column expressions: rounding, keys, buckets, ISO parsing, safe correlation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from chartframe.functions.dates import iso_timestamp
from chartframe.functions.keys import bucket_end, dim_key, time_bucket
from chartframe.functions.numeric import finite_pearson, is_finite, pearson, stable_round


def test_stable_round_does_not_depend_on_row_order(spark):
    # 64 invented readings of tenths; their mean has seven decimals and ends in a five
    tenths = [(i * i) % 700 for i in range(63)]
    tenths.append(-sum(tenths) % 64 + 64 * 3 + 9)
    values = [t / 10 for t in tenths]
    exact = Decimal(sum(tenths)) / 640
    expected = float(exact.quantize(Decimal("0.000001"), ROUND_HALF_UP))
    for seed in (1, 2, 3):
        random.Random(seed).shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
        assert df.agg(stable_round(F.avg("v")).alias("r")).first()["r"] == expected


def test_stable_round_edges(spark):
    rows = [(0.0000005,), (-2.5e-7,), (1.2345675,), (-1.2345675,), (1e13 + 0.4,), (None,),
            (float("nan"),), (float("inf"),)]
    df = spark.createDataFrame(rows, "x double")
    got = [r["r"] for r in df.select(stable_round(F.col("x")).alias("r")).collect()]
    assert got[0] == 0.000001 and got[1] == 0.0
    assert got[2] == 1.234568 and got[3] == -1.234568
    assert got[4] == 1e13
    assert got[5] is None
    assert got[6] != got[6] and got[7] == float("inf")


def test_dim_key_and_time_buckets(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 15, 13, 45, 10), "a"), (None, None), (dt.datetime(2024, 12, 31, 23, 0), "b")],
        "ts timestamp_ntz, k string")
    rows = df.select(
        dim_key(F.col("k")).alias("k"),
        time_bucket(F.col("ts"), "week").alias("w"),
        time_bucket(F.col("ts"), "quarter").alias("q"),
        time_bucket(F.col("ts"), "hour").alias("h"),
        bucket_end(F.to_date(time_bucket(F.col("ts"), "quarter")), "quarter").alias("qe"),
    ).collect()
    assert rows[0]["k"] == "a" and rows[1]["k"] == "(empty)"
    assert rows[0]["w"] == "2024-05-13"  # weeks start on Monday
    assert rows[0]["q"] == "2024-04-01" and rows[0]["qe"] == dt.date(2024, 6, 30)
    assert rows[0]["h"] == "2024-05-15T13:00:00Z"
    assert rows[1]["q"] is None
    assert rows[2]["qe"] == dt.date(2024, 12, 31)


def test_iso_timestamp_is_strict(spark):
    cases = {
        "2024-01-05": dt.datetime(2024, 1, 5),
        " 2024-1-5 ": dt.datetime(2024, 1, 5),
        "2024-01-05T10:20": dt.datetime(2024, 1, 5, 10, 20),
        "2024-01-05 10:20:30.5": dt.datetime(2024, 1, 5, 10, 20, 30, 500000),
        "2024-01-05T10:20:30Z": dt.datetime(2024, 1, 5, 10, 20, 30),
        "2024-01-05T10:20:30+02:00": dt.datetime(2024, 1, 5, 10, 20, 30),
        "2024-02-30": None, "2024": None, "2024-01": None, "today": None, "25/12/2024": None,
        "n/a": None, "": None, "12:30": None, "2024-01-05T25:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", iso_timestamp(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_pearson_is_null_on_constant_and_short_input(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (2, 1.0, 2.0), (2, 2.0, 4.0), (3, 1.0, None)],
                               "g int, x double, y double")
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson(F.col("x"), F.col("y")).alias("r"))
           .select("g", stable_round(finite_pearson(F.col("r"))).alias("r")).collect()}
    assert got == {1: None, 2: 1.0, 3: None}


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(is_finite(F.col("x"))).collect()] == [True, False, False, False]
