"""Exact grouped medians against plain sorting."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from chartframe.operators.quantiles import exact_median, grouped_aggregates


def median(values: list[float]) -> float:
    ordered = sorted(values, key=lambda x: (math.isnan(x), x))  # NaN is above every number
    return (ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2


def test_hot_null_and_empty_groups(spark):
    rng = random.Random(11)
    # made-up values: one hot key with most rows, a null key, a key with only nulls
    rows = [("hot", rng.randint(0, 1000) / 10) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (5, 1, 3, 2)]
    rows += [(None, 7.0), (None, 9.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(5)
    got = {r["k"]: (r["n"], r["median"]) for r in exact_median(df, ["k"], F.col("x")).collect()}
    assert got == {k: (len(v), statistics.median(v)) for k in ("hot", "cold", None) if (v := [x for n, x in rows if n == k])}


def test_values_of_every_size(spark):
    rng = random.Random(3)
    rows = []
    for group in range(30):
        kinds = [lambda: rng.gauss(0, 1), lambda: 10 ** rng.uniform(-300, 300), lambda: -(2.0 ** rng.randint(-1074, 1023)),
                 lambda: 1 + rng.random() * 1e-12, lambda: rng.choice([0.0, -0.0, math.inf, -math.inf, math.nan])]
        chosen = rng.sample(kinds, rng.randint(1, 3))
        rows += [(group, rng.choice(chosen)()) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "k int, x double").repartition(4)
    for r in exact_median(df, ["k"], F.col("x")).collect():
        want = median([x for k, x in rows if k == r["k"]])
        assert r["median"] == want or math.isclose(r["median"], want, rel_tol=1e-15) or math.isnan(want) and math.isnan(r["median"])


def test_weights_and_no_key(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (9.0, 2)], "x double, times long")
    assert exact_median(df, [], F.col("x"), F.col("times")).collect() == [(6, 1.5)]
    assert exact_median(df.limit(0), [], F.col("x")).collect() == []


def test_medians_beside_other_aggregates(spark):
    rows = [(i % 3, None if i % 7 == 0 else i % 2, float(i % 13)) for i in range(300)] + [(5, 5, None)]
    df = spark.createDataFrame(rows, "a int, b int, x double")
    got = grouped_aggregates(df, [F.col("a"), F.col("b")], {"n": F.count(F.lit(1))}, {"m": F.col("x")}).collect()
    want = {}
    for a, b, x in rows:
        want.setdefault((a, b), []).append(x)
    assert {tuple(r) for r in got} == {(*k, len(v), None if None in v else statistics.median(v)) for k, v in want.items()}
