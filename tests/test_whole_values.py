"""Values are used whole, rules see real times only, and masked profiles hold no data."""

from __future__ import annotations

import datetime as dt
import re
from chartframe.jobs import profiling
from chartframe.operators import profile
from chartframe.operators.filters import apply_filters
from chartframe.plans.dashboard import kpi_row


def test_long_filter_value_finds_its_row(spark):
    df = spark.createDataFrame([("x" * 200,), ("x" * 250,)], "t string")
    kept = apply_filters(df, [{"column": "t", "op": "=", "value": "x" * 250}]).collect()
    assert [len(r.t) for r in kept] == [250]


def test_every_key_number_is_computed(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    row = kpi_row(df, [{"agg": a, "column": "v"} for a in ("sum", "avg", "min", "max", "count", "sum")]).first()
    assert (row.rows, row.kpi4, row.kpi5) == (2, 2, 3.0)


def test_constant_and_empty_time_columns_are_not_ordered(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(day, None, day + dt.timedelta(days=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "same timestamp, none timestamp, moving timestamp")
    got = {r.column_name: (r.role, r.ordered) for r in profile.classify(profile.profile_counts(df, "t")).collect()}
    assert got == {"same": ("constant", False), "none": ("empty", False), "moving": ("temporal", True)}


def test_masked_profile_writes_no_values(spark, tmp_path, monkeypatch):
    written = []

    def remember(df, purpose="settled"):
        written.extend(tuple(r) for r in df.collect())
        return df

    monkeypatch.setattr(profiling, "settle", remember)
    rows = [(i, f"person-{i}", 1234.5 + i) for i in range(30)]  # invented customers
    spark.createDataFrame(rows, "order_id long, customer_ref string, amount double").write.parquet(f"{tmp_path}/shop_orders.parquet")
    profiling.order_structure_profile(spark, str(tmp_path))
    assert len(written) == 3 and "person" not in str(written) and "1234.5" not in str(written)
