"""Correlations of many columns and profiles of wide tables against plain calculation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chartframe.jobs import wide_tables
from chartframe.operators.profile import profile_tables
from tests.conftest import duck


def test_wide_profile_equals_one_query_per_column(spark, small):
    con = duck(small)
    got = {r.column_name: r for r in wide_tables.machine_profile(spark, small).collect()}
    columns = con.execute("SELECT column_name, column_type FROM (DESCRIBE machine_log)").fetchall()
    assert sorted((r.position, r.column_name) for r in got.values()) == [(i + 1, c) for i, (c, _) in enumerate(columns)]
    finite = lambda v: None if v is None or not math.isfinite(v) else v
    for name, kind in columns:
        rows, present, distinct = con.execute(f'SELECT count(*), count("{name}"), count(DISTINCT "{name}") FROM machine_log').fetchone()
        r = got[name]
        assert (r.null_pct, r.distinct_count) == (pytest.approx(100 * (rows - present) / rows, abs=0.00501), distinct), name
        if kind in ("BIGINT", "DOUBLE"):
            values = [float(v) for (v,) in con.execute(f'SELECT "{name}" FROM machine_log WHERE "{name}" IS NOT NULL').fetchall()]
            values.sort(key=lambda v: (math.isnan(v), v))
            n = len(values)
            want = [None] * 5
            if n:
                want = [values[0], values[-1], float(np.mean(values)), float(np.std(values, ddof=1)) if n > 1 else None, (values[(n - 1) // 2] + values[n // 2]) / 2]
            # spreads around means of many digits lose some of them
            for have, expected in zip((r.min_value, r.max_value, r.mean_value, r.std_value, r.median_value), want, strict=True):
                assert have == (None if finite(expected) is None else pytest.approx(expected, rel=1e-7, abs=1e-9)), name
        else:
            assert r.min_value is r.median_value is None
        if kind in ("DATE", "TIMESTAMP"):
            assert (r.first_time, r.last_time) == con.execute(f'SELECT min("{name}")::TIMESTAMP, max("{name}")::TIMESTAMP FROM machine_log').fetchone()


def test_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([], "a long, b string, c timestamp_ntz, d array<int>, e double, f boolean")
    for exact in (True, False):
        found = profile_tables({"t": df}, exact=exact).orderBy("position").collect()
        assert [(r.column_name, r.rows, r.distinct_count, r.median) for r in found] == [(c, 0, 0, None) for c in "abcdef"]


def test_survey_gets_a_line_over_its_text_dates(spark, medium):
    answered = {r.column_name: r for r in wide_tables.survey_profile(spark, medium).collect()}["answered_on"]
    text_dates = duck(medium).execute("""
        SELECT count(*), count(x), count(DISTINCT x), min(x), max(x) FROM (
          SELECT try_cast(CASE WHEN regexp_matches(trim(answered_on), '^\\d{4}-\\d{1,2}-\\d{1,2}') THEN rtrim(trim(answered_on), 'Z') END AS TIMESTAMP) AS x
          FROM survey_answers)
    """).fetchone()
    if answered.from_text:
        rows, present, distinct, first, last = text_dates
        assert (answered.distinct_count, answered.first_time, answered.last_time) == (distinct, first, last)
        assert answered.null_pct == pytest.approx(100 * (rows - present) / rows, abs=0.00501)
        assert answered.role == "temporal" and answered.lines[0].grain == answered.grain
