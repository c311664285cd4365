"""Row filters of dashboard pages and views.

A filter is a dict ``{"column", "op", ...}`` with ``value``, ``values``, ``to`` or
``n`` and ``unit`` depending on the operator. The column's type decides how it is
compared: time columns as timestamps, number columns as doubles, all others as
text. ``!=`` and ``not_in`` keep nulls; every other operator drops them. All
filters of a list are joined by AND.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.operators.columns import col, data_type, is_integer_type, resolve_column, type_family

OPERATORS = (
    "=", "!=", "<", "<=", ">", ">=", "between", "in", "not_in",
    "is_null", "not_null", "contains", "starts_with", "last",
)
LAST_UNITS = ("hour", "day", "week", "month", "quarter", "year")
MAX_LIST_VALUES = 100
_ISO_DATE = re.compile(r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$")


def _kind(df: DataFrame, column: str) -> str:
    family = type_family(data_type(df, column))
    if family == "complex":
        raise ValueError(f"column {column!r} is nested and cannot be filtered")
    return {"temporal": "time", "numeric": "number"}.get(family, "text")


def _typed(kind: str, value, integral: bool = False) -> Column:
    if value is None:
        raise ValueError("a filter value is missing")
    if kind == "time":
        text = str(value).strip()
        if not _ISO_DATE.match(text):
            raise ValueError(f"{value!r} is not an ISO date or date-time")
        return F.lit(text).cast("timestamp_ntz")
    if kind == "number":
        try:
            number = float(value)
        except (TypeError, ValueError):
            raise ValueError(f"{value!r} is not a number") from None
        # a whole number against an integer column stays an integer, so the
        # comparison is pushed to the scan without a cast
        if integral and number.is_integer() and abs(number) < 2**62:
            return F.lit(int(number))
        return F.lit(number)
    return F.lit(str(value))


def condition(df: DataFrame, spec: Mapping, base: DataFrame | None = None) -> Column:
    """Boolean column for one filter. ``base`` is the unfiltered table for ``last``."""
    op = spec.get("op")
    if op not in OPERATORS:
        raise ValueError(f"unknown filter operator {op!r}")
    name = resolve_column(df, spec["column"])
    kind = _kind(df, name)
    # Numbers and times are compared in their own type against a typed literal:
    # Spark widens the column only logically and unwraps the cast again, so the
    # comparison still reaches the Parquet scan as a pushed filter.
    c = col(name) if kind in ("number", "time") else col(name).cast("string")
    integral = is_integer_type(data_type(df, name))

    def typed(v):
        return _typed(kind, v, integral)

    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    if op in ("<", "<=", ">", ">=", "between", "last") and kind == "text":
        raise ValueError(f"operator {op!r} needs a number or time column, not {name!r}")
    if op in ("contains", "starts_with") and kind != "text":
        raise ValueError(f"operator {op!r} needs a text column, not {name!r}")

    if op == "=":
        return c == typed(spec.get("value"))
    if op == "!=":
        return c.isNull() | (c != typed(spec.get("value")))
    if op == "<":
        return c < typed(spec.get("value"))
    if op == "<=":
        return c <= typed(spec.get("value"))
    if op == ">":
        return c > typed(spec.get("value"))
    if op == ">=":
        return c >= typed(spec.get("value"))
    if op == "between":
        lo, hi = spec.get("value"), spec.get("to")
        if kind == "number" and float(lo) > float(hi):
            raise ValueError("between: the lower end is above the upper end")
        return c.between(typed(lo), typed(hi))
    if op in ("in", "not_in"):
        values = list(dict.fromkeys(spec.get("values") or []))
        if not values or len(values) > MAX_LIST_VALUES:
            raise ValueError(f"{op} takes 1 to {MAX_LIST_VALUES} values")
        inside = c.isin(*[typed(v) for v in values])
        return inside if op == "in" else (c.isNull() | ~inside)
    if op == "contains":
        return F.contains(F.lower(c), F.lower(typed(spec.get("value"))))
    if op == "starts_with":
        return F.startswith(F.lower(c), F.lower(typed(spec.get("value"))))
    # last n units, counted back from the latest value of the unfiltered table
    if kind != "time":
        raise ValueError("last needs a time column")
    n = int(spec.get("n", 1))
    unit = spec.get("unit", "day")
    if unit not in LAST_UNITS or not 1 <= n <= 1000:
        raise ValueError("last takes n in 1..1000 and a unit hour..year")
    source = base if base is not None else df
    latest = source.agg(F.max(col(name).cast("timestamp_ntz"))).scalar()
    return c > latest - period(n, unit)


def period(n: int, unit: str) -> Column:
    """An interval of n calendar units; months and years clamp the day like add_months."""
    if unit in ("month", "quarter", "year"):
        months = n * {"month": 1, "quarter": 3, "year": 12}[unit]
        return F.make_ym_interval(F.lit(0), F.lit(months))
    days = n * 7 if unit == "week" else (n if unit == "day" else 0)
    hours = n if unit == "hour" else 0
    return F.make_dt_interval(F.lit(days), F.lit(hours))


def apply_filters(df: DataFrame, filters: Iterable[Mapping], base: DataFrame | None = None) -> DataFrame:
    """Keep the rows that pass every filter (AND). ``base`` defaults to ``df``."""
    conds = [condition(df, f, base if base is not None else df) for f in filters]
    if not conds:
        return df
    return df.filter(reduce(lambda a, b: a & b, conds))


def kept_rows(df: DataFrame, filter_sets: Mapping[str, Iterable[Mapping]]) -> DataFrame:
    """Rows kept by each named filter set, counted in one pass: (set_id, kept, no_rows)."""
    aggs = []
    for set_id, filters in filter_sets.items():
        conds = [condition(df, f, df) for f in filters]
        keep = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
        aggs.append(F.count_if(F.coalesce(keep, F.lit(False))).alias(set_id))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{sid}', `{sid}`" for sid in filter_sets)
    return (
        wide.selectExpr(f"stack({len(filter_sets)}, {stack}) as (set_id, kept)")
        .withColumn("no_rows", F.col("kept") == 0)
    )
