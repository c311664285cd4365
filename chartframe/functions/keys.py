"""Grouping keys of chart views: category keys and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_KEY = "(empty)"
OTHER_KEY = "(other)"

GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def dim_key(c: Column) -> Column:
    """Category key: the value as text, null as '(empty)'."""
    return F.coalesce(c.cast("string"), F.lit(EMPTY_KEY))


def time_bucket(c: Column, grain: str) -> Column:
    """Start of the calendar bucket holding ``c``, as text.

    Weeks start on Monday. Hours print as ``yyyy-MM-ddTHH:mm:ssZ``, every other grain
    as ``yyyy-MM-dd``. Null stays null.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {', '.join(GRAINS)}")
    ts = c.cast("timestamp_ntz")
    fmt = "yyyy-MM-dd'T'HH:mm:ss'Z'" if grain == "hour" else "yyyy-MM-dd"
    return F.date_format(F.date_trunc(grain, ts), fmt)


def bucket_end(start: Column, grain: str) -> Column:
    """Last calendar day covered by the bucket that starts at ``start`` (a date)."""
    d = start.cast("date")
    if grain in ("hour", "day"):
        return d
    if grain == "week":
        return F.date_add(d, 6)
    if grain == "month":
        return F.last_day(d)
    if grain == "quarter":
        return F.last_day(F.add_months(d, 2))
    if grain == "year":
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"unknown grain {grain!r}")
