"""Chart measures: one aggregate Column per (agg, column)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.functions.numeric import stable_round
from chartframe.operators.columns import col, data_type, resolve_column, type_family

AGGREGATES = ("sum", "avg", "min", "max", "median", "count", "count_distinct")
COUNTS = ("count", "count_distinct")


def measure(agg: str = "count", column: str | None = None) -> Column:
    """Aggregate expression of a chart measure.

    ``count`` without a column counts rows; ``count`` / ``count_distinct`` give
    BIGINT. All other aggregates are computed in DOUBLE and passed through
    :func:`stable_round`, so the value does not depend on the order of rows.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {', '.join(AGGREGATES)}")
    if column is None:
        if agg != "count":
            raise ValueError(f"{agg} needs a column")
        return F.count(F.lit(1))
    c = col(column)
    if agg == "count":
        return F.count(c)
    if agg == "count_distinct":
        return F.count_distinct(c)
    d = c.cast("double")
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "median": F.median}[agg]
    return stable_round(fn(d))


def check_measure(df: DataFrame, agg: str, column: str | None) -> str | None:
    """Resolve the measure's column and check that the aggregate suits its type."""
    if column is None:
        return None
    name = resolve_column(df, column)
    family = type_family(data_type(df, name))
    if family == "complex":
        raise ValueError(f"column {name!r} is nested and cannot be measured")
    if agg not in COUNTS and family != "numeric":
        raise ValueError(f"{agg} needs a number column, {name!r} is {family}")
    return name


def group_measures(df: DataFrame, key: Column, aggs: dict[str, Column]) -> DataFrame:
    """One row per key with every named aggregate computed in one pass."""
    return df.groupBy(key.alias("k")).agg(*[c.alias(n) for n, c in aggs.items()])
