"""Exact grouped medians with bounded memory.

Spark's ``median`` keeps every distinct value of a group in one buffer; a group that holds
a third of a very large table would then sit in one task's memory. Here equal values are
counted first, with partial counts before the shuffle. The middle is then narrowed down in
three steps that each look at one digit of the remaining values: a coarse logarithm, the
value in single precision, the value itself. Every step adds up counts per digit and goes
on with the digits that hold the middle, so no task reads a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.session import settle

#: Parts of a doubling of the value that the first step tells apart.
STEPS_PER_DOUBLING = 256


def _coarse(x: Column) -> Column:
    """A whole number that never falls as ``x`` grows, for about a million ranges; NaN comes last."""
    size = F.floor(F.least(F.log2(F.abs(x)), F.lit(1025.0)) * STEPS_PER_DOUBLING) + 1100 * STEPS_PER_DOUBLING
    return F.when(F.isnan(x), F.lit(1 << 30)).when(x == 0, F.lit(0)).otherwise(F.signum(x) * size).cast("long")


def exact_median(df: DataFrame, keys: Sequence[str], value: Column, times: Column | None = None,
                 stored: bool = False) -> DataFrame:
    """(keys..., n, median): exact median of the non-null values per group.

    The median of an even count is the mean of the two middle values; NaN is above every
    number. ``times`` says how often a row counts (once by default). Groups whose values are
    all null are absent (join to the keys to report them as null). ``stored`` says that ``df``
    is a written table of counted values, which is then read as it is.
    """
    x = value.cast("double")
    named = df.select(F.struct(F.lit(0).alias("_"), *[F.col(k) for k in keys]).alias("key"), x.alias("x"),
                      (F.lit(1) if times is None else times).alias("n"))
    counts = named.where(F.col("x").isNotNull())
    if not stored:  # written once: all three steps read the counts, not the table
        counts = settle(counts.groupBy("key", "x").agg(F.sum("n").alias("n")), "value-counts")
    digits = {"coarse": _coarse(F.col("x")), "single": F.col("x").cast("float"), "x": F.col("x")}
    counts = counts.select("key", "n", *[c.alias(name) for name, c in digits.items()])
    rest, known = counts, ["key"]
    for digit in digits:
        known.append(digit)
        group = Window.partitionBy(*known[:-1])
        sums = rest.groupBy(*known, *(c for c in rest.columns if c in ("before", "total"))).agg(F.sum("n").alias("n"))
        if digit == "coarse":
            sums = sums.withColumn("total", F.sum("n").over(group)).withColumn("before", F.lit(0))
        upto = F.col("before") + F.sum("n").over(group.orderBy(digit))
        sums = sums.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n"))
        # the middle ranks, equal if the count is odd
        holds = [(F.col("before") < rank) & (rank <= F.col("upto")) for rank in (F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2"))]
        middle = sums.where(holds[0] | holds[1])
        if digit != "x":
            rest = counts.join(middle.select(*known, "before", "total"), known)
    halves = [F.sum(F.when(held, F.col("x") / 2)) for held in holds]
    found = middle.groupBy("key").agg(F.first("total").alias("n"), (halves[0] + halves[1]).alias("median"))
    return found.select(*[F.col("key")[k].alias(k) for k in keys], "n", "median")


def grouped_aggregates(df: DataFrame, keys: Sequence[Column], aggs: Mapping[str, Column],
                       medians: Mapping[str, Column], finish=lambda c: c) -> DataFrame:
    """Aggregates per key (``_k0``, ``_k1``, ...) plus exact medians, null keys included.

    ``finish`` maps a raw median column to the reported one (for rounding).
    """
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select(*[k.alias(n) for k, n in zip(keys, names)], *[c.alias(f"_m_{m}") for m, c in medians.items()],
                      *df.columns)
    out = keyed.groupBy(*names).agg(*[a.alias(n) for n, a in aggs.items()])
    for m in medians:
        found = exact_median(keyed, names, F.col(f"_m_{m}"))
        found = found.select(*[F.col(n).alias(f"_j{n}") for n in names], finish(F.col("median")).alias(m))
        out = out.join(found, [F.col(n).eqNullSafe(F.col(f"_j{n}")) for n in names], "left").drop(*[f"_j{n}" for n in names])
    return out
