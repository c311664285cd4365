"""Chart views: each one aggregate query with a fixed output schema.

===========  =====================================
view         rows
===========  =====================================
line         t string, [g string], v
bar          k string, [g string], v
hist         a double, b double, v bigint
scatter      x double, y double, [g string]
heatmap      kx string, ky string, v
corr         a string, b string, r double
===========  =====================================

``v`` is BIGINT for counts and a 6-place, order-independent DOUBLE otherwise.
Top groups of splits, colours and heatmap axes are chosen by row count; bar keys
by the measure. Every "top" choice is a bounded (at most 30 rows) DataFrame that
is broadcast into a semi join, so no step grows with the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.functions.keys import OTHER_KEY, dim_key, time_bucket
from chartframe.functions.numeric import finite_pearson, is_finite, pearson, stable_round
from chartframe.functions.rules import COLOUR_GROUPS, LINE_ROW_LIMIT, SCATTER_POINTS, SPLIT_GROUPS
from chartframe.operators.columns import col, data_type, is_integer_type, literal_rows, resolve_column
from chartframe.operators.measures import check_measure, measure

Measure = tuple[str, "str | None"]


def clamp(value: int, lo: int, hi: int) -> int:
    """Out-of-range view arguments are clamped, not refused."""
    return max(lo, min(hi, int(value)))


def top_by_count(df: DataFrame, key: Column, n: int, name: str = "key") -> DataFrame:
    """The n keys with most rows, ties by key ascending (byte order). At most n rows."""
    return (
        df.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc(name))
        .limit(n)
        .select(name)
    )


def keep_keys(df: DataFrame, key_col: str, top: DataFrame) -> DataFrame:
    """Semi join with a bounded top-key table; the small side is broadcast."""
    return df.join(F.broadcast(top), on=key_col, how="left_semi")


def _measure_of(df: DataFrame, m: Measure | None) -> Column:
    agg, column = m if m is not None else ("count", None)
    return measure(agg, check_measure(df, agg, column))


def view_line(
    df: DataFrame,
    x: str,
    measure_spec: Measure | None = None,
    grain: str = "month",
    split: str | None = None,
    max_rows: int = LINE_ROW_LIMIT,
) -> DataFrame:
    """Time series: one row per time bucket (and split group), earliest first.

    With a split, only the 8 groups with most rows of ``df`` are drawn; rows with a
    null time are dropped after that choice. At most ``max_rows`` rows.
    """
    x = resolve_column(df, x)
    v = _measure_of(df, measure_spec)
    keys = [time_bucket(col(x), grain).alias("t")]
    if split is not None:
        split = resolve_column(df, split)
        df = df.withColumn("g", dim_key(col(split)))
        df = keep_keys(df, "g", top_by_count(df, F.col("g"), SPLIT_GROUPS, "g"))
        keys.append(F.col("g"))
    rows = df.filter(col(x).isNotNull()).groupBy(*keys).agg(v.alias("v"))
    order = [F.asc("t")] + ([F.asc("g")] if split is not None else [])
    return rows.orderBy(*order).limit(max_rows)


def line_truncated(df: DataFrame, x: str, grain: str, split: str | None = None,
                   max_rows: int = LINE_ROW_LIMIT) -> DataFrame:
    """One row: whether the line has more than ``max_rows`` points."""
    probe = view_line(df, x, None, grain, split, max_rows + 1)
    return probe.agg((F.count(F.lit(1)) > max_rows).alias("truncated"))


def view_bar(
    df: DataFrame,
    x: str,
    measure_spec: Measure | None = None,
    limit: int = 15,
    split: str | None = None,
) -> DataFrame:
    """Top-N categories by the measure (null last, ties by key); split by a 2nd key.

    With a split, keys are chosen by the measure over all rows, groups by row count
    (8 most frequent), then the measure is computed per (key, group).
    """
    x = resolve_column(df, x)
    n = clamp(limit, 3, 30)
    v = _measure_of(df, measure_spec)
    keyed = df.withColumn("k", dim_key(col(x)))
    ranked = keyed.groupBy("k").agg(v.alias("v"))
    top = ranked.orderBy(F.desc_nulls_last("v"), F.asc("k")).limit(n)
    if split is None:
        return top
    split = resolve_column(df, split)
    keyed = keyed.withColumn("g", dim_key(col(split)))
    groups = top_by_count(keyed, F.col("g"), SPLIT_GROUPS, "g")
    keyed = keep_keys(keep_keys(keyed, "k", top.select("k")), "g", groups)
    return keyed.groupBy("k", "g").agg(v.alias("v"))


def hist_bins(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the finite range of the column in ``df``.

    * a constant column gives one bin [lo - 0.5, lo + 0.5];
    * an integer column whose range fits in the bins gives one unit bin per whole
      number, centred on it;
    * otherwise ``bins`` bins of width (hi - lo) / bins, hi in the last bin.

    Edges are rounded to 9 places; empty bins are omitted; null, NaN and infinite
    values are ignored. lo and hi come from a one-row aggregate used as a scalar
    subquery, so the plan is one scan for the range and one for the counts.
    """
    column = resolve_column(df, column)
    n = clamp(bins, 5, 100)
    integral = is_integer_type(data_type(df, column))
    x = col(column).cast("double")
    vals = df.select(x.alias("x")).filter(is_finite(F.col("x")))
    rng = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("r")).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    xx = F.col("x")
    if integral:
        unit = (hi - lo + F.lit(1.0)) <= F.lit(float(n))
    else:
        unit = F.lit(False)
    w = (hi - lo) / F.lit(float(n))
    idx = F.least(F.floor((xx - lo) / w), F.lit(n - 1))
    a = (
        F.when(hi == lo, lo - F.lit(0.5))
        .when(unit, xx - F.lit(0.5))
        .otherwise(lo + idx * w)
    )
    b = (
        F.when(hi == lo, lo + F.lit(0.5))
        .when(unit, xx + F.lit(0.5))
        .otherwise(lo + (idx + F.lit(1)) * w)
    )
    return (
        vals.select(F.round(a, 9).alias("a"), F.round(b, 9).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("v"))
    )


def view_hist(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    return hist_bins(df, column, bins).orderBy("a")


def view_scatter(
    df: DataFrame,
    x: str,
    y: str,
    color: str | None = None,
    n: int = SCATTER_POINTS,
) -> DataFrame:
    """A repeatable sample of at most n points with finite x and y.

    Points are ordered by a hash of their values (then the values), so the sample
    depends on the data only, never on row order or partitioning. With a colour,
    the 6 most frequent keys keep their name and the rest become '(other)'.
    """
    x = resolve_column(df, x)
    y = resolve_column(df, y)
    xs, ys = col(x).cast("double"), col(y).cast("double")
    pts = df
    cols = [xs.alias("x"), ys.alias("y")]
    if color is not None:
        color = resolve_column(df, color)
        keyed = df.withColumn("_key", dim_key(col(color)))
        top = top_by_count(keyed, F.col("_key"), COLOUR_GROUPS, "_key").withColumn("_kept", F.lit(True))
        pts = keyed.join(F.broadcast(top), on="_key", how="left")
        cols.append(F.when(F.col("_kept"), F.col("_key")).otherwise(F.lit(OTHER_KEY)).alias("g"))
    pts = pts.filter(is_finite(xs) & is_finite(ys)).select(*cols)
    order = [F.xxhash64("x", "y"), F.asc("x"), F.asc("y")] + ([F.asc("g")] if color else [])
    return pts.orderBy(*order).limit(n)


def view_heatmap(
    df: DataFrame,
    x: str,
    y: str,
    measure_spec: Measure | None = None,
    limit: int = 12,
) -> DataFrame:
    """Measure per (kx, ky) for the ``limit`` most frequent keys of each axis."""
    x = resolve_column(df, x)
    y = resolve_column(df, y)
    n = clamp(limit, 3, 20)
    v = _measure_of(df, measure_spec)
    keyed = df.withColumn("kx", dim_key(col(x))).withColumn("ky", dim_key(col(y)))
    keyed = keep_keys(keyed, "kx", top_by_count(keyed, F.col("kx"), n, "kx"))
    keyed = keep_keys(keyed, "ky", top_by_count(df.withColumn("ky", dim_key(col(y))), F.col("ky"), n, "ky"))
    return keyed.groupBy("kx", "ky").agg(v.alias("v"))


def corr_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pair count of every pair (a before b) in one aggregate pass."""
    names = [resolve_column(df, c) for c in columns]
    pairs = list(combinations(names, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = col(a).isNotNull() & col(b).isNotNull()
        aggs.append(F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"),
            F.count_if(both).alias("n"),
            pearson(col(a), col(b)).alias("r"),
        ).alias(f"p{i}"))
    wide = df.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])).alias("p")).select("p.*")
    return rows.withColumn("r", stable_round(finite_pearson(F.col("r"))))


def view_corr(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full correlation matrix in long form: both triangles and a unit diagonal."""
    names = [resolve_column(df, c) for c in columns]
    if not 2 <= len(set(names)) <= 8:
        raise ValueError("corr takes 2 to 8 different columns")
    upper = corr_pairs(df, names).select("a", "b", "r")
    lower = upper.select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    diag = literal_rows(df.sparkSession, [(n, n, 1.0) for n in names], "a string, b string, r double")
    return upper.unionByName(lower).unionByName(diag)


def bar_stack(rows: DataFrame) -> DataFrame:
    """Stacked bar layout of (k, g, v) rows.

    total = sum of v per key (null as 0); rank = key position by total descending,
    then key; within a key, in g order, positive values stack upward and negative
    values downward from 0; null or zero values sit at the running positive top.
    """
    v = F.coalesce(F.col("v"), F.lit(0.0))
    per_k = Window.partitionBy("k")
    running = Window.partitionBy("k").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    pos_before = F.coalesce(F.sum(F.when(v > 0, v).otherwise(F.lit(0.0))).over(running), F.lit(0.0))
    neg_before = F.coalesce(F.sum(F.when(v < 0, v).otherwise(F.lit(0.0))).over(running), F.lit(0.0))
    totals = rows.withColumn("total", stable_round(F.sum(v).over(per_k)))
    ranks = (
        totals.select("k", "total").distinct()
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("k"))))
        .select("k", "rank")
    )
    laid = (
        totals.withColumn("_pos", pos_before).withColumn("_neg", neg_before)
        .withColumn("y0", F.when(F.col("v") < 0, F.col("_neg")).otherwise(F.col("_pos")))
        .withColumn("y1", F.when(F.col("v").isNull() | (F.col("v") == 0), F.col("_pos"))
                    .otherwise(F.col("y0") + F.col("v")))
    )
    return laid.join(ranks, on="k").select(
        "k", "g", "v", "total", F.col("rank").cast("int").alias("rank"),
        stable_round(F.col("y0")).alias("y0"), stable_round(F.col("y1")).alias("y1"),
    )
