"""Insight facts: one-row DataFrames of facts about a view's result rows.

View results are small (bounded by the view limits), so each insight is a single
aggregate over them; ties are broken by a total order so the facts are the same
on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.functions.keys import EMPTY_KEY, bucket_end
from chartframe.functions.numeric import stable_round


def strength(r: Column) -> Column:
    """Strength word of a correlation: strong >= 0.7, moderate >= 0.4, weak >= 0.2, else none."""
    a = F.abs(r)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(a >= 0.7, "strong").when(a >= 0.4, "moderate").when(a >= 0.2, "weak").otherwise("none")
    )


def half_up_whole(x: Column) -> Column:
    """Round half up to a whole number (BIGINT)."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def line_facts(rows: DataFrame) -> DataFrame:
    """Points with a value, first and last point, and the peak (earliest on ties).

    ``rows`` has (t, v). The six point facts are null when fewer than two points.
    """
    pts = rows.filter(F.col("v").isNotNull())
    tv = F.struct(F.col("t").alias("t"), F.col("v").alias("v"))
    agg = pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by(tv, F.col("t")).alias("first"),
        F.max_by(tv, F.col("t")).alias("last"),
        F.min_by(tv, F.struct(-F.col("v"), F.col("t"))).alias("peak"),
    )
    two = F.col("points") >= 2
    return agg.select(
        "points",
        F.when(two, F.col("first.t")).alias("first_t"), F.when(two, F.col("first.v")).alias("first_v"),
        F.when(two, F.col("last.t")).alias("last_t"), F.when(two, F.col("last.v")).alias("last_v"),
        F.when(two, F.col("peak.t")).alias("peak_t"), F.when(two, F.col("peak.v")).alias("peak_v"),
    )


def change_facts(rows: DataFrame, grain: str, min_time: Column, max_time: Column) -> DataFrame:
    """Percent change from the first to the last point, given only for whole periods.

    ``min_time`` / ``max_time`` are the data's time range (scalar columns). The
    change is withheld when the first bucket starts before the data or the last
    bucket ends after it, when there are fewer than two points, or when the start
    is not positive.
    """
    pts = rows.filter(F.col("v").isNotNull())
    tv = F.struct(F.col("t").alias("t"), F.col("v").alias("v"))
    agg = pts.agg(F.count(F.lit(1)).alias("n"), F.min_by(tv, F.col("t")).alias("f"), F.max_by(tv, F.col("t")).alias("l"))
    two = F.col("n") >= 2
    first_v = F.when(two, F.col("f.v"))
    last_v = F.when(two, F.col("l.v"))
    partly = (F.to_date(min_time) > F.to_date(F.col("f.t"))) | (
        F.to_date(max_time) < bucket_end(F.to_date(F.col("l.t")), grain))
    reason = (
        F.when(~two, "too few points")
        .when(~(F.col("f.v") > 0), "start not positive")
        .when(F.coalesce(partly, F.lit(True)), "partly covered")
    )
    pct = F.when(reason.isNull(), (F.col("l.v") - F.col("f.v")) / F.col("f.v") * F.lit(100.0))
    return agg.select(first_v.alias("first_v"), last_v.alias("last_v"), pct.alias("change_pct"), reason.alias("reason"))


def leader_facts(rows: DataFrame) -> DataFrame:
    """Largest group of a split additive line and its share of all shown groups.

    ``rows`` has (t, g, v). Null facts when one group or fewer, or the total is not positive.
    """
    groups = (
        rows.filter(F.col("v").isNotNull()).groupBy("g")
        .agg(stable_round(F.sum("v")).alias("group_total"))
    )
    agg = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        stable_round(F.sum("group_total")).alias("all_total"),
        F.min_by(F.struct("g", "group_total"), F.struct(-F.col("group_total"), F.col("g"))).alias("lead"),
    )
    ok = (F.col("groups") > 1) & (F.col("all_total") > 0)
    return agg.select(
        F.when(ok, F.col("lead.g")).alias("leader"),
        F.when(ok, F.col("lead.group_total")).alias("leader_total"),
        F.when(ok, half_up_whole(F.lit(100.0) * F.col("lead.group_total") / F.col("all_total"))).alias("share_pct"),
    )


def extremes_facts(rows: DataFrame) -> DataFrame:
    """Highest and lowest single point of a split line (never summed); ties to the first (t, g)."""
    pts = rows.filter(F.col("v").isNotNull())
    p = F.struct("t", "g", "v")
    agg = pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by(p, F.struct(-F.col("v"), F.col("t"), F.col("g"))).alias("hi"),
        F.min_by(p, F.struct(F.col("v"), F.col("t"), F.col("g"))).alias("lo"),
    )
    two = F.col("points") >= 2
    return agg.select(
        "points",
        F.when(two, F.col("hi.t")).alias("high_t"), F.when(two, F.col("hi.g")).alias("high_g"),
        F.when(two, F.col("hi.v")).alias("high_v"),
        F.when(two, F.col("lo.t")).alias("low_t"), F.when(two, F.col("lo.g")).alias("low_g"),
        F.when(two, F.col("lo.v")).alias("low_v"),
    )


def bar_facts(bars: DataFrame, distinct_keys: Column) -> DataFrame:
    """Leader, its share of the bars shown, lowest bar, equal bars, missing bar, 'of about'.

    ``bars`` has (k, v); ``distinct_keys`` is the number of keys over all rows.
    """
    ranked = bars.filter(F.col("v").isNotNull() & (F.col("k") != EMPTY_KEY))
    kv = F.struct(F.col("k").alias("k"), F.col("v").alias("v"))
    r = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        stable_round(F.sum("v")).alias("total"),
        F.min_by(kv, F.struct(-F.col("v"), F.col("k"))).alias("top"),
        F.max_by(kv, F.struct(-F.col("v"), F.col("k"))).alias("low"),
    )
    shown = bars.agg(F.count(F.lit(1))).scalar()
    missing = bars.agg(F.max(F.when(F.col("k") == EMPTY_KEY, F.col("v")))).scalar()
    two = F.col("n") >= 2
    both = r.select("*", shown.alias("shown"), missing.alias("missing_v"))
    return both.select(
        F.col("top.k").alias("top_k"), F.col("top.v").alias("top_v"),
        F.when(two & (F.col("total") > 0), half_up_whole(F.lit(100.0) * F.col("top.v") / F.col("total"))).alias("share_pct"),
        F.when(two, F.col("low.k")).alias("low_k"), F.when(two, F.col("low.v")).alias("low_v"),
        (two & (F.col("top.v") == F.col("low.v"))).alias("all_equal"),
        F.col("missing_v"),
        F.when(distinct_keys > F.col("shown"), distinct_keys).alias("of_about"),
    )


def hist_peak(bins: DataFrame) -> DataFrame:
    """The bin holding most values, lowest edge on ties: (peak_a, peak_b, peak_v)."""
    b = F.struct("a", "b", "v")
    agg = bins.agg(F.min_by(b, F.struct(-F.col("v"), F.col("a"))).alias("p"))
    return agg.select(F.col("p.a").alias("peak_a"), F.col("p.b").alias("peak_b"), F.col("p.v").alias("peak_v"))


def scatter_facts(points: DataFrame) -> DataFrame:
    """Correlation of drawn points with strength and direction words; too few under 10."""
    x, y = F.col("x"), F.col("y")
    agg = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r0"),
    )
    r = F.when((F.col("n") >= 3) & F.col("r0").isNotNull() & ~F.isnan("r0"), F.col("r0"))
    s = strength(r)
    direction = F.when(r.isNull() | (s == "none"), F.lit(None).cast("string")).when(r > 0, "positive").when(r < 0, "negative")
    return agg.select("n", r.alias("r"), s.alias("strength"), direction.alias("direction"), (F.col("n") < 10).alias("too_few"))


def heatmap_facts(cells: DataFrame) -> DataFrame:
    """The highest cell, ties to the first (kx, ky); nulls when there is no cell."""
    c = F.struct("kx", "ky", "v")
    agg = cells.agg(F.min_by(c, F.struct(-F.col("v"), F.col("kx"), F.col("ky"))).alias("c"))
    return agg.select(F.col("c.kx").alias("kx"), F.col("c.ky").alias("ky"), F.col("c.v").alias("v"))


def corr_facts(pairs: DataFrame) -> DataFrame:
    """The most strongly correlated pair (largest |r|, ties to the earlier pair) with a strength word.

    ``pairs`` has (a, b, r, pos) where pos orders the pairs.
    """
    p = F.struct("a", "b", "r")
    agg = pairs.filter(F.col("r").isNotNull()).agg(
        F.min_by(p, F.struct(-F.abs(F.col("r")), F.col("pos"))).alias("p"))
    return agg.select(F.col("p.a").alias("a"), F.col("p.b").alias("b"), F.col("p.r").alias("r"),
                      strength(F.col("p.r")).alias("strength"))
