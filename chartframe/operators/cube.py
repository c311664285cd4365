"""Explorer cube: grand total, every single dimension and every pair, in one aggregate.

The keys are projected first (null already turned into '(empty)'), so a null key in
the output can only mean "not part of this grouping". All groupings are computed
by one GROUPING SETS aggregate: Spark expands each row once per grouping and
aggregates partially on the map side, so a hot key never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.functions.numeric import stable_round
from chartframe.functions.rules import CUBE_CELL_LIMIT

MAX_DIMS = 5
MAX_MEASURES = 4


def groupings(n_dims: int, pairs: bool = True) -> list[tuple[int, ...]]:
    """'' then every single dimension, then every pair (i < j)."""
    sets: list[tuple[int, ...]] = [()]
    sets += [(i,) for i in range(n_dims)]
    if pairs:
        sets += list(combinations(range(n_dims), 2))
    return sets


def label(grouping: Sequence[int]) -> str:
    return ",".join(str(i) for i in grouping)


def cube(
    df: DataFrame,
    keys: Sequence[Column],
    measures: Mapping[str, Column],
    only: Sequence[tuple[int, ...]] | None = None,
) -> DataFrame:
    """Rows ``(grouping, k0, k1, <measures>)`` for the chosen groupings.

    ``keys`` are key expressions (dimension i is ``keys[i]``); ``only`` restricts
    the groupings (default: all of :func:`groupings`).
    """
    if not 1 <= len(keys) <= MAX_DIMS:
        raise ValueError(f"a cube takes 1 to {MAX_DIMS} dimensions")
    n = len(keys)
    sets = list(only) if only is not None else groupings(n)
    names = [f"_d{i}" for i in range(n)]
    keyed = df.withColumns({nm: k for nm, k in zip(names, keys)})
    agg = keyed.groupingSets([[names[i] for i in s] for s in sets], *names).agg(
        *[m.alias(name) for name, m in measures.items()], F.grouping_id().alias("_gid")
    )

    def gid(s: tuple[int, ...]) -> int:
        return sum(1 << (n - 1 - i) for i in range(n) if i not in s)

    lab = F.lit(None).cast("string")
    k0 = F.lit(None).cast("string")
    k1 = F.lit(None).cast("string")
    for s in sets:
        hit = F.col("_gid") == F.lit(gid(s))
        lab = F.when(hit, F.lit(label(s))).otherwise(lab)
        if len(s) >= 1:
            k0 = F.when(hit, F.col(names[s[0]])).otherwise(k0)
        if len(s) >= 2:
            k1 = F.when(hit, F.col(names[s[1]])).otherwise(k1)
    return agg.select(lab.alias("grouping"), k0.alias("k0"), k1.alias("k1"), *measures.keys())


def cube_cells(df: DataFrame, keys: Sequence[Column], only=None) -> DataFrame:
    """Number of key combinations present per grouping: (grouping, cells, available)."""
    rows = cube(df, keys, {"_n": F.count(F.lit(1))}, only)
    return (
        rows.groupBy("grouping").agg(F.count(F.lit(1)).alias("cells"))
        .withColumn("available", F.col("cells") <= F.lit(CUBE_CELL_LIMIT))
    )


def available_cube(df: DataFrame, keys: Sequence[Column], measures: Mapping[str, Column]):
    """Cube rows of the groupings with at most 5,000 cells, plus the cell counts.

    A first, count-only job finds the cells per grouping (at most 16 small rows
    reach the driver); the measures are then computed only for the groupings
    that are shipped, so a withheld grouping never costs more than its count.
    """
    n = len(keys)
    cells = cube_cells(df, keys)
    counts = {r["grouping"]: r["cells"] for r in cells.collect()}
    keep = [s for s in groupings(n) if counts.get(label(s), 0) <= CUBE_CELL_LIMIT]
    rows = cube(df, keys, measures, keep) if keep else None
    return rows, cells


def cube_slice(rows: DataFrame, grouping: str, by_key: bool, drop_empty: bool = False,
               measure: str = "v") -> DataFrame:
    """One single-dimension grouping as (k, v, pos).

    Time dimensions sort by key and drop '(empty)'; categories sort by the measure
    descending (null last), then key.
    """
    sl = rows.filter(F.col("grouping") == grouping).select(F.col("k0").alias("k"), F.col(measure).alias("v"))
    if drop_empty:
        sl = sl.filter(F.col("k") != "(empty)")
    order = [F.asc("k")] if by_key else [F.desc_nulls_last("v"), F.asc("k")]
    return sl.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def cube_slice_split(rows: DataFrame, grouping: str, swap: bool, measure: str = "v") -> DataFrame:
    """A pair grouping as (k, g, v); ``swap`` shows the second dimension as the key."""
    sl = rows.filter(F.col("grouping") == grouping)
    k, g = ("k1", "k0") if swap else ("k0", "k1")
    return sl.select(F.col(k).alias("k"), F.col(g).alias("g"), F.col(measure).alias("v"))


def cube_top_keys(pair: DataFrame, n: int = 30) -> DataFrame:
    """Keep the n keys with the largest total over their splits; ties by key.

    ``pair`` has (k, g, v). Adds total (null as 0), rank and of_keys (distinct keys).
    """
    totals = pair.groupBy("k").agg(stable_round(F.sum(F.coalesce(F.col("v"), F.lit(0.0)))).alias("total"))
    of_keys = totals.agg(F.count(F.lit(1))).scalar()
    top = (
        totals.orderBy(F.desc("total"), F.asc("k")).limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("k"))).cast("int"))
    )
    return (
        pair.join(F.broadcast(top), on="k")
        .select("k", "g", "v", "total", "rank", of_keys.alias("of_keys"))
    )


def expand_groupings(df: DataFrame, keys: Sequence[Column], only: Sequence[tuple[int, ...]] | None = None) -> DataFrame:
    """One row per input row and grouping: (grouping, k0, k1, <input columns>).

    The same expansion a GROUPING SETS aggregate does internally, made explicit for
    aggregates that need their own plan (exact medians by rank selection).
    """
    n = len(keys)
    sets = list(only) if only is not None else groupings(n)
    names = [f"_d{i}" for i in range(n)]
    keyed = df.withColumns({nm: k for nm, k in zip(names, keys)})
    none = F.lit(None).cast("string")
    variants = F.array(*[
        F.struct(F.lit(label(s)).alias("grouping"),
                 (F.col(names[s[0]]) if len(s) >= 1 else none).alias("k0"),
                 (F.col(names[s[1]]) if len(s) >= 2 else none).alias("k1"))
        for s in sets
    ])
    return keyed.select(F.explode(variants).alias("_g"), *[F.col(f"`{c}`") for c in df.columns]).select(
        "_g.grouping", "_g.k0", "_g.k1", *[F.col(f"`{c}`") for c in df.columns])
