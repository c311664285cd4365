"""Column profiler: counts, ranges, spread, roles, grains and data-quality signals.

The profile of a table is a DataFrame with one row per column, also for tables without
rows and whatever the number of columns. Columns are dealt to three passes by the kind of
their values (whole numbers, fractions, text). Each pass turns its columns into rows
(column, value) and aggregates them together, so a wide table needs no more aggregates
than a narrow one:

* :func:`profile_tables` - all figures of several tables at once;
* :func:`distinct_counts` - exact distinct counts of all columns, or sketches
  (:func:`approx_distinct_counts`) above the exact-count row limit;
* rule functions (:func:`classify`, :func:`grain`, :func:`interest`,
  :func:`missing_code`) that are plain column expressions over the profile, so
  they run on any number of profiled tables at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.functions.numeric import finite_or_null, zero_normalized
from chartframe.functions.rules import (
    ADDITIVE_NAME,
    ID_NAME,
    MISSING_CODES,
    TOP_VALUES,
    YEAR_NAME,
)
from chartframe.operators.columns import col, is_integer_type, quoted, type_family
from chartframe.operators.quantiles import exact_median
from chartframe.operators.value_counts import add_counts, adding_tasks, stretch_counts
from chartframe.session import settle, spread

# Median sketch accuracy: rank error about 1 / 10,000 of the group size.
MEDIAN_SKETCH_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_SKETCH_RSD = 0.01

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _kind(dt: T.DataType) -> str:
    """The pass of a column: ``whole`` (times and booleans too), ``fraction`` or ``text``."""
    family = type_family(dt)
    if is_integer_type(dt) or family in ("temporal", "boolean"):
        return "whole"
    return "fraction" if family == "numeric" else "text"


def _value(field: T.StructField) -> Column:
    """A column's value in the type of its pass; different values stay different."""
    c, dt = col(field.name), field.dataType
    if type_family(dt) == "temporal":
        # microseconds keep every time; zones play no part
        name = quoted(field.name)
        return F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, CAST({name} AS TIMESTAMP_NTZ))")
    if _kind(dt) == "whole":
        return c.cast("long")
    if _kind(dt) == "fraction":
        return zero_normalized(c)
    if isinstance(dt, T.BinaryType):
        return F.base64(c)
    return F.to_json(c) if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)) else c.cast("string")


Columns = Sequence[str] | Mapping[str, Sequence[str]] | None


def _fields(frames: Mapping[str, DataFrame], columns: Columns) -> dict[str, list[tuple[int, T.StructField]]]:
    """The chosen columns of each table with their positions; ``columns`` are names for all tables or for each."""
    wanted = columns if isinstance(columns, Mapping) else dict.fromkeys(frames, columns)
    return {
        name: [(i + 1, f) for i, f in enumerate(df.schema.fields) if wanted[name] is None or f.name in wanted[name]]
        for name, df in frames.items()
    }


def _described(spark: SparkSession, fields: dict[str, list[tuple[int, T.StructField]]]) -> DataFrame:
    """What the schemas say: one row per table and column."""
    rows = [
        (name, i, f.name, f.dataType.simpleString(), type_family(f.dataType), is_integer_type(f.dataType))
        for name, found in fields.items() for i, f in found
    ]
    names = ["table_name", "position", "column_name", "data_type", "family", "integer"]
    # as an Arrow table the few rows become part of the plan
    return spark.createDataFrame(pa.table([list(c) for c in zip(*rows, strict=True)], names))


def _cells(frames: Mapping[str, DataFrame], columns: Columns) -> tuple[dict[str, DataFrame], DataFrame]:
    """For each kind of values (table_name, position, value) of every row and column,
    and what the schemas say about the columns."""
    fields = _fields(frames, columns)
    found: dict[str, list[DataFrame]] = {}
    for name, df in frames.items():
        ready = spread(df)
        for kind, values in _values(fields[name]).items():
            cells = [F.struct(F.lit(i).alias("position"), value.alias("value")) for i, value in values.items()]
            found.setdefault(kind, []).append(ready.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
    described = _described(next(iter(frames.values())).sparkSession, fields)
    return {kind: _union(parts) for kind, parts in found.items()}, described


def _value_counts(frames: Mapping[str, DataFrame], columns: Columns) -> dict[str, DataFrame]:
    """For each kind of values (table_name, position, measured, value, n): how often each column
    has each value, null included; ``measured`` marks columns of numbers."""
    fields = _fields(frames, columns)
    found: dict[str, list[DataFrame]] = {}
    for name, df in frames.items():
        measured = F.col("position").isin([i for i, f in fields[name] if type_family(f.dataType) == "numeric"])
        for kind, values in _values(fields[name]).items():
            counts = stretch_counts(df, "position", values)
            found.setdefault(kind, []).append(counts.select(F.lit(name).alias("table_name"), measured.alias("measured"), "*"))
    tasks = sum(map(adding_tasks, frames.values()))
    return {kind: add_counts(_union(parts), [*COLUMN, "measured"], tasks) for kind, parts in found.items()}


def _values(fields: list[tuple[int, T.StructField]]) -> dict[str, dict[int, Column]]:
    """For each kind the values of its columns by position."""
    kinds = {kind: {i: _value(f) for i, f in fields if _kind(f.dataType) == kind} for kind in ("whole", "fraction", "text")}
    return {kind: values for kind, values in kinds.items() if values}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


COLUMN = ["table_name", "position"]


def _figures(cells: DataFrame, counts: DataFrame | None, kind: str, medians: bool) -> DataFrame:
    """Counts, distinct count, range, mean, spread and medians of each column of one kind.

    Without ``counts`` of the values, distinct counts and medians come from sketches.
    """
    value = F.col("value")
    if kind == "text":
        texts = [F.min(value).alias("min_text"), F.max(value).alias("max_text")]
        if counts is not None:  # repeated texts are compared once
            return counts.groupBy(*COLUMN).agg(
                F.sum("n").alias("rows"), F.sum(F.when(value.isNotNull(), F.col("n"))).alias("non_null"),
                F.count(value).alias("distinct_count"), *texts)
    x = value.cast("double")
    no_nan = F.when(~F.isnan(x), x)
    aggregates = [F.count(F.lit(1)).alias("rows"), F.count(value).alias("non_null")]
    if kind == "text":
        aggregates += texts
    else:  # no texts here: with them Spark would sort all values
        aggregates += [F.count_if(F.isnan(x)).alias("nan_count"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
                       F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")]
    if kind == "whole":
        aggregates += [F.min(value).alias("first"), F.max(value).alias("last")]
    medians = medians and kind != "text"
    if counts is None:
        aggregates.append(F.least(F.approx_count_distinct(value, DISTINCT_SKETCH_RSD), F.count(value)).alias("distinct_count"))
        if medians:
            aggregates += [F.percentile_approx(c, 0.5, MEDIAN_SKETCH_ACCURACY).alias(n) for n, c in (("median", x), ("median_no_nan", no_nan))]
        return cells.groupBy(*COLUMN).agg(*aggregates)
    found = cells.groupBy(*COLUMN).agg(*aggregates)
    if not medians:
        return found.join(counts.groupBy(*COLUMN).agg(F.count("value").alias("distinct_count")), COLUMN)
    counts = settle(counts.where(value.isNotNull()), "value-counts")
    distinct = counts.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("distinct_count"))
    # NaN is above every number in one median and left out of the other; without NaN both are the same
    numbers = counts.where("measured").withColumn("nan", F.lit(True))
    with_nan = numbers.where(F.isnan(x)).select(*COLUMN)
    if kind == "fraction" and not with_nan.isEmpty():
        numbers = numbers.unionByName(numbers.where(~F.isnan(x)).join(F.broadcast(with_nan), COLUMN).withColumn("nan", F.lit(False)))
    middle = exact_median(numbers, [*COLUMN, "nan"], x, F.col("n"), stored=True).groupBy(*COLUMN).agg(
        F.max(F.when(F.col("nan"), F.col("median"))).alias("median"), F.max(F.when(~F.col("nan"), F.col("median"))).alias("median_no_nan"))
    found = found.join(distinct, COLUMN, "left").join(middle, COLUMN, "left")
    return found.withColumn("median_no_nan", F.when(F.col("nan_count") > 0, F.col("median_no_nan")).otherwise(F.col("median")))


#: Figures that some kinds of columns lack.
PARTIAL = {"nan_count": "long", "first": "long", "last": "long", "min_text": "string", "max_text": "string"} | dict.fromkeys(
    ("min_value", "max_value", "mean", "std", "median", "median_no_nan"), "double")


def profile_tables(frames: Mapping[str, DataFrame], exact: bool = True, columns: Columns = None,
                   medians: bool = True) -> DataFrame:
    """One row per table and column: type, counts, exact distinct count, range, mean, spread, median.

    ``columns`` names the columns to profile, for all tables or for each (default: all).
    ``exact=False`` takes distinct counts and medians from sketches (``about`` is true);
    ``medians=False`` leaves the medians null. Many small tables cost as many jobs as one.
    """
    cells, described = _cells(frames, columns)
    counts = _value_counts(frames, columns) if exact else {}
    found = [_figures(part, counts.get(kind), kind, medians) for kind, part in cells.items()]
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    figures = figures.withColumns({name: F.lit(None).cast(t) for name, t in PARTIAL.items() if name not in figures.columns})
    numeric, temporal = F.col("family") == "numeric", F.col("family") == "temporal"
    time = lambda c: F.when(temporal, F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return described.join(figures, COLUMN, "left").select(
        "table_name", "column_name", F.col("position").cast("int").alias("position"), "data_type", "family", "integer",
        *[count(c) for c in ("rows", "non_null", "nan_count", "distinct_count")],
        *[F.when(numeric, F.col(c)).alias(c) for c in ("min_value", "max_value", "mean", "std", "median", "median_no_nan")],
        time("first").alias("min_time"), time("last").alias("max_time"),
        *[F.when(F.col("family") == "string", F.col(c)).alias(c) for c in ("min_text", "max_text")],
        F.lit(not exact).alias("about"),
    ).withColumn("null_pct", null_pct(F.col("rows"), F.col("non_null")))


def profile_counts(df: DataFrame, table_name: str, exact: bool = True, columns: Sequence[str] | None = None,
                   medians: bool = True) -> DataFrame:
    """:func:`profile_tables` of one table."""
    return profile_tables({table_name: df}, exact, columns, medians)


def _per_column(described: DataFrame, found: list[DataFrame], name: str) -> DataFrame:
    """(column_name, <name>) from the ``found`` counts of each pass; 0 for columns without a value."""
    return described.join(_union(found), COLUMN, "left").select("column_name", F.coalesce("found", F.lit(0)).cast("bigint").alias(name))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: (column_name, distinct_count).

    Repeats are combined before the shuffle, so hot values cost no more than others.
    -0.0 and 0.0 are one value, and so are all NaN.
    """
    found = [counts.groupBy(*COLUMN).agg(F.count("value").alias("found")) for counts in _value_counts({"": df}, columns).values()]
    return _per_column(_described(df.sparkSession, _fields({"": df}, columns)), found, "distinct_count")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                           rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """HyperLogLog estimates per column, never above the non-null count: (column_name, estimate).

    Equal values hash alike (-0.0 and 0.0, all NaN), so the estimate depends only on the
    set of values.
    """
    sketch = F.least(F.approx_count_distinct("value", rsd), F.count("value")).alias("found")
    cells, described = _cells({"": df}, columns)
    return _per_column(described, [part.groupBy(*COLUMN).agg(sketch) for part in cells.values()], "estimate")


def null_pct(rows: Column, non_null: Column) -> Column:
    """Missing share in percent, rounded to 2 decimals (NaN is a value, not missing)."""
    return F.round(F.try_divide((rows - non_null) * F.lit(100.0), rows), 2)


def classify(p: DataFrame) -> DataFrame:
    """Add ``role`` and ``ordered`` to a profile with rows, non_null, distinct_count.

    Rules, first match wins: complex types -> complex; no value -> empty; at most one
    distinct -> constant; time -> temporal; boolean -> dimension; text: nearly
    unique -> id (id-like name) or text, <= 20 values -> dimension, <= min(2000,
    half the values) -> dimension_high, else text; integer: year-like name in
    1800..2200 -> ordered dimension, nearly unique and id-like or dense -> id, <= 10
    values in >= 30 rows and not an additive name -> ordered dimension; else measure.
    """
    rows, nn, u = F.col("rows"), F.col("non_null"), F.col("distinct_count")
    name, fam = F.col("column_name"), F.col("family")
    integer = F.col("integer")
    lo, hi = F.col("min_value"), F.col("max_value")
    id_name = name.rlike(ID_NAME)
    role = (
        F.when(fam == "complex", "complex")
        .when(nn == 0, "empty")
        .when(u <= 1, "constant")
        .when(fam == "temporal", "temporal")
        .when(fam == "boolean", "dimension")
        .when((fam == "string") & (rows >= 20) & (u >= nn * 0.9), F.when(id_name, "id").otherwise("text"))
        .when((fam == "string") & (u <= 20), "dimension")
        .when((fam == "string") & (u <= F.least(F.lit(2000.0), nn * 0.5)), "dimension_high")
        .when(fam == "string", "text")
        .when(integer & name.rlike(YEAR_NAME) & (lo >= 1800) & (hi <= 2200), "dimension")
        .when(integer & (rows >= 20) & (u >= nn * 0.98) & (id_name | (hi - lo + 1 <= u * 1.1)), "id")
        .when(integer & (u <= 10) & (rows >= 30) & ~name.rlike(ADDITIVE_NAME), "dimension")
        .otherwise("measure")
    )
    ordered = (role == "temporal") | (integer & (role == "dimension"))
    return p.withColumn("role", role).withColumn("ordered", F.coalesce(ordered & F.lit(True), F.lit(False)))


def spread_score(mean: Column, std: Column, null_pct_col: Column) -> Column:
    """Interest of a measure: (1 - missing share) x min(3, |std / mean|), 3 decimals.

    A mean of 0 with a positive std scores a spread of 1; NaN or infinite inputs
    count as missing.
    """
    m, s = finite_or_null(mean), finite_or_null(std)
    spread = (
        F.when(m.isNotNull() & s.isNotNull() & (m != 0), F.least(F.lit(3.0), F.abs(s / m)))
        .when(s.isNotNull() & (s > 0), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return F.round((F.lit(1.0) - null_pct_col / F.lit(100.0)) * spread, 3)


def interest(p: DataFrame) -> DataFrame:
    return p.withColumn("interest", spread_score(F.col("mean"), F.col("std"), F.col("null_pct")))


def grain(p: DataFrame) -> DataFrame:
    """Add ``grain``: the time bucket size that gives a readable number of points."""
    t0 = F.date_trunc("second", F.col("min_time"))
    t1 = F.date_trunc("second", F.col("max_time"))
    seconds = F.expr("timestampdiff(SECOND, date_trunc('second', min_time), date_trunc('second', max_time))")
    days = seconds / F.lit(86400.0)
    u = F.col("distinct_count")
    gap = days / (u - F.lit(1))
    is_ts = F.col("data_type").startswith("timestamp")
    g = (
        F.when(t0.isNull() | t1.isNull() | (t1 <= t0), "day")
        .when((u > 1) & (gap >= 300), "year")
        .when((u > 1) & (gap >= 80), "quarter")
        .when((u > 1) & (gap >= 25), "month")
        .when((days <= 3) & is_ts, "hour")
        .when(days <= 120, "day")
        .when(days <= 400, "week")
        .when(days <= 4380, "month")
        .otherwise("year")
    )
    return p.withColumn("grain", g)


def missing_code(p: DataFrame) -> DataFrame:
    """Add ``code``: a 999-like minimum or maximum far from the typical value."""
    base = F.coalesce(F.col("median_no_nan"), finite_or_null(F.col("mean")), F.lit(0.0))
    scale = F.greatest(F.abs(base), F.lit(1.0))
    code = F.lit(None).cast("double")
    for c in reversed(MISSING_CODES):
        end = F.col("min_value") if c < 0 else F.col("max_value")
        hit = (end == F.lit(float(c))) & (F.lit(float(abs(c))) >= scale * 20)
        code = F.when(hit, F.lit(float(c))).otherwise(code)
    return p.withColumn("code", code)


def top_values(df: DataFrame, columns: Sequence[str], n: int = TOP_VALUES) -> DataFrame:
    """The n most frequent non-null values of each column: (column_name, rank, value, count).

    Values are unpivoted and counted per (column, value) with map-side combining;
    ``row_number() <= n`` lets Spark keep only a per-partition top n before the
    final sort, so a column with many values never reaches one task whole.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    counts = (
        spread(df).select(F.explode(pairs).alias("p")).select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("column_name", "rank", "value", "count")
    )
