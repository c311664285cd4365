"""Explorer cube jobs over the order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key, time_bucket
from chartframe.functions.numeric import stable_round
from chartframe.jobs.order_views import orders
from chartframe.jobs.sqltext import key, month, rounded
from chartframe.operators import cube as cubes
from chartframe.functions.rules import CUBE_CELL_LIMIT
from chartframe.operators.measures import measure
from chartframe.operators.quantiles import exact_median, grouped_aggregates
from chartframe.session import new_work_dir, read_table, settle
from chartframe.sinks.files import refuse_existing, write_parquet
from chartframe.sources.json_lines import parse_events


def _month_key(c: str = "order_ts"):
    return dim_key(time_bucket(F.col(c), "month"))


def month_region_channel_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Grand total, each single dimension and each pair of month, region and channel."""
    df = orders(spark, tables).select("order_ts", "region", "channel", "amount", "unit_price")
    keys = [_month_key(), dim_key(F.col("region")), dim_key(F.col("channel"))]
    rows = cubes.expand_groupings(df, keys)
    out = grouped_aggregates(
        rows, [F.col("grouping"), F.col("k0"), F.col("k1")],
        {"m0": measure("count"), "m1": measure("sum", "amount")},
        {"m2": F.col("unit_price")}, finish=stable_round)
    return out.select(F.col("_k0").alias("grouping"), F.col("_k1").alias("k0"), F.col("_k2").alias("k1"),
                      "m0", "m1", "m2")


def quarter_week_region_product_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Orders by quarter, week, region and product; the groupings too large to ship are listed beside it."""
    df = orders(spark, tables).select("order_ts", "region", "product", "amount", "unit_price")
    keys = [dim_key(time_bucket(F.col("order_ts"), grain)) for grain in ("quarter", "week")]
    finite = lambda v: F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v)
    rows, cells = cubes.available_cube(df, [*keys, dim_key(F.col("region")), dim_key(F.col("product"))], {
        "m0": measure("count"), "m1": finite(measure("sum", "amount")), "m2": finite(measure("avg", "unit_price")),
    })
    settle(cells.filter(~F.col("available")), "withheld-groupings")
    return rows


def _cube_sql(dims: list[str], measures: list[str], sets: list[tuple[int, ...]]) -> str:
    parts = []
    for s in sets:
        lab = ",".join(map(str, s))
        k0 = dims[s[0]] if len(s) >= 1 else "NULL"
        k1 = dims[s[1]] if len(s) >= 2 else "NULL"
        grp = ", ".join(str(i + 2) for i in range(len(s)))
        sel = f"SELECT '{lab}' AS grouping, CAST({k0} AS VARCHAR) AS k0, CAST({k1} AS VARCHAR) AS k1, " + ", ".join(measures)
        parts.append(sel + " FROM shop_orders" + (f" GROUP BY {grp}" if grp else ""))
    return "\nUNION ALL\n".join(parts)


MONTH_REGION_CHANNEL_CUBE_SQL = _cube_sql(
    [key(month("order_ts")), key("region"), key("channel")],
    ["count(*) AS m0", f"{rounded('sum(CAST(amount AS DOUBLE))')} AS m1",
     f"{rounded('median(CAST(unit_price AS DOUBLE))')} AS m2"],
    cubes.groupings(3),
)


def _finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {rounded(number)} END"


QUARTER_WEEK_REGION_PRODUCT_CUBE_SQL = f"""
SELECT * FROM ({_cube_sql(
    [key(f"strftime(date_trunc('{grain}', order_ts), '%Y-%m-%d')") for grain in ("quarter", "week")] + [key("region"), key("product")],
    ["count(*) AS m0", f"{_finite('sum(CAST(amount AS DOUBLE))')} AS m1", f"{_finite('avg(CAST(unit_price AS DOUBLE))')} AS m2"],
    cubes.groupings(4),
)}) QUALIFY count(*) OVER (PARTITION BY grouping) <= {CUBE_CELL_LIMIT}
"""


def day_product_region_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Key combinations per grouping of (day, product, region) and whether it can ship."""
    df = orders(spark, tables)
    keys = [dim_key(time_bucket(F.col("order_ts"), "day")), dim_key(F.col("product")), dim_key(F.col("region"))]
    return cubes.cube_cells(df, keys)


def _cells_sql() -> str:
    dims = [key("strftime(date_trunc('day', order_ts), '%Y-%m-%d')"), key("product"), key("region")]
    parts = []
    for s in cubes.groupings(3):
        lab = ",".join(map(str, s))
        if s:
            inner = f"SELECT DISTINCT {', '.join(dims[i] for i in s)} FROM shop_orders"
            parts.append(f"SELECT '{lab}' AS grouping, count(*) AS cells FROM ({inner})")
        else:
            parts.append("SELECT '' AS grouping, CAST(1 AS BIGINT) AS cells")
    return f"SELECT grouping, cells, cells <= 5000 AS available FROM ({' UNION ALL '.join(parts)})"


DAY_PRODUCT_REGION_CELLS_SQL = _cells_sql()


def _month_region_amount(spark: SparkSession, tables: str, only) -> DataFrame:
    df = orders(spark, tables)
    return cubes.cube(df, [_month_key(), dim_key(F.col("region"))], {"v": measure("sum", "amount")}, only)


def month_and_region_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Amount per month in time order and per region from largest to smallest."""
    rows = _month_region_amount(spark, tables, [(0,), (1,)]).cache()
    months = cubes.cube_slice(rows, "0", by_key=True, drop_empty=True).withColumn("dim", F.lit("0"))
    regions = cubes.cube_slice(rows, "1", by_key=False).withColumn("dim", F.lit("1"))
    return months.unionByName(regions).select("dim", "k", "v", "pos")


MONTH_AND_REGION_SLICES_SQL = f"""
WITH m AS (SELECT {key(month('order_ts'))} AS k, {rounded('sum(CAST(amount AS DOUBLE))')} AS v FROM shop_orders GROUP BY 1),
r AS (SELECT {key('region')} AS k, {rounded('sum(CAST(amount AS DOUBLE))')} AS v FROM shop_orders GROUP BY 1)
SELECT '0' AS dim, k, v, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS pos FROM m WHERE k <> '(empty)'
UNION ALL
SELECT '1' AS dim, k, v, CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, k) AS INTEGER) AS pos FROM r
"""


def region_by_month_slice(spark: SparkSession, tables: str) -> DataFrame:
    """The (month, region) pair grouping shown with region as key and month as split."""
    rows = _month_region_amount(spark, tables, [(0, 1)])
    return cubes.cube_slice_split(rows, "0,1", swap=True).filter(F.col("g") != "(empty)")


REGION_BY_MONTH_SLICE_SQL = f"""
SELECT {key('region')} AS k, {key(month('order_ts'))} AS g, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
FROM shop_orders GROUP BY 1, 2 HAVING g <> '(empty)'
"""


def top_products_over_channels(spark: SparkSession, tables: str) -> DataFrame:
    """The 30 products with the largest amount over all channels, per channel."""
    df = orders(spark, tables)
    rows = cubes.cube(df, [dim_key(F.col("product")), dim_key(F.col("channel"))],
                      {"v": measure("sum", "amount")}, [(0, 1)])
    pair = cubes.cube_slice_split(rows, "0,1", swap=False)
    return cubes.cube_top_keys(pair, 30)


TOP_PRODUCTS_OVER_CHANNELS_SQL = f"""
WITH p AS (SELECT {key('product')} AS k, {key('channel')} AS g, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
           FROM shop_orders GROUP BY 1, 2),
t AS (SELECT k, {rounded('sum(coalesce(v, 0))')} AS total FROM p GROUP BY 1),
top AS (SELECT k, total, CAST(row_number() OVER (ORDER BY total DESC, k) AS INTEGER) AS rank FROM t
        ORDER BY total DESC, k LIMIT 30)
SELECT p.k, p.g, p.v, top.total, top.rank, (SELECT count(*) FROM t) AS of_keys FROM p JOIN top USING (k)
"""


def write_explorer_cube(df: DataFrame, keys, measures, out: str) -> DataFrame:
    """Write the shipped cube rows (one folder per grouping) and the withheld groupings.

    Refuses an existing ``out``. Returns the written rows, read back from ``out``.
    """
    spark = df.sparkSession
    refuse_existing(spark, out)
    rows, cells = cubes.available_cube(df, keys, measures)
    withheld = cells.filter(~F.col("available")).select("grouping", "cells")
    write_parquet(withheld.coalesce(1), f"{out}/withheld")
    if rows is None:
        rows = df.sparkSession.createDataFrame([], "grouping string, k0 string, k1 string")
    folder = F.when(F.col("grouping") == "", F.lit("total")).otherwise(F.replace(F.col("grouping"), F.lit(","), F.lit("_")))
    write_parquet(rows.withColumn("part", folder), f"{out}/rows", partition_by="part")
    back = spark.read.parquet(f"{out}/rows")
    return back.select("grouping", "k0", "k1", *measures.keys())


def orders_explorer_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Explorer cube of orders over month, region, channel and product, written to the work folder."""
    df = orders(spark, tables)
    keys = [_month_key(), dim_key(F.col("region")), dim_key(F.col("channel")), dim_key(F.col("product"))]
    measures = {"m0": measure("count"), "m1": measure("sum", "amount"), "m2": measure("avg", "unit_price")}
    return write_explorer_cube(df, keys, measures, new_work_dir(spark, "explorer-cube"))


def request_explorer(spark: SparkSession, tables: str) -> DataFrame:
    """Explorer of the JSON-lines logs: requests, distinct users and median response time per
    month, country, device and page and per pair of these, written beside the withheld groupings."""
    events, _ = parse_events(read_table(spark, tables, "event_lines"))
    dims = [time_bucket(F.col("at"), "month"), F.col("user_country"), F.col("user_device"), F.col("page_path")]
    # parsed once; equal requests are counted together, so the groupings multiply few rows
    counted = settle(events.groupBy(*[dim_key(d).alias(f"d{i}") for i, d in enumerate(dims)], "user_id", "ms").agg(
        F.count(F.lit(1)).alias("n")), "requests")
    keys = [F.col(f"d{i}") for i in range(len(dims))]
    out = new_work_dir(spark, "request-explorer")
    rows = write_explorer_cube(counted, keys, {"m0": F.sum("n"), "m1": F.count_distinct("user_id")}, out)
    medians = exact_median(cubes.expand_groupings(counted, keys), ["grouping", "k0", "k1"], F.col("ms"), F.col("n"))
    medians = medians.select(*[F.col(c).alias(f"of_{c}") for c in ("grouping", "k0", "k1")], F.col("median").alias("m2"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("grouping", "k0", "k1")]
    rows.join(medians, same, "left").select("grouping", "k0", "k1", "m0", "m1", "m2").write.parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def explorer_page(spark: SparkSession, tables: str) -> DataFrame:
    """Cube the orders once, then serve three slices of it from the same cube rows.

    Returns one long table: (slice, k, g, v, pos) for the month slice, the region-by-
    channel pair slice and the top-30 products over channels.
    """
    df = orders(spark, tables)
    keys = [_month_key(), dim_key(F.col("region")), dim_key(F.col("channel")), dim_key(F.col("product"))]
    out = new_work_dir(spark, "explorer-page")
    rows = write_explorer_cube(df, keys, {"v": measure("sum", "amount")}, out)
    months = cubes.cube_slice(rows, "0", by_key=True, drop_empty=True)
    months = months.select(F.lit("month").alias("slice"), "k", F.lit(None).cast("string").alias("g"), "v", "pos")
    pair = cubes.cube_slice_split(rows, "1,2", swap=False)
    pair = pair.select(F.lit("region_by_channel").alias("slice"), "k", "g", "v", F.lit(None).cast("int").alias("pos"))
    top = cubes.cube_top_keys(cubes.cube_slice_split(rows, "2,3", swap=True), 30)
    top = top.select(F.lit("top_products").alias("slice"), "k", "g", "v", F.col("rank").alias("pos"))
    return months.unionByName(pair).unionByName(top)


def _explorer_cube_sql() -> str:
    dims = [key(month("order_ts")), key("region"), key("channel"), key("product")]
    body = _cube_sql(dims, ["count(*) AS m0", f"{rounded('sum(CAST(amount AS DOUBLE))')} AS m1",
                            f"{rounded('avg(CAST(unit_price AS DOUBLE))')} AS m2"], cubes.groupings(4))
    return f"""
SELECT grouping, k0, k1, m0, m1, m2 FROM (
  SELECT *, count(*) OVER (PARTITION BY grouping) AS cells FROM ({body}))
WHERE cells <= 5000
"""


ORDERS_EXPLORER_CUBE_SQL = _explorer_cube_sql()
