"""Chart views over the order exports (``shop_orders``) and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.jobs.sqltext import key, month, quarter, rounded
from chartframe.operators import filters, views
from chartframe.session import read_table


def orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_orders")


def weather(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "station_weather")


def monthly_amount_line(spark: SparkSession, tables: str) -> DataFrame:
    """Total order amount per calendar month of order time."""
    return views.view_line(orders(spark, tables), "order_ts", ("sum", "amount"), "month")


MONTHLY_AMOUNT_LINE_SQL = f"""
SELECT {month('order_ts')} AS t, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
FROM shop_orders WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 20000
"""


def quarterly_orders_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Orders per quarter for each of the eight regions with most orders."""
    return views.view_line(orders(spark, tables), "order_ts", ("count", None), "quarter", split="region")


QUARTERLY_ORDERS_BY_REGION_SQL = f"""
WITH top AS (
  SELECT {key('region')} AS g FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, g ASC LIMIT 8)
SELECT {quarter('order_ts')} AS t, {key('region')} AS g, count(*) AS v
FROM shop_orders WHERE order_ts IS NOT NULL AND {key('region')} IN (SELECT g FROM top)
GROUP BY 1, 2
"""


def top_products_by_amount(spark: SparkSession, tables: str) -> DataFrame:
    """The fifteen products with the largest total order amount."""
    return views.view_bar(orders(spark, tables), "product", ("sum", "amount"), limit=15)


TOP_PRODUCTS_BY_AMOUNT_SQL = f"""
SELECT {key('product')} AS k, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
FROM shop_orders GROUP BY 1 ORDER BY v DESC NULLS LAST, k ASC LIMIT 15
"""


def region_price_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Average unit price of the five regions with the highest average, split by channel."""
    return views.view_bar(orders(spark, tables), "region", ("avg", "unit_price"), limit=5, split="channel")


REGION_PRICE_BY_CHANNEL_SQL = f"""
WITH topk AS (
  SELECT {key('region')} AS k FROM shop_orders GROUP BY 1
  ORDER BY {rounded('avg(CAST(unit_price AS DOUBLE))')} DESC NULLS LAST, k ASC LIMIT 5),
topg AS (
  SELECT {key('channel')} AS g FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, g ASC LIMIT 8)
SELECT {key('region')} AS k, {key('channel')} AS g, {rounded('avg(CAST(unit_price AS DOUBLE))')} AS v
FROM shop_orders
WHERE {key('region')} IN (SELECT k FROM topk) AND {key('channel')} IN (SELECT g FROM topg)
GROUP BY 1, 2
"""


def _hist_sql(table: str, column: str, where: str = "TRUE") -> str:
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM {table}
           WHERE {where} AND {column} IS NOT NULL AND isfinite(CAST({column} AS DOUBLE))),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
e AS (SELECT x, lo, hi, (hi - lo) / 30.0 AS w,
             least(floor((x - lo) / ((hi - lo) / 30.0)), 29) AS i FROM v, r)
SELECT CASE WHEN hi = lo THEN round(lo - 0.5, 9) ELSE round(lo + i * w, 9) END AS a,
       CASE WHEN hi = lo THEN round(lo + 0.5, 9) ELSE round(lo + (i + 1) * w, 9) END AS b,
       count(*) AS v
FROM e GROUP BY 1, 2
"""


def rainfall_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Daily rainfall in 30 equal-width bins over its finite range."""
    return views.view_hist(weather(spark, tables), "rain_mm", 30)


RAINFALL_HISTOGRAM_SQL = _hist_sql("station_weather", "rain_mm")


def quantity_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-number histogram of order quantity: one centred bin per value."""
    return views.view_hist(orders(spark, tables), "quantity", 30)


QUANTITY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(quantity AS DOUBLE) AS x FROM shop_orders WHERE quantity IS NOT NULL)
SELECT round(x - 0.5, 9) AS a, round(x + 0.5, 9) AS b, count(*) AS v FROM v GROUP BY 1, 2
"""


def constant_discount_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram of discount over the rows whose discount is 0.1: a single unit-wide bin."""
    kept = filters.apply_filters(orders(spark, tables), [{"column": "discount", "op": "=", "value": 0.1}])
    return views.view_hist(kept, "discount", 30)


CONSTANT_DISCOUNT_HISTOGRAM_SQL = _hist_sql("shop_orders", "discount", "discount = 0.1")


def quantity_amount_scatter(spark: SparkSession, tables: str) -> DataFrame:
    """A repeatable sample of at most 2,000 (quantity, amount) points."""
    return views.view_scatter(orders(spark, tables), "quantity", "amount")


def quantity_amount_scatter_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """The same sample coloured by channel; channels beyond the six largest are '(other)'."""
    return views.view_scatter(orders(spark, tables), "quantity", "amount", color="channel")


def region_channel_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Order counts per (region, channel) for the eight most frequent keys of each axis."""
    return views.view_heatmap(orders(spark, tables), "region", "channel", ("count", None), limit=8)


REGION_CHANNEL_HEATMAP_SQL = f"""
WITH tx AS (SELECT {key('region')} AS kx FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, kx LIMIT 8),
ty AS (SELECT {key('channel')} AS ky FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, ky LIMIT 8)
SELECT {key('region')} AS kx, {key('channel')} AS ky, count(*) AS v FROM shop_orders
WHERE {key('region')} IN (SELECT kx FROM tx) AND {key('channel')} IN (SELECT ky FROM ty)
GROUP BY 1, 2
"""

WEATHER_READINGS = ["temp_c", "rain_mm", "wind_kmh", "humidity_pct"]


def weather_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every pair of four weather readings, with a unit diagonal."""
    return views.view_corr(weather(spark, tables), WEATHER_READINGS)


def _corr_sql(a: str, b: str, table: str) -> str:
    r = f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
    return f"(SELECT CASE WHEN isfinite({r}) THEN {rounded(r)} END FROM {table})"


def _weather_corr_sql() -> str:
    parts = []
    for a in WEATHER_READINGS:
        for b in WEATHER_READINGS:
            r = "1.0" if a == b else _corr_sql(a, b, "station_weather")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, CAST({r} AS DOUBLE) AS r")
    return "\nUNION ALL\n".join(parts)


WEATHER_CORRELATION_MATRIX_SQL = _weather_corr_sql()


def region_channel_stack(spark: SparkSession, tables: str) -> DataFrame:
    """Stacked bar layout of amount per region (5 largest) and channel (8 most frequent)."""
    df = orders(spark, tables)
    keyed = df.withColumn("k", views.dim_key(F.col("region"))).withColumn("g", views.dim_key(F.col("channel")))
    top_k = (
        keyed.groupBy("k").agg(views.stable_round(F.sum(F.col("amount").cast("double"))).alias("s"))
        .orderBy(F.desc_nulls_last("s"), F.asc("k")).limit(5).select("k")
    )
    top_g = views.top_by_count(keyed, F.col("g"), 8, "g")
    kept = views.keep_keys(views.keep_keys(keyed, "k", top_k), "g", top_g)
    rows = kept.groupBy("k", "g").agg(views.stable_round(F.sum(F.col("amount").cast("double"))).alias("v"))
    return views.bar_stack(rows)


REGION_CHANNEL_STACK_SQL = f"""
WITH topk AS (SELECT {key('region')} AS k FROM shop_orders GROUP BY 1
              ORDER BY {rounded('sum(CAST(amount AS DOUBLE))')} DESC NULLS LAST, k LIMIT 5),
topg AS (SELECT {key('channel')} AS g FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, g LIMIT 8),
rows AS (SELECT {key('region')} AS k, {key('channel')} AS g, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
         FROM shop_orders WHERE {key('region')} IN (SELECT k FROM topk) AND {key('channel')} IN (SELECT g FROM topg)
         GROUP BY 1, 2),
lay AS (SELECT k, g, v,
          {rounded('sum(coalesce(v, 0)) OVER (PARTITION BY k)')} AS total,
          coalesce(sum(CASE WHEN coalesce(v, 0) > 0 THEN v ELSE 0 END) OVER (PARTITION BY k ORDER BY g
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos,
          coalesce(sum(CASE WHEN coalesce(v, 0) < 0 THEN v ELSE 0 END) OVER (PARTITION BY k ORDER BY g
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg
        FROM rows),
ranked AS (SELECT k, CAST(row_number() OVER (ORDER BY total DESC, k) AS INTEGER) AS rank
           FROM (SELECT DISTINCT k, total FROM lay))
SELECT l.k, l.g, l.v, l.total, r.rank,
       {rounded('CASE WHEN l.v < 0 THEN l.neg ELSE l.pos END')} AS y0,
       {rounded('CASE WHEN l.v IS NULL OR l.v = 0 THEN l.pos WHEN l.v < 0 THEN l.neg + l.v ELSE l.pos + l.v END')} AS y1
FROM lay l JOIN ranked r USING (k)
"""


def monthly_line_truncation(spark: SparkSession, tables: str) -> DataFrame:
    """Points drawn for the monthly amount line and whether the 20,000-point limit cut it."""
    probe = views.view_line(orders(spark, tables), "order_ts", ("sum", "amount"), "month",
                            max_rows=views.LINE_ROW_LIMIT + 1)
    n = F.count(F.lit(1))
    return probe.agg(F.least(n, F.lit(views.LINE_ROW_LIMIT)).cast("bigint").alias("points"),
                     (n > views.LINE_ROW_LIMIT).alias("truncated"))


MONTHLY_LINE_TRUNCATION_SQL = f"""
SELECT CAST(least(count(*), 20000) AS BIGINT) AS points, count(*) > 20000 AS truncated FROM (
  SELECT DISTINCT {month('order_ts')} AS t FROM shop_orders WHERE order_ts IS NOT NULL LIMIT 20001)
"""


def hourly_machine_output(spark: SparkSession, tables: str) -> DataFrame:
    """Machine output in kilograms for each hour that has a reading."""
    return views.view_line(read_table(spark, tables, "machine_log"), "at", ("sum", "output_kg"), "hour")
